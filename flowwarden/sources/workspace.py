"""The output location of a job: tables in `data/`, forests in `models/`, JSON in `reports/`, CSV in `exports/`."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flowwarden.session import scratch_path
from flowwarden.sources import files
from flowwarden.sources.ledger import KeyedTable, Ledger
from flowwarden.sources.models import ModelStore
from flowwarden.sources.tables import repartition_small_scan, table_path

log = logging.getLogger(__name__)

# Standard CSV: embedded quotes are doubled, and whitespace and line breaks within a field are preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}


class Workspace:
    """Reads and writes job outputs under one root path, by default a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = (
            str(location).rstrip("/") if location else scratch_path(spark, "output")
        )
        self.models = ModelStore(spark, f"{self.location}/models")

    def table_path(self, name: str) -> str:
        """Return the path of a table."""
        return table_path(f"{self.location}/data", name)

    def report_path(self, name: str) -> str:
        """Return the path of a report."""
        return f"{self.location}/reports/{name}.json"

    def checkpoint_path(self, query_name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return f"{self.location}/checkpoints/{query_name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back, so downstream steps don't recompute it."""
        path = self.table_path(name)
        df.write.mode("overwrite").parquet(path)
        log.info("wrote %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite `exports/<name>` with one CSV file per partition and read it back.

        Nulls and empty strings are both written as empty fields, which are read back as null.
        """
        path = f"{self.location}/exports/{name}"
        df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
        log.info("wrote %s", path)
        return (
            self.spark.read.schema(df.schema)
            .options(**_CSV_OPTIONS, mode="FAILFAST")
            .csv(path)
        )

    def read_table(self, name: str, *, spread: bool = False) -> DataFrame:
        """Read a table written by an upstream job; `spread` repartitions it for expensive per-row work."""
        path = self.table_path(name)
        df = self.spark.read.parquet(path)
        return repartition_small_scan(df, path) if spread else df

    def ledger(self, name: str, schema: str) -> Ledger:
        """Return an append-only table."""
        return Ledger(self.spark, self.table_path(name), schema)

    def keyed_table(self, name: str, schema: str, key: str) -> KeyedTable:
        """Return a table that supports upserts on `key`."""
        return KeyedTable(self.spark, self.table_path(name), schema, key)

    def write_report(self, name: str, document: dict[str, Any]) -> None:
        """Overwrite a report with an indented JSON document."""
        path = self.report_path(name)
        files.write_text(
            self.spark, path, json.dumps(document, indent=2, allow_nan=False) + "\n"
        )
        log.info("wrote %s: %s", path, json.dumps(document))

    def read_report(self, name: str) -> Any:
        """Return the parsed report, or None if it is missing or not valid JSON."""
        path = self.report_path(name)
        if not files.exists(self.spark, path):
            return None
        try:
            return json.loads(files.read_text(self.spark, path))
        except ValueError:
            log.warning("%s is not valid JSON and is ignored", path)
            return None
