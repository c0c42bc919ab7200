"""Helpers for building small synthetic test corpora and running the reference corpus SQL."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa

from flowwarden.llm.statements import load_corpus_sql
from flowwarden.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "?!",
    "12 34",
    "É é ß İ 漢字 😀 a\u00a0b",
    "a\x00b \x0b\x0c\x1f c",
    "word " * 300,
]

_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "to", "vi", "zu", "be")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def random_text(rng: random.Random, num_words: int, syllables=_SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def lower_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def make_df(spark, rows, schema="doc_id bigint, text string", partitions=2):
    return create_local_df(spark, rows, schema).coalesce(partitions)


def documents(spark, texts, partitions=2):
    return make_df(spark, enumerate(texts), partitions=partitions)


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.read_parquet(str(Path(data_dir) / f"{table}.parquet")).create_view(
            table
        )
    return pa.table(connection.sql(load_corpus_sql(name))).to_pylist()
