"""Model store backed by the `model_registry` and `forest_trees` tables in a directory."""

import hashlib
import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sha2, substring

from flowwarden.features import HEADER_NAMES, Features, map_headers_to_features
from flowwarden.forest.arrays import Forest
from flowwarden.forest.batches import ForestBatchScorer
from flowwarden.session import fetch
from flowwarden.sources import files
from flowwarden.sources.tables import SCHEMAS, create_local_df, read_table, table_path

log = logging.getLogger(__name__)

# Number of leading hex digits of the model artifact's SHA-256 used as the version hash.
VERSION_DIGITS = 16

# A forest is broadcast to every executor. With at most 511 nodes per tree, this keeps it under 25 MB.
MAX_TREES = 1_000

# Listing a store collects about 200 bytes per model to the driver.
MAX_MODELS = 100_000


@dataclass(frozen=True)
class StoredModel:
    """A registered model whose trees are loaded lazily for scoring.

    Models registered without `feature_headers` use the default 19 features.
    """

    store: "ModelStore"
    model_id: int
    version: str
    name: str
    trained_at: datetime
    deployed_at: datetime
    fill_values: list[float]
    feature_headers: list[str] | None

    @property
    def features(self) -> Features:
        """The features that the model was trained on."""
        return (
            map_headers_to_features(self.feature_headers)
            if self.feature_headers
            else HEADER_NAMES
        )

    @property
    def fills(self) -> dict[str, float]:
        """The imputation value for each feature."""
        return dict(zip(self.features, self.fill_values, strict=True))

    @property
    def trees(self) -> DataFrame:
        """The model's rows in `forest_trees`."""
        return self.store.trees().filter(col("model_id") == self.model_id)

    @cached_property
    def forest(self) -> Forest:
        """The trees as flat arrays."""
        return _load_forest(self.trees, self.fill_values, self.features)

    @cached_property
    def _broadcast(self):
        return self.store.spark.sparkContext.broadcast(self.forest.arrays())

    def batches(self) -> ForestBatchScorer:
        """Return a scorer that applies the broadcast forest to Arrow batches."""
        return ForestBatchScorer(self._broadcast)


class ModelStore:
    """An append-only store of models, ordered by deployment time. Every version remains available."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    def registry(self) -> DataFrame:
        """Read the registry and add each artifact's version hash as `model_version`."""
        version = substring(sha2("artifact", 256), 1, VERSION_DIGITS)
        return self._read("model_registry").withColumn("model_version", version)

    def trees(self) -> DataFrame:
        """Read the trees of all models."""
        return self._read("forest_trees")

    def models(self) -> list[StoredModel]:
        """List all models, most recently deployed first. Only metadata is collected."""
        metadata_df = self.registry().select(
            "model_id",
            "model_version",
            "model_name",
            "trained_at",
            "deployed_at",
            "fill_values",
            "feature_headers",
        )
        models = [
            StoredModel(self, *row.values())
            for row in fetch(metadata_df, MAX_MODELS, "models").to_pylist()
        ]
        return sorted(
            models, key=lambda model: (model.deployed_at, model.model_id), reverse=True
        )

    def latest(self, count: int) -> list[StoredModel]:
        """Return the `count` most recently deployed models, starting with the current one."""
        models = self.models()
        if len(models) < count:
            raise LookupError(
                f"{self.location} holds {len(models)} models, but the job needs {count}"
            )
        return models[:count]

    def current(self) -> StoredModel:
        """Return the most recently deployed model."""
        return self.latest(1)[0]

    def model(self, version: str | None) -> StoredModel:
        """Return the model with the given version hash, or the current model if `version` is None."""
        if version is None:
            return self.current()
        for model in self.models():
            if model.version == version:
                return model
        raise LookupError(f"{self.location} holds no model with version {version}")

    def register(
        self,
        name: str,
        trees: DataFrame,
        fill_values: list[float],
        features: Features = HEADER_NAMES,
    ) -> StoredModel:
        """Save and deploy a forest, given as rows of `tree_id` (0-based) and `nodes`, with its feature list.

        If the forest is already registered, return the existing model. The registry row is written
        last, so a failed job leaves only orphaned trees.
        """
        artifact = _load_forest(trees, fill_values, features).to_bytes()
        version = hashlib.sha256(artifact).hexdigest()[:VERSION_DIGITS]
        existing_models = self.models()
        if any(model.version == version for model in existing_models):
            return self.model(version)

        model_id, first_tree_id = self._free_ids()
        trained_at = datetime.now(UTC).replace(tzinfo=None)
        deployed_at = max(
            [
                trained_at,
                *(
                    model.deployed_at + timedelta.resolution
                    for model in existing_models
                ),
            ]
        )
        renumbered_df = trees.select(
            (col("tree_id") + first_tree_id).alias("tree_id"),
            lit(model_id).cast("bigint").alias("model_id"),
            "nodes",
        )
        headers = list(features.values())
        registry_row = (
            model_id,
            name,
            trained_at,
            deployed_at,
            fill_values,
            artifact,
            headers,
        )
        self._append("forest_trees", renumbered_df)
        self._append(
            "model_registry",
            create_local_df(self.spark, [registry_row], SCHEMAS["model_registry"]),
        )
        log.info("saved model %s as version %s in %s", name, version, self.location)
        return StoredModel(
            self, model_id, version, name, trained_at, deployed_at, fill_values, headers
        )

    def copy_from(self, source: "ModelStore") -> None:
        """Copy missing models from another store, offsetting their IDs only to avoid collisions."""
        existing_versions = {model.version for model in self.models()}
        missing_ids = [
            model.model_id
            for model in source.models()
            if model.version not in existing_versions
        ]
        if not missing_ids:
            return
        trees, entries = (
            df.filter(col("model_id").isin(missing_ids))
            for df in (source.trees(), source.registry())
        )
        next_model_id, next_tree_id = self._free_ids()
        model_id = col("model_id") + max(next_model_id - min(missing_ids), 0)
        tree_id = (
            col("tree_id")
            + trees.agg(greatest(next_tree_id - F.min("tree_id"), lit(0))).scalar()
        )
        self._append(
            "forest_trees",
            trees.withColumns({"tree_id": tree_id, "model_id": model_id}),
        )
        self._append(
            "model_registry",
            entries.withColumn("model_id", model_id).drop("model_version"),
        )

    def _free_ids(self) -> tuple[int, int]:
        """Return the next model ID and tree ID. IDs of trees orphaned by a failed job are not reused."""
        return tuple(
            (max_id or 0) + 1
            for max_id in self.trees().agg(F.max("model_id"), F.max("tree_id")).first()
        )

    def _read(self, table: str) -> DataFrame:
        if files.exists(self.spark, table_path(self.location, table)):
            return read_table(self.spark, self.location, table)
        return create_local_df(self.spark, [], SCHEMAS[table])

    def _append(self, table: str, rows: DataFrame) -> None:
        # Write a single file so the append is atomic.
        rows.coalesce(1).write.mode("append").parquet(table_path(self.location, table))


def _load_forest(
    trees: DataFrame, fill_values: list[float], features: Features
) -> Forest:
    table = fetch(trees.select("tree_id", "nodes"), MAX_TREES, "trees")
    if not table.num_rows:
        raise LookupError("the model has no trees")
    return Forest.from_trees(table.sort_by("tree_id"), fill_values, features)
