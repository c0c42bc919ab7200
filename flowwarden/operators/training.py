"""Train the threat-scoring random forest, and run cross-validation and label-poisoning experiments."""

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from flowwarden.features import HEADER_NAMES, Features, map_headers_to_features
from flowwarden.forest.arrays import MAX_DEPTH, Forest
from flowwarden.forest.batches import ForestBatchScorer
from flowwarden.functions.metrics import (
    confusion_counts,
    evaluated_row_count,
    malicious_rows,
    metrics,
)
from flowwarden.functions.values import array_sql, predicted_label
from flowwarden.operators.growing import grow_trees
from flowwarden.operators.quantiles import feature_medians
from flowwarden.operators.sampling import FOLDS, cap_classes, deal_folds, poison_labels
from flowwarden.operators.scoring import apply_to_features
from flowwarden.policy import DECISION_CUTOFF, DEFAULT_POLICY, SEED
from flowwarden.session import run_concurrently, materialize, scratch_path
from flowwarden.sources.models import MAX_TREES, ModelStore, StoredModel
from flowwarden.sources.tables import NODES_TYPE, create_local_df

log = logging.getLogger(__name__)

# MLlib caches about 2 kB per row for 200 trees, so training sets with more rows than this use `grow_trees`.
MLLIB_ROWS = 100_000

# Total cache budget for concurrent fits, in MLlib-equivalent rows.
CONCURRENT_ROWS = 1_000_000

# `grow_trees` caches about this many rows in the space that MLlib uses for one.
_GROWN_ROWS_PER_MLLIB_ROW = 64

# Sending a partition's split statistics costs about as much as processing this many rows.
_PARTITION_OVERHEAD_ROWS = 1_000

# Class weights are rounded to multiples of this, so their sums are exact regardless of summation order.
_WEIGHT_STEP = 2.0**-16

# Convert MLlib's saved nodes to the `forest_trees` schema. The first impurity statistic is the weight.
_STORED_NODES_SQL = """
    transform(
        array_sort(collect_list(nodeData), (a, b) -> a.id - b.id),
        node -> named_struct(
            'feature', get({features}, node.split.featureIndex),
            'threshold', get(node.split.leftCategoriesOrThreshold, 0),
            'left_child', nullif(node.leftChild, -1),
            'right_child', nullif(node.rightChild, -1),
            'cover', node.impurityStats[0],
            'p_malicious', node.prediction))"""


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters and training data settings. `bins` is the number of candidate thresholds per feature.

    `rows_per_class` caps each fit at a seeded sample of that many rows per label, which bounds training
    time and cache size. It is off by default. Scoring and evaluation always use every row.
    """

    trees: int = 200
    depth: int = 8
    min_leaf_rows: int = 5
    bins: int = 32
    seed: int = SEED
    rows_per_class: int | None = None
    feature_headers: tuple[str, ...] = tuple(HEADER_NAMES.values())

    def __post_init__(self) -> None:
        if self.trees > MAX_TREES or self.depth > MAX_DEPTH:
            raise ValueError(
                f"a forest has at most {MAX_TREES} trees of depth {MAX_DEPTH}, got {self}"
            )
        if self.rows_per_class is not None and self.rows_per_class < 1:
            raise ValueError(
                f"a fit needs at least one row per class, got {self.rows_per_class}"
            )
        map_headers_to_features(self.feature_headers)

    @property
    def features(self) -> Features:
        """The features that the forest is fitted on."""
        return map_headers_to_features(self.feature_headers)

    def succeeding(self, model: StoredModel) -> "ForestSettings":
        """Return a copy of these settings that uses the features of the model being replaced."""
        return replace(self, feature_headers=tuple(model.features.values()))


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class FittedForest:
    """An unregistered MLlib forest. If fitted on empty input, it leaves every flow to human review."""

    spark: SparkSession
    model: RandomForestRegressionModel | None
    features: Features

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `threat_score` and `predicted_label`. The rows must have no missing features."""
        if self.model is None:
            scored = rows.withColumn("threat_score", lit(DECISION_CUTOFF))
        else:
            scored = self.model.transform(_with_vectors(rows, self.features)).drop(
                "features"
            )
        return scored.withColumn("predicted_label", predicted_label())

    def trees(self) -> DataFrame:
        """Return the trees as `tree_id` and `nodes` rows, in the model store's schema."""
        if self.model is None:
            placeholder_nodes = [{"cover": 1.0, "p_malicious": DECISION_CUTOFF}]
            return create_local_df(
                self.spark,
                [(0, placeholder_nodes)],
                f"tree_id bigint, nodes {NODES_TYPE}",
            )
        path = scratch_path(self.spark, "forest")
        self.model.write().session(self.spark).save(path)
        nodes = self.spark.read.parquet(f"{path}/data")
        nodes_expr = expr(
            _STORED_NODES_SQL.format(
                features=array_sql(f"'{name}'" for name in self.features)
            )
        )
        return nodes.groupBy(col("treeID").cast("bigint").alias("tree_id")).agg(
            nodes_expr.alias("nodes")
        )


@dataclass(frozen=True)
class GrownForest:
    """An unregistered forest trained by `grow_trees`, with the same interface as `FittedForest`."""

    spark: SparkSession
    model: pa.Table
    features: Features

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `threat_score` and `predicted_label`. The rows must have no missing features."""
        forest = Forest.from_trees(
            self.model, [0.0] * len(self.features), self.features
        )
        scorer = ForestBatchScorer(self.spark.sparkContext.broadcast(forest.arrays()))
        scored = rows.withColumn(
            "threat_score", apply_to_features(scorer.scores, self.features, "double")
        )
        return scored.withColumn("predicted_label", predicted_label())

    def trees(self) -> DataFrame:
        """Return the trees as `tree_id` and `nodes` rows, in the model store's schema."""
        return self.spark.createDataFrame(self.model)


def class_weights(rows: DataFrame) -> DataFrame:
    """Return the row count, share and balanced class weight for each `label` present."""
    counts = rows.groupBy("label").agg(count("*").alias("class_rows"))
    counts_with_total = counts.agg(
        collect_list(struct("label", "class_rows")).alias("classes"),
        F.sum("class_rows").alias("all_rows"),
    )
    return counts_with_total.select(
        inline("classes"), "classes", "all_rows"
    ).selectExpr(
        "label",
        "class_rows",
        "class_rows / all_rows AS share",
        "all_rows / (class_rows * size(classes)) AS class_weight",
    )


def fit_forest(
    rows: DataFrame,
    key: Sequence[str] = ("sample_id",),
    settings: ForestSettings = DEFAULT_FOREST,
) -> FittedForest | GrownForest:
    """Fit a class-balanced random forest on rows with finite features and a `label`.

    Uses MLlib for up to `MLLIB_ROWS` rows and `grow_trees` above that, with the same algorithm and settings.
    Random sampling is determined by the unique `key`, so the same rows always produce the same forest.
    A regressor on the 0/1 label splits like a Gini classifier and predicts the malicious fraction;
    MLlib's classifier would merge sibling leaves of the same class and produce coarser scores.
    """
    features = settings.features
    if settings.rows_per_class is not None:
        rows = cap_classes(rows, key, settings.rows_per_class, settings.seed).filter(
            "kept"
        )
    class_stats = class_weights(rows).collect()
    if not class_stats:
        return FittedForest(rows.sparkSession, None, features)
    weights = {
        row.label: round(row.class_weight / _WEIGHT_STEP) * _WEIGHT_STEP
        for row in class_stats
    }
    class_counts = {row.label: row.class_rows for row in class_stats}
    if sum(class_counts.values()) > MLLIB_ROWS:
        tree_table = grow_trees(
            rows,
            key,
            list(features),
            class_counts,
            weights,
            trees=settings.trees,
            depth=settings.depth,
            min_leaf_rows=settings.min_leaf_rows,
            bins=settings.bins,
            seed=settings.seed,
        )
        return GrownForest(rows.sparkSession, tree_table, features)
    # Sort similar rows together to improve CPU cache locality when MLlib traverses the trees.
    training_rows = (
        rows.select(*key, *features, "label")
        .repartition(_partition_count(sum(class_counts.values())), *key)
        .sortWithinPartitions("label", *features, *key)
        .withColumn(
            "weight", when(col("label") == 1, weights.get(1)).otherwise(weights.get(0))
        )
    )
    estimator = RandomForestRegressor(
        predictionCol="threat_score",
        weightCol="weight",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.bins,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=settings.seed,
    )
    return FittedForest(
        rows.sparkSession,
        estimator.fit(_with_vectors(training_rows, features)),
        features,
    )


def train_and_register(
    rows: DataFrame,
    store: ModelStore,
    name: str,
    key: Sequence[str] = ("sample_id",),
    fill_values: list[float] | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
) -> StoredModel:
    """Fit a forest and register it as a new model version. Fill values default to the feature medians.

    If the input is empty, the store is left unchanged and a `placeholder_model` is returned.
    """
    forest, fill_values = run_concurrently(
        rows.sparkSession,
        lambda: fit_forest(rows, key, settings),
        lambda: fill_values
        or [median or 0.0 for median in feature_medians(rows, settings.features)],
    )
    if forest.model is None:
        log.warning(
            "there are no rows to train %s on, so nothing is deployed in %s",
            name,
            store.location,
        )
        return placeholder_model(rows.sparkSession, settings.features)
    return store.register(
        name, materialize(forest.trees()), fill_values, settings.features
    )


def placeholder_model(spark: SparkSession, features: Features) -> StoredModel:
    """Register a placeholder in a separate scratch store, so a run on empty input finishes with empty results."""
    store = ModelStore(spark, scratch_path(spark, "undecided"))
    return store.register(
        "undecided",
        FittedForest(spark, None, features).trees(),
        [0.0] * len(features),
        features,
    )


def cross_validate(
    samples: DataFrame, folds: int = FOLDS, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Run stratified k-fold cross-validation and return the metrics for each held-out fold."""
    with_folds = deal_folds(samples, folds=folds, seed=settings.seed)
    trials = {
        fold: (
            with_folds.filter(col("fold") != fold),
            with_folds.filter(col("fold") == fold),
        )
        for fold in range(1, folds + 1)
    }
    return _run_trials(
        samples.sparkSession, "fold", trials, samples.count(), settings
    ).select(
        "fold",
        evaluated_row_count().alias("test_rows"),
        malicious_rows().alias("malicious_rows"),
        *metrics(),
    )


def poisoning_sweep(
    train: DataFrame,
    test: DataFrame,
    percents: Sequence[int] = DEFAULT_POLICY.poison_percents,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit a forest for each percentage of flipped training labels and evaluate it on the clean test set."""
    poisoned = poison_labels(train, percents=percents, seed=settings.seed)
    relabeled = poisoned.withColumn("label", col("poisoned_label"))
    trials = {
        percent: (relabeled.filter(col("poison_pct") == percent), test)
        for percent in percents
    }
    train_count = train.count()
    return _run_trials(
        train.sparkSession, "poison_pct", trials, train_count, settings
    ).select(
        (col("poison_pct") / 100).alias("poison_fraction"),
        expr(f"poison_pct * {train_count}L DIV 100").alias("n_labels_flipped"),
        *metrics("accuracy", "recall_malicious", "precision_malicious"),
    )


def _run_trials(
    spark: SparkSession,
    name: str,
    trials: dict[int, tuple[DataFrame, DataFrame]],
    rows: int,
    settings: ForestSettings,
) -> DataFrame:
    """Return confusion matrix counts for each (train, test) pair. `rows` is an upper bound on training set size.

    A fit leaves executors idle between tree levels, so fits run concurrently within the cache budget.
    """

    def run_trial(trial_id: int, train: DataFrame, test: DataFrame) -> DataFrame:
        scored = fit_forest(train, settings=settings).score(
            test.withColumnRenamed("label", "true_label")
        )
        return materialize(scored.agg(lit(trial_id).alias(name), *confusion_counts()))

    max_train_rows = min(rows, 2 * (settings.rows_per_class or rows))
    # A trial may have fewer rows than the upper bound and use MLlib, so budget for that case too.
    cache_size = max(
        1, min(max_train_rows, MLLIB_ROWS), max_train_rows // _GROWN_ROWS_PER_MLLIB_ROW
    )
    trial_fns = [
        partial(run_trial, trial_id, *pair) for trial_id, pair in trials.items()
    ]
    results = run_concurrently(
        spark, *trial_fns, at_once=max(1, CONCURRENT_ROWS // cache_size)
    )
    return reduce(DataFrame.unionByName, results)


def _partition_count(rows: int) -> int:
    """Return a power-of-two partition count that balances parallelism against per-partition overhead.

    MLlib draws its bootstrap samples per partition, so the count must not depend on the cluster.
    """
    return 2 ** round(math.log2(1 + rows / _PARTITION_OVERHEAD_ROWS) / 2)


def _with_vectors(rows: DataFrame, features: Iterable[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )
