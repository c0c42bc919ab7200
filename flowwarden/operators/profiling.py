"""Profile a flow table: label distribution, feature ranges, missing values and duplicates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    posexplode,
    xxhash64,
)

from flowwarden.features import FEATURES
from flowwarden.functions.sketches import (
    merge_bucket,
    quantile_sketch_sql,
    sketch_count_sql,
    sketch_quantiles_sql,
)
from flowwarden.functions.values import (
    array_sql,
    binary_label,
    double_sql,
    finite_sql,
    week_start,
)
from flowwarden.operators.quantiles import feature_medians

QUANTILE_PERCENTS = (1, 25, 50, 75, 99)

# 2**15 registers give distinct counts a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15


def label_breakdown(flows: DataFrame) -> DataFrame:
    """Return the binary label, flow count and share of labeled flows for each non-null raw label."""
    labeled = flows.filter("raw_label IS NOT NULL")
    counts = labeled.groupBy("raw_label").agg(count("*").alias("flow_count"))
    share = col("flow_count") / counts.agg(F.sum("flow_count")).scalar()
    return counts.select(
        "raw_label", binary_label().alias("label"), "flow_count", share.alias("share")
    )


def feature_profile(flows: DataFrame) -> DataFrame:
    """Return each feature's null, NaN, infinite and finite counts, and its finite min, exact median and max."""
    medians = dict(zip(FEATURES, feature_medians(flows), strict=True))
    return _aggregate_per_feature(
        flows,
        lambda name: [
            f"count(*) - count({name}) AS null_count",
            f"count_if(isnan({name})) AS nan_count",
            f"count({name}) - count_if(isnan({name})) - count({finite_sql(name)}) AS infinite_count",
            f"count({finite_sql(name)}) AS finite_count",
            f"min({finite_sql(name)}) AS min_value",
            f"{double_sql(medians[name])} AS median_value",
            f"max({finite_sql(name)}) AS max_value",
        ],
    )


def approx_feature_quantiles(
    flows: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate quantiles of each feature's finite values in one pass, using mergeable sketches."""
    sketches = [
        expr(quantile_sketch_sql(finite_sql(name))).alias(name) for name in FEATURES
    ]
    quantiles = _aggregate_per_feature(
        flows.groupBy(merge_bucket()).agg(*sketches),
        lambda name: [
            f"{sketch_count_sql(name)} AS finite_count",
            f"{sketch_quantiles_sql(name, [percent / 100 for percent in percents])} AS quantiles",
        ],
    )
    return quantiles.select(
        "*", posexplode(lit(list(percents))).alias("position", "quantile_pct")
    ).selectExpr(
        "feature",
        "quantile_pct",
        "finite_count",
        "quantiles[position] AS quantile_value",
    )


def approx_distinct_flows(flows: DataFrame) -> DataFrame:
    """Return the flow count and a HyperLogLog estimate of distinct flows (by content) per arrival week."""
    # xxhash64 skips nulls, so rows with nulls in different columns could collide. Use NaN as a placeholder.
    feature_cols = [
        expr(f"coalesce({finite_sql(name)}, double('nan'))") for name in FEATURES
    ]
    return (
        flows.select(
            week_start("received_ts").alias("week_start"),
            xxhash64(*feature_cols, binary_label()).alias("fingerprint"),
        )
        .groupBy("week_start", merge_bucket())
        .agg(
            count("*").alias("flows"),
            hll_sketch_agg("fingerprint", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .groupBy("week_start")
        .agg(
            F.sum("flows").alias("flow_count"),
            least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("flows")).alias(
                "distinct_flows"
            ),
        )
    )


def _aggregate_per_feature(
    flows: DataFrame, build_agg_exprs: Callable[[str], list[str]]
) -> DataFrame:
    """Return one row per feature from a single aggregation, so all 19 appear even for an empty table."""
    structs_sql = array_sql(
        f"struct('{name}' AS feature, {', '.join(build_agg_exprs(name))})"
        for name in FEATURES
    )
    return flows.agg(expr(structs_sql).alias("features")).select(inline("features"))
