"""Evasion tests that perturb attacks to resemble benign traffic and rescore them.

A perturbation interpolates a feature toward its benign mean: with weight w, x becomes x*(1-w) + mean*w.
`means` maps the target features, in descending order of importance, to those means. A feature whose
mean is None because there are no benign rows is left unchanged.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    size,
    when,
)

from flowwarden.functions.metrics import (
    confusion_counts,
    evaluated_row_count,
    malicious_rows,
    metrics,
    sum_confusion_counts,
)
from flowwarden.functions.values import (
    array_sql,
    double_sql,
    feature_name,
    feature_names,
)
from flowwarden.operators.scoring import apply_to_features, score, threat_score
from flowwarden.operators.trees import feature_importance, ranked_features
from flowwarden.policy import DECISION_CUTOFF, DEFAULT_POLICY
from flowwarden.session import run_concurrently
from flowwarden.sources.models import StoredModel

INTENSITIES = (0.25, 0.5, 0.75, 1.0)
SEARCH_PERCENTS = tuple(range(5, 101, 5))

Means = Mapping[str, float | None]
Scenario = Mapping[str, float]


def benign_means(samples: DataFrame, features: Iterable[str]) -> Means:
    """Compute the mean of each feature over the benign samples."""
    return (
        samples.filter("label = 0")
        .selectExpr(*[f"avg({name}) AS {name}" for name in features])
        .first()
        .asDict()
    )


def target_means(
    samples: DataFrame, model: StoredModel, top_n: int = DEFAULT_POLICY.target_count
) -> Means:
    """Return the benign means of the model's `top_n` most important features."""
    ranking, means, _ = run_concurrently(
        samples.sparkSession,
        lambda: ranked_features(model),
        lambda: benign_means(samples, model.features),
        model.batches,
    )
    return {name: means[name] for name in list(ranking)[:top_n]}


def benign_reference(
    samples: DataFrame, model: StoredModel, top_n: int = DEFAULT_POLICY.target_count
) -> DataFrame:
    """Return the model's target features with their per-class means."""
    feature_stats_sql = array_sql(
        f"""struct('{name}' AS feature, count_if(label = 0) AS benign_rows,
            avg(IF(label = 0, {name}, NULL)) AS benign_mean, avg(IF(label = 1, {name}, NULL)) AS malicious_mean)"""
        for name in model.features
    )
    means = samples.agg(expr(feature_stats_sql).alias("features")).select(
        inline("features")
    )
    headers = map_from_arrays(
        feature_names(model.features), lit(list(model.features.values()))
    )
    targets = feature_importance(model.trees, model.features, top_n).filter("is_target")
    return targets.join(means, "feature").select(
        "importance_rank",
        "feature",
        headers[col("feature")].alias("header_name"),
        *means.columns[1:],
    )


def uniform_scenarios(means: Means, intensities: Sequence[float]) -> list[Scenario]:
    """Build one scenario per intensity, using it as the weight of every target feature."""
    return [dict.fromkeys(means, intensity) for intensity in intensities]


def scenario_value(values: Sequence) -> Column:
    """Look up the element of `values` at the row's `scenario` index."""
    return lit(list(values))[col("scenario")]


def perturb_features(
    df: DataFrame, means: Means, scenarios: Sequence[Scenario]
) -> DataFrame:
    """Return a perturbed copy of each row per scenario, with a zero-based `scenario` index.

    A scenario maps each perturbed feature to its weight. Rows are exploded during the scan, so
    all scenarios are generated in a single pass with no shuffle.
    """

    def perturbation_sql(name: str) -> str:
        weight = (
            array_sql(double_sql(scenario.get(name, 0.0)) for scenario in scenarios)
            + "[scenario]"
        )
        return (
            f"{name} * (1 - {weight}) + {double_sql(means[name])} * {weight} AS {name}"
        )

    exploded = df.withColumn("scenario", _explode_scenarios(len(scenarios)))
    return exploded.selectExpr(
        *[
            f"`{name}`" if means.get(name) is None else perturbation_sql(name)
            for name in exploded.columns
        ]
    )


def detected_attacks(df: DataFrame, model: StoredModel) -> DataFrame:
    """Return the rows with `label` 1 that the model flags, adding their score as `score_before`."""
    attacks = df.filter("label = 1").withColumn("score_before", threat_score(model))
    return attacks.filter(col("score_before") > DECISION_CUTOFF)


def evasion_sweep(
    df: DataFrame,
    model: StoredModel,
    means: Means,
    intensities: Sequence[float] = INTENSITIES,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Measure the evasion rate of detected attacks per group and intensity, perturbing all targets together."""
    outcomes = _evasion_outcomes(
        df, model, means, uniform_scenarios(means, intensities), groups
    )
    return outcomes.withColumn(
        "scenario", scenario_value(intensities)
    ).withColumnRenamed("scenario", "intensity")


def single_feature_evasion(
    samples: DataFrame, model: StoredModel, means: Means
) -> DataFrame:
    """Measure the evasion rate of detected attacks, setting one feature at a time to its benign mean."""
    outcomes = _evasion_outcomes(samples, model, means, [{name: 1.0} for name in means])
    return outcomes.select(feature_name("scenario", means), "*").drop("scenario")


def minimal_evasion_intensity(
    samples: DataFrame,
    model: StoredModel,
    means: Means,
    percents: Sequence[int] = SEARCH_PERCENTS,
) -> DataFrame:
    """Find the lowest intensity in `percents` at which each detected attack evades, or null if there is none."""
    schema = "intensity_pct int, score_after double"
    search = apply_to_features(
        model.batches().least_intensity,
        model.features,
        schema,
        dict(means),
        sorted(percents),
    )
    evaded = col("found.score_after") <= DECISION_CUTOFF
    return (
        detected_attacks(samples, model)
        .withColumn("found", search)
        .select(
            "sample_id",
            "score_before",
            when(evaded, col("found.intensity_pct")).alias("intensity_pct"),
            "found.score_after",
        )
    )


def greedy_evasion(samples: DataFrame, model: StoredModel, means: Means) -> DataFrame:
    """Find the target features to replace, most effective first, until each detected attack evades."""
    schema = "replaced_features array<string>, score_after double"
    search = apply_to_features(
        model.batches().greedy_replacements, model.features, schema, dict(means)
    )
    return (
        detected_attacks(samples, model)
        .withColumn("found", search)
        .select(
            "sample_id",
            "score_before",
            size("found.replaced_features").alias("rounds"),
            "found.*",
            (col("found.score_after") <= DECISION_CUTOFF).alias("evaded"),
        )
    )


def with_perturbed_attacks(
    samples: DataFrame, means: Means, intensities: Sequence[float] = INTENSITIES
) -> DataFrame:
    """Return the samples as `scenario` 0, plus a perturbed copy of each attack per intensity as scenarios 1 and up."""
    attacks = perturb_features(
        samples.filter("label = 1"),
        means,
        uniform_scenarios(means, [0.0, *intensities]),
    )
    return attacks.unionByName(
        samples.filter("label = 0").withColumn("scenario", lit(0))
    )


def quality_under_evasion(
    samples: DataFrame,
    model: StoredModel,
    means: Means,
    intensities: Sequence[float] = INTENSITIES,
) -> DataFrame:
    """Compute attack recall and the false positive rate at intensity 0 and at each given intensity."""
    levels = [0.0, *intensities]
    augmented = with_perturbed_attacks(samples, means, intensities).withColumnRenamed(
        "label", "true_label"
    )
    counts = (
        score(augmented, model)
        .groupBy("scenario", "true_label")
        .agg(*confusion_counts())
    )
    # Benign rows are scored once and their counts are reused at every intensity.
    scenario_ids = when(
        col("true_label") == 0, lit(list(range(len(levels))))
    ).otherwise(array("scenario"))
    return (
        _all_scenarios(samples, len(levels))
        .unionByName(
            counts.withColumn("scenario", explode(scenario_ids)),
            allowMissingColumns=True,
        )
        .groupBy("scenario")
        .agg(*sum_confusion_counts())
        .select(
            scenario_value(levels).alias("intensity"),
            malicious_rows().alias("malicious_rows"),
            (evaluated_row_count() - malicious_rows()).alias("benign_rows"),
            *metrics("recall_malicious", "false_positive_rate"),
        )
    )


def _evasion_outcomes(
    df: DataFrame,
    model: StoredModel,
    means: Means,
    scenarios: Sequence[Scenario],
    groups: Sequence[str] = (),
) -> DataFrame:
    perturbed = perturb_features(
        detected_attacks(df.select(*groups, *model.features, "label"), model),
        means,
        scenarios,
    )
    rescored = perturbed.select(
        *groups, "scenario", "score_before", threat_score(model).alias("score_after")
    )
    if not groups:
        # Null-score placeholders don't affect the aggregates, but keep every scenario if no attack is detected.
        rescored = rescored.unionByName(
            _all_scenarios(df, len(scenarios)), allowMissingColumns=True
        )
    evaded = col("score_after") <= DECISION_CUTOFF
    return rescored.groupBy(*groups, "scenario").agg(
        count("score_before").alias("malicious_samples_tested"),
        count_if(evaded).alias("samples_that_evaded"),
        avg(evaded.cast("int")).alias("evasion_rate"),
        avg("score_before").alias("avg_threat_score_before"),
        avg("score_after").alias("avg_threat_score_after"),
    )


def _explode_scenarios(num_scenarios: int) -> Column:
    return expr(f"explode(sequence(0, {num_scenarios - 1}))")


def _all_scenarios(df: DataFrame, num_scenarios: int) -> DataFrame:
    return df.sparkSession.range(0, num_scenarios, numPartitions=1).selectExpr(
        "int(id) AS scenario"
    )
