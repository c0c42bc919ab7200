"""Simulate drift by shifting attack features toward benign values, and measure drift in observed distributions."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    when,
)

from flowwarden.features import FEATURES
from flowwarden.functions.decisions import routing_decision
from flowwarden.functions.metrics import (
    confusion_counts,
    evaluated_row_count,
    malicious_rows,
    metrics,
    sum_confusion_counts,
    total,
)
from flowwarden.functions.values import array_sql, double_sql, feature_name, week_start
from flowwarden.operators.evasion import (
    Means,
    Scenario,
    perturb_features,
    scenario_value,
)
from flowwarden.operators.ordering import with_running_totals
from flowwarden.operators.quantiles import unpivot_features, order_statistics
from flowwarden.operators.routing import route
from flowwarden.operators.scoring import score
from flowwarden.policy import (
    DEFAULT_POLICY,
    DEFAULT_THRESHOLDS,
    REPORT_DECIMALS,
    RETRAIN_RECALL,
    ROUTES,
    Thresholds,
)
from flowwarden.session import materialize
from flowwarden.sources.models import StoredModel
from flowwarden.sources.tables import create_local_df

PSI_BINS = 10
PSI_MIN_SHARE = 0.0001
BASELINE_DAYS = 7


def staggered_scenario(means: Means, drift_level: float) -> Scenario:
    """Return perturbation weights for an attacker who shifts one feature at a time, most important first."""
    progress = drift_level * len(means)
    return {
        name: min(progress - rank, 1.0)
        for rank, name in enumerate(means)
        if progress > rank
    }


def simulate_drift(
    samples: DataFrame,
    model: StoredModel,
    means: Means,
    periods: Mapping[str, float] = DEFAULT_POLICY.drift_periods,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute confusion matrix counts per period and route, plus the number of rows rerouted there by drift.

    Only attacks are perturbed, so benign rows are scored once and their counts are repeated per period.
    """
    samples = samples.select(*model.features, col("label").alias("true_label"))
    scenarios = [
        staggered_scenario(means, drift_level) for drift_level in periods.values()
    ]
    attacks = score(samples.filter("true_label = 1"), model).select(
        *samples.columns, routing_decision(thresholds=thresholds).alias("first_route")
    )
    attack_counts = (
        route(score(perturb_features(attacks, means, scenarios), model), thresholds)
        .groupBy("scenario", "routing_decision")
        .agg(
            *confusion_counts(),
            expr("count_if(routing_decision != first_route) AS newly_routed"),
        )
    )
    benign_counts = (
        route(score(samples.filter("true_label = 0"), model), thresholds)
        .groupBy("routing_decision")
        .agg(*confusion_counts())
        .withColumn("scenario", explode(lit(list(range(len(periods))))))
    )
    scenario_route_grid = create_local_df(
        samples.sparkSession,
        [
            (scenario, decision)
            for scenario in range(len(periods))
            for decision in ROUTES
        ],
        "scenario int, routing_decision string",
    )
    return (
        attack_counts.unionByName(benign_counts, allowMissingColumns=True)
        .unionByName(scenario_route_grid, allowMissingColumns=True)
        .groupBy("scenario", "routing_decision")
        .agg(*sum_confusion_counts(), total("newly_routed").alias("newly_routed"))
        .withColumns(
            {
                "period": scenario_value(list(periods)),
                "drift_level": scenario_value(list(periods.values())),
            }
        )
        .drop("scenario")
    )


def drift_quality(
    simulation: DataFrame, min_recall: float = RETRAIN_RECALL
) -> DataFrame:
    """Compute detection metrics per simulated period. The retrain trigger uses recall rounded as in the report."""
    return (
        simulation.groupBy("period", "drift_level")
        .agg(*sum_confusion_counts())
        .select(
            "period",
            "drift_level",
            *metrics(
                "accuracy", "recall_malicious", "precision_malicious", "f1_malicious"
            ),
        )
        .withColumn(
            "retrain_trigger", F.round("recall_malicious", REPORT_DECIMALS) < min_recall
        )
    )


def routing_impact(simulation: DataFrame) -> DataFrame:
    """Return malicious, benign and newly routed row counts per simulated period and route."""
    return simulation.select(
        "period",
        "routing_decision",
        malicious_rows().alias("malicious_rows"),
        (evaluated_row_count() - malicious_rows()).alias("benign_rows"),
        "newly_routed",
    )


def feature_drift(
    flows: DataFrame, baseline: DataFrame, bins: int = PSI_BINS
) -> DataFrame:
    """Compute each feature's weekly population stability index (PSI), binned by the baseline's exact deciles."""
    ranks_sql = array_sql(
        f"({k} * group_size + {bins - 1}) DIV {bins}" for k in range(1, bins)
    )
    deciles = order_statistics(unpivot_features(baseline), ranks_sql)
    bin_edges = [
        sorted(set(deciles[index].values)) if index in deciles else []
        for index in range(len(FEATURES))
    ]
    feature_edges_sql = (
        f"from_json('{json.dumps(bin_edges)}', 'array<array<double>>')[group]"
    )
    bin_index_sql = " + ".join(
        f"IF(value > get({feature_edges_sql}, {index}), 1, 0)"
        for index in range(bins - 1)
    )
    bin_shares_sql = array_sql(
        f"greatest(sum(IF(bin = {index}, values, 0)) / sum(values), {double_sql(PSI_MIN_SHARE)})"
        for index in range(bins)
    )

    def compute_distribution(df: DataFrame, name: str, *period_cols: str) -> DataFrame:
        return (
            unpivot_features(df, *period_cols)
            .groupBy(*period_cols, "group", expr(bin_index_sql).alias("bin"))
            .agg(count("value").alias("values"))
            .groupBy(*period_cols, col("group").alias("feature_no"))
            .agg(
                F.sum("values").alias("finite_values"),
                expr(f"IF(sum(values) > 0, {bin_shares_sql}, NULL) AS {name}"),
            )
        )

    expected = compute_distribution(baseline, "expected").drop("finite_values")
    dated_flows = flows.filter("flow_ts IS NOT NULL").withColumn(
        "week_start", week_start("flow_ts")
    )
    actual = compute_distribution(dated_flows, "actual", "week_start")
    psi_sql = "aggregate(zip_with(actual, expected, (a, e) -> (a - e) * ln(a / e)), 0D, (psi, term) -> psi + term)"
    # Broadcast `expected`, which has only one row per feature.
    return actual.join(broadcast(expected), "feature_no", "left").select(
        "week_start", feature_name(), "finite_values", expr(psi_sql).alias("psi")
    )


def score_drift(alerts: DataFrame, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the baseline's scores and each later day's scores.

    A day's empirical CDF is constant between its observed scores, so the maximum difference occurs at
    or just below one of them. Each day is therefore joined to the baseline only on its own scores.
    """
    score_counts = materialize(
        alerts.filter("alert_ts IS NOT NULL AND threat_score IS NOT NULL")
        .groupBy(col("alert_ts").cast("date").alias("alert_day"), "threat_score")
        .agg(count("*").alias("alerts"))
    )
    baseline_end = score_counts.agg(
        date_add(F.min("alert_day"), baseline_days)
    ).first()[0]
    in_baseline = col("alert_day") < lit(baseline_end)

    baseline_hist = score_counts.groupBy("threat_score").agg(
        total(when(in_baseline, col("alerts"))).alias("base")
    )
    baseline = with_running_totals(baseline_hist, ["base"], ["threat_score"])
    later_days = with_running_totals(
        score_counts.filter(~in_baseline), ["alerts"], ["threat_score"], ["alert_day"]
    )
    cdf_diff_sql = """greatest(
        abs(alerts_upto / alerts_total - base_upto / base_total),
        abs((alerts_upto - alerts) / alerts_total - (base_upto - base) / base_total))"""
    return (
        later_days.join(baseline, "threat_score")
        .groupBy("alert_day")
        .agg(
            F.sum("alerts").alias("alert_count"),
            expr("sum(threat_score * alerts) / sum(alerts) AS mean_score"),
            F.max(expr(cdf_diff_sql)).alias("ks_distance"),
        )
    )
