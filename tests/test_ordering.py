import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from flowwarden.operators import ordering
from flowwarden.sources.tables import create_local_df
from tests.checks import rows


@pytest.fixture
def counted():
    """Return skewed (group, value, weight) rows that include a hot group key and a null group key."""
    rng = random.Random(1)
    group_sizes = {"hot": 300, None: 20, "single": 1, "pair": 2}
    return [
        (group, value / 7, rng.choice([1, 1, 2, 40]))
        for group, size in group_sizes.items()
        for value in rng.sample(range(-500, 500), size)
    ]


def create_weighted_df(spark, weighted_rows):
    return create_local_df(
        spark, weighted_rows, "group string, value double, weight bigint"
    ).repartition(5)


def group_sorted_rows(weighted_rows):
    return {
        group: sorted(row[1:] for row in weighted_rows if row[0] == group)
        for group, _, _ in weighted_rows
    }


def test_row_numbers_start_at_one_per_group(spark, tiny_pieces, counted):
    numbered = rows(
        ordering.with_row_numbers(
            create_weighted_df(spark, counted), "number", ["value"], ["group"]
        )
    )
    assert {(row["group"], row["value"]): row["number"] for row in numbered} == {
        (group, value): number
        for group, group_rows in group_sorted_rows(counted).items()
        for number, (value, _) in enumerate(group_rows, 1)
    }


def test_running_totals_accumulate_across_slices(spark, tiny_pieces, counted):
    totals = rows(
        ordering.with_running_totals(
            create_weighted_df(spark, counted), ["weight"], ["value"], ["group"]
        )
    )
    for group, group_rows in group_sorted_rows(counted).items():
        actual = sorted(
            (r["value"], r["weight_upto"], r["weight_total"])
            for r in totals
            if r["group"] == group
        )
        cumsums = list(itertools.accumulate(weight for _, weight in group_rows))
        assert actual == [
            (value, cumsum, cumsums[-1])
            for (value, _), cumsum in zip(group_rows, cumsums, strict=True)
        ]


def test_lag_crosses_slice_boundaries(spark, tiny_pieces, counted):
    lagged = rows(
        ordering.with_previous(
            create_weighted_df(spark, counted), "previous", "value", ["group"]
        )
    )
    for group, group_rows in group_sorted_rows(counted).items():
        values = [value for value, _ in group_rows]
        actual = {
            row["value"]: row["previous"] for row in lagged if row["group"] == group
        }
        assert actual == dict(zip(values, [None, *values], strict=False))


def test_median_from_value_counts(spark, tiny_pieces, counted):
    totals_df = ordering.with_running_totals(
        create_weighted_df(spark, counted), ["weight"], ["value"], ["group"]
    )
    medians = dict(
        totals_df.groupBy("group")
        .agg(ordering.median_from_counts("value", "weight"))
        .collect()
    )
    assert medians == {
        group: statistics.median(
            value for value, weight in group_rows for _ in range(weight)
        )
        for group, group_rows in group_sorted_rows(counted).items()
    }


def test_skewed_sort_key_is_split_across_slices(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 500)
    scores_df = spark.range(90_000).selectExpr(
        "id", "IF(id % 3 = 0, 0.5D, id / 90000) AS score"
    )
    slice_sizes_df = (
        ordering._assign_slices(scores_df, ["score", "id"], [])
        .groupBy("_slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 5_000


def test_row_numbers_are_correct_when_slice_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 2)
    numbered_df = ordering.with_row_numbers(
        spark.range(3 * ordering.MAX_SLICES), "number", ["id"]
    )
    assert numbered_df.filter("number = id + 1").count() == 3 * ordering.MAX_SLICES
