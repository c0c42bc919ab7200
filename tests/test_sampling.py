import math
from collections import Counter

import pytest

from flowwarden.operators import sampling
from flowwarden.plans.robustness import poisoned_labels
from flowwarden.plans.training import stratified_cap, stratified_split
from tests.checks import (
    assert_same_rows,
    rows,
    read_stored_report,
    stored_rows,
    read_table_rows,
)

SAMPLERS = {
    "cap": lambda df: sampling.cap_classes(df, ["sample_id"], cap=700),
    "split": sampling.split_classes,
    "folds": sampling.deal_folds,
    "poison": sampling.poison_labels,
}


def labeled_samples(spark, size):
    return spark.range(size).selectExpr("id AS sample_id", "int(id % 4 = 0) AS label")


@pytest.mark.parametrize(
    ("tables", "cap"),
    [
        *(("small_traffic", cap) for cap in (0, 100, 500, 25_000)),
        ("awkward", 20),
        ("empty", 20),
    ],
)
def test_cap_samples_exact_count_per_class(spark, request, tmp_path, tables, cap):
    data_dir = request.getfixturevalue(tables)
    result = rows(stratified_cap(spark, data_dir, tmp_path, cap=cap))
    sizes = Counter(
        int(flow["raw_label"] != "BENIGN")
        for flow in read_table_rows(data_dir, "flows")
    )
    expected = Counter({label: min(size, cap) for label, size in sizes.items()})

    assert Counter(row["label"] for row in result) == sizes
    assert Counter(row["label"] for row in result if row["kept"]) == expected
    assert all(
        (row["class_rows"], row["class_kept"])
        == (sizes[row["label"]], expected[row["label"]])
        for row in result
    )
    stored = stored_rows(tmp_path, "sampled_flows")
    assert {row["flow_id"] for row in stored} == {
        row["flow_id"] for row in result if row["kept"]
    }
    shares = {
        entry["label"]: entry["share"]
        for entry in read_stored_report(tmp_path, "sampling")["classes"]
    }
    assert shares == {
        label: count / expected.total() for label, count in expected.items() if count
    }


@pytest.mark.parametrize("tables", ["traffic", "awkward", "empty"])
def test_split_holds_out_20_percent_per_class_rounded_up(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    split_rows = rows(stratified_split(spark, data_dir, tmp_path))
    sizes = Counter(row["label"] for row in read_table_rows(data_dir, "labeled_flows"))
    test_sizes = {label: math.ceil(size / 5) for label, size in sizes.items()}

    assert (
        Counter(row["label"] for row in split_rows if row["split"] == "test")
        == test_sizes
    )
    assert all(row["class_test_rows"] == test_sizes[row["label"]] for row in split_rows)
    assert len(stored_rows(tmp_path, "split_flows")) == len(split_rows) == sizes.total()


@pytest.mark.parametrize("size", [3, 1_007])
def test_remainder_rows_are_assigned_to_first_folds(spark, size):
    assignments = rows(sampling.deal_folds(labeled_samples(spark, size)))
    for label, count in Counter(row["label"] for row in assignments).items():
        fold_sizes = Counter(
            row["fold"] for row in assignments if row["label"] == label
        )
        assert fold_sizes == Counter(position % 5 + 1 for position in range(count))


@pytest.mark.parametrize("tables", ["traffic", "awkward", "empty"])
def test_poisoning_flips_exact_percentage_of_labels(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labels = {
        row["sample_id"]: row["label"]
        for row in read_table_rows(data_dir, "labeled_flows")
    }
    poisoned = rows(poisoned_labels(spark, data_dir))
    for percent in (0, 2, 5, 10):
        group_rows = [row for row in poisoned if row["poison_pct"] == percent]
        expected_flips = len(labels) * percent // 100
        assert {row["sample_id"]: row["label"] for row in group_rows} == labels
        assert (
            sum(row["poisoned_label"] == 1 - row["label"] for row in group_rows)
            == expected_flips
        )
        assert all(row["n_labels_flipped"] == expected_flips for row in group_rows)


@pytest.mark.parametrize("select", SAMPLERS.values(), ids=SAMPLERS)
def test_sampling_is_independent_of_partitioning(spark, tiny_pieces, select):
    samples_df = labeled_samples(spark, 2_000)
    assert_same_rows(
        rows(select(samples_df.coalesce(1))), rows(select(samples_df.repartition(13)))
    )


def test_sampling_is_uniform_over_ids_and_varies_with_seed(spark):
    def get_test_ids(seed):
        split_df = sampling.split_classes(labeled_samples(spark, 50_000), seed=seed)
        return {
            row["sample_id"]
            for row in rows(sampling.filter_split(split_df, sampling.TEST))
        }

    first_ids = get_test_ids(42)
    second_ids = get_test_ids(43)
    assert all(
        880 < count < 1_120
        for count in Counter(sample_id // 5_000 for sample_id in first_ids).values()
    )
    assert len(first_ids & second_ids) == pytest.approx(2_000, rel=0.1)
