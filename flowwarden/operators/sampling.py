"""Seeded, exact-size sampling for class caps, train/test splits, folds and label poisoning.

Each row gets a seeded hash of its key. `order_statistics` finds the hash at the target rank, which
becomes a literal cutoff, so sampling is a per-row comparison: no class is sorted or shuffled, and
the sample is independent of file layout. Hashes of distinct bigint keys never collide.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from flowwarden.functions.values import array_sql, seeded_hash
from flowwarden.operators.quantiles import order_statistics
from flowwarden.policy import DEFAULT_POLICY, SEED

CLASS_CAP = 25_000
TEST_PERCENT = 20
FOLDS = 5

TRAIN = "train"
TEST = "test"


class _GroupSplit(NamedTuple):
    """Column expressions for a row's group size, the size of the group's first part, and its 0-based part index."""

    group_size: Column
    first_part_size: Column
    part: Column


def cap_classes(
    rows: DataFrame, key: Sequence[str], cap: int = CLASS_CAP, seed: int = SEED
) -> DataFrame:
    """Flag at most `cap` rows per `label` as `kept`, and add the `class_rows` and `class_kept` counts."""
    if cap < 0:
        raise ValueError(f"the cap must not be negative, got {cap}")
    split = _split_groups(
        rows, "label", seeded_hash("cap", seed, *key), [f"least(group_size, {cap})"]
    )
    return rows.withColumns(
        {
            "class_rows": split.group_size,
            "class_kept": split.first_part_size,
            "kept": split.part == 0,
        }
    )


def split_classes(
    rows: DataFrame,
    key: str = "sample_id",
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified `split`: test for `test_percent` of each `label`, rounded up, and train for the rest."""
    split = _split_groups(
        rows,
        "label",
        seeded_hash("split", seed, key),
        [f"(group_size * {test_percent} + 99) DIV 100"],
    )
    split_name = when(split.part == 0, TEST).otherwise(TRAIN)
    return rows.withColumns(
        {
            "class_rows": split.group_size,
            "class_test_rows": split.first_part_size,
            "split": split_name,
        }
    )


def filter_split(rows: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split (train or test)."""
    return rows.filter(col("split") == split_name)


def deal_folds(
    rows: DataFrame, key: str = "sample_id", folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based `fold`, stratified by `label`. Remainder rows go to the lowest-numbered folds."""
    end_ranks_sql = [
        f"{fold} * (group_size DIV {folds}) + least({fold}, group_size % {folds})"
        for fold in range(1, folds)
    ]
    return rows.withColumn(
        "fold",
        _split_groups(
            rows, "label", seeded_hash("folds", seed, key), end_ranks_sql
        ).part
        + 1,
    )


def poison_labels(
    rows: DataFrame,
    key: str = "sample_id",
    percents: Sequence[int] = DEFAULT_POLICY.poison_percents,
    seed: int = SEED,
) -> DataFrame:
    """Replicate the rows for each `poison_pct`, flipping `poisoned_label` in exactly that percentage of them."""
    replicated = rows.withColumn("poison_pct", explode(lit(list(percents))))
    row_hash = seeded_hash("poison", seed, "poison_pct", key)
    split = _split_groups(
        replicated, "poison_pct", row_hash, ["group_size * group DIV 100"]
    )
    poisoned_label = when(split.part == 0, 1 - col("label")).otherwise(col("label"))
    return replicated.withColumns(
        {"n_labels_flipped": split.first_part_size, "poisoned_label": poisoned_label}
    )


def _split_groups(
    rows: DataFrame, group_col: str, row_hash: Column, end_ranks_sql: Sequence[str]
) -> _GroupSplit:
    """Split each group into parts in `row_hash` order. All parts except the last end at the given ranks."""
    # Also request the last rank, so a group stays in the result even if all its other parts are empty.
    ranks_sql = array_sql([*end_ranks_sql, "group_size"])
    group_stats = order_statistics(
        rows.select(col(group_col).alias("group"), row_hash.alias("value")), ranks_sql
    )
    split = _GroupSplit(
        *(lit(None).cast(dtype) for dtype in ("bigint", "bigint", "int"))
    )
    for group, (size, end_ranks, cutoffs) in group_stats.items():
        part_index = sum(
            1 if cutoff is None else (row_hash > cutoff).cast("int")
            for cutoff in cutoffs[:-1]
        )
        branches = zip((size, end_ranks[0], part_index), split, strict=True)
        split = _GroupSplit(
            *(
                when(col(group_col) == group, value).otherwise(fallback)
                for value, fallback in branches
            )
        )
    return split
