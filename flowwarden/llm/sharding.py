"""Balance shards by byte size without splitting groups, using Karmarkar-Karp differencing.

Groups are assigned in a few size tiers, largest first. Each tier is hashed into buckets of bounded
size, which are partitioned in parallel. Each bucket includes its share of the current shard loads as
an extra partial partition, so small groups offset the skew left by large ones.
"""

import math
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from flowwarden.llm.batches import map_groups, temp_column_name
from flowwarden.llm.joins import join_skewed_groups
from flowwarden.llm.kernels.differencing import partition
from flowwarden.operators.ordering import with_row_numbers
from flowwarden.session import materialize

BUCKET_GROUPS = 16_384
LEAST_GROUPS_PER_SHARD = 64

# Group sizes in a multi-bucket tier differ by a factor of at most 2**_TIER_BITS.
_TIER_BITS = 6


class _SizeTier(NamedTuple):
    """A tier of groups whose sizes have a bit length from `least_bits` to `most_bits`, inclusive."""

    most_bits: int
    least_bits: int
    groups: int


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def shard_manifest(
    documents: DataFrame, shards: int = 8, group: Column | None = None
) -> DataFrame:
    """Return each document's shard assignment: `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    `size` is the text length in bytes plus 1. Documents with the same `group` (the text by default)
    share a shard; a null group is treated as empty. A group larger than the average shard size gets
    its own shard. `slot` is the zero-based position within a shard, in a pseudorandom order determined
    by the IDs. Every row gets a slot, including duplicates and rows with null IDs. Ties are broken by
    digest, so the result is independent of input partitioning. Null text is treated as empty, other
    columns are ignored, and empty input returns no rows.
    """
    doc_sizes = materialize(
        documents.select(
            "doc_id",
            _size().alias("size"),
            crc32(text_bytes()).alias("text_crc32"),
            _group_digest(group).alias("digest"),
        )
    )
    assigned = join_skewed_groups(
        doc_sizes, _assign_groups_to_shards(doc_sizes, shards), "digest", col("doc_id")
    )
    with_sort_key = materialize(
        assigned.withColumn("draw", xxhash64("doc_id", "digest")).drop("digest")
    )
    numbered = with_row_numbers(
        with_sort_key, "number", ["draw", "doc_id", "text_crc32", "size"], ["shard"]
    )
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (col("number") - 1).alias("slot")
    )


def write_shards(
    documents: DataFrame, path: str, shards: int = 8, group: Column | None = None
) -> None:
    """Write documents as Parquet to new `<path>/shard=<n>` partitions, assigned as in `shard_manifest`."""
    join_key = temp_column_name()
    doc_sizes = documents.select(
        _size().alias("size"), _group_digest(group).alias("digest")
    )
    assignments = _assign_groups_to_shards(doc_sizes, shards).withColumnRenamed(
        "digest", join_key
    )
    keyed = documents.withColumn(join_key, _group_digest(group)).drop("shard")
    join_skewed_groups(keyed, assignments, join_key, col("doc_id")).drop(
        join_key
    ).write.partitionBy("shard").parquet(path)


def _size() -> Column:
    return length(text_bytes()).cast("bigint") + 1


def _group_digest(group: Column | None) -> Column:
    group_key = (
        text_bytes() if group is None else coalesce(group.cast("string"), lit(""))
    )
    return substring(unhex(sha2(group_key, 256)), 1, 16)


def _assign_groups_to_shards(doc_sizes: DataFrame, shards: int) -> DataFrame:
    """Return the assigned `shard` and the row count (`members`) for each `digest`."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    groups = materialize(
        doc_sizes.groupBy("digest")
        .agg(count("*").alias("members"), F.sum("size").alias("size"))
        .withColumn("bits", length(F.bin("size")))
    )
    groups_per_bucket = max(BUCKET_GROUPS, LEAST_GROUPS_PER_SHARD * shards)
    shard_loads, tier_assignments = [0] * shards, []
    for tier in _build_size_tiers(
        dict(groups.groupBy("bits").count().collect()), groups_per_bucket
    ):
        num_buckets = max(1, math.ceil(tier.groups / groups_per_bucket))
        bucketed = groups.filter(
            col("bits").between(tier.least_bits, tier.most_bits)
        ).withColumn("bucket", pmod(xxhash64("digest"), lit(num_buckets)))
        assign_shards = partial(
            _partition_bucket, [load / num_buckets for load in shard_loads]
        )
        schema = "digest binary, members bigint, size bigint, shard int"
        tier_assignments.append(
            materialize(map_groups(bucketed, ["bucket"], assign_shards, schema))
        )
        for shard, added_bytes in (
            tier_assignments[-1].groupBy("shard").sum("size").collect()
        ):
            shard_loads[shard] += added_bytes
    return reduce(DataFrame.union, tier_assignments).drop("size")


def _build_size_tiers(
    group_counts_by_bits: dict[int, int], groups_per_bucket: int
) -> list[_SizeTier]:
    max_bits = max(group_counts_by_bits, default=0)
    tiers = [_SizeTier(max_bits, max_bits, 0)]
    for bits, num_groups in sorted(group_counts_by_bits.items(), reverse=True):
        last_tier = tiers[-1]
        if (
            last_tier.groups + num_groups <= groups_per_bucket
            or last_tier.most_bits - bits < _TIER_BITS
        ):
            tiers[-1] = _SizeTier(
                last_tier.most_bits, bits, last_tier.groups + num_groups
            )
        else:
            tiers.append(_SizeTier(bits, bits, num_groups))
    return tiers


def _partition_bucket(head_start: list[float], bucket: pa.Table) -> list:
    sorted_bucket = bucket.sort_by("digest")
    digests, members, sizes = (
        sorted_bucket[name].combine_chunks() for name in ("digest", "members", "size")
    )
    return [digests, members, sizes, partition(sizes.to_numpy().tolist(), head_start)]
