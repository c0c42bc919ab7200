"""Connected components by local contraction and large-star steps (Kiveris et al., 2014)."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from flowwarden.llm.batches import map_batches
from flowwarden.llm.joins import join_skewed_groups
from flowwarden.llm.kernels.arrays import to_star_edges
from flowwarden.session import materialize

EDGE_FIELDS = "node bigint, root bigint"
LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from `node` to a smaller `root`.

    The smallest node itself has no output row. Every step is materialized in the shared directory. Each
    iteration contracts the edges within each partition, then repoints every node to its parent's smallest
    parent. Once the edge count fits into a single task, one final contraction gives the result.
    """
    while True:
        edges = materialize(edges.distinct())
        num_partitions = math.ceil(edges.count() / LINKS_PER_TASK)
        if num_partitions <= 1:
            return materialize(
                map_batches(edges.repartition(1), _contract_edges, EDGE_FIELDS)
            )
        star_edges = materialize(
            map_batches(
                edges.repartition(num_partitions, "node"), _contract_edges, EDGE_FIELDS
            )
        )

        child_endpoints = star_edges.select(
            col("node").alias("end"), col("root").alias("parent")
        )
        endpoints = child_endpoints.union(
            star_edges.select("root", lit(None).cast("bigint"))
        )
        node_stats = materialize(
            endpoints.groupBy(col("end").alias("root")).agg(
                F.min("parent").alias("parent"),
                count("parent").alias("parents"),
                (count("*") - count("parent")).alias("members"),
            )
        )
        if node_stats.filter("parents > 1 OR (parents = 1 AND members > 0)").isEmpty():
            return star_edges
        with_grandparents = join_skewed_groups(
            star_edges, node_stats.filter("members > 0"), "root", col("node")
        )
        edges = with_grandparents.select(
            "node", coalesce("parent", "root").alias("root")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    if buffered := list(batches):
        edges = pa.concat_batches(buffered)
        yield to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
