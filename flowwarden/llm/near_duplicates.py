"""Near-duplicate detection with an LSH forest, verified on full shingle sets.

1. Compute MinHash signatures in one scan. Documents with identical shingle sets share one representative.
2. Sort the signatures once per tree and take neighbours by longest common prefix as candidates.
   The sort is range-partitioned, so a skewed region (an LSH prefix bucket) spreads over many tasks.
3. Group connected candidates into clusters (the `family` column). In regions larger than the neighbour
   window, compare all sketches across clusters in bounded-size blocks and merge clusters with close sketches.
4. Fetch each cluster's texts once and compare them exactly in bounded-size blocks, which return
   only a spanning forest of their edges. A small cluster is one block; a large one has a block for
   each of its regions in the forest.
5. Hash the members of oversized regions into overlapping blocks. Compare any still outside their cluster's
   largest component with all the others, so the block size limit loses no edges.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from flowwarden.llm.batches import (
    annotate,
    map_batches,
    map_groups,
    temp_column_name,
    sanitize_text,
)
from flowwarden.llm.components import EDGE_FIELDS, connected_components
from flowwarden.llm.joins import broadcast_if_small, join_skewed_groups
from flowwarden.llm.kernels import minhash
from flowwarden.llm.kernels.arrays import to_star_edges
from flowwarden.llm.kernels.minhash import Forest
from flowwarden.llm.kernels.words import raw_bytes
from flowwarden.session import materialize

# Upper bounds on the average number of documents and shingles per block.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 2**19

# A region's sketches are hashed into bands of about this size, and each block compares two bands.
BAND_SKETCHES = 2048


def find_near_duplicates(documents: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or transitively.

    Words are split on ASCII whitespace, with A-Z lowercased. Returns one row per document:
    `doc_id`, `text_hash`, `n_shingles`, `component_id` (the smallest id in its connected component) and
    `kept` (whether it has that id). Texts are never truncated. Other columns are ignored, and empty
    input returns no rows.

    A text shorter than a shingle counts as one shingle; a null or blank text has none and is never
    matched. Rows that share an id are deduplicated, keeping the text with the smallest hash.
    A text with a null id is kept once, has a null component and is never matched.
    """
    signatures = _compute_signatures(documents, forest)
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representative = min_by(
        struct("doc_id", "text_hash", "n_shingles", "signature", "sketch"), "doc_id"
    )
    classes = (
        signatures.filter(is_matchable)
        .groupBy("digest")
        .agg(F.count("*").alias("members"), representative.alias("first"))
    )
    classes = materialize(classes.select("digest", "members", "first.*"))

    clusters = connected_components(_find_candidate_edges(classes, forest))
    clusters = connected_components(
        clusters.union(_find_cross_cluster_edges(clusters, classes, forest))
    )
    roots = _verify_candidates(
        _join_candidate_texts(documents, classes, clusters), classes, forest
    ).withColumnRenamed("node", "doc_id")
    duplicate_groups = materialize(
        classes.join(broadcast_if_small(roots), "doc_id", "left")
        .filter((col("members") > 1) | col("root").isNotNull())
        .select("digest", "members", coalesce("root", "doc_id").alias("root"))
    )
    # Give unmatchable rows a unique join key, since all blank texts have the same digest.
    keyed = signatures.withColumn(
        "digest", when(is_matchable, col("digest")).otherwise(_document_key())
    )
    component_id = coalesce("root", "doc_id")
    return join_skewed_groups(keyed, duplicate_groups, "digest", col("doc_id")).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Return one unchanged row per `find_near_duplicates` group: the document with the smallest id."""
    join_key = temp_column_name()
    key_expr = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )
    kept_keys = (
        find_near_duplicates(documents, forest)
        .filter("kept")
        .select(struct("doc_id", "text_hash").alias(join_key))
    )
    return (
        documents.withColumn(join_key, key_expr)
        .dropDuplicates([join_key])
        .join(kept_keys, join_key, "left_semi")
        .drop(join_key)
    )


def _document_key() -> Column:
    return concat_ws(" ", "doc_id", "text_hash").cast("binary")


def _with_text_hash(documents: DataFrame) -> DataFrame:
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return texts.withColumn("text_hash", xxhash64("text"))


def _compute_signatures(documents: DataFrame, forest: Forest) -> DataFrame:
    def compute_slice_signatures(texts: pa.Array) -> list:
        shingle_sets = minhash.shingle_sets(texts, forest.shingle_words)
        signatures = minhash.compute_signatures(
            shingle_sets, forest.trees * forest.depth
        )
        serialized = [
            [row.tobytes() for row in matrix]
            for matrix in (signatures, minhash.compute_sketches(signatures))
        ]
        return [
            list(map(len, shingle_sets)),
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            *serialized,
        ]

    schema = "n_shingles bigint, digest binary, signature binary, sketch binary"
    annotated = annotate(
        _with_text_hash(documents), compute_slice_signatures, schema
    ).drop("text")
    null_id_key = when(col("doc_id").isNull(), col("text_hash"))
    deduplicated = annotated.groupBy("doc_id", null_id_key).agg(
        min_by(struct(*annotated.columns), "text_hash").alias("row")
    )
    return materialize(deduplicated.select("row.*"))


def _tree_keys(forest: Forest, depth: int) -> Column:
    """Explode to one key per tree: the tree index followed by the first `depth` bytes of its signature segment."""
    keys = [
        concat(
            lit(bytes([tree])), substring("signature", 1 + tree * forest.depth, depth)
        )
        for tree in range(forest.trees)
    ]
    return explode(array(*keys))


def _find_candidate_edges(classes: DataFrame, forest: Forest) -> DataFrame:
    """Return edges spanning the prefix neighbours of all trees, excluding pairs with dissimilar sketches."""
    entries = classes.select(
        "doc_id", _tree_keys(forest, forest.depth).alias("key"), "sketch"
    )
    sorted_entries = entries.repartitionByRange("key", "doc_id").sortWithinPartitions(
        "key", "doc_id"
    )
    schema = f"{EDGE_FIELDS}, seam int, doc_id bigint, key binary, sketch binary"
    scanned = materialize(
        map_batches(sorted_entries, partial(_scan_range, forest), schema)
    )

    def scan_boundary(boundary_rows: pa.Table) -> tuple:
        return _find_neighbour_edges(
            boundary_rows.sort_by([("key", "ascending"), ("doc_id", "ascending")]),
            forest,
        )

    boundary_edges = map_groups(
        scanned.filter(col("seam").isNotNull()), ["seam"], scan_boundary, EDGE_FIELDS
    )
    return (
        scanned.filter(col("seam").isNull())
        .select("node", "root")
        .union(boundary_edges)
    )


def _scan_range(forest: Forest, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield the edges within a range partition, then its first and last rows for matching with adjacent partitions."""
    head = tail = None
    for batch in batches:
        entries = (
            pa.table(batch)
            if tail is None
            else pa.concat_tables([tail, pa.table(batch)])
        )
        if head is None or len(head) < forest.width:
            head = entries[: forest.width]
        tail = entries[-forest.width :]
        node, root = _find_neighbour_edges(entries, forest)
        yield [node, root, *[pa.nulls(len(node))] * 4]
    if head is not None:
        for boundary_id, rows in enumerate(
            (head, tail), start=TaskContext.get().partitionId()
        ):
            yield [
                *[pa.nulls(len(rows))] * 2,
                [boundary_id] * len(rows),
                *[column.combine_chunks() for column in rows.columns],
            ]


def _find_neighbour_edges(
    entries: pa.Table, forest: Forest
) -> tuple[np.ndarray, np.ndarray]:
    doc_ids = entries["doc_id"].to_numpy()
    keys = raw_bytes(entries["key"].combine_chunks())[0].reshape(len(doc_ids), -1)
    sketches = _unpack_sketches(entries)
    pairs = [
        np.stack([left, right])[
            :,
            minhash.count_mismatches(sketches[left], sketches[right])
            <= forest.most_mismatches,
        ]
        for left, right in minhash.find_prefix_neighbours(keys, forest)
    ]
    return to_star_edges(*doc_ids[np.concatenate(pairs, axis=1)])


def _unpack_sketches(entries: pa.Table) -> np.ndarray:
    return (
        raw_bytes(entries["sketch"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(entries), 2, -1)
    )


def _find_cross_cluster_edges(
    clusters: DataFrame, classes: DataFrame, forest: Forest
) -> DataFrame:
    """Return edges between clusters that have close sketches in a region of more than `width` rows.

    The neighbour scan covers all pairs in smaller regions. In a larger one, a group of near-duplicates
    has only its own members as neighbours, however similar another group is.
    """
    with_roots = classes.join(
        broadcast_if_small(clusters.withColumnRenamed("node", "doc_id")),
        "doc_id",
        "left",
    )
    cluster_id = coalesce("root", "doc_id")
    region = _tree_keys(forest, forest.least_depth)
    entries = with_roots.select(
        "doc_id", "sketch", cluster_id.alias("family"), region.alias("region")
    )
    region_stats = materialize(
        entries.groupBy("region", "family")
        .agg(F.count("*").alias("size"))
        .groupBy("region")
        .agg(
            F.sum("size").alias("members"),
            max_by("family", "size").alias("largest"),
            ceil((F.sum("size") - F.max("size")) / BAND_SKETCHES).alias("mixed"),
            floor(F.max("size") / BAND_SKETCHES).alias("pure"),
        )
        .filter((col("members") > forest.width) & (col("mixed") > 0))
    )
    # If the largest cluster fills its own (pure) bands, compare them only with the mixed bands, which are numbered first.
    n_mixed = col("mixed")
    is_pure = (col("family") == col("largest")) & (col("pure") > 0)
    band = when(is_pure, n_mixed + _assign_block("pure")).otherwise(
        _assign_block("mixed")
    )
    other_band = explode(
        sequence(lit(0), when(is_pure, n_mixed).otherwise(n_mixed + col("pure")) - 1)
    )
    blocks = (
        join_skewed_groups(entries, region_stats, "region", col("doc_id"))
        .select(
            "region",
            "family",
            "sketch",
            band.alias("band"),
            other_band.alias("partner"),
        )
        .withColumns(
            {"low": least("band", "partner"), "high": greatest("band", "partner")}
        )
    )
    return map_groups(
        blocks.drop("partner"),
        ["region", "low", "high"],
        partial(_find_sketch_edges, forest),
        EDGE_FIELDS,
    )


def _find_sketch_edges(
    forest: Forest, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    cluster_ids = block["family"].to_numpy()
    sketches = _unpack_sketches(block)
    low, high = (
        np.flatnonzero(block["band"].to_numpy() == block[side].to_numpy())
        for side in ("low", "high")
    )
    edges = [np.empty((2, 0), np.int64)]
    for rows, columns in minhash.find_close_sketch_pairs(
        sketches[low], sketches[high], forest
    ):
        pairs = cluster_ids[np.stack([low[rows], high[columns]])]
        edges.append(to_star_edges(*pairs[:, pairs[0] != pairs[1]]))
    return to_star_edges(*np.concatenate(edges, axis=1))


def _block_fraction() -> Column:
    """Return the fraction of a block's capacity that a document uses."""
    return least(
        greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS)), lit(0.5)
    )


def _assign_block(count: str, salt: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(salt)), col(count))


def _join_candidate_texts(
    documents: DataFrame, classes: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return each candidate's text with its cluster id (`family`) and the number of `blocks` the cluster needs."""
    membership = clusters.toDF("doc_id", "family").union(
        clusters.select("root", "root").distinct()
    )
    candidates = materialize(
        classes.select("doc_id", "text_hash", "n_shingles").join(membership, "doc_id")
    )
    cluster_sizes = candidates.groupBy("family").agg(
        F.count("*").alias("members"), ceil(F.sum(_block_fraction())).alias("blocks")
    )
    texts = _with_text_hash(documents).join(
        broadcast_if_small(candidates), ["doc_id", "text_hash"]
    )
    return materialize(
        join_skewed_groups(
            texts.dropDuplicates(["doc_id"]),
            materialize(cluster_sizes),
            "family",
            col("doc_id"),
        )
    )


def _verify_candidates(
    candidates: DataFrame, classes: DataFrame, forest: Forest
) -> DataFrame:
    """Compare candidates exactly within each cluster and return the connected components of the matches."""

    def find_block_edges(*dfs: DataFrame) -> DataFrame:
        combined = reduce(
            DataFrame.union,
            (df.select("family", "block", "doc_id", "text") for df in dfs),
        )
        return map_groups(
            combined,
            ["family", "block"],
            partial(_find_exact_edges, forest),
            EDGE_FIELDS,
        )

    single_block = candidates.filter("blocks = 1").withColumn("block", lit(0))
    multi_block = candidates.filter("blocks > 1")
    if multi_block.isEmpty():
        return connected_components(find_block_edges(single_block))

    with_regions = materialize(
        multi_block.join(_find_shared_regions(multi_block, classes, forest), "doc_id")
    )
    # Two independent hash assignments make the blocks overlap, so components merge across blocks.
    all_blocks = array_union(
        "regions", array(_assign_block("blocks", 0), _assign_block("blocks", 1))
    )
    block = explode(when(col("is_crowded"), all_blocks).otherwise(col("regions")))
    roots = connected_components(
        find_block_edges(single_block, with_regions.withColumn("block", block))
    )
    oversized = with_regions.filter("is_crowded")
    if oversized.isEmpty():
        return roots
    return connected_components(
        roots.union(
            find_block_edges(
                _straggler_blocks(_filter_by_shingle_overlap(oversized, forest), roots)
            )
        )
    )


def _find_shared_regions(
    candidates: DataFrame, classes: DataFrame, forest: Forest
) -> DataFrame:
    """List the `regions` each candidate shares within its cluster that fit in a block; set `is_crowded` if any don't."""
    prefixes = (
        substring("signature", 1 + tree * forest.depth, forest.least_depth)
        for tree in range(forest.trees)
    )
    region = explode(
        array(
            *[
                xxhash64("family", lit(tree), prefix)
                for tree, prefix in enumerate(prefixes)
            ]
        )
    )
    signatures = classes.join(candidates.select("doc_id", "family"), "doc_id")
    entries = materialize(
        signatures.select("doc_id", "n_shingles", region.alias("region"))
    )
    is_oversized = (F.sum(_block_fraction()) > 1).alias("is_crowded")
    shared_regions = (
        entries.groupBy("region")
        .agg(F.count("*").alias("members"), is_oversized)
        .filter("members > 1")
    )
    small_regions = collect_list(when(~col("is_crowded"), col("region")))
    return (
        join_skewed_groups(
            entries, materialize(shared_regions), "region", col("doc_id")
        )
        .groupBy("doc_id")
        .agg(small_regions.alias("regions"), bool_or("is_crowded").alias("is_crowded"))
    )


def _find_exact_edges(forest: Forest, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    doc_ids = block["doc_id"].to_numpy()
    shingle_sets = minhash.shingle_sets(
        block["text"].combine_chunks(), forest.shingle_words
    )
    left, right = minhash.find_similar_pairs(shingle_sets, forest.least_percent)
    return to_star_edges(doc_ids[left], doc_ids[right])


def _filter_by_shingle_overlap(candidates: DataFrame, forest: Forest) -> DataFrame:
    """Keep candidates that share enough shingles with the rest of their cluster to reach the similarity threshold.

    This avoids pairwise comparison of large groups of pages that share only a template.
    """
    with_shingles = annotate(
        candidates,
        lambda texts: [_int64_shingle_sets(texts, forest)],
        "shingles array<bigint>",
    )
    unshared_counts = (
        with_shingles.select("family", "doc_id", explode("shingles").alias("shingle"))
        .groupBy("family", "shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    cluster_stats = candidates.groupBy("family").agg(
        F.count("*").alias("members"), F.min("n_shingles").alias("smallest")
    )
    with_stats = join_skewed_groups(
        candidates.join(unshared_counts, "doc_id", "left"),
        materialize(cluster_stats),
        "family",
        col("doc_id"),
    )
    # Jaccard upper bound: the best possible match has all the shared shingles and as few others as any member can have.
    n_shared = col("n_shingles") - coalesce("private", lit(0))
    union_size = col("n_shingles") + greatest(col("smallest") - n_shared, lit(0))
    return with_stats.filter(
        100 * n_shared >= forest.least_percent * union_size
    ).select("family", "doc_id", "n_shingles", "text")


def _straggler_blocks(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Build blocks that pair each candidate outside its cluster's largest component with every other member."""
    with_roots = candidates.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    with_roots = materialize(with_roots.withColumn("root", coalesce("root", "doc_id")))
    cluster_stats = materialize(
        with_roots.groupBy("family", "root")
        .agg(F.count("*").alias("members"), F.sum(_block_fraction()).alias("share"))
        .groupBy("family")
        .agg(
            F.sum("members").alias("members"),
            max_by("root", "share").alias("largest"),
            ceil(F.sum("share") - F.max("share")).alias("rows"),
            ceil(F.sum("share")).alias("columns"),
        )
    )
    # The blocks form a grid. Replicate each candidate down one column, and also across one row if outside the largest component.
    n_rows = col("rows")
    n_columns = col("columns")
    column_blocks = transform(
        sequence(lit(0), n_rows - 1),
        lambda row: row * n_columns + _assign_block("columns"),
    )
    row_blocks = transform(
        sequence(lit(0), n_columns - 1),
        lambda column: _assign_block("rows") * n_columns + column,
    )
    blocks = when(col("root") == col("largest"), column_blocks).otherwise(
        array_union(column_blocks, row_blocks)
    )
    with_stats = join_skewed_groups(with_roots, cluster_stats, "family", col("doc_id"))
    return with_stats.withColumn("block", explode(when(n_rows > 0, blocks)))


def _int64_shingle_sets(texts: pa.Array, forest: Forest) -> list[np.ndarray]:
    return [
        shingles.view(np.int64)
        for shingles in minhash.shingle_sets(texts, forest.shingle_words)
    ]
