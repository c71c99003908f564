"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Two texts are connected by an edge if they share a signature band and their probability Jaccard
similarity meets the threshold. Each connected component is a cluster, called a class in the output.
Buckets can be very large, so their pairs are never enumerated. Instead, clusters are built in
stages, with no loss of recall:

1. Collapse texts with identical word sequences into one node.
2. Compare each node with the pivot of each of its buckets (the member with the most collisions).
   This connects nearly all members of a duplicate group at linear cost.
3. In buckets that still span multiple components, prune nodes by the weight of the shingles unique
   to their component. This eliminates texts that only share a passage.
4. Compare the remaining nodes outside a bucket's largest component with the rest, tile by tile.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from schoolrun.llm.arrays import (
    factorize,
    gram_hashes,
    list_array,
    sizes_to_offsets,
    slice_batches,
)
from schoolrun.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    broadcast_if_few,
    pack_with_key,
    map_batches,
    stored,
    unpack_rows,
)
from schoolrun.llm.probminhash import Shingles
from schoolrun.operators.graph import connected_components
from schoolrun.operators.groups import with_group_aggregates

# Approximate limits on the bytes of text and the number of texts on each side of a tile.
TILE_BYTES = 2**20
TILE_SIZE = 128

_EPSILON = 1e-9

Shares = TypeVar("Shares", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. By default, banding misses 1 in 20,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5


def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each input row.

    ``class_id`` is the ``doc_id`` of the cluster's first document. All others are duplicates.
    Case and whitespace are ignored. Texts shorter than one shingle match only if their words are
    identical, so null, empty and blank texts form a single cluster.
    """
    clusters = _cluster_documents(docs, likeness)
    rows = clusters.select("*", explode(sequence(lit(1), "copies")))
    return rows.select("doc_id", "class_id", "class_size", "is_duplicate")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per ``near_duplicate_classes`` cluster: its first document."""
    is_duplicate = col("is_duplicate")
    keyed_docs = pack_with_key(docs).drop("text")
    affected_keys = _cluster_documents(docs, likeness).filter(
        is_duplicate | (col("copies") > 1)
    )
    affected_keys = stored(affected_keys.select(*KEY_COLUMNS, is_duplicate))
    canonical_copies = keyed_docs.join(
        broadcast_if_few(affected_keys.filter(~is_duplicate)), KEY_COLUMNS, "left_semi"
    )
    unaffected_docs = keyed_docs.join(
        broadcast_if_few(affected_keys), KEY_COLUMNS, "left_anti"
    )
    return unpack_rows(
        unaffected_docs.union(canonical_copies.dropDuplicates(KEY_COLUMNS))
    )


def _cluster_documents(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per document, with its cluster and its input row count (``copies``)."""
    keyed_docs = pack_with_key(docs).select(
        *KEY_COLUMNS, col("row.doc_id").cast("bigint").alias("doc_id"), "text"
    )
    schema = (
        f"{KEY_SCHEMA}, doc_id bigint, size int, content binary, buckets array<bigint>"
    )
    sketches = stored(
        map_batches(keyed_docs, partial(_compute_signatures, likeness), schema)
    )
    nodes = stored(
        sketches.groupBy("content")
        .agg(F.min(struct(*KEY_COLUMNS, "size", "buckets")).alias("first"))
        .select(monotonically_increasing_id().alias("node"), "content", "first.*")
    )
    labels = _find_connected_components(nodes, keyed_docs, likeness)

    distinct_docs = sketches.groupBy(*KEY_COLUMNS, "doc_id", "content").agg(
        F.count("*").alias("copies")
    )
    members = stored(
        _with_component(
            distinct_docs.join(nodes.select("content", "node"), "content"), labels
        )
    )
    doc_key = struct(*KEY_COLUMNS, "doc_id")
    aggregates = {"first": F.min(doc_key), "class_size": F.count("*")}
    return with_group_aggregates(members, ["component"], **aggregates).withColumns(
        {"class_id": col("first.doc_id"), "is_duplicate": doc_key != col("first")}
    )


def _find_connected_components(
    nodes: DataFrame, keyed_docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` label of every ``node`` that has at least one edge."""
    members = _get_bucket_members(nodes)
    candidate_keys = stored(
        nodes.select("node", *KEY_COLUMNS).join(
            members.select("node").distinct(), "node"
        )
    )
    texts = keyed_docs.join(broadcast_if_few(candidate_keys), KEY_COLUMNS).select(
        "node", "text"
    )
    texts = stored(texts.dropDuplicates(["node"]))

    is_pivot = col("node") == col("pivot")
    pivot_pairs = members.select("pivot", "node", "size").distinct()
    pivot_pairs = pivot_pairs.withColumns({"component": col("node"), "probe": is_pivot})
    pivot_edges = _find_edges(stored(pivot_pairs), texts, likeness)
    labels = connected_components(pivot_edges)

    unresolved = stored(
        _filter_multi_component_groups(
            stored(_with_component(members.filter(~is_pivot), labels))
        )
    )
    if unresolved.isEmpty():
        return labels
    component_edges = _find_edges(
        _assign_probes_and_targets(_prune_candidates(unresolved, texts, likeness)),
        texts,
        likeness,
    )
    merged_labels = connected_components(component_edges)
    relabelled = _with_component(labels.toDF("member", "node"), merged_labels).select(
        "member", "component"
    )
    return stored(merged_labels.union(relabelled).distinct())


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and ``pivot`` for each member of a multi-node bucket."""
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = stored(members.groupBy("bucket").count().filter(col("count") > 1))
    members = stored(members.join(broadcast_if_few(shared_buckets), "bucket"))
    collisions = stored(members.groupBy("node").agg(F.sum("count").alias("collisions")))
    pivots = stored(
        members.join(broadcast_if_few(collisions), "node")
        .groupBy("bucket")
        .agg(F.max(struct("collisions", "node")).node.alias("pivot"))
    )
    return members.drop("count").join(broadcast_if_few(pivots), "bucket")


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_few(labels), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _filter_multi_component_groups(
    df: DataFrame, group_col: str = "bucket"
) -> DataFrame:
    """Keep only the rows whose group spans more than one component."""
    groups = df.groupBy(group_col).agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return df.join(
        broadcast_if_few(stored(groups.filter("mixed"))), group_col, "left_semi"
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep only the members that could still match another component in their bucket.

    A text's weighted overlap with all other components combined is an upper bound on its overlap
    with any single text in them. The number of overlapping shingles in turn bounds their weight in
    the other text. Neither bound requires a pairwise comparison.
    """
    nodes = broadcast_if_few(stored(members.select("node", "component").distinct()))
    shingles = map_batches(
        texts.join(nodes, "node"),
        partial(_explode_shingles, likeness.shingle_words),
        "node bigint, component bigint, shingle bigint, weight double",
    )
    share, count, min_weight = map(col, ("share", "count", "lightest"))
    overlap_stats = stored(
        _filter_multi_component_groups(shingles, "shingle")
        .groupBy("node")
        .agg(F.sum("weight"), F.count("*"), F.min("weight"))
        .toDF("node", "share", "count", "lightest")
        .filter(share >= likeness.threshold - _EPSILON)
    )
    with_bounds = with_group_aggregates(
        members.join(broadcast_if_few(overlap_stats), "node"),
        ["bucket"],
        best=F.max(share),
        each=F.max(min_weight),
        excess=F.max(share - count * min_weight),
    )
    max_other_share = least("best", count * col("each") + col("excess"))
    candidates = with_bounds.filter(
        _can_meet_threshold(share, max_other_share, likeness.threshold)
    )
    return _filter_multi_component_groups(stored(candidates.select(members.columns)))


def _can_meet_threshold(share: Shares, other: Shares, threshold: float) -> Shares:
    """Check whether the upper bound on the similarity of two texts meets the threshold.

    ``share`` and ``other`` are the fractions of each text's weight on the shingles they have in
    common. For fractions s and t, the probability Jaccard is at most 1 / (1/s + 1/t - 1).
    """
    return share * other > (threshold - _EPSILON) * (share + other - share * other)


def _assign_probes_and_targets(members: DataFrame) -> DataFrame:
    """Emit each pivot's nodes as targets, and also as probes if outside its largest component."""
    nodes = stored(members.select("pivot", "node", "size", "component").distinct())
    largest_expr = F.max(struct("count", "component")).component.alias("component")
    largest_components = (
        nodes.groupBy("pivot", "component").count().groupBy("pivot").agg(largest_expr)
    )
    probes = nodes.join(
        largest_components, ["pivot", "component"], "left_anti"
    ).withColumn("probe", lit(True))
    targets = nodes.withColumn("probe", lit(False))
    return stored(probes.unionByName(targets))


def _find_edges(
    candidates: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare each pivot's probes with its targets, and return edges between their components.

    Both sides are partitioned into blocks. A task processes one tile (one probe block and one
    target block) at a time.
    """
    is_probe = col("probe")

    def count_blocks(condition: Column) -> Column:
        block_fraction = greatest(col("size") / TILE_BYTES, lit(1 / TILE_SIZE))
        return ceil(F.sum(when(condition, least(block_fraction, lit(1.0)))))

    with_block_counts = with_group_aggregates(
        candidates,
        ["pivot"],
        down=count_blocks(is_probe),
        across=count_blocks(~is_probe),
    ).dropna()
    block_id = pmod(
        xxhash64("node"), when(is_probe, col("down")).otherwise(col("across"))
    )
    n_opposite_blocks = when(is_probe, col("across")).otherwise(col("down"))
    tiles = (
        with_block_counts.join(texts, "node")
        .withColumn("facing", explode(sequence(lit(0), n_opposite_blocks - 1)))
        .select(
            "pivot",
            when(is_probe, block_id).otherwise(col("facing")).alias("row"),
            when(is_probe, col("facing")).otherwise(block_id).alias("column"),
            *("component", "probe", "text"),
        )
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, likeness)

    by_tile = tiles.groupBy("pivot", "row", "column")
    return stored(by_tile.applyInArrow(verify, "node bigint, neighbour bigint"))


def _compute_signatures(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bands = likeness.bands
    band_size = likeness.band_size
    for batch in slice_batches(batches):
        shingles = Shingles(batch["text"], likeness.shingle_words)
        has_shingles = np.diff(shingles.offsets) > 0
        signatures = shingles.signatures(bands * band_size)[has_shingles]
        buckets = gram_hashes(signatures.ravel(), band_size)[::band_size].view(np.int64)
        buckets = buckets + np.tile(np.arange(bands), len(signatures))
        normalised = pc.binary_join(
            list_array(shingles.words.offsets, shingles.words.strings), " "
        )
        digests = [
            hashlib.sha256(text).digest()[:16]
            for text in normalised.cast("binary").to_pylist()
        ]
        yield (
            batch.drop_columns("text")
            .append_column("size", pc.binary_length(normalised))
            .append_column("content", pa.array(digests))
            .append_column(
                "buckets", list_array(sizes_to_offsets(has_shingles * bands), buckets)
            )
        )


def _explode_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles = Shingles(batch["text"], width)
        yield (
            batch.select(["node", "component"])
            .take(shingles.owners)
            .append_column("shingle", pa.array(shingles.hashes.view(np.int64)))
            .append_column("weight", pa.array(shingles.weights))
        )


def _verify_tile(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return edges for similar target-probe pairs, skipping components already connected."""
    tile = tile.sort_by("probe")
    n_targets = tile.num_rows - pc.sum(tile["probe"]).as_py()
    components = tile["component"].to_numpy()
    shingles = Shingles(tile["text"].combine_chunks(), likeness.shingle_words)
    codes = factorize(shingles.hashes)
    target_slice = slice(shingles.offsets[n_targets])
    target_offsets = shingles.offsets[:n_targets]
    labels = components.copy()
    weight_by_code = np.zeros(len(codes))
    edges = []
    for probe in range(n_targets, tile.num_rows):
        probe_slice = shingles.of(probe)
        weight_by_code[codes[probe_slice]] = shingles.weights[probe_slice]
        probe_weights = weight_by_code[codes[target_slice]]
        weight_by_code[codes[probe_slice]] = 0
        overlap_weights = probe_weights, shingles.weights[target_slice] * (
            probe_weights > 0
        )
        shares = (
            np.add.reduceat(weights, target_offsets) for weights in overlap_weights
        )
        is_candidate = _can_meet_threshold(*shares, likeness.threshold) & (
            labels[:n_targets] != labels[probe]
        )
        for target in np.flatnonzero(is_candidate):
            if labels[target] == labels[probe]:
                continue
            if shingles.similarity(probe, target) >= likeness.threshold - _EPSILON:
                edges.append((components[target], components[probe]))
                labels[labels == labels[target]] = labels[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "neighbour": endpoints[:, 1]})
