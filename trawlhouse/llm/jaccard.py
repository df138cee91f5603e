"""Similarity join of documents on the Jaccard similarity of their word n-grams (shingles), using a MinHash LSH forest.

Each tree labels a document with a sequence of MinHash values, and is a trie of these labels stored as a sorted
table (Bawa, Condie and Ganesan, "LSH forest", 2005). Documents that share a label prefix are candidate pairs.
Every document starts with its full labels. A document with many collisions has more links that could be missed,
so its prefixes are shortened iteratively until it finds all its links with the target probability.
Candidates are then verified on their full shingle sets. In a large group, a single comparison with the group's
centroid proves that most near-duplicates are linked to each other, which avoids comparing them pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    left,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from trawlhouse.llm.batches import (
    DOCUMENT_KEY,
    TokenizedTexts,
    to_binary_array,
    get_bytes_and_offsets,
    hash_strings,
    select_keyed_texts,
    map_slices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mix64,
    split_at_any_space,
    text_or_empty,
)
from trawlhouse.llm.links import compare_blocks, assign_blocks
from trawlhouse.operators.components import connected_components
from trawlhouse.operators.joins import (
    split_by_ids,
    union_by_name,
    unique_column_name,
    with_group_totals,
)
from trawlhouse.store.scratch import keeps_only_its_result, materialize

_TEXT_KEY = ["version", "doc_id", "digest"]
_LABEL_DIGIT_DTYPE = np.dtype(np.uint16)
_MAX_DEPTH = 16
_TEXTS_PER_BLOCK = 500
_SHINGLES_PER_BLOCK = 250_000
_MATRIX_CELLS = 4_000_000
_CACHED_SHINGLES = 65_536

# Up to this many blocks, an all-pairs comparison costs no more than computing the centroid.
_SMALL_GROUP_BLOCKS = 3

# Fraction of the false-negative budget spent on pruning documents with too few short-prefix matches.
_PRUNING_FRACTION = 0.1


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters. ``recall`` is the probability of finding all of a document's links at exactly ``threshold``."""

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    trees: int = 32

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1 or not self.suffices(1, 1):
            raise ValueError(
                "The threshold must be in (0, 1], with n-grams of a word or more and trees enough."
            )

    def miss(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no prefix of this depth in any tree."""
        return (1 - self.threshold**depth) ** self.trees

    def suffices(self, depth: int, num_neighbors: int | Column) -> bool | Column:
        return num_neighbors * self.miss(depth) <= (1 - self.recall) * (
            1 - _PRUNING_FRACTION
        )

    def fewest_matches(self, depth: int) -> int:
        """Return a high-probability lower bound on the number of trees in which a linked document matches at this depth."""
        match_prob = self.threshold**depth
        trees = self.trees
        pmf = (
            math.comb(trees, k) * match_prob**k * (1 - match_prob) ** (trees - k)
            for k in range(trees)
        )
        return sum(
            cdf <= (1 - self.recall) * _PRUNING_FRACTION for cdf in accumulate(pmf)
        )

    def depth_for(self, num_neighbors: int) -> int:
        return max(
            (
                depth
                for depth in range(1, _MAX_DEPTH + 1)
                if self.suffices(depth, num_neighbors)
            ),
            default=1,
        )


@dataclass(frozen=True)
class Version:
    """One version of the corpus, with a ``text`` per ``doc_id``, such as the text before a cleaning step.

    If ``keys`` is given, only rows with a matching ``DOCUMENT_KEY`` are included. The semi join is applied to the
    signatures, because applying it to the texts would shuffle all of them.
    """

    docs: DataFrame
    keys: DataFrame | None = None

    def admit(self, signatures: DataFrame) -> DataFrame:
        return (
            signatures
            if self.keys is None
            else signatures.join(self.keys, list(DOCUMENT_KEY), "semi")
        )


@keeps_only_its_result
def similar_documents(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    texts_per_block: int = _TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per ``doc_id`` with its text ``digest``, ``n_links`` and ``class_id``.

    Two documents are linked if the Jaccard similarity of their shingle sets is greater than or equal to
    ``threshold``. A class is a connected component, identified by its smallest id. Texts are lowercased and
    split on whitespace. A text shorter than a shingle counts as one shingle, so null, empty and blank texts
    are duplicates of each other. Exact duplicates are searched once, but all of them are counted. If rows
    share an id, the one with the highest digest is used. Rows with a null id are excluded.
    """
    return _cluster_documents([Version(docs)], forest, texts_per_block).drop(
        "version", "repeated"
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    other_versions: Sequence[Version] = (),
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns. Rows with a null id are always kept.

    ``docs`` and all ``other_versions`` are processed in one join, but texts are only compared within a version.
    A document is dropped if it is a later duplicate in any version. Rows are anti-joined with the dropped ids rather
    than joined with the kept ids, which avoids a shuffle as long as Spark can broadcast the dropped ids.
    """
    duplicate_ids = _disputed(docs, other_versions, forest)
    id_alias = unique_column_name("disputed_id", docs.columns)
    deduplicated = docs.join(
        duplicate_ids.select(col("doc_id").alias(id_alias)),
        col("doc_id") == col(id_alias),
        "anti",
    )
    shared_ids = duplicate_ids.filter("leads")
    if shared_ids.isEmpty():
        return deduplicated
    rows = docs.select(struct("*").alias("row"), col("doc_id").cast("long"), _digest())
    canonical_rows = (
        split_by_ids(rows, shared_ids, "doc_id")[0]
        .join(shared_ids, "doc_id")
        .filter("digest >= chosen")
    )
    return deduplicated.union(canonical_rows.dropDuplicates(["doc_id"]).select("row.*"))


@keeps_only_its_result
def _disputed(
    docs: DataFrame, other_versions: Sequence[Version], forest: LSHForest
) -> DataFrame:
    """Return each ``doc_id`` that has a row to drop.

    If it is the smallest id of its cluster in every version (``leads``), one row with the ``chosen`` digest is kept.
    """
    by_document = _cluster_documents(
        [Version(docs), *other_versions], forest, _TEXTS_PER_BLOCK
    ).groupBy("doc_id")
    is_canonical = expr("every(doc_id = class_id) AS leads")
    canonical_digest = expr("max(if(version = 0 AND repeated, digest, NULL)) AS chosen")
    return by_document.agg(is_canonical, canonical_digest).filter(
        "NOT leads OR chosen IS NOT NULL"
    )


def _cluster_documents(
    versions: Sequence[Version], forest: LSHForest, texts_per_block: int
) -> DataFrame:
    """Compute ``similar_documents`` per ``version`` and flag ``repeated`` ids. Each distinct text is a graph ``node``."""
    indexed_versions = list(enumerate(versions))
    texts = union_by_name(
        select_keyed_texts(version.docs, _digest()).withColumn("version", lit(v))
        for v, version in indexed_versions
    )
    texts = texts.filter("doc_id IS NOT NULL")
    schema = "version int, doc_id long, digest binary, variant long, shingles long, labels array<binary>"
    signatures = materialize(
        map_slices(texts, partial(_compute_minhash_labels, forest=forest), schema),
        "signatures",
    )
    by_id = union_by_name(
        version.admit(signatures.filter(f"version = {v}"))
        for v, version in indexed_versions
    ).groupBy("version", "doc_id")
    text_per_id = by_id.agg(
        expr("max(struct(digest, shingles)) AS text"), expr("count(*) > 1 AS repeated")
    )
    documents = materialize(
        text_per_id.select("version", "doc_id", "repeated", "text.*"), "documents"
    )
    by_digest = documents.groupBy("version", "digest", "shingles")
    nodes = by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "originals"
    )

    # A duplicate row emits its labels again and collides with itself, which costs a comparison but adds no link.
    labels = signatures.join(nodes.select(*_TEXT_KEY, "node").hint("merge"), _TEXT_KEY)
    collisions = _find_prefix_collisions(
        labels.select("node", explode("labels").alias("label")), forest, nodes.count()
    )
    block_fraction = greatest(
        col("shingles") / _SHINGLES_PER_BLOCK, lit(1 / texts_per_block)
    )
    members = materialize(
        _assign_home_nodes(collisions)
        .join(nodes, "node")
        .withColumn("share", block_fraction),
        "homes",
    )
    items = texts.selectExpr(*_TEXT_KEY, "text AS item")
    core_links = _core_links(members, items, forest)
    flagged_members = members.join(core_links, "node", "left").select(
        *members.columns, isnotnull("root").alias("core")
    )
    blocks = assign_blocks(flagged_members, ["home", "core"], col("share"))
    candidates, _ = split_by_ids(items, blocks, "doc_id")
    pairwise_links = compare_blocks(
        candidates,
        blocks,
        _build_block_pairs(collisions, blocks),
        partial(_compute_match_matrix, forest=forest),
    )
    links = union_by_name([pairwise_links, core_links])

    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(nodes.select("node", "doc_id"), "node")
    )
    linked_nodes = materialize(
        connected_components(linked_nodes, links.selectExpr("node AS a", "root AS b")),
        "components",
    )
    linked_nodes = with_group_totals(
        linked_nodes, ["component"], F.min("doc_id").alias("smallest")
    ).drop("doc_id")
    clusters = nodes.join(linked_nodes, "node", "left").selectExpr(
        "version",
        "digest",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(smallest, doc_id) AS class_id",
    )
    return documents.join(clusters, ["version", "digest"]).select(
        *_TEXT_KEY, "repeated", "n_links", "class_id"
    )


def _digest() -> Column:
    return unhex(left(sha2(text_or_empty(), 256), lit(32))).alias("digest")


def _find_prefix_collisions(
    labels: DataFrame, forest: LSHForest, num_documents: int
) -> DataFrame:
    """Return each ``node`` and ``prefix`` at which it collides with another, with the ``lowest`` node in that bucket.

    Boilerplate shared by many documents can determine an entire label by chance, creating a hot bucket of
    unrelated documents. Unlike true links, these have few short-prefix matches in the other trees and are pruned.
    """
    max_depth = forest.depth_for(1)
    min_depth = forest.depth_for(max(num_documents, 1))
    sorted_labels = labels.repartitionByRange("label", "node").sortWithinPartitions(
        "label"
    )
    find_matches = partial(_find_longest_matches, shallowest=min_depth)
    matches = sorted_labels.mapInArrow(
        find_matches, "node long, label binary, matched long"
    )
    has_enough_matches = count("*").over(
        Window.partitionBy("node")
    ) >= forest.fewest_matches(min_depth)
    candidates = materialize(
        matches.withColumn("enough", has_enough_matches)
        .filter("enough")
        .drop("enough"),
        "forest",
    )
    depths = range(max_depth, min_depth - 1, -1)
    required_depth = coalesce(
        *[when(forest.suffices(d, col("others")), d) for d in depths], lit(min_depth)
    )
    levels = {}
    for depth in depths:
        prefix = xxhash64(
            substring("label", 1, (depth + 1) * _LABEL_DIGIT_DTYPE.itemsize)
        ).alias("prefix")
        node_prefixes = candidates.filter(col("matched") >= depth).select(
            "node", prefix
        )
        if levels:
            nodes_at_depth = union_by_name(levels.values()).filter(
                required_depth == depth
            )
            if nodes_at_depth.isEmpty():
                continue
            node_prefixes = materialize(
                node_prefixes.join(nodes_at_depth, "node", "semi"), "arrivals"
            )
        buckets = node_prefixes.groupBy("prefix").agg(
            (count("*") - 1).alias("others"), F.min("node").alias("lowest")
        )
        buckets = materialize(buckets.filter("others > 0"), "crowds")
        levels[depth] = materialize(node_prefixes.join(buckets, "prefix"), "meetings")
    # Drop buckets that require a shorter prefix, since all their nodes collide again at that depth.
    return union_by_name(
        level.filter(required_depth >= depth) for depth, level in levels.items()
    )


def _assign_home_nodes(collisions: DataFrame) -> DataFrame:
    """Assign each ``node`` the lowest node within two hops as its ``home``, so that a group spans few blocks."""
    neighbors = collisions.groupBy("node").agg(
        F.min("lowest").alias("near"), collect_set("lowest").alias("all")
    )
    neighbors = materialize(
        neighbors.select("node", "near", explode("all").alias("lowest")), "contacts"
    )
    two_hop_neighbors = with_group_totals(
        neighbors, ["lowest"], F.min("near").alias("far")
    )
    return two_hop_neighbors.groupBy("node").agg(F.min("far").alias("home"))


@keeps_only_its_result
def _core_links(members: DataFrame, items: DataFrame, forest: LSHForest) -> DataFrame:
    """Return each ``node`` in the core of a large group, with its ``links`` within the core and the core's ``root``.

    The centroid is the set of c shingles found in most texts of one block. Two texts that are missing m and m' of
    these and have e and e' extra shingles have a similarity of at least (c - m - m') / (c + e + e'). The core holds
    the texts whose bound exceeds the threshold when m' = m and e' = e, which guarantees that any two of them are
    linked. A poor centroid only makes the core smaller.
    """
    members_with_size = with_group_totals(
        members, ["home"], F.sum("share").alias("size")
    )
    blocks = assign_blocks(
        members_with_size.filter(col("size") > _SMALL_GROUP_BLOCKS),
        ["home"],
        col("share"),
    )
    texts = (
        split_by_ids(items, blocks, "doc_id")[0]
        .join(blocks, _TEXT_KEY)
        .dropDuplicates(_TEXT_KEY)
    )
    texts = materialize(texts, "crowded-texts")

    def compute_centroid(block: pa.Table) -> pa.Table:
        hashes, shingle_ids, _ = _build_shingle_sets(
            block["item"].combine_chunks(), forest.words
        )
        majority_hashes = hashes[2 * np.bincount(shingle_ids) > len(block)]
        return pa.table(
            {"home": block["home"][:1], "centre": [majority_hashes.tobytes()]}
        )

    def filter_near_centroid(rows: pa.Table) -> pa.Table:
        centroid = np.frombuffer(rows["centre"].drop_null()[0].as_py(), np.uint64)
        block = rows.filter(rows["centre"].is_null())
        hashes, shingle_ids, text_ids = _build_shingle_sets(
            block["item"].combine_chunks(), forest.words
        )
        overlap = np.bincount(text_ids, np.isin(hashes, centroid)[shingle_ids])
        num_missing = len(centroid) - overlap
        num_extra = np.bincount(text_ids) - overlap
        is_core = len(centroid) - 2 * num_missing > forest.threshold * (
            len(centroid) + 2 * num_extra
        )
        return block.select(["node", "home", "copies"]).filter(is_core)

    first_blocks = materialize(
        blocks.groupBy("home").agg(F.min("block").alias("block")), "first-blocks"
    )
    centroids = texts.join(first_blocks, "block", "semi").groupBy("home")
    centroids = materialize(
        centroids.applyInArrow(compute_centroid, "home long, centre binary"), "centres"
    )
    with_centroid = union_by_name(
        [texts, blocks.select("home", "block").distinct().join(centroids, "home")]
    ).groupBy("block")
    cores = materialize(
        with_centroid.applyInArrow(
            filter_near_centroid, "node long, home long, copies long"
        ),
        "cores",
    )
    totals = with_group_totals(
        cores, ["home"], F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return totals.selectExpr("node", "root", "total - copies AS links")


def _build_block_pairs(collisions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the block pairs (``first``, ``second``) that share a prefix, excluding pairs within the same core.

    All blocks of a core share one ``party`` key, so pairs among them are never generated.
    """
    keyed_blocks = blocks.withColumn(
        "party", when(col("core"), xxhash64("home")).otherwise(col("block"))
    )
    prefix_blocks = (
        collisions.join(keyed_blocks, "node")
        .select("prefix", "party", "core", "block")
        .distinct()
    )
    prefix_blocks = materialize(prefix_blocks, "prefix-blocks")
    left_blocks = prefix_blocks.selectExpr(
        "prefix", "party AS own", "core", "block AS first"
    )
    pairs = left_blocks.join(
        prefix_blocks.select("prefix", "party").distinct(), "prefix"
    )
    pairs = pairs.filter("own < party OR own = party AND NOT core")
    return pairs.join(
        prefix_blocks.selectExpr("prefix", "party", "block AS second"),
        ["prefix", "party"],
    )


def _find_longest_matches(
    sorted_labels: Iterator[pa.RecordBatch], shallowest: int
) -> Iterator[pa.RecordBatch]:
    """Find each label's longest common prefix with an adjacent label, and drop matches shorter than ``shallowest``.

    The first and last labels of a batch have a neighbor outside the batch, so they are treated as full matches.
    """
    for batch in filter(len, sorted_labels):
        digits = (
            get_bytes_and_offsets(batch["label"])[0]
            .view(_LABEL_DIGIT_DTYPE)
            .reshape(len(batch), -1)
        )
        lcp = np.logical_and.accumulate(digits[1:] == digits[:-1], axis=1).sum(axis=1)
        lcp = np.pad(lcp, 1, constant_values=digits.shape[1])
        match_depths = np.maximum(lcp[1:], lcp[:-1]) - 1
        yield batch.append_column("matched", pa.array(match_depths)).filter(
            match_depths >= shallowest
        )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles, including duplicates, and the count per text (at least one)."""
    words = TokenizedTexts.of(pc.utf8_lower(texts), split_at_any_space)
    pad_positions = np.repeat(
        words.offsets[1:], np.maximum(shingle_size - words.counts, 0)
    )
    padded = np.insert(
        hash_strings(words.distinct.to_numpy(zero_copy_only=False))[words.codes],
        pad_positions,
        0,
    )
    hashes = padded[: len(padded) - shingle_size + 1].copy()
    for shift in range(1, shingle_size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(words.counts, shingle_size)
    cross_text_positions = (
        lengths_to_offsets(counts)[1:-1, None] - np.arange(1, shingle_size)
    ).ravel()
    return mix64(np.delete(hashes, cross_text_positions)), counts - shingle_size + 1


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes, and the sorted distinct (shingle id, text id) pairs as two arrays."""
    shingles, counts = _hash_shingles(texts, shingle_size)
    encoded = pa.array(shingles).dictionary_encode()
    pair_keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * len(counts)
        + lengths_to_segment_ids(counts)
    )
    return encoded.dictionary.to_numpy(), *np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(counts)
    )


def _compute_minhash_labels(texts: pa.RecordBatch, forest: LSHForest) -> dict:
    """Compute one label per text and tree: the tree index, then 16 bits per MinHash. Each version has its own trees."""
    shingles, counts = _hash_shingles(texts["text"], forest.words)
    offsets = lengths_to_offsets(counts)
    odd_hashes = (shingles >> 32).astype(np.uint32) | 1
    depth = forest.depth_for(1)
    multipliers = (
        mix64(np.arange(1, forest.trees * depth + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    minhashes = np.empty((len(multipliers), len(counts)), np.uint32)
    # Process texts in small chunks so that they stay in the CPU cache across all hash functions.
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // _CACHED_SHINGLES, prepend=-1))
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(counts)]):
        values = odd_hashes[offsets[start] : offsets[stop]]
        text_offsets = offsets[start:stop] - offsets[start]
        for row, multiplier in enumerate(multipliers):
            minhashes[row, start:stop] = np.minimum.reduceat(
                values * multiplier, text_offsets
            )
    labels = np.empty((len(counts), forest.trees, depth + 1), _LABEL_DIGIT_DTYPE)
    labels[:, :, 0] = forest.trees * texts["version"].to_numpy()[:, None] + np.arange(
        forest.trees
    )
    labels[:, :, 1:] = (
        mix64(minhashes.T.astype(np.uint64))
        .astype(_LABEL_DIGIT_DTYPE)
        .reshape(len(counts), forest.trees, depth)
    )
    flat_labels = to_binary_array(
        labels.ravel(), np.arange(0, labels.size + 1, depth + 1)
    ).cast(pa.binary())
    labels_per_text = pa.ListArray.from_arrays(
        np.arange(0, len(flat_labels) + 1, forest.trees, dtype=np.int32), flat_labels
    )
    return {name: texts[name] for name in [*_TEXT_KEY, "variant"]} | {
        "shingles": counts,
        "labels": labels_per_text,
    }


def _compute_match_matrix(
    texts: pa.Array, rows: slice, columns: slice, forest: LSHForest
) -> np.ndarray:
    """Return a boolean matrix of the pairs whose exact Jaccard similarity meets the threshold.

    Overlaps are a product of text-by-shingle incidence matrices, restricted to shingles found in at least two texts.
    """
    _, shingle_ids, text_ids = _build_shingle_sets(texts, forest.words)
    sizes = np.bincount(text_ids)
    is_shared = np.bincount(shingle_ids) > 1
    text_ids = text_ids[is_shared[shingle_ids]]
    shingle_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    overlap = np.zeros((len(sizes[rows]), len(sizes[columns])))
    chunk_size = _MATRIX_CELLS // len(texts)
    for start in range(0, is_shared.sum(), chunk_size):
        chunk = slice(*np.searchsorted(shingle_ids, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(texts), shingle_ids[chunk][-1] - start + 1), np.float32
        )
        incidence[text_ids[chunk], shingle_ids[chunk] - start] = 1
        overlap += incidence[rows] @ incidence[columns].T
    return overlap / (sizes[rows, None] + sizes[columns] - overlap) >= forest.threshold
