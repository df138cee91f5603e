"""Merkle manifest for a dataset: a root hash that commits to every row, plus an inclusion proof per row.

Each source has its own tree with rows ordered by id as leaves, and the per-source roots form a top-level tree.
Each level is built with a pivot: conditional aggregates turn each group of consecutive nodes into one column per
slot. Hashing all slots gives the parent, and a node's siblings are the other slots. Proofs are propagated down one
level at a time, so group size is bounded by the fanout regardless of source size. Digests are stored as binary,
but hashed and returned as lowercase hex strings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from trawlhouse.operators.joins import join_on, union_by_name
from trawlhouse.operators.ordered import with_position
from trawlhouse.store.scratch import keeps_only_its_result, materialize

FANOUT = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_INHERITED_COLUMNS = ["proof", "subroot", "root"]
_EMPTY_PROOF = "cast(array() AS array<struct<before: binary, after: binary>>)"


@dataclass(frozen=True)
class Manifest:
    """Indexed ``leaves`` and their sibling groups (``runs``), each with its slot hashes and a shared proof."""

    leaves: DataFrame
    runs: DataFrame
    fields: Sequence[str] = FIELDS

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, fields: Sequence[str] = FIELDS
    ) -> Manifest:
        return cls(
            spark.read.parquet(f"{path}/leaves"),
            spark.read.parquet(f"{path}/runs"),
            fields,
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory so that copies of the dataset can be verified later."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.runs.write.parquet(f"{path}/runs")

    def root(self) -> str | None:
        """Return the root hash, or None if the dataset is empty."""
        row = self.runs.select(_to_hex("root")).first()
        return row and row[0]

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each manifest record.

        A proof has one step per level, holding the concatenated sibling hashes ``before`` and ``after`` the node.
        """
        return _format_proofs(_extend_proofs(self.leaves, self.runs))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row, returning the ``proofs`` columns, the recomputed ``folded_root`` and a ``verified`` flag.

        Each row is matched to the first record with the same hash, falling back to the first with the same id.
        Rows with an unknown id get nulls and fail verification.
        """
        first_record = F.min(struct("tree", "index", "hash"))
        by_hash = self.leaves.groupBy(F.col("hash").alias("present")).agg(
            first_record.alias("equal")
        )
        by_id = self.leaves.groupBy("doc_id").agg(first_record.alias("named"))
        rows = docs.select("doc_id", leaf_hash(self.fields).alias("present")).join(
            by_hash, "present", "left"
        )
        rows = join_on(rows, by_id, ["doc_id"], "left").withColumn(
            "record", coalesce("equal", "named")
        )
        proofs = _format_proofs(
            _extend_proofs(
                rows.select("doc_id", "present", "record.*"), self.runs, "left"
            ),
            "present",
        )
        recomputed = proofs.withColumn(
            "folded_root", root_from_proof(_to_hex("present"), F.col("proof"))
        ).drop("present")
        return recomputed.withColumn("verified", expr("(folded_root = root) IS TRUE"))

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for manifest records whose hash matches no row in ``docs``."""
        current_hashes = docs.select(leaf_hash(self.fields).alias("hash")).distinct()
        return self.leaves.join(current_hashes, "hash", "anti").select(
            "doc_id", _to_hex("hash").alias("leaf")
        )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fanout: int = FANOUT
) -> Manifest:
    """Build a Merkle manifest with one leaf per row, hashed over the full values of ``fields``.

    Sources are sorted in byte order and leaves by id, both ascending with nulls first. Ties on id are broken by
    hash, and duplicate rows are separate leaves. The last group of a level is hashed even if it has one node, but
    a single leaf is its own subroot and a single subroot is the root. Empty input produces an empty manifest.
    """
    if fanout < 2:
        raise ValueError("A node must be able to have at least two children.")
    leaves = _placed_leaves(docs, fields)
    return Manifest(leaves, _proven_runs(leaves, fanout), tuple(fields))


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row with SHA-256. To avoid ambiguity, values get a byte-length prefix and nulls are encoded as a dash."""
    string_cols = [F.col(name).cast("string") for name in fields]
    prefixed = [
        concat(octet_length(col).cast("string"), lit(":"), col) for col in string_cols
    ]
    return unhex(sha2(concat(*[coalesce(value, lit("-")) for value in prefixed]), 256))


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf hash and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof, ordered by level and then left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        ),
        256,
    )


@keeps_only_its_result
def _placed_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute each leaf's ``hash`` and its ``index`` within its source's tree.

    ``tree`` is the global position of the tree's first leaf, and ``width`` is its leaf count.
    """
    hashed = materialize(
        docs.select("doc_id", "source", leaf_hash(fields).alias("hash")), "hashes"
    )
    ordered = with_position(hashed, ["source", "doc_id", "hash"], "place")
    trees = ordered.groupBy("source").agg(
        F.min("place").alias("tree"), count("*").alias("width")
    )
    joined = join_on(ordered, materialize(trees, "trees"), ["source"])
    return joined.selectExpr(
        "doc_id", "source", "tree", "place - tree AS index", "width", "hash"
    )


@keeps_only_its_result
def _proven_runs(leaves: DataFrame, fanout: int) -> DataFrame:
    lower_levels = _levels(leaves, fanout)
    subroots = with_position(
        _root_groups(lower_levels).selectExpr("tree AS below", "hash"),
        ["below"],
        "index",
    )
    subroots = subroots.withColumns({"tree": lit(0), "width": lit(subroots.count())})
    upper_levels = _levels(subroots, fanout)
    root_group = _root_groups(upper_levels).selectExpr(
        "*", f"{_EMPTY_PROOF} AS proof", "hash AS subroot", "hash AS root"
    )
    proofs = _extend_proofs(subroots, _propagate_proofs(upper_levels, root_group))
    subroot_groups = _root_groups(lower_levels).join(
        proofs.selectExpr("below AS tree", "proof", "hash AS subroot", "root"), "tree"
    )
    return _propagate_proofs(lower_levels, materialize(subroot_groups, "crowns"))


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Build the sibling groups of each level, bottom-up. A tree is complete once it reduces to a single group."""
    levels = []
    max_width = nodes.agg(F.max("width")).first()[0] or 1
    while not levels or fanout ** len(levels) < max_width:
        levels.append(materialize(_pivot_siblings(nodes, fanout), "level"))
        nodes = levels[-1].filter("width > 1")
    return levels


def _pivot_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Pivot each sibling group into a row with one column per slot and the parent's ``index``, ``width`` and ``hash``."""
    slot_cols = [f"slot_{slot}" for slot in range(fanout)]
    slot_aggs = [
        expr(f"max(if(index % {fanout} = {slot}, hash, NULL)) AS {name}")
        for slot, name in enumerate(slot_cols)
    ]
    groups = nodes.groupBy("tree", "width", expr(f"index div {fanout} AS parent")).agg(
        *slot_aggs
    )
    is_singleton = F.col("width") == 1
    parent_hash = unhex(sha2(concat_ws("", *map(_to_hex, slot_cols)), 256))
    return groups.select(
        "tree",
        F.col("parent").alias("index"),
        expr(f"(width + {fanout - 1}) div {fanout} AS width"),
        when(is_singleton, F.col(slot_cols[0])).otherwise(parent_hash).alias("hash"),
        is_singleton.alias("lone"),
        *slot_cols,
    )


def _root_groups(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the topmost sibling group of each tree, with its ``level``."""
    return union_by_name(
        groups.filter("width = 1").withColumn("level", lit(level))
        for level, groups in enumerate(levels)
    )


def _propagate_proofs(levels: Sequence[DataFrame], root_groups: DataFrame) -> DataFrame:
    """Propagate proofs down from ``root_groups`` and return the leaf-level groups with their proofs."""
    proofs = None
    for level in reversed(range(len(levels))):
        roots = root_groups.filter(F.col("level") == level).drop("level")
        proofs = (
            roots
            if proofs is None
            else roots.unionByName(
                _extend_proofs(levels[level].filter("width > 1"), proofs)
            )
        )
    return proofs


def _extend_proofs(
    nodes: DataFrame, groups: DataFrame, how: str = "inner"
) -> DataFrame:
    """Build each node's proof by prepending a step with its sibling hashes to its group's proof."""
    slot_cols = [name for name in groups.columns if name.startswith("slot_")]
    group = F.col("run")
    node_slot = F.col("index") % len(slot_cols)
    empty_bytes = lit(b"")

    def concat_siblings(predicate: Callable[[int], Column]) -> Column:
        siblings = [
            when(predicate(slot), group[name]) for slot, name in enumerate(slot_cols)
        ]
        return concat(*[coalesce(sibling, empty_bytes) for sibling in siblings])

    step = struct(
        concat_siblings(lambda slot: node_slot > slot).alias("before"),
        concat_siblings(lambda slot: node_slot < slot).alias("after"),
    )
    proof = when(group["lone"], group["proof"]).otherwise(
        concat(array(step), group["proof"])
    )
    parents = groups.select(
        "tree",
        F.col("index").alias("parent"),
        struct("lone", *slot_cols, *_INHERITED_COLUMNS).alias("run"),
    )
    joined = nodes.withColumn("parent", expr(f"index div {len(slot_cols)}")).join(
        parents, ["tree", "parent"], how
    )
    return joined.withColumns(
        {"proof": proof, "subroot": group["subroot"], "root": group["root"]}
    ).drop("parent", "run")


def _format_proofs(proofs: DataFrame, *extra_cols: str) -> DataFrame:
    def step_to_hex(step: Column) -> Column:
        return struct(
            *[_to_hex(step[side]).alias(side) for side in ("before", "after")]
        )

    digests = [
        _to_hex("hash").alias("leaf"),
        _to_hex("subroot").alias("subroot"),
        _to_hex("root").alias("root"),
    ]
    return proofs.select(
        "doc_id", *digests, transform("proof", step_to_hex).alias("proof"), *extra_cols
    )


def _to_hex(digests: Column | str) -> Column:
    return lower(F.hex(digests))
