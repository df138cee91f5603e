"""Tests comparing the manifest with reference Merkle trees built node by node. All documents are synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import groupby

import pytest

from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns
from tests.support import make_df, force_shuffle_partitions, collect_sorted_rows
from trawlhouse.llm.merkle import Manifest, build_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return sha256_hex(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def build_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's inclusion proof: its left and right sibling hashes at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % fanout
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fanout]))
            )
        nodes = [
            sha256_hex(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [pos // fanout for pos in positions]
    return nodes[0], proofs


def reference_proofs(rows: list[tuple], fanout: int = 3) -> list[tuple]:
    """Return the expected (doc_id, leaf, subroot, root, proof) for each row."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            hash_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree([hash_leaf(row) for row in source_rows], fanout)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row[0], hash_leaf(row), subroot, root, (*proof, *subroot_proof))
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def collect_proofs(manifest: Manifest) -> Counter:
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in manifest.proofs().collect()
    )


def corpus() -> list[tuple]:
    """Return rows for sources whose sizes are near powers of the fanout, plus a source of edge-case rows."""
    sizes = {"hot": 82, "": 1, None: 2, "Z": 3, "￿": 4, "😀": 9, "a": 10}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        ((doc_id * 37) % 211, source, "en", 4, "a\nb:")
        for doc_id, source in enumerate(sources)
    ]
    return rows + [
        (doc_id, "odd", None, None, text) for doc_id, text in make_edge_case_rows()
    ]


@pytest.fixture(scope="module")
def manifest() -> Manifest:
    with force_shuffle_partitions():
        return build_manifest(with_conflicting_columns(make_df(SCHEMA, *corpus())))


def test_every_proof_matches_brute_force(manifest):
    assert collect_proofs(manifest) == Counter(reference_proofs(corpus()))


@pytest.mark.parametrize(
    ("rows", "fanout"), [(corpus()[:1], 3), (corpus()[:5], 2), (corpus(), 16)]
)
def test_proofs_for_single_leaf_single_source_and_custom_fanouts(rows, fanout):
    assert collect_proofs(
        build_manifest(make_df(SCHEMA, *rows), fanout=fanout)
    ) == Counter(reference_proofs(rows, fanout))


def test_saved_manifest_detects_modified_unknown_and_missing_rows(
    spark, manifest, tmp_path
):
    manifest.save(str(tmp_path))
    saved = Manifest.load(spark, str(tmp_path))
    rows = corpus()
    modified_rows = [
        (*rows[0][:4], "ab:"),
        (rows[1][0], "a", *rows[1][2:]),
        (rows[2][0], "hot", None, 4, "a\nb:"),
    ]
    tampered_df = with_conflicting_columns(
        make_df(SCHEMA, *modified_rows, (5000, "hot", "en", 0, ""), *rows[4:])
    )
    results = saved.verify(tampered_df).collect()
    assert saved.root() == reference_proofs(rows)[0][3] and len(results) == len(rows)
    failed = {row.doc_id: row.leaf for row in results if not row.verified}
    assert failed == {5000: None, **{row[0]: hash_leaf(row) for row in rows[:3]}}
    assert collect_sorted_rows(saved.missing(tampered_df)) == sorted(
        (row[0], hash_leaf(row)) for row in rows[:4]
    )


def test_empty_manifest_has_no_root():
    empty = build_manifest(make_df(SCHEMA))
    assert empty.root() is None and empty.proofs().collect() == []
    assert collect_sorted_rows(
        empty.verify(make_df(SCHEMA, corpus()[0])), "verified"
    ) == [(False,)]
