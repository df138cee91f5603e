"""Tests comparing mix targets with a reference implementation and blocks with the (synthetic) input texts."""

from __future__ import annotations

import random
import re
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns
from tests.support import (
    get_data_folder,
    get_executed_plan,
    make_df,
    force_shuffle_partitions,
    collect_sorted_rows,
)
from trawlhouse.llm.mixing import (
    MixConfig,
    mix_sources,
    permute_index,
    weights_by_name,
    round_robin_weights,
)
from trawlhouse.llm.queries import mixed_sources

SCHEMA = "doc_id long, text string, source string"


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(
    sizes: dict, weights: tuple, ratio: float, max_epochs: float
) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    active_weights = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets = {
        name: ratio
        * sum(sizes.values())
        * active_weights[name]
        / sum(active_weights.values())
        for name in names
    }
    while over_cap := [
        name for name in active_weights if targets[name] > max_epochs * sizes[name]
    ]:
        excess = sum(targets[name] - max_epochs * sizes[name] for name in over_cap)
        for name in over_cap:
            targets[name] = max_epochs * sizes[name]
            del active_weights[name]
        for name in active_weights:
            targets[name] += (
                excess * active_weights[name] / sum(active_weights.values())
            )
    return targets


def assert_meets_targets(usage: list, rows: list[tuple]) -> None:
    assert Counter((row.doc_id, row.size, row.source) for row in usage) == Counter(
        (doc_id, count_words(text), source) for doc_id, text, source in rows
    )
    sizes, sampled_tokens = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = reference_targets(sizes, (5, 2, 1), 1.5, 2)
    for row in usage:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert abs(sampled_tokens[row.source] - row.target) <= 0.5
        epochs = sampled_tokens[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size


def make_numbered_documents(count: int) -> list[tuple]:
    """Generate documents made of ``doc_id:position`` words, with about half assigned to one hot source."""
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["a", "B", "é", "😀", None]
    texts = [
        " ".join(f"{doc_id}:{pos}" for pos in range(rng.randint(0, 90)))
        for doc_id in range(count)
    ]
    return [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]


def test_sample_corpus_meets_targets_without_python_udfs(spark):
    table = pq.read_table(
        f"{get_data_folder()}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    usage = mixed_sources(spark, get_data_folder())
    assert_meets_targets(usage.collect(), list(zip(*table.to_pydict().values())))
    assert usage.dtypes[:5] == [
        *[(name, "bigint") for name in ("doc_id", "size", "source_size")],
        ("target", "double"),
        ("taken", "bigint"),
    ]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_executed_plan(usage))


def test_mix_handles_edge_cases_and_is_independent_of_partitioning():
    rows = [
        (doc_id, text, ["￿", "😀", None][i % 3])
        for i, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    rows += [
        *make_numbered_documents(60),
        (7000, None, "only empty"),
        (7001, "twice over", "a"),
        (7001, "twice over", "a"),
    ]
    docs = with_conflicting_columns(make_df(SCHEMA, *rows))
    config = MixConfig(1.5, block_tokens=16, shard_blocks=32)
    mix = mix_sources(docs, round_robin_weights([5, 2, 1]), config)
    assert_meets_targets(mix.usage().collect(), rows)
    assert collect_sorted_rows(
        mix.blocks(docs), "shard", "slot", "size(tokens)"
    ) == collect_sorted_rows(mix.slots, "shard", "slot", "length")
    with force_shuffle_partitions():
        repartitioned_mix = mix_sources(
            make_df(SCHEMA, *rows[::-1]).repartition(5),
            round_robin_weights([5, 2, 1]),
            config,
        )
        assert collect_sorted_rows(repartitioned_mix.pieces()) == collect_sorted_rows(
            mix.pieces()
        )


def test_blocks_match_pieces_and_shard_source_counts_are_multinomial():
    rows = make_numbered_documents(1200)
    docs = make_df(SCHEMA, *rows)
    config = MixConfig(ratio=0.8, block_tokens=8, shard_blocks=50)
    mix = mix_sources(docs, weights_by_name({"hot": 5, "a": 0}, others=1.25), config)
    expected = defaultdict(list)
    for piece in sorted(mix.pieces().collect(), key=lambda piece: piece.offset):
        assert piece.offset == len(expected[piece.shard, piece.slot])
        expected[piece.shard, piece.slot] += [
            f"{piece.doc_id}:{piece.start + i}" for i in range(piece.length)
        ]
    blocks = mix.blocks(docs).collect()
    assert {(block.shard, block.slot): block.tokens for block in blocks} == expected
    assert (
        max(
            Counter(
                (block.epoch, token) for block in blocks for token in block.tokens
            ).values()
        )
        == 1
    )
    assert sum(len(block.tokens) < 8 for block in blocks) <= 10 and "a" not in {
        block.source for block in blocks
    }
    full_shards = range(len(blocks) // 50)
    hot_counts = Counter(block.shard for block in blocks if block.source == "hot")
    assert statistics.mean(hot_counts[shard] for shard in full_shards) == pytest.approx(
        50 * 0.5, abs=0.5
    )
    assert statistics.variance(
        hot_counts[shard] for shard in full_shards
    ) == pytest.approx(50 * 0.5 * 0.5, rel=0.4)


def test_permutations_are_bijective_and_differ_by_key(spark):
    cases = spark.sql("SELECT explode(array(1, 2, 3, 64, 257)) AS size").selectExpr(
        "*", "explode(array(1, 2)) AS key"
    )
    cases = cases.selectExpr("*", "explode(sequence(0, size - 1)) AS index")
    permutations = defaultdict(list)
    for size, key, _, permuted_index in collect_sorted_rows(
        cases.withColumn("image", permute_index(cases["index"], cases.size, cases.key))
    ):
        permutations[size, key].append(permuted_index)
    assert all(
        sorted(permutation) == list(range(size))
        for (size, _), permutation in permutations.items()
    )
    assert abs(statistics.correlation(permutations[257, 1], range(257))) < 0.2
    assert abs(statistics.correlation(permutations[257, 1], permutations[257, 2])) < 0.2


def test_mix_size_is_capped_by_max_epochs():
    docs = make_df(
        "doc_id long, text string, source string, ids array<int>",
        (1, "", "a", [7, 8, 9]),
        (2, "", "b", None),
    )
    mix = mix_sources(docs, lit(1), MixConfig(ratio=9, max_epochs=3), col("ids"))
    assert collect_sorted_rows(mix.blocks(docs), "epoch", "tokens") == [
        (epoch, (7, 8, 9)) for epoch in range(3)
    ]


def test_empty_input_returns_empty_mix_and_negative_weights_raise():
    assert mix_sources(make_df(SCHEMA), lit(1)).usage().collect() == []
    with pytest.raises(ValueError):
        mix_sources(make_df(SCHEMA, (1, "a", "b")), lit(-1))
