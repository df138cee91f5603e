"""Weighted source mixing, implemented with DataFrame functions only.

Each source's tokens are concatenated into a stream and split into fixed-length blocks. Each output shard samples
its per-source slot counts from a multinomial distribution. A source's slots are numbered across shards and mapped
to blocks by one pseudorandom permutation per epoch, so blocks are sampled without replacement within an epoch.
Slots are then joined to blocks by index. All randomness comes from seeded hashes, so reruns and task retries
produce the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from trawlhouse.functions.numbers import deterministic_sum
from trawlhouse.llm.batches import DOCUMENT_KEY, variant, text_or_empty
from trawlhouse.operators.joins import join_on
from trawlhouse.operators.ordered import running_total_in_blocks, with_position
from trawlhouse.store.scratch import materialize

_BLOCK_KEY = ["source_id", "block"]
_ROWS_PER_BUCKET = 1024
_SLOTS_PER_TASK = 2**18

# Each round swaps an index with probability 1/2, so this is enough to shuffle well over 2^32 blocks.
_SWAP_ROUNDS = 64


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: sample ``ratio`` times the corpus token count, with at most ``max_epochs`` passes per source."""

    ratio: float = 1.0
    max_epochs: float = 2.0
    block_tokens: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.ratio, self.max_epochs) < 0
            or min(self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                "The ratio and the epochs cannot be negative, and blocks and shards cannot be empty."
            )


def words() -> Column:
    """Split the text on ASCII whitespace. This is the default tokenizer."""
    return regexp_extract_all(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"), 0)


def weights_by_name(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """Look up each source's weight by name, defaulting to ``others`` for unlisted or null sources."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(weight_map[col("source")], lit(others))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in ``source_id`` order."""
    return lit([float(weight) for weight in weights])[
        (col("source_id") % len(weights)).cast("int")
    ]


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. Holds metadata only; call ``blocks`` to fetch the tokens.

    ``sources`` lists each ``source`` with its ``source_id``, ``source_size``, ``weight`` and ``target``.
    ``documents`` has each row's token count (``size``) and offset in its source's stream (``first``). ``slots``
    maps each (``shard``, ``slot``) to the first ``length`` tokens of a source ``block`` in a given ``epoch``.
    """

    recipe: MixConfig
    tokens: Column
    sources: DataFrame
    documents: DataFrame
    slots: DataFrame

    def pieces(self) -> DataFrame:
        """Return the document spans in each slot: ``length`` tokens from ``start``, placed at ``offset``."""
        block_size = self.recipe.block_tokens
        spans = self.documents.filter("size > 0").withColumn(
            "block", explode(self._blocks_touched())
        )
        start = f"greatest(first, block * {block_size})"
        end = f"least(first + size, block * {block_size} + length)"
        span_exprs = [
            f"{start} - block * {block_size} AS offset",
            f"{start} - first AS start",
            f"{end} - {start} AS length",
        ]
        pieces = spans.join(self.slots, _BLOCK_KEY).filter(f"{start} < {end}")
        return pieces.selectExpr(
            "shard", "slot", "source_id", "epoch", *DOCUMENT_KEY, "first", *span_exprs
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and tokens ``taken`` including repeats."""
        sampled_counts = (
            self.pieces()
            .groupBy("source_id", "first")
            .agg(F.sum("length").alias("taken"))
        )
        rows = self.documents.join(sampled_counts, ["source_id", "first"], "left").join(
            self.sources, "source_id"
        )
        # An empty document shares its offset with the next one and must not inherit its count.
        taken_expr = "if(size > 0, coalesce(taken, 0), 0) AS taken"
        return rows.selectExpr(
            "doc_id", "size", "source_size", "target", taken_expr, "source"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return ``source``, ``epoch`` and ``tokens`` per ``shard`` and ``slot``. ``docs`` must match the plan's input."""
        block_size = self.recipe.block_tokens
        tokenized = docs.withColumn("variant", variant()).select(
            *DOCUMENT_KEY, self.tokens.alias("tokens")
        )
        joined = join_on(
            self.documents.filter("size > 0"),
            tokenized.dropDuplicates(DOCUMENT_KEY),
            DOCUMENT_KEY,
        )

        def slice_for_block(block: Column) -> Column:
            start = greatest(block * block_size - col("first"), lit(0))
            stop = (block + 1) * block_size - col("first")
            token_slice = F.slice(
                "tokens", (start + 1).cast("int"), (stop - start).cast("int")
            )
            return struct(block.alias("block"), token_slice.alias("tokens"))

        slices = joined.select(
            "source_id",
            "first",
            inline(transform(self._blocks_touched(), slice_for_block)),
        )
        sorted_slices = sort_array(collect_list(struct("first", "tokens")))["tokens"]
        packed = slices.groupBy(*_BLOCK_KEY).agg(flatten(sorted_slices).alias("tokens"))
        slot_blocks = packed.join(
            self.slots.join(self.sources, "source_id"), _BLOCK_KEY
        )
        return slot_blocks.selectExpr(
            "shard",
            "slot",
            "source",
            "epoch",
            "slice(tokens, 1, int(length)) AS tokens",
        )

    def _blocks_touched(self) -> Column:
        block_size = self.recipe.block_tokens
        return expr(
            f"sequence(first div {block_size}, (first + size - 1) div {block_size})"
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    config: MixConfig = MixConfig(),
    tokens: Column | None = None,
) -> MixPlan:
    """Plan a mix that samples each ``source`` to its target token count, rounded to an integer.

    ``weight`` may reference ``source``, ``source_size`` and ``source_id`` (the zero-based source index in code
    point order, nulls last). A null weight counts as 0. Targets are proportional to the weights and capped at
    ``max_epochs``. Any excess is redistributed to the other sources, or the mix shrinks if none has capacity. No
    token is sampled more than ``ceil(max_epochs)`` times. Only the last block of an epoch or target can be partial.

    ``tokens`` is an array column that defaults to the row's words. Null or empty texts have size 0 and are never
    sampled; long texts span multiple blocks. Null is treated as a regular source. Rows are not deduplicated.
    """
    tokens = words() if tokens is None else tokens
    size = coalesce(array_size(tokens), lit(0)).cast("long").alias("size")
    sizes = materialize(docs.select("doc_id", variant(), "source", size), "sizes")
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    weighted = with_position(totals, [col("source").asc_nulls_last()], "source_id")
    weighted = weighted.withColumn("weight", coalesce(weight.cast("double"), lit(0.0)))
    sources = materialize(_with_targets(weighted, config), "sources")
    slots = _expand_draws(_shard_counts(sources, config), config)
    return MixPlan(
        config,
        tokens,
        sources,
        _build_source_streams(sizes, sources, config.seed),
        materialize(slots, "slots"),
    )


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``[0, size)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs up the indices, and a hash
    bit shared by each pair decides whether to swap. It supports any domain size and needs no lookup table.
    """

    def swap(position: Column, round_number: Column) -> Column:
        round_key = xxhash64(*key, round_number)
        partner = pmod(pmod(round_key, size) - position, size)
        return when(
            xxhash64(round_key, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), swap)


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until the budget is met or no new source is capped."""
    token_cap = col("source_size") * float(config.max_epochs)
    tokens_per_weight = 0.0
    num_capped = None
    while True:
        is_capped = token_cap <= col("weight") * tokens_per_weight
        stats = sources.withColumn("is_full", is_capped).agg(
            expr("count_if(NOT (weight >= 0 AND weight < double('inf'))) AS invalid"),
            expr("count_if(is_full) AS exhausted"),
            expr("sum(source_size) AS corpus"),
            expr("sum(if(is_full, source_size, 0)) AS given"),
            deterministic_sum("if(is_full, NULL, weight)").alias("open_weight"),
        )
        stats = stats.first()
        if stats.invalid:
            raise ValueError("Weights must be finite and not negative.")
        if not stats.open_weight or stats.exhausted == num_capped:
            return sources.withColumn(
                "target", least(token_cap, col("weight") * tokens_per_weight)
            )
        remaining_budget = config.ratio * stats.corpus - config.max_epochs * stats.given
        tokens_per_weight = max(tokens_per_weight, remaining_budget / stats.open_weight)
        num_capped = stats.exhausted


def _build_source_streams(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Order each source's documents pseudorandomly and compute token offsets, using about sqrt(n) buckets per source."""
    rows = join_on(sizes, sources.select("source", "source_id", "rows"), ["source"])
    rows = rows.withColumn("lot", xxhash64(lit(seed), *DOCUMENT_KEY))
    bucket = pmod("lot", ceil(sqrt("rows")))
    cumulative = running_total_in_blocks(
        rows, ["source_id"], bucket, ["lot", *DOCUMENT_KEY], "end", "size"
    )
    return materialize(
        cumulative.selectExpr(
            *DOCUMENT_KEY, "source_id", "size", "`end` - size AS first"
        ),
        "streams",
    )


def _shard_counts(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the draw range ``[first_draw, end_draw)`` per ``shard`` and source, numbered across all shards.

    Each slot samples a uniform integer below the total slot count, and each source owns a range as wide as its
    block ``quota``. Sampling noise puts a source's total off by about sqrt(quota), so its cumulative count is
    rescaled to end exactly at the quota, which spreads the correction evenly across shards.
    """
    block_size = config.block_tokens
    quotas = sources.selectExpr(
        "source_id", "source_size", "bigint(round(target)) AS tokens"
    ).filter("tokens > 0")
    quotas = quotas.withColumn(
        "blocks", expr(f"(source_size + {block_size - 1}) div {block_size}")
    )
    quota = expr(
        f"tokens div source_size * blocks + (tokens % source_size + {block_size - 1}) div {block_size}"
    )
    source_bucket = expr(f"source_id div {_ROWS_PER_BUCKET}")
    quotas = running_total_in_blocks(
        quotas.withColumn("quota", quota),
        [],
        source_bucket,
        ["source_id"],
        "end",
        "quota",
    )
    quotas = materialize(quotas, "quotas")
    num_sources, num_slots = quotas.selectExpr(
        "count(*)", "coalesce(sum(quota), 0)"
    ).first()

    # Bin the ranges to give the range join an equi-join key. Few bins overlap more than one source.
    bin_size = math.ceil(max(num_slots, 1) / max(4 * num_sources, _ROWS_PER_BUCKET))
    source_bins = quotas.selectExpr(
        "*",
        f"explode(sequence((`end` - quota) div {bin_size}, (`end` - 1) div {bin_size})) AS coarse",
    )
    sample_expr = f"pmod(xxhash64({config.seed}, id), {num_slots}) AS ticket"
    samples = sources.sparkSession.range(num_slots).selectExpr("id", sample_expr)
    draws = samples.join(
        source_bins,
        expr(
            f"coarse = ticket div {bin_size} AND ticket BETWEEN `end` - quota AND `end` - 1"
        ),
    )
    # Add one draw per source so that even the smallest has a nonzero count to rescale.
    extra_draws = quotas.selectExpr(
        f"pmod(xxhash64({config.seed}, source_id, quota), {max(num_slots, 1)}) AS id",
        "source_id",
    )
    shard = expr(f"id div {config.shard_blocks} AS shard")
    counts = materialize(
        draws.select("id", "source_id")
        .union(extra_draws)
        .groupBy(shard, "source_id")
        .count(),
        "counts",
    )

    shard_bucket = expr(f"shard div {_ROWS_PER_BUCKET}")
    cumulative = running_total_in_blocks(
        counts, ["source_id"], shard_bucket, ["shard"], "so_far", "count"
    )
    totals = (
        counts.groupBy("source_id")
        .agg(F.sum("count").alias("total"))
        .join(quotas, "source_id")
    )
    rescale = "cast({} AS decimal(19, 0)) * quota div total".format
    draw_bounds = {
        "first_draw": expr(rescale("so_far - count")),
        "end_draw": expr(rescale("so_far")),
    }
    # Spark sizes partitions by bytes. The counts are tiny, so it would otherwise explode all slots in one task.
    num_partitions = max(
        num_slots // _SLOTS_PER_TASK,
        sources.sparkSession.sparkContext.defaultParallelism,
    )
    draw_ranges = cumulative.join(totals, "source_id").withColumns(draw_bounds)
    return draw_ranges.filter("first_draw < end_draw").repartition(
        num_partitions, "shard"
    )


def _expand_draws(draw_ranges: DataFrame, config: MixConfig) -> DataFrame:
    """Explode to one row per draw. A partial block is last in its epoch, so token offsets follow from draw numbers."""
    block_size = config.block_tokens
    seed = lit(config.seed)
    draws = draw_ranges.withColumn(
        "draw", expr("explode(sequence(first_draw, end_draw - 1))")
    )
    draws = draws.selectExpr("*", "draw div blocks AS epoch", "draw % blocks AS turn")
    full_blocks = expr(f"source_size div {block_size}")
    permuted_block = permute_index(
        col("turn"), full_blocks, seed, col("source_id"), col("epoch")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(seed, "source_id", "draw"), "source_id", "draw"
    )
    return draws.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "source_id",
        "epoch",
        when(col("turn") < full_blocks, permuted_block)
        .otherwise(col("turn"))
        .alias("block"),
        expr(
            f"least({block_size}, least(source_size, tokens - epoch * source_size) - turn * {block_size}) AS length"
        ),
    )
