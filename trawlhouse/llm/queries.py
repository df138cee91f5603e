"""Predefined reports that run the corpus operators on a folder of Parquet tables.

Token ids and secrets are reported as digests, so runs can be compared without storing the raw values.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from trawlhouse.llm.batches import DOCUMENT_KEY
from trawlhouse.llm.capture_index import index_captures
from trawlhouse.llm.encoding import encode_documents
from trawlhouse.llm.jaccard import similar_documents
from trawlhouse.llm.language_model import context_tree_scores, word_frequency_scores
from trawlhouse.llm.line_dedup import remove_repeated_lines
from trawlhouse.llm.merkle import build_manifest
from trawlhouse.llm.mixing import MixConfig, mix_sources, round_robin_weights
from trawlhouse.llm.packing import pack_documents
from trawlhouse.llm.quality import classify_quality
from trawlhouse.llm.secret_scan import BASIC_RULES, RULES, find_secrets
from trawlhouse.llm.spelling import count_words, group_spellings, tokenize_words
from trawlhouse.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary
from trawlhouse.llm.warc import write_archives
from trawlhouse.operators.joins import join_on
from trawlhouse.store.scratch import create_scratch_folder

# Pages have no timestamp, so all are treated as captured in a single crawl.
CRAWLED_AT = datetime(2026, 9, 1, tzinfo=UTC)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    pieces = pack_documents(
        _read_table(spark, folder, "documents"), Vocabulary.load(spark, tokenizer_path)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove line spans seen earlier in the corpus, returning each cleaned text with match and removal details."""
    cleaned = remove_repeated_lines(
        _read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed", size("removed_lines").cast("long"))


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(spark, tokenizer_path)
    return encode_documents(
        _read_table(spark, folder, "documents"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        expr(f"length(ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the secret spans in each document, plus counts and a digest of the ``BASIC_RULES`` findings.

    Basic rules report the full match, so the span of an assignment starts at the variable name.
    """
    basic_kinds = [rule.kind for rule in BASIC_RULES]

    def to_report_span(span: Column) -> Column:
        start = when(span["kind"].isin(basic_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        rule_order = array_position(lit([rule.kind for rule in RULES]), span["kind"])
        return struct(
            start.alias("start"),
            rule_order.alias("order"),
            *[span[field].alias(field) for field in ("end", "kind")],
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    findings = find_secrets(
        _read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return findings.withColumn(
        "secrets", sort_array(transform("secrets", to_report_span))
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in basic_kinds
        ],
        sha2(format_spans(filter_by_kind(*basic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    clusters = similar_documents(_read_table(spark, folder, "documents"))
    return clusters.selectExpr(
        "doc_id", "class_id", "n_links", "doc_id = class_id AS kept"
    )


def archived_captures(
    spark: SparkSession, folder: str, crawled_at: datetime = CRAWLED_AT
) -> DataFrame:
    """Write all pages to WARC archives in a scratch folder, then read them back and index the captures."""
    archive_folder = create_scratch_folder(spark, "archives")
    write_archives(_read_table(spark, folder, "pages"), archive_folder, lit(crawled_at))
    leading_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index_captures(spark, archive_folder).select(
        *leading_cols, "url_key", "captured_at", "position", "capture_number"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents with context-tree weighting and a word-frequency baseline, holding out 1/7 from training."""
    docs = _read_table(spark, folder, "documents")
    is_held_out = expr("crc32(binary(string(doc_id))) % 7 <=> 2")
    baseline = word_frequency_scores(docs, ~is_held_out).withColumnRenamed(
        "score", "base_score"
    )
    return join_on(
        baseline, context_tree_scores(docs, ~is_held_out), DOCUMENT_KEY
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        *[
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "n_bytes",
            "bits_per_byte",
        ],
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and its ``keep`` flag."""
    return classify_quality(_read_table(spark, folder, "documents")).select(
        "doc_id", "quality_score", "keep"
    )


def mixed_sources(
    spark: SparkSession,
    folder: str,
    weights: Sequence[float] = (5, 2, 1),
    config: MixConfig = MixConfig(ratio=1.5),
) -> DataFrame:
    """Return the number of words sampled from each document, with ``weights`` assigned to sources round-robin."""
    return mix_sources(
        _read_table(spark, folder, "documents"), round_robin_weights(weights), config
    ).usage()


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word's count of similar spellings and the more frequent form it is likely a variant of."""
    return group_spellings(
        count_words(tokenize_words(_read_table(spark, folder, "documents")))
    )


def inclusion_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's leaf hash and Merkle inclusion proof, along with the corpus root."""
    return build_manifest(_read_table(spark, folder, "documents")).proofs()


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
