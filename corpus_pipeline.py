"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return exactly the columns in
``DOCUMENT_COLUMNS``, with ``n_chars`` recomputed wherever the text has changed. Nulls in
``lang``, ``source`` and ``n_chars`` pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from trawlhouse.llm.jaccard import Version, drop_near_duplicates
from trawlhouse.llm.line_dedup import remove_repeated_lines, find_original_keys
from trawlhouse.llm.packing import pack_documents
from trawlhouse.llm.quality import classify_quality
from trawlhouse.llm.secret_scan import KEY_MARKERS, find_secrets, redacted_text
from trawlhouse.llm.vocabulary import Vocabulary
from trawlhouse.session import start_session
from trawlhouse.store.files import Location
from trawlhouse.store.scratch import keeps_only_its_result

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop those it rejects, including null and blank texts.

    Long texts are scored without truncation. Duplicate rows are either all kept or all dropped.
    """
    return (
        classify_quality(docs.select(DOCUMENT_COLUMNS))
        .filter("keep")
        .select(DOCUMENT_COLUMNS)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence.

    Documents left blank are dropped; those that were already blank or null are kept. Private key marker lines are
    preserved because the secret scan needs them to detect the key. Long texts are compared without truncation, and
    duplicate rows count as one document.
    """
    changed = size("removed_lines") > 0
    cleaned = remove_repeated_lines(docs.select(DOCUMENT_COLUMNS), spared=KEY_MARKERS)
    return _recompute_n_chars(
        cleaned.filter(~changed | col("text").rlike(r"\S")), changed
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group.

    Line deduplication removes the very lines that identify a near duplicate. Documents are therefore compared on
    both their current text and, where available in the folder's ``documents`` table, their original text. A later
    duplicate in either version is dropped.

    Duplicate rows collapse to one, and rows with a null id are kept. Long texts are compared without truncation.
    Null and blank texts count as duplicates of each other.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    if not Location(spark, _documents_path(sf_dir)).exists():
        return drop_near_duplicates(docs)
    originals = spark.read.parquet(_documents_path(sf_dir))
    return drop_near_duplicates(
        docs, other_versions=[Version(originals, find_original_keys(docs, originals))]
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder, regardless of text length. All rows are kept; null texts stay null."""
    redacted = find_secrets(docs.select(DOCUMENT_COLUMNS)).withColumn(
        "text", redacted_text()
    )
    return _recompute_n_chars(redacted, size("secrets") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row. Return each piece with its token ids, their checksum, and its position.

    Null or empty texts yield only the end token, long texts are split into pieces, and duplicate rows are each packed.
    """
    return pack_documents(docs, Vocabulary.load(spark)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder's ``documents`` table, materializing each result in the shared folder."""
    return _apply_stages(spark.read.parquet(_documents_path(sf_dir)), STAGES, sf_dir)


@keeps_only_its_result
def _apply_stages(docs: DataFrame, stages: list, sf_dir: str) -> DataFrame:
    """Apply the stages in order, deleting each intermediate table as soon as the next one is written."""
    *upstream_stages, (_, stage) = stages
    return stage(
        docs.sparkSession,
        _apply_stages(docs, upstream_stages, sf_dir) if upstream_stages else docs,
        sf_dir,
    )


def _documents_path(folder: str) -> str:
    return f"{folder}/documents.parquet"


def _recompute_n_chars(docs: DataFrame, changed: Column) -> DataFrame:
    n_chars = when(changed, length("text").cast("long")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("folder", help="folder of documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(start_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
