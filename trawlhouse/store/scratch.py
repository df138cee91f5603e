"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts lineage, can be read column by column and has a
known size, so Spark broadcasts it only if it really is below the broadcast threshold.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from trawlhouse.errors import TrawlhouseError
from trawlhouse.store.files import TemporaryFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise TrawlhouseError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="trawlhouse-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a folder that lasts as long as the enclosing ``scratch_scope``, or else the application."""
    folder = TemporaryFolder(spark, get_shared_root(spark), label)
    if (made := _scope.get()) is not None:
        made.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Discard the scratch folders made inside the block when it ends."""
    made: list[TemporaryFolder] = []
    token = _scope.set(made)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in made:
            folder.discard()


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop the shuffle files of each action in the block when it ends, not at some later clean-up."""
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, before)


def materialize(
    frame: DataFrame,
    label: str,
    partition_by: str | None = None,
    row_group_bytes: int | None = None,
) -> DataFrame:
    """Compute ``frame`` once into a scratch table and return that table.

    A reader holds thousands of rows at a time, but no more than a row group; give very wide rows small ones.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    frame.write.options(**options).parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Make an operator of many steps return a scratch table and leave nothing else on disk.

    Spark drops each step's shuffle files as soon as the step ends, and the operator's other scratch tables
    are discarded when it returns. Its first argument must be a DataFrame.
    """

    @wraps(operator)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        path = f"{create_scratch_folder(spark, operator.__name__.strip('_'))}/rows"
        with dropping_shuffles(spark), scratch_scope():
            result = operator(rows, *arguments, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
