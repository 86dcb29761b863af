"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from grantwatch.session import session_defaults
from grantwatch.sources.files import HadoopFileSystem

_EAGER_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_current_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="grantwatch-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current scratch scope, or under the shared directory if no scope is active."""
    return f"{_current_scratch_scope.get() or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a dedicated scratch directory, and delete it on exit."""
    shared_dir = get_shared_dir(spark)
    with HadoopFileSystem(spark, shared_dir).temporary_folder(
        shared_dir
    ) as scratch_dir:
        token = _current_scratch_scope.set(scratch_dir)
        try:
            yield
        finally:
            _current_scratch_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate their lineage.

    Parquet is used rather than ``checkpoint()`` because later scans can prune columns, and because Spark
    then plans with the actual size instead of an estimate that compounds with every iteration.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregates over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        )
    )
    return materialized_df, observation.get


@contextmanager
def interim_results(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`scratch_scope` for one job phase, and yield a :func:`materialize` for results that must outlive it.

    Within the scope, Spark deletes shuffle files as soon as each query ends rather than at a later garbage collection.
    """
    outer_context = copy_context()
    with session_defaults(spark, _EAGER_SHUFFLE_CLEANUP_SETTINGS), scratch_scope(spark):
        yield partial(outer_context.run, materialize)
