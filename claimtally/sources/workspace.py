"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from claimtally.functions.expressions import alias_exprs
from claimtally.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SaveFn = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session without separate executors may leave it unset. It gets a folder that goes when Python exits.
    """
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_process_temp_dir().name


def resolve_job_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a job's table directory: ``name`` under ``output_dir`` if given, otherwise a new scratch path."""
    return f"{output_dir}/{name}" if output_dir else _new_scratch_path(spark, name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back. Use for tables that a job's result depends on.

    Unlike a checkpoint, the Parquet table gives the optimizer accurate size statistics and supports column pruning.
    """
    return _written(rows, _new_scratch_path(rows.sparkSession, "stage"))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function like :func:`materialize` whose tables are deleted on context exit."""
    with scratch_folder(spark) as location:
        yield lambda rows: _written(rows, f"{location}/{uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory under the checkpoint directory and delete it on context exit."""
    temp_dir = TemporaryFolder(spark, f"{get_checkpoint_dir(spark)}/claimtally")
    try:
        yield temp_dir.location
    finally:
        temp_dir.remove()


def save_with_metrics(
    rows: DataFrame, save: SaveFn, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Save ``rows`` and collect SQL aggregates as observed metrics in the same Spark job."""
    observation = Observation()
    saved_df = save(rows.observe(observation, *alias_exprs(**aggregates)))
    return saved_df, observation.get


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="claimtally-", ignore_cleanup_errors=True)


def _new_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{get_checkpoint_dir(spark)}/claimtally/{label}-{uuid4().hex}"


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
