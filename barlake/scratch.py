"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from barlake.filesystem import HadoopDirectory

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_temp_folder()


@cache
def _create_temp_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="barlake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return Path(temp_dir.name).as_uri()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize_to_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder``, which must not exist yet, and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame backed by a Parquet table in the shared directory.

    Besides truncating the lineage, this gives the planner accurate size statistics for broadcast decisions.
    Inside :func:`temporary_tables`, the table is deleted when the block exits.
    """
    spark = df.sparkSession
    shared_dir = shared_folder(spark)
    table_name = f"table-{uuid4().hex}"
    if cleanup := _cleanup.get():
        cleanup.callback(HadoopDirectory(spark, shared_dir).remove, table_name)
    return materialize_to_parquet(df, f"{shared_dir}/{table_name}")


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote inside the block."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield
