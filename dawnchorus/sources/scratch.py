"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage, fixes generated numbers for good and
gives later steps its true size and column pruning. A cache offers none of that.
"""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dawnchorus.sources.storage import TemporaryFolder

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
# No _SUCCESS marker is needed: a folder is read only after its write ends or a manifest lists it.
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dawnchorus-"))
    return sc.getCheckpointDir()


@cache
def _session_folder(spark: SparkSession, shared_folder: str) -> TemporaryFolder:
    return TemporaryFolder(spark, shared_folder, "dawnchorus")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application ends."""
    parent = _scope.get() or _session_folder(spark, _shared_folder(spark))
    return f"{parent.path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so that streams do not accumulate it."""
    folder = TemporaryFolder(spark, _shared_folder(spark), "dawnchorus")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def write_parquet(
    rows: DataFrame, path: str, options: Mapping | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and return a DataFrame that reads them back."""
    rows.write.options(**_NO_SUCCESS_MARKER, **options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch folder for reuse by several downstream steps."""
    return write_parquet(rows, scratch_folder(rows.sparkSession))


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``rows`` and return the staged DataFrame and its row count."""
    staged_df = stage(rows)
    return staged_df, staged_df.count()


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    """Apply ``step`` until it returns None, staging each state, and return the final staged state.

    Each state, and any data staged by the step, is deleted as soon as the next state is written.
    """
    spark = state.sparkSession
    result_path = scratch_folder(state.sparkSession)
    state_folders: list[TemporaryFolder] = []

    def checkpoint_state(rows: DataFrame) -> DataFrame:
        state_folders.append(
            TemporaryFolder(spark, _shared_folder(spark), "dawnchorus")
        )
        return write_parquet(rows, f"{state_folders[-1].path}/state")

    try:
        state = checkpoint_state(state)
        while True:
            with scratch_scope(spark):
                if (next_state := step(state)) is None:
                    return write_parquet(state, result_path)
                state = checkpoint_state(next_state)
            state_folders.pop(0).remove()
    finally:
        for folder in state_folders:
            folder.remove()
