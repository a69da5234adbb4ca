"""Publish all tables of a run atomically.

A run writes plain files to a new folder in ``<output>/data``, then commits by writing a numbered
manifest to ``<output>/releases``. Readers use the latest manifest, so a rerun replaces the tables
atomically, an interrupted run changes nothing, and a job can read from its own output folder.
A table can also retain files from earlier runs, which are then listed in the manifest.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import asdict, dataclass, field
from typing import Self
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dawnchorus.sources import storage
from dawnchorus.sources.schemas import ROW_ORDER
from dawnchorus.sources.scratch import scratch_folder, write_parquet

_log = logging.getLogger(__name__)


class InvalidRowsError(ValueError):
    """The input contains rows that the job must reject. Nothing was published."""


@dataclass(frozen=True)
class Manifest:
    """The contents of an output folder as of one release. Number 0 represents an empty folder."""

    number: int = 0
    paths: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)
    kept: dict[str, list[str]] = field(default_factory=dict)

    def locations(self, folder: str, name: str) -> list[str]:
        """Return a table's latest data folder, followed by paths retained from earlier runs."""
        paths = [self.paths[name], *self.kept.get(name, [])]
        return [path if ":/" in path else f"{folder}/{path}" for path in paths]


def _manifest_path(folder: str, number: int) -> str:
    return f"{folder}/releases/{number:08d}.json"


def iter_manifests(spark: SparkSession, folder: str) -> Iterator[Manifest]:
    """Yield the manifests of an output folder, newest first."""

    def is_missing(number: int) -> bool:
        return not storage.exists(spark, _manifest_path(folder, number))

    # Numbers are contiguous, so exponential search finds the latest without listing the folder.
    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    for number in range(
        bisect_left(range(1, upper_bound), True, key=is_missing), 0, -1
    ):
        yield Manifest(
            **json.loads(storage.read_text(spark, _manifest_path(folder, number)))
        )


def current_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Return the latest manifest of an output folder, or an empty one if there is none."""
    return next(iter_manifests(spark, folder), Manifest())


def read_versions(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's rows across all releases.

    Use this for tables where each run writes only its own rows, such as a stream's rejected
    events.
    """
    manifests = [
        manifest for manifest in iter_manifests(spark, folder) if name in manifest.paths
    ]
    if not manifests:
        raise FileNotFoundError(f"No table {name} was published in {folder}")
    paths = sorted({f"{folder}/{manifest.paths[name]}" for manifest in manifests})
    return spark.read.schema(manifests[0].schemas[name]).parquet(*paths)


class Release:
    """Context manager that publishes a run's tables when it exits without an error.

    Tables and ``progress`` values that the run does not set carry over from the previous release.
    Without an ``output_dir``, tables are written to scratch space. A ``strict`` release fails if
    any rows were quarantined.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, strict: bool = False
    ):
        self.spark = spark
        self.folder = output_dir or scratch_folder(spark)
        self.previous = current_manifest(spark, self.folder)
        self.progress = dict(self.previous.progress)
        self._strict = strict
        self._number = self.previous.number + 1
        self._run = f"data/{self._number:08d}-{uuid4().hex[:12]}"
        self._paths = dict(self.previous.paths)
        self._schemas = dict(self.previous.schemas)
        self._kept = dict(self.previous.kept)
        self._pool = ThreadPoolExecutor(max_workers=16)
        self._steps: list[Future] = []
        self._quarantines: dict[str, Future[DataFrame]] = {}

    def _enter(
        self,
        name: str,
        df: DataFrame,
        kept_files: Sequence[str],
        file_format: str = "parquet",
    ) -> str:
        self._paths[name] = f"{self._run}/{name}.{file_format}"
        self._schemas[name] = ", ".join(
            f"{column} {dtype}" for column, dtype in df.dtypes
        )
        self._kept.pop(name, None)
        if kept_files:
            root = storage.qualify_path(self.spark, self.folder)
            self._kept[name] = [file.removeprefix(f"{root}/") for file in kept_files]
        return f"{self.folder}/{self._paths[name]}"

    def add(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        kept_files: Sequence[str] = (),
    ) -> str:
        """Register a table in the release and return the new folder it must be written to."""
        if name in ROW_ORDER:
            raise TypeError(
                f"{name} is published through the tables of a CuratedRelease"
            )
        return self._enter(name, df, kept_files, file_format)

    def write(
        self, name: str, df: DataFrame, kept_files: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` and read it back. The table consists of these rows plus ``kept_files``."""
        return write_parquet(df, self.add(name, df, kept_files=kept_files))

    def drop(self, *names: str) -> None:
        """Remove tables from this and later releases without deleting their files."""
        for name in names:
            for entries in (self._paths, self._schemas, self._kept):
                entries.pop(name, None)

    def start[T](self, step: Callable[..., T], *args) -> Future[T]:
        """Run a step in a background thread. The release waits for it and fails if it fails."""
        run_in_context = inheritable_thread_target(self.spark)(copy_context().run)
        future = self._pool.submit(run_in_context, step, *args)
        self._steps.append(future)
        return future

    def start_writing(self, name: str, df: DataFrame) -> Future[DataFrame]:
        """Write a table asynchronously."""
        return self.start(write_parquet, df, self.add(name, df))

    def quarantine(self, name: str, rejected: DataFrame) -> None:
        """Write rejected input rows to a separate quarantine table."""
        self._quarantines[name] = self.start_writing(name, rejected)

    def _await_steps(self) -> None:
        # A step may submit more steps, which are appended to the list during iteration.
        for step in self._steps:
            step.exception()

    def _verify(self) -> None:
        """Validate the written tables, raising an error to block publication."""
        for name, rejected in self._quarantines.items():
            if self._strict and not rejected.result().isEmpty():
                raise InvalidRowsError(
                    f"Invalid input, see {self.folder}/{self._paths[name]}"
                )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._await_steps()
        self._pool.shutdown()
        if error_type is not None:
            return
        for step in self._steps:
            step.result()
        self._verify()
        manifest = Manifest(
            self._number, self._paths, self._schemas, self.progress, self._kept
        )
        manifest_path = _manifest_path(self.folder, self._number)
        storage.create_text(
            self.spark, manifest_path, json.dumps(asdict(manifest), indent=2)
        )
        written = [
            name for name, path in self._paths.items() if path.startswith(self._run)
        ]
        _log.info(
            "Published %s with %s", manifest_path, ", ".join(written) or "no new tables"
        )
