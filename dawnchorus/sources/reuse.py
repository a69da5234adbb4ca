"""Reuse the output of earlier runs in the same folder to avoid recomputing it.

Only files written to the output folder are reused, so it never depends on input files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from dawnchorus.sources import storage
from dawnchorus.sources.releases import Release
from dawnchorus.sources.tables import Snapshot, read_snapshot, read_table


class PartialRewrite:
    """A copy-on-write table update that reuses files with no outdated rows.

    ``filter_outdated`` takes rows with a ``file`` column and returns those to update or delete.
    Files that contain such a row or are outside the output folder are ``touched``; the rest are
    ``kept``.
    """

    def __init__(
        self,
        release: Release,
        name: str,
        found: Snapshot,
        filter_outdated: Callable[[DataFrame], DataFrame],
    ):
        output_dir = storage.qualify_path(release.spark, release.folder)
        kept_files = {
            file for file in found.files or () if file.startswith(f"{output_dir}/data/")
        }
        if kept_files:
            kept_files -= found.files_of(
                filter_outdated(found.part(kept_files).located())
            )
        self._release, self._name = release, name
        self.touched = found.part(found.files - kept_files) if kept_files else found
        self.kept = found.part(kept_files)

    def _is_published(self) -> bool:
        release, name = self._release, self._name
        if name not in release.previous.paths:
            return False
        return (
            read_snapshot(release.spark, release.folder, name).files == self.kept.files
        )

    def write(self, df: DataFrame) -> DataFrame:
        """Replace the touched files with ``df`` and return the written rows.

        Skips the write if the published table would not change, to avoid adding an empty file.
        """
        if self._is_published() and df.isEmpty():
            return df
        return self._release.write(self._name, df, sorted(self.kept.files))


def get_or_derive_table(
    release: Release,
    name: str,
    source: Snapshot,
    derive: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``derive(source.rows)``, cached in the output folder until a source file changes."""
    if source.files is None:
        return derive(source.rows)
    fingerprint = storage.fingerprint_files(release.spark, source.files)
    if release.previous.progress.get(f"{name}_source") == fingerprint:
        return read_table(release.spark, release.folder, name)
    release.progress[f"{name}_source"] = fingerprint
    return release.write(name, derive(source.rows))
