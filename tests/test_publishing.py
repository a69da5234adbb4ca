"""Tests that no job publishes orphan rows, loses applied events or breaks the curated layout."""

import inspect
import shutil
from collections import Counter
from contextlib import suppress
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dawnchorus.jobs import get_all_jobs
from dawnchorus.plans.publishing import CuratedRelease, EventConsistencyError
from dawnchorus.sources.releases import InvalidRowsError, Release, current_manifest
from dawnchorus.sources.schemas import BLOOM_FILTER_COLUMNS, ROW_ORDER
from tests.support import (
    feed,
    form,
    observation,
    list_published_files,
    settings,
    table,
    write_tables,
)

JOBS = get_all_jobs()
# Jobs that take an output directory and whose module can open a release of the curated tables.
WRITERS = [
    name
    for name, job in JOBS.items()
    if "output_dir" in inspect.signature(job).parameters
    and {"CuratedRelease", "apply_new_changes"} & job.__globals__.keys()
]
# These jobs update only one table from events that affect both, so they are always rejected when
# the output directory contains both tables.
SINGLE_TABLE_WRITERS = {
    "apply_changes_by_source",
    "apply_changes_observations",
    "stream_maintain_surveys",
}
VISIT = {"source_bdd": "vn01", "point_num": 1, "survey_date": date(2020, 5, 1)}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write inputs whose stored tables have invalid rows and don't derive from the landing data."""
    surveys = table(
        "id source_id_universal carre_numnat", (3, "a", 2), (2, "b", 1), (1, "b", 1)
    )
    rows = table(
        "id id_releve source_id",
        (1, 3, 1),
        (2, 1, 1),
        (3, 2, 2),
        (4, 9, 3),
        (5, None, 4),
    )
    return write_tables(
        tmp_path_factory.mktemp("source"),
        stored_surveys=[{**survey, **VISIT} for survey in surveys],
        stored_observations=[
            {**row, "source_bdd": "vn01", "vn_is_species": 1} for row in rows
        ],
        species_codes=[
            {"id": 1, "vn_id_species": 1, "code_euring": "A", "ref_tax": True}
        ],
        forms_json=[form(1, "a"), form(2, "c")],
        observations_json=[
            {**observation(n, key), "update_ts": 0} for n, key in enumerate("cac")
        ],
        landing_changes=feed(
            ("D", form(1, "a")),
            ("I", form(3, "fed")),
            ("I", observation(7, "fed", species=2)),
        ),
    )


@pytest.fixture(scope="module")
def folders(spark, source, tmp_path_factory) -> dict[str, Path]:
    output_dirs = {name: tmp_path_factory.mktemp(name) for name in ("rebuilt", "kept")}
    JOBS["full_rebuild"](spark, source, str(output_dirs["rebuilt"]))
    JOBS["apply_changes_incremental"](spark, source, str(output_dirs["kept"]))
    return output_dirs


class Published:
    """Snapshot of the published tables, read without Spark.

    Asserts that every file is sorted and has the expected Bloom filters.
    """

    def __init__(self, spark, output_dir: str):
        surveys, rows = (
            self._read(list_published_files(spark, output_dir, n), n) for n in ROW_ORDER
        )
        keys_by_id = {survey["id"]: survey["source_id_universal"] for survey in surveys}
        self.orphans = {
            row["id"] for row in rows if row["id_releve"] not in {None, *keys_by_id}
        }
        self.repeated_keys = {
            key for key, n in Counter(keys_by_id.values()).items() if n > 1
        }
        self.fed_rows = [
            keys_by_id.get(row["id_releve"]) for row in rows if row["source_id"] == 7
        ]
        self.counts_events = "last_seq" in current_manifest(spark, output_dir).progress

    @staticmethod
    def _read(files: set[str], table_name: str) -> list[dict]:
        rows = []
        for file in files:
            arrow_table = pq.read_table(file)
            order = [(key, "ascending") for key in ROW_ORDER[table_name]]
            assert arrow_table.equals(
                arrow_table.sort_by(order, null_placement="at_start")
            )
            chunks = duckdb.sql(
                f"FROM parquet_metadata('{file}') WHERE bloom_filter_length > 0"
            )
            bloom_columns = {
                column for (column,) in chunks["path_in_schema"].fetchall()
            }
            assert not len(arrow_table) or bloom_columns == set(
                BLOOM_FILTER_COLUMNS[table_name]
            )
            rows += arrow_table.to_pylist()
        return rows


@pytest.mark.parametrize("name", WRITERS)
def test_writer_is_rejected_or_preserves_references_events_and_layout(
    spark, source, folders, tmp_path, name
):
    def try_publish(baseline: str, in_place: bool) -> bool:
        output_dir = str(
            shutil.copytree(folders[baseline], tmp_path / f"{baseline} {in_place}")
        )
        before = Published(spark, output_dir)
        accepted = False
        with suppress(InvalidRowsError):
            JOBS[name](spark, [output_dir, source] if in_place else source, output_dir)
            accepted = True
        after = Published(spark, output_dir)
        assert (
            after.orphans <= before.orphans
            and after.repeated_keys <= before.repeated_keys
        )
        assert after.fed_rows == ["fed"] or not after.counts_events
        assert accepted or current_manifest(spark, output_dir).number == 1
        return accepted

    try_publish("rebuilt", in_place=False)
    can_publish = (
        try_publish("kept", False)
        or try_publish("kept", True)
        or try_publish("rebuilt", True)
    )
    assert can_publish == (name not in SINGLE_TABLE_WRITERS)


def test_cleanup_from_stale_input_cannot_drop_applied_events(
    spark, source, folders, tmp_path
):
    output_dir = str(shutil.copytree(folders["kept"], tmp_path / "out"))
    with pytest.raises(EventConsistencyError, match="name that folder first"):
        JOBS["enforce_constraints"](spark, source, output_dir)


def test_plain_release_cannot_write_curated_table(spark, tmp_path):
    with pytest.raises(TypeError, match="CuratedRelease"), Release(
        spark, str(tmp_path)
    ) as release:
        release.write("stored_surveys", spark.range(1))


def lose_a_survey(release: CuratedRelease) -> None:
    surveys = release.surveys
    surveys.edit(surveys.select(surveys.rows.filter("id = 1")))


def add_to_a_dangling_id(release: CuratedRelease) -> None:
    release.observations.edit(
        added=release.spark.sql("SELECT 99 AS id, 9 AS id_releve")
    )


def repeat_a_key(release: CuratedRelease) -> None:
    release.surveys.edit(
        added=release.spark.sql("SELECT 99 AS id, 'fed' AS source_id_universal")
    )


@pytest.mark.parametrize("mistake", [lose_a_survey, add_to_a_dangling_id, repeat_a_key])
def test_release_enforces_constraints_when_job_skips_validation(
    spark, folders, tmp_path, mistake
):
    output_dir = str(shutil.copytree(folders["kept"], tmp_path / "out"))
    with pytest.raises(InvalidRowsError, match="reference|unique"):
        with CuratedRelease(spark, output_dir, output_dir) as release:
            mistake(release)
    assert current_manifest(spark, output_dir).number == 1


def test_table_from_another_source_is_validated_without_added_rows(
    spark, folders, tmp_path
):
    output_dir = str(shutil.copytree(folders["rebuilt"], tmp_path / "out"))
    input_dir = write_tables(
        tmp_path / "in", stored_observations=[{"id": 1, "id_releve": -1}]
    )
    with pytest.raises(InvalidRowsError, match="reference"):
        with CuratedRelease(spark, input_dir, output_dir) as release:
            release.observations.edit()


@pytest.fixture(scope="module")
def laid_out(spark, tmp_path_factory) -> tuple[str, Path]:
    """Publish tables of eight files each, with one defect for each job below to repair."""
    surveys = [
        {"id": n, "source_id_universal": f"k{n}", "carre_numnat": max(n, 1), **VISIT}
        for n in range(400)
    ]
    surveys[3]["type_eps"] = "misspelt"
    observations = [
        {
            "id": n,
            "id_releve": n % 400,
            "source_bdd": "vn01",
            "source_id": max(n, 1),
            "nombre": n,
        }
        for n in range(2_000)
    ]
    observations[5]["vn_is_species"] = 1
    input_dir = tmp_path_factory.mktemp("source")
    output_dir = tmp_path_factory.mktemp("laid_out")
    write_tables(
        input_dir,
        stored_surveys=surveys,
        stored_observations=observations,
        species_codes=[
            {"id": 1, "vn_id_species": 1, "code_euring": "A", "ref_tax": True}
        ],
        observations_json=[{**observation(1, "k1"), "update_ts": 0}],
        landing_changes=feed(("D", form(1, "k7"))),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        JOBS["compact_curated_tables"](spark, str(input_dir), str(output_dir))
    return str(input_dir), output_dir


@pytest.mark.parametrize(
    ("name", "rewritten", "rows_left"),
    [
        ("repair_update_ts", [0, 1], 2_000),
        ("recode_species", [0, 1], 2_000),
        ("remove_piled_up_rows", [0, 1], 1_999),
        ("cascade_form_deletes", [1, 1], 1_995),
        ("enforce_constraints", [1, 1], 1_995),
        ("retire_duplicate_surveys", [1, 1], 1_995),
    ],
)
def test_repair_without_broadcast_rewrites_one_file_and_preserves_survey_clustering(
    spark, laid_out, tmp_path, as_if_huge, name, rewritten, rows_left
):
    input_dir = laid_out[0]
    output_dir = str(shutil.copytree(laid_out[1], tmp_path / "out"))
    files_before = [
        list_published_files(spark, output_dir, table_name) for table_name in ROW_ORDER
    ]
    JOBS[name](spark, [output_dir, input_dir], output_dir)
    files_after = [
        list_published_files(spark, output_dir, table_name) for table_name in ROW_ORDER
    ]
    assert [len(old - new) for old, new in zip(files_before, files_after)] == rewritten
    assert not Published(spark, output_dir).orphans

    keys_df = spark.read.parquet(*files_after[1]).select(
        F.struct("id_releve", "id").alias("place")
    )
    file_stats = keys_df.groupBy(F.input_file_name()).agg(
        F.min("place"), F.max("place"), F.count("*")
    )
    file_stats = sorted(stats[1:] for stats in file_stats.collect())
    assert all(
        previous[1] < current[0]
        for previous, current in zip(file_stats, file_stats[1:])
    )
    assert sum(stats[2] for stats in file_stats) == rows_left
