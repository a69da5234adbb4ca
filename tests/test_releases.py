"""Tests for publishing, quarantine, scratch storage and input readers."""

import os
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest

from dawnchorus.sources.releases import (
    InvalidRowsError,
    Release,
    current_manifest,
    read_versions,
)
from dawnchorus.sources.scratch import scratch_scope, stage
from dawnchorus.sources.tables import read_table
from dawnchorus.sources.text_files import read_csv, write_csv
from tests.support import assert_same_rows


def test_rerun_replaces_written_tables_and_preserves_others(spark, tmp_path):
    output_dir = str(tmp_path)
    with Release(spark, output_dir) as release:
        release.write("kept", spark.range(1))
    for row_count in range(2, 7):
        with Release(spark, output_dir) as release:
            release.write("replaced", spark.range(row_count))
        assert current_manifest(spark, output_dir).number == row_count
    assert read_table(spark, output_dir, "kept").count() == 1
    assert read_table(spark, output_dir, "replaced").count() == 6
    assert read_versions(spark, output_dir, "kept").count() == 1
    assert read_versions(spark, output_dir, "replaced").count() == 2 + 3 + 4 + 5 + 6


def test_failed_write_publishes_no_tables(spark, tmp_path):
    output_dir = str(tmp_path)
    with Release(spark, output_dir) as release:
        release.write("first", spark.range(1))
    with pytest.raises(Exception, match="broken"), Release(
        spark, output_dir
    ) as release:
        release.start_writing(
            "second", spark.range(1).selectExpr("int(raise_error('broken')) AS id")
        )
        release.write("first", spark.range(2))
    assert read_table(spark, output_dir, "first").count() == 1
    with pytest.raises(FileNotFoundError):
        read_table(spark, output_dir, "second")


def test_concurrent_releases_reject_second_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), Release(spark, str(tmp_path)) as slow_release:
        slow_release.write("table", spark.range(1))
        with Release(spark, str(tmp_path)) as fast_release:
            fast_release.write("table", spark.range(2))
    assert read_table(spark, str(tmp_path), "table").count() == 2


def test_strict_release_fails_only_when_rows_are_quarantined(spark, tmp_path):
    with Release(spark, str(tmp_path), strict=True) as release:
        release.quarantine("rejected", spark.range(0))
    with pytest.raises(InvalidRowsError), Release(
        spark, str(tmp_path), strict=True
    ) as release:
        release.quarantine("rejected", spark.range(1))
    assert current_manifest(spark, str(tmp_path)).number == 1


def test_scratch_scope_cleans_up_only_its_own_staged_files(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scoped_file.is_relative_to(os.path.abspath(urlparse(checkpoint_dir).path))


def test_read_table_uses_first_source_containing_table(spark, sample):
    overrides = {"portals": spark.createDataFrame([("mine",)], "name_source string")}
    assert_same_rows(
        read_table(spark, [overrides, sample], "portals"),
        [{"name_source": "mine", "last_ts": None}],
    )
    assert_same_rows(
        read_table(spark, [overrides, sample], "code_lists"),
        read_table(spark, sample, "code_lists"),
    )


def test_reads_lookup_table_from_csv(spark, tmp_path):
    header = "id,code_euring,num_euring,taxref_cd_nom,vn_id_species,ref_tax"
    (tmp_path / "species_codes.csv").write_text(
        f'{header}\n1,"É,""A""",,3,4,true\n2,"",,,,\n', "utf-8"
    )
    expected = [
        {"id": 1, "code_euring": 'É,"A"', "ref_tax": True},
        {"id": 2, "code_euring": "", "ref_tax": None},
    ]
    assert_same_rows(read_table(spark, str(tmp_path), "species_codes"), expected)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "\0", "\ufeff", "é"]
    texts = [
        None,
        *(
            "".join(chars)
            for size in range(4)
            for chars in product(special_chars, repeat=size)
        ),
    ]
    schema = "id int, middle string, last string, year int"
    df = spark.createDataFrame(
        [(n, text, text, n % 2) for n, text in enumerate(texts)], schema
    )
    write_csv(df, str(tmp_path / "csv"), folder_per="year")
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), schema), df)
