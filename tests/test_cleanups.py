"""Test which rows the cleanup jobs keep, reassign and quarantine, against hand-written results."""

from datetime import date

import pytest

from dawnchorus.plans.maintenance import cleanups, merged_copy
from dawnchorus.sources.releases import InvalidRowsError
from dawnchorus.sources.tables import read_curated, read_table
from tests.support import assert_same_rows, observation, table, write_tables


def read_sorted_ids(spark, data_dir: str, table_name: str) -> list[int]:
    return sorted(row.id for row in read_table(spark, data_dir, table_name).collect())


def test_enforce_constraints_merges_duplicate_surveys_and_rejects_invalid_rows(
    spark, tmp_path
):
    surveys = table(
        "id source_id_universal type_eps",
        (1, "k", "point"),
        (2, "k", "Point"),
        (3, "k", None),
        (4, "lone", "x" * 21),
        (5, None, None),
    )
    rows = table(
        "id id_releve codesp_euring",
        (1, 1, "A"),
        (2, 4, "A"),
        (3, 9, "A" * 11),
        (4, None, None),
    )
    input_dir = write_tables(
        tmp_path / "in", stored_surveys=surveys, stored_observations=rows
    )
    output_dir = f"{tmp_path}/out"
    expected = table(
        "table_name id outcome rule_name survey_id",
        ("stored_surveys", 1, "merged", None, 2),
        ("stored_surveys", 2, "kept", None, 2),
        ("stored_surveys", 3, "merged", None, 2),
        ("stored_surveys", 4, "rejected", "length", None),
        ("stored_surveys", 5, "kept", None, 5),
        ("stored_observations", 1, "moved", None, 2),
        ("stored_observations", 2, "rejected", "reference", None),
        ("stored_observations", 3, "rejected", "length", None),
        ("stored_observations", 4, "kept", None, None),
    )
    with pytest.raises(InvalidRowsError):
        cleanups.enforce_constraints(spark, input_dir, output_dir, strict=True)
    assert_same_rows(
        cleanups.enforce_constraints(spark, input_dir, output_dir), expected
    )
    assert read_sorted_ids(spark, output_dir, "rejected_stored_surveys") == [1, 3, 4]
    assert read_sorted_ids(spark, output_dir, "rejected_stored_observations") == [2, 3]
    rerun_df = cleanups.enforce_constraints(spark, output_dir, strict=True)
    assert_same_rows(
        rerun_df, table("survey_id outcome", *[(n, "kept") for n in (2, 5, 2, None)])
    )


def test_removes_surplus_rows_only_for_valid_landed_observations(spark, tmp_path):
    raw_rows = [
        observation(1, "k", details=[{"count": 1}] * 2),
        observation(2, "k", details=[]),
        observation(3, "k", count="many"),
        observation(4, None),
    ]
    rows = [{"id": n, "source_bdd": "vn01", "source_id": n // 3} for n in range(15)]
    input_dir = write_tables(
        tmp_path / "in", observations_json=raw_rows, stored_observations=rows
    )
    output_dir = f"{tmp_path}/out"
    remaining_df = cleanups.remove_piled_up_rows(spark, input_dir, output_dir)
    assert_same_rows(remaining_df, [row for row in rows if row["id"] not in (3, 6, 7)])
    assert read_sorted_ids(spark, output_dir, "piled_up_rows") == [3, 6, 7]
    assert_same_rows(
        cleanups.remove_piled_up_rows(spark, [output_dir, input_dir]), remaining_df
    )


def test_survey_deduplication_keeps_max_count_per_species(spark, tmp_path):
    visit = {"carre_numnat": 1, "point_num": 1, "survey_date": date(2020, 5, 1)}
    surveys = [
        {"id": n, "source_bdd": s, **visit}
        for n, s in enumerate(["vn01", "vn02", "paper"])
    ]
    rows = table(
        "id id_releve codesp_euring vn_is_species nombre",
        *[(0, 0, "A", 1, 3), (1, 1, "A", 2, 2), (2, 1, "A", 2, 2), (3, 1, "A", 2, -9)],
        *[
            (4, 0, None, 7, 1),
            (5, 1, None, 7, 1),
            (6, 1, None, None, None),
            (7, 2, "A", 1, 1),
        ],
    )
    input_dir = write_tables(
        tmp_path / "in", stored_surveys=surveys, stored_observations=rows
    )
    output_dir = f"{tmp_path}/out"
    reassigned = [(n, 0, 1) for n in (1, 2, 3, 6)]
    expected = table("id id_releve old_releve", *reassigned, (4, 0, 0), (7, 2, 2))
    assert_same_rows(
        cleanups.retire_duplicate_surveys(spark, input_dir, output_dir), expected
    )
    assert_same_rows(
        read_table(spark, output_dir, "retired_surveys"), [{"id": 1, "survivor_id": 0}]
    )
    assert read_sorted_ids(spark, output_dir, "retired_observations") == [0, 5]
    assert read_sorted_ids(spark, output_dir, "stored_surveys") == [0, 2]
    assert cleanups.retire_duplicate_surveys(spark, output_dir).count() == len(expected)


def test_recode_species_never_overwrites_code_with_null(spark, tmp_path):
    entries = (1, 1, "X", False), (2, 1, "A", True), (3, 1, "Y", True)
    crosswalk = table("id vn_id_species code_euring ref_tax", *entries)
    cases = [
        (None, "B", "B", "no_portal_id"),
        (2, "B", "B", "unmapped"),
        (1, None, "A", "filled"),
    ]
    cases += [(1, "a", "A", "changed"), (1, "A", "A", "same")]
    rows = table("vn_is_species codesp_euring", *[case[:2] for case in cases])
    input_dir = write_tables(
        tmp_path, stored_observations=rows, species_codes=crosswalk
    )
    expected = table("vn_is_species old_code codesp_euring outcome", *cases)
    assert_same_rows(cleanups.recode_species(spark, input_dir), expected)


def test_compaction_preserves_rows_and_references_no_old_files(
    spark, awkward, tmp_path
):
    cleanups.compact_curated_tables(spark, awkward, str(tmp_path))
    for before, after in zip(
        read_curated(spark, awkward), read_curated(spark, str(tmp_path))
    ):
        assert_same_rows(after, before)
        assert all(tmp_path.name in file for file in after.inputFiles())


def test_resync_quarantines_orphans_and_duplicates_and_is_idempotent(spark, tmp_path):
    columns = "source_name source_id_data place"
    portal_rows = [
        ("vn01", *row) for row in [(1, "b"), (1, "b"), (1, None), (9, ""), (None, "")]
    ]
    other_source_rows = [("paper", 1, "c"), ("paper", 1, "c"), (None, 2, "d")]
    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    write_tables(
        tmp_path / "in",
        observations_json=[observation(1, "k"), observation(2, None, count="many")],
        merged_observations=table(columns, *portal_rows, *other_source_rows),
    )
    expected = [(*portal_rows[0], "kept"), ("vn01", 2, None, "added")]
    expected += [(*row, "other_source") for row in other_source_rows]
    first_run_df = merged_copy.resync_merged_copy(spark, input_dir, output_dir)
    assert_same_rows(first_run_df, table(f"{columns} outcome", *expected))
    removed = [
        (*row, "repeated" if row[1] == 1 else "stray") for row in portal_rows[1:]
    ]
    removed_df = read_table(spark, output_dir, "removed_merged_rows")
    assert_same_rows(removed_df, table(f"{columns} reason", *removed))
    rerun_df = merged_copy.resync_merged_copy(
        spark, [output_dir, input_dir], output_dir
    )
    assert_same_rows(rerun_df, first_run_df.replace("added", "kept", "outcome"))
    assert read_table(spark, output_dir, "removed_merged_rows").isEmpty()
