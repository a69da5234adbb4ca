"""Test report behavior that the cross-check SQL queries cannot cover."""

import math
from collections import Counter
from pathlib import Path

from dawnchorus.crosscheck import with_shared_ctes
from dawnchorus.plans.audits import extracts, integrity, protocols
from dawnchorus.plans.ecology.exports import export_survey_records
from dawnchorus.plans.sql_functions import register_sql_functions
from dawnchorus.sources.tables import read_table, table_path
from tests.support import (
    assert_same_rows,
    form,
    observation,
    query,
    rows_of,
    write_tables,
)


def test_sample_links_match_source_pairs_and_are_capped_at_ten(spark, tables):
    pairs = query(
        tables,
        with_shared_ctes(
            """SELECT 'https://portal.example/obs?uid=' || id_universal AS link, has_protocol
               FROM forms f JOIN observations USING (form_key)
               WHERE protocol_name LIKE 'STOC_EPS' AND survey_date > '2021-01-01'
                 AND f.site IN (SELECT name_source FROM portals)"""
        ),
    )
    cases = [
        (True, "has_protocol", "obs_with_protocol_data"),
        (False, "hasno_protocol", "obs_without_protocol_data"),
    ]
    for row in rows_of(protocols.protocol_coverage(spark, tables)):
        for has_protocol, count_column, sample_column in cases:
            links = row[sample_column] or []
            assert row[sample_column] != [] and len(links) == min(10, row[count_column])
            assert Counter(links) <= Counter(
                pair["link"] for pair in pairs if pair["has_protocol"] is has_protocol
            )
            prefixes = {link and link.split("=")[1].split("_")[0] for link in links}
            assert prefixes <= {row["id_prefix"]}


def test_preview_returns_same_source_rows_regardless_of_partitioning(spark, awkward):
    surveys = read_table(spark, awkward, "stored_surveys")
    preview, repartitioned_preview = (
        rows_of(extracts.preview_table(spark, source, table="stored_surveys", count=7))
        for source in (awkward, {"stored_surveys": surveys.repartition(5)})
    )
    assert preview == repartitioned_preview and len(preview) == 7
    assert_same_rows(
        preview, surveys.filter(surveys.id.isin([row["id"] for row in preview]))
    )


def test_null_and_duplicate_ids_are_reported(spark, tmp_path):
    folder = write_tables(
        tmp_path, stored_surveys=[{"id": 1}, {"id": 1}], grid_squares=[{"id": None}]
    )
    assert sorted(integrity.check_constraints(spark, folder).collect()) == [
        ("grid_squares", None, "id", "filled"),
        ("stored_surveys", 1, "id", "unique"),
    ]


def test_point_in_polygon_handles_disjoint_rings_and_non_finite_coordinates(
    spark, tmp_path
):
    def make_triangle(west: float, east: float) -> list[dict]:
        return [
            {"x": x, "y": y} for x, y in [(west, 0), (east, 0), (east, 9), (west, 0)]
        ]

    squares = [
        {"id": 1, "numnat": 1, "geom": [make_triangle(0, 9), make_triangle(500, 509)]},
        {"id": 2, "numnat": 2, "geom": [make_triangle(900, math.inf)]},
    ]
    status_by_x = {
        0: "undeclared",
        505: "undeclared",
        250: "off_grid",
        math.nan: "off_grid",
    }
    surveys = [{"id": n, "geom": {"x": x, "y": 0}} for n, x in enumerate(status_by_x)]
    folder = write_tables(tmp_path, grid_squares=squares, stored_surveys=surveys)
    actual = sorted(integrity.surveys_in_squares(spark, folder).collect())
    assert [row.status for row in actual] == list(status_by_x.values())


def test_lookup_functions_are_callable_from_sql(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        forms_json=[form(1, "k1")],
        stored_surveys=[{"id": 9, "source_id_universal": "k1"}],
        code_lists=[{"id": 4, "code_vn": "E1_1", "principal": "E", "libelle": "near"}],
        species_codes=[
            {"id": 1, "vn_id_species": 5, "code_euring": "AAA", "ref_tax": True}
        ],
        dem_tiles=[
            {
                "rid": 1,
                "tile_col": -1,
                "tile_row": 0,
                "cells": [n + 0.5 for n in range(1024)],
            }
        ],
    )
    register_sql_functions(spark, folder)
    expected = {
        """form_key_json('{"id_form_universal": "k1"}')""": '"k1"',
        """form_protocol_json('{"protocol": {"protocol_name": null}}')""": "null",
        "code_field('principal', 'E1_1')": "E",
        "code_field('id', 'E1_1')": "4",
        "code_field('code', 'unknown')": None,
        "distance_label('E1_1')": "near",
        "species_code(5)": "AAA",
        "altitude_at(named_struct('x', -1, 'y', 7199949))": 64,
        "survey_id('k1')": 9,
        "form_has_protocol('k1', 'stoc%')": True,
        "form_has_protocol('k1', 'STOC_SITES')": False,
        "form_has_protocol('k_', '%')": None,
    }
    assert list(spark.sql(f"SELECT {', '.join(expected)}").first()) == list(
        expected.values()
    )


def test_export_is_partitioned_by_year_and_overwritten_on_rerun(
    spark, awkward, sample, tmp_path
):
    export_survey_records(spark, sample, str(tmp_path))
    records = rows_of(export_survey_records(spark, awkward, str(tmp_path)))
    files = list(
        Path(table_path(spark, str(tmp_path), "survey_records")).glob("*/*.csv")
    )
    assert {file.parent.name for file in files} == {
        f"survey_year={row['survey_year']}" for row in records
    }
    assert all(
        file.read_text("utf-8").startswith("id_releve,codesp_euring,") for file in files
    )
    assert_same_rows(read_table(spark, str(tmp_path), "survey_records"), records)
