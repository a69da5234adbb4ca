"""Job tests on small inputs with hand-computed results. All people and payloads are synthetic."""

import json
import math
import os
from datetime import date, datetime

import pytest

from dawnchorus.jobs import get_all_jobs
from dawnchorus.sources.releases import current_manifest
from dawnchorus.sources.schemas import HABITAT_SLOTS, WEATHER_SLOTS
from dawnchorus.sources.tables import read_table
from tests.support import assert_same_rows, feed, form, observation, table, write_tables

JOBS = get_all_jobs()
ZONED, STRICT = (
    sorted(
        {name for name, job in JOBS.items() if option in job.__annotations__}
        - {excluded_job}
    )
    for option, excluded_job in [
        ("zone", "repair_date_place"),
        ("strict", "enforce_constraints"),
    ]
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables, with all other tables empty."""
    return lambda job, **tables: JOBS[job](
        spark, write_tables(tmp_path / job, **tables)
    )


def test_load_surveys_maps_all_columns(run):
    slots = [*WEATHER_SLOTS.values(), *HABITAT_SLOTS.values()]
    protocol = {"site_code": " 0421", "sequence_number": 7, "visit_number": "02"}
    protocol |= {slot: slot for slot in slots[:4]} | {"stoc_transport": None}
    protocol["habitat"] = {slot: slot for slot in slots[4:]}
    header = {
        "@uid": "5",
        "date_start": "2021-04-20",
        "time_start": "6:05",
        "lon": 3,
        "lat": 46.5,
    }
    account = json.dumps({"id_universal": "5", "name": "Wren", "surname": "Jo"})
    surveys_df = run(
        "load_surveys",
        forms_json=[form(1, "k", "vn02", protocol, **header), form(9, "k", "vn01")],
        code_lists=[
            {"id": n, "code_vn": slot, "code": str(n)} for n, slot in enumerate(slots)
        ],
        observers_json=[{"item": account}],
        dem_tiles=[
            {"rid": row, "tile_col": 437, "tile_row": row, "cells": [212.5] * 1024}
            for row in (374, 375)
        ],
    )
    expected = {
        **{
            "source_id_universal": "k",
            "survey_date": date(2021, 4, 20),
            "heure": "06:05:00",
        },
        **{
            "observateur": "Wren Jo",
            "carre_numnat": 421,
            "point_num": 7,
            "site_name": None,
        },
        **{"altitude": 212, "nuage": 0, "pluie": 1, "vent": 2, "visibilite": 3},
        **{"p_milieu": "4", "p_type": "5", "p_cat1": "6", "p_cat2": "7"},
        **{"p_ss_cat1": "8", "p_ss_cat2": "9", "s_milieu": "10", "s_type": "11"},
        **{"s_cat1": "12", "s_cat2": "13", "s_ss_cat1": "14", "s_ss_cat2": "15"},
        **{
            "site": False,
            "passage_mnhn": "2",
            "source_bdd": "vn02",
            "type_eps": "Transect",
        },
        **{"x": 700_000.0, "y": 6_600_000.0},
    }
    assert surveys_df.columns == ["id", *expected]
    assert_same_rows(surveys_df, [expected])


def test_unquoted_numbers_keep_raw_text_in_irregular_form_payloads(run):
    payloads = [
        '"lon":200.50,"protocol":{"protocol_name":"STOC_EPS"}',
        '"protocol":{"protocol_name":"STOC_EPS","visit_number":3.0,"habitat":[]}',
        '"protocol":{"protocol_name":"STOC_EPS","visit_number":3.0,"habitat":{}}',
        '"protocol":{"protocol_name":"STOC_SITES","site_code" : 12.10}',
        r'"a\\":-7,"protocol":{"protocol_name":"STOC_SITES","site_code":"\": 1.50\\","x":1e1}',
    ]
    forms = [
        {"id": n, "site": "vn01", "item": f'{{"id_form_universal":"k{n}",{payload}}}'}
        for n, payload in enumerate(payloads)
    ]
    errors = table("id raw_value", (0, "200.50"), (1, "3.0"), (2, "3.0"))
    surveys = table(
        "source_id_universal site_name", ("k3", "12.10"), ("k4", '": 1.50\\')
    )
    assert_same_rows(run("quarantine_forms", forms_json=forms), errors)
    assert_same_rows(run("load_surveys", forms_json=forms), surveys)
    events = feed(*[("I", row) for row in forms])
    assert_same_rows(run("merge_form_changes", landing_changes=events), surveys)


def test_unquoted_numbers_keep_raw_text_in_irregular_observation_payloads(run):
    counts = [("2.50", ""), ("1e2", ""), ("3.0", ',"x"'), ("3.0", ""), ("4", ',"x"')]
    items = [
        f'{{"observers":[{{"details":[{{"count":{n},"w":1.5}}]}}{x}]}}'
        for n, x in counts
    ]
    raw_rows = [{**observation(n, "k"), "item": item} for n, item in enumerate(items)]
    errors = table("id raw_value", (0, "2.50"), (1, "1e2"), (2, "3.0"), (3, "3.0"))
    assert_same_rows(run("quarantine_observations", observations_json=raw_rows), errors)
    loaded_df = run(
        "load_observations", observations_json=raw_rows, forms_json=[form(1, "k")]
    )
    assert_same_rows(
        loaded_df, table("source_id nombre details", (4, 4, '{"count":4,"w":1.5}'))
    )


@pytest.fixture(scope="module")
def one_good_and_one_bad(tmp_path_factory) -> str:
    raw_rows = [
        {**observation(1, "k"), "update_ts": 3_600},
        observation(2, "k", count="many"),
    ]
    forms = [form(1, "k"), form(2, "l", date_start="spring")]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        forms_json=forms,
        observations_json=raw_rows,
        landing_changes=feed(*[("U", row) for row in forms + raw_rows]),
        stored_surveys=[{"id": 1, "source_id_universal": "k", "source_bdd": "vn01"}],
        stored_observations=[
            {"id": 1, "id_releve": 1, "source_bdd": "vn01", "source_id": 1}
        ],
    )


@pytest.mark.parametrize("job", ZONED)
def test_update_ts_uses_configured_time_zone(
    spark, one_good_and_one_bad, tmp_path, job
):
    JOBS[job](spark, one_good_and_one_bad, str(tmp_path), zone="Asia/Tokyo")
    df = read_table(spark, str(tmp_path), "stored_observations").dropna(
        subset="update_ts"
    )
    assert_same_rows(df, [{"update_ts": datetime(1970, 1, 1, 10)}])


@pytest.mark.parametrize("job", STRICT)
def test_strict_mode_fails_on_invalid_input(spark, one_good_and_one_bad, tmp_path, job):
    with pytest.raises(Exception, match="Invalid input"):
        JOBS[job](spark, one_good_and_one_bad, str(tmp_path), strict=True)
    assert current_manifest(spark, str(tmp_path)).number == 0


def test_redelivered_stale_update_does_not_overwrite_newer_record(spark, tmp_path):
    old, new = ({**observation(1, "k", count=n), "update_ts": n} for n in (1, 2))
    for day, row in enumerate([old, new, old]):
        for input_dir in (f"day{day}", "all"):
            path = tmp_path / input_dir / "observations_json" / f"{day}.jsonl"
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(json.dumps(row), "utf-8")
            os.utime(path, (day, day))
        incremental_df = JOBS["land_files"](
            spark, f"{tmp_path}/day{day}", f"{tmp_path}/out"
        )
    assert_same_rows(incremental_df, [new])
    assert_same_rows(JOBS["land_files"](spark, f"{tmp_path}/all"), [new])


def test_protocol_coverage_counts_pairs_by_portal_prefix(run):
    days = {"k": "2021-01-02", "empty": "2022-03-04", "old": "2021-01-01"}
    coverage_df = run(
        "protocol_coverage",
        forms_json=[
            form(n, key, date_start=day) for n, (key, day) in enumerate(days.items())
        ],
        observations_json=[
            observation(1, "k", id_universal="7_1", protocol=None),
            observation(2, "k", site="vn09", id_universal="7_2"),
            observation(3, "old", id_universal="7_3"),
        ],
        portals=[{"name_source": "vn01"}] * 2,
    )
    links = [[f"https://portal.example/obs?uid=7_{n}"] for n in (1, 2)]
    expected = table(
        " ".join(coverage_df.columns),
        ("7", 1, 2, date(2021, 1, 2), date(2021, 1, 2), 1, 1, *links),
        (None, 1, 0, date(2022, 3, 4), date(2022, 3, 4), 0, 0, None, None),
    )
    assert_same_rows(coverage_df, expected)


def test_abundance_uses_max_count_per_point_and_fills_zeros(run):
    visits = [(1, 2020), (1, 2020), (2, 2020), (3, 2020), (1, 2021)]
    surveys = [
        (n, 9, point, date(year, 5, 1)) for n, (point, year) in enumerate(visits)
    ]
    counts = [
        (0, "A", 2),
        (0, "A", 3),
        (1, "A", 4),
        (2, "A", 1),
        (3, "A", 0),
        (4, None, 7),
    ]
    abundance_df = run(
        "annual_abundance",
        stored_surveys=table("id carre_numnat point_num survey_date", *surveys),
        stored_observations=table("id_releve codesp_euring nombre", *counts),
    )
    columns = "survey_year abundance points points_present"
    assert_same_rows(abundance_df, table(columns, (2020, 6, 3, 2), (2021, 0, 1, 0)))


def test_drift_detects_species_change_to_or_from_null(run):
    raw_rows = [
        observation(n, "k", species) for n, species in enumerate([5, None, None, 5, 5])
    ]
    stored = [(0, None), (1, 7), (2, None), (3, 5), (4, 5), (4, None)]
    rows = table(
        "source_id vn_is_species source_bdd nombre", *[(*s, "vn01", 1) for s in stored]
    )
    drift_df = run(
        "observation_drift", observations_json=raw_rows, stored_observations=rows
    )
    assert_same_rows(
        drift_df, table("id other_species", (0, True), (1, True), (4, True))
    )


def test_cross_portal_copies_ignores_duplicates_within_one_portal(run):
    keys = [("vn01", "a"), ("vn01", "a"), ("vn01", "b"), ("vn02", "b")]
    raw_rows = [
        observation(n, "k", site=s, id_universal=u) for n, (s, u) in enumerate(keys)
    ]
    expected = table(
        "id copies kept_site kept_id", (2, 2, "vn02", 3), (3, 2, "vn02", 3)
    )
    assert_same_rows(run("cross_portal_copies", observations_json=raw_rows), expected)


def test_range_patches_handle_extreme_coordinates(run):
    centres = [(1e300, 0.0), (1e300, 2e3), (2e300, 0.0), (1e16, 0.0), (1e16 + 2e3, 0.0)]
    centres += [(math.inf, 0.0), (math.inf, 0.0), (math.nan, 0.0), (None, 0.0)]
    squares = [(n, n, *centre) for n, centre in enumerate(centres)]
    result_df = run(
        "species_range_patches",
        grid_squares=table("id numnat x_coord y_coord", *squares),
        stored_surveys=[{"id": n, "carre_numnat": n} for n in range(9)],
        stored_observations=[
            {"id_releve": n, "codesp_euring": "A", "nombre": 1} for n in range(9)
        ],
    )
    assert_same_rows(
        result_df, table("carre_numnat patch_id", *enumerate([0, 0, 2, 3, 3, 5, 6, 7]))
    )


def test_atlas_weights_neighbours_by_distance(run):
    eastings = [0.0, 5e3, 1e4, 2e4, math.nan]
    visit = {"point_num": 1, "survey_date": date(2020, 5, 1)}
    atlas_df = run(
        "abundance_atlas",
        grid_squares=[
            {"id": n, "numnat": n, "x_coord": x, "y_coord": 0.0}
            for n, x in enumerate(eastings)
        ],
        stored_surveys=[{"id": n, "carre_numnat": n % 2, **visit} for n in range(3)],
        stored_observations=[
            {"id_releve": n, "codesp_euring": "A", "nombre": 25} for n in (0, 2)
        ],
    )
    columns = "numnat neighbours neighbours_present birds_per_point"
    assert_same_rows(atlas_df, table(columns, (0, 2, 1, 16.0), (1, 2, 1, 9.0)))


def test_early_visit_flags_entire_season(run):
    visits = [
        (1, "1", 4, 1),
        (1, "01", 5, 8),
        (1, "2", 5, 20),
        (1, "x", 3, 1),
        (2, "1", 3, 31),
    ]
    rules = table(
        "id protocol_name visit_number first_day last_day min_gap_days",
        (1, "STOC_EPS", 1, "04-01", "05-08", None),
        (2, "STOC_EPS", 2, None, None, 28),
        (3, "STOC_EPS", 2, None, None, 0),
    )
    surveys = [(square, number, date(2020, *day)) for square, number, *day in visits]
    surveys = table(
        "carre_numnat passage_mnhn survey_date", *surveys, (1, "2", date(2021, 1, 1))
    )
    expected = table(
        "carre_numnat visit_number rule_id surveys early_surveys gap_days too_soon flagged",
        (1, None, None, 1, 0, None, False, True),
        (1, 1, 1, 2, 0, None, False, True),
        (1, 2, 2, 1, 0, 12, True, True),
        (1, 2, 2, 1, 0, None, False, False),
        (2, 1, 1, 1, 1, None, False, True),
    )
    audit_df = run("visit_schedule_audit", stored_surveys=surveys, visit_windows=rules)
    assert_same_rows(audit_df, expected)
