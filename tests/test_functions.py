"""Test column expressions on hand-picked values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dawnchorus.functions import geometry, protocols, values
from dawnchorus.operators.payloads import extract_values

# Input strings and expected values for each parser.
PARSING_CASES = {
    values.read_int: {
        "03": 3,
        " 3 ": 3,
        "+4": 4,
        "-2147483648": -(2**31),
        "2147483648": None,
        "3.0": None,
        "": None,
        "3\n": None,
        "\t3": None,
        "٣": None,
        "1e2": None,
        None: None,
    },
    values.read_long: {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "0" * 30 + "7": 7,
    },
    values.read_number: {
        "1e2": 100.0,
        ".5": 0.5,
        " -3. ": -3.0,
        "4,5": None,
        "NaN": None,
        "1d": None,
    },
    values.read_longitude: {"-180": -180.0, "180.0001": None, "1e999": None},
    values.read_latitude: {"89.9": 89.9, "90": None, "-90": None},
    values.read_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        "2023-02-29": None,
        "2021": None,
        "2021-1-2": None,
        "0000-01-01": None,
        "2021-01-02T03": None,
    },
    values.read_time: {
        "7:05": "07:05:00",
        " 23:59:59 ": "23:59:59",
        "24:00": None,
        "7:5": None,
        "": None,
    },
    values.read_second_of_day: {"0:00": 0, "1:01:01": 3661, "noon": None},
    values.read_epoch: {
        "1549749332.000001": datetime(2019, 2, 9, 21, 55, 32, 1),
        "-1.5": datetime(1969, 12, 31, 23, 59, 58, 500_000),
        "1e-999999999": datetime(1970, 1, 1),
        "1e999999999": None,
        "253402300800": None,
        "soon": None,
    },
    protocols.portal_prefix: {"65_1_2": "65", "plain": "plain", "_1": "", None: None},
    protocols.survey_type: {
        "transect_precise": "Transect",
        "Transect": "Point",
        None: "Point",
    },
}


def apply(spark, column_fn, inputs) -> dict:
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return dict(df.select("text", column_fn("text")).collect())


@pytest.mark.parametrize("read", PARSING_CASES)
def test_parsers_return_expected_values(spark, read):
    assert apply(spark, read, PARSING_CASES[read]) == PARSING_CASES[read]


def test_read_epoch_converts_to_time_zone(spark):
    actual = apply(
        spark, lambda text: values.read_epoch(text, "Europe/Paris"), ["1577835000"]
    )
    assert actual == {"1577835000": datetime(2020, 1, 1, 0, 30)}


def test_matches_ilike_ignores_only_ascii_case(spark):
    expected = {
        "stoc_eps": True,
        "STOC-EPS": True,
        "STOCİEPS": True,
        "STOC_EPS ": False,
        "ſtoc_eps": False,
    }
    actual = apply(
        spark, lambda text: protocols.matches_ilike(text, "STOC_EPS"), expected
    )
    assert actual == expected


def test_lambert93_has_correct_origin_and_true_scale_on_standard_parallels(spark):
    def project(lon: float, lat: float):
        return geometry.to_lambert93(F.lit(lon), F.lit(lat))

    distances = (
        geometry.distance(project(5.0, lat), project(5.001, lat))
        for lat in (44.0, 49.0)
    )
    origin, south, north = spark.range(1).select(project(3.0, 46.5), *distances).first()
    assert tuple(origin) == pytest.approx((700_000, 6_600_000), abs=1e-6)
    # A thousandth of a degree of longitude on the ellipsoid, in metres.
    assert (south, north) == pytest.approx((80.206, 73.172), abs=1e-3)


def test_polygon_with_a_hole(spark):
    exterior = [(0, 0), (10, 0), (10, 6), (6, 10), (0, 10), (0, 0)]
    hole = [(2, 2), (2, 4), (4, 4), (4, 2), (2, 2)]
    rings = [[{"x": x, "y": y} for x, y in ring] for ring in (exterior, hole)]
    polygon = values.typed_literal(rings, "array<array<struct<x: double, y: double>>>")
    measures = (
        spark.range(1)
        .select(geometry.area(polygon), geometry.perimeter(polygon))
        .first()
    )
    assert tuple(measures) == pytest.approx((100 - 8 - 4, 32 + 32**0.5 + 8))

    expected = {
        (1, 2): True,
        (3, 3): False,
        (2, 3): True,
        (8, 8): True,
        (9, 9): False,
        (0, 0): True,
        (-1, 0): False,
    }
    points_df = spark.createDataFrame(list(expected), "x int, y int")
    rows = points_df.select(
        "x", "y", geometry.covers(polygon, F.struct("x", "y"))
    ).collect()
    assert {(x, y): is_covered for x, y, is_covered in rows} == expected


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        '{"a": [{"b": 3.0}], "c": {"d": "x"}}': ("3.0", "x"),
        '{"a": [{"b": 1}, 5], "c": {"d": "x"}}': ("1", "x"),
        '{"a": [5, {"b": 1}], "c": {"d": true}}': (None, "true"),
        '{"a": {"b": 1}, "c": "{\\"d\\": 1}"}': (None, None),
        '[{"c": {"d": "x"}}]': (None, None),
        "not JSON": (None, None),
        None: (None, None),
    }
    payloads_df = spark.createDataFrame([(item,) for item in expected], "item string")
    rows = extract_values(payloads_df, {"b": "a[0].b", "d": "c.d"}).collect()
    assert {item: (b, d) for item, b, d in rows} == expected
