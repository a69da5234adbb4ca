"""Parse and validate raw forms. A form describes one visit to one listening point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.functions import values
from dawnchorus.functions.geometry import to_lambert93
from dawnchorus.functions.json_paths import is_json_null
from dawnchorus.functions.protocols import (
    POINT_COUNT_PROTOCOL,
    SURVEY_PROTOCOLS,
    matches_like,
)
from dawnchorus.operators.ordering import keep_last
from dawnchorus.operators.payloads import (
    pushdown_barrier,
    extract_values,
    make_fault,
    is_valid,
)
from dawnchorus.operators.sizing import spread
from dawnchorus.sources.schemas import HABITAT_SLOTS, WEATHER_SLOTS

SLOTS = [*WEATHER_SLOTS.values(), *HABITAT_SLOTS.values()]

PATHS = {
    "form_key": "id_form_universal",
    "uid": "@uid",
    "date_start": "date_start",
    "time_start": "time_start",
    "lon": "lon",
    "lat": "lat",
    "comment": "comment",
    "full_form": "full_form",
    "protocol_name": "protocol.protocol_name",
    "site_code": "protocol.site_code",
    "sequence_number": "protocol.sequence_number",
    "visit_number": "protocol.visit_number",
    "transport": "protocol.stoc_transport",
    **{slot: f"protocol.{slot}" for slot in WEATHER_SLOTS.values()},
    **{slot: f"protocol.habitat.{slot}" for slot in HABITAT_SLOTS.values()},
}

# Maps each typed column to its source string column, field name in fault reports, and parser.
_TYPED_FIELDS = {
    "survey_date": ("date_start", "date_start", values.read_date),
    "heure": ("time_start", "time_start", values.read_time),
    "observer_id": ("uid", "@uid", values.read_long),
    "longitude": ("lon", "lon", values.read_longitude),
    "latitude": ("lat", "lat", values.read_latitude),
    "point_num": ("sequence_number", "sequence_number", values.read_int),
    "visit": ("visit_number", "visit_number", values.read_int),
    "carre_numnat": ("square_code", "site_code", values.read_long),
}

# Columns added by `parse_forms`, in addition to `form_key` and `faults`.
FORM_COLUMNS = ["protocol_name", "site_code", *_TYPED_FIELDS, "has_transport", *SLOTS]


def extract_form_values(forms: DataFrame, *names: str) -> DataFrame:
    """Add the named ``PATHS`` to raw forms as unparsed string columns."""
    return extract_values(spread(forms), {name: PATHS[name] for name in names})


def with_position(forms: DataFrame, *names: str) -> DataFrame:
    """Apply ``extract_form_values`` and add ``geom``, the Lambert-93 point (null if invalid)."""
    position = to_lambert93(F.col("lon"), F.col("lat"))
    coordinates = {
        "lon": values.read_longitude("lon"),
        "lat": values.read_latitude("lat"),
    }
    with_coordinates = extract_form_values(forms, "lon", "lat", *names).withColumns(
        coordinates
    )
    return with_coordinates.withColumn("geom", position)


def parse_forms(df: DataFrame) -> DataFrame:
    """Add ``form_key``, the ``FORM_COLUMNS`` and ``faults``, the form's validation errors.

    A missing form key or any unparseable value is an error; other missing values are allowed. The
    site code must be numeric only for point counts, where it identifies the grid square.
    """
    paths = {
        name: path
        for name, path in PATHS.items()
        if name not in ("comment", "full_form")
    }
    square_code = F.when(
        matches_like("protocol_name", POINT_COUNT_PROTOCOL), F.col("site_code")
    )
    parsed = (
        extract_values(df, paths)
        .withColumn("square_code", square_code)
        .withColumns(
            {
                column: parse(raw_column)
                for column, (raw_column, _, parse) in _TYPED_FIELDS.items()
            }
        )
    )
    faults = [F.when(F.isnull("form_key"), make_fault(PATHS["form_key"]))] + [
        F.when(
            F.isnotnull(raw_column) & F.isnull(column), make_fault(field, raw_column)
        )
        for column, (raw_column, field, _) in _TYPED_FIELDS.items()
    ]
    has_transport = F.isnotnull("transport") | is_json_null("item", PATHS["transport"])
    return (
        parsed.withColumn("has_transport", has_transport)
        .withColumn("faults", pushdown_barrier(F.array_compact(F.array(*faults))))
        .selectExpr(*df.columns, "form_key", *FORM_COLUMNS, "faults")
    )


def parse_survey_forms(
    forms: DataFrame, protocol_pattern: str = SURVEY_PROTOCOLS
) -> DataFrame:
    """Parse raw forms and keep those matching ``protocol_pattern``, including invalid ones."""
    return parse_forms(spread(forms)).filter(
        matches_like("protocol_name", protocol_pattern)
    )


def get_valid_survey_forms(forms: DataFrame) -> DataFrame:
    """Return the parsed survey forms that pass validation."""
    return parse_survey_forms(forms).filter(is_valid()).drop("item", "faults")


def deduplicate_forms(forms: DataFrame) -> DataFrame:
    """Deduplicate forms by form key across portals, keeping the highest (site, id)."""
    return keep_last(forms, ["form_key"], ["site", "id"])


def unpivot_slots(forms: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per non-null weather or habitat ``slot``, with its value as ``code_vn``."""
    return forms.unpivot(list(id_columns), SLOTS, "slot", "code_vn").filter(
        F.isnotnull("code_vn")
    )
