"""SQL UDFs for payload and dictionary lookups.

Spark inlines the SQL bodies and rewrites the lookups as joins, so no rows pass through Python.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from dawnchorus.functions.protocols import POINT_COUNT_PROTOCOL
from dawnchorus.functions.values import read_long
from dawnchorus.operators.changes import (
    FORM,
    OBSERVATION,
    deduplicate_events,
    filter_by_kind,
)
from dawnchorus.operators.elevation import NATIONAL_RASTER, Raster, altitude_sql
from dawnchorus.operators.forms import PATHS, extract_form_values, with_position
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.observations import extract_observation_values
from dawnchorus.sources.schemas import POINT_TYPE, TABLES
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, read_table

_QUOTED_LENGTH = 50


def _build_function_definitions(raster: Raster) -> dict[str, str]:
    """Map each SQL function's signature to its body."""

    def extract_json(path: str) -> str:
        return f"left(to_json(variant_get(try_parse_json(payload), '$.{path}')), {_QUOTED_LENGTH})"

    def lower_ascii(expr: str) -> str:
        return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"

    fields = ", ".join(f"'{name}', string({name})" for name in TABLES["code_lists"])
    tile_col, tile_row = raster.tile("place")
    offset = raster.offset("place")
    cells = f"""(SELECT min_by(cells, rid) FROM lookup_dem_tiles
                 WHERE tile_col = try_cast({tile_col} AS INT)
                   AND tile_row = try_cast({tile_row} AS INT))"""
    protocol = """(SELECT max_by(protocol_name, struct(site, id)) FROM lookup_forms
                   WHERE form_key = wanted_key)"""
    return {
        "form_key_json(payload STRING) RETURNS STRING": extract_json(PATHS["form_key"]),
        "form_protocol_json(payload STRING) RETURNS STRING": extract_json(
            PATHS["protocol_name"]
        ),
        "code_field(field STRING, portal_code STRING) RETURNS STRING": f"""try_element_at(
            (SELECT min_by(map({fields}), id) FROM lookup_code_lists WHERE code_vn = portal_code),
            field)""",
        "distance_label(portal_code STRING) RETURNS STRING": """
            SELECT min_by(libelle, id) FROM lookup_code_lists WHERE code_vn = portal_code""",
        "species_code(portal_species BIGINT) RETURNS STRING": """
            SELECT min_by(code_euring, id) FROM lookup_species_codes
            WHERE ref_tax AND vn_id_species = portal_species""",
        f"altitude_at(place {POINT_TYPE}) RETURNS INT": altitude_sql(cells, offset),
        "survey_id(wanted_key STRING) RETURNS BIGINT": """
            SELECT min(id) FROM lookup_stored_surveys WHERE source_id_universal = wanted_key""",
        "form_has_protocol(wanted_key STRING, pattern STRING) RETURNS BOOLEAN": (
            f"{lower_ascii(protocol)} LIKE {lower_ascii('pattern')}"
        ),
    }


def register_sql_functions(
    spark: SparkSession, input_dir: Inputs, raster: Raster = NATIONAL_RASTER
) -> None:
    """Register the eight lookups as temporary SQL functions over the tables in ``input_dir``."""
    for table in ("code_lists", "species_codes", "dem_tiles", "stored_surveys"):
        read_table(spark, input_dir, table).createOrReplaceTempView(f"lookup_{table}")
    forms = extract_form_values(
        read_table(spark, input_dir, "forms_json"), "form_key", "protocol_name"
    )
    forms.createOrReplaceTempView("lookup_forms")
    for signature, body in _build_function_definitions(raster).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _lookup_distinct_values(
    df: DataFrame, key_col: str, *lookup_exprs: str
) -> DataFrame:
    """Evaluate large-table lookups once per distinct key, so hot keys add no lookup cost."""
    results = df.select(key_col).distinct().selectExpr(key_col, *lookup_exprs)
    return lookup_join(df, results, key_col).drop(key_col)


def sql_lookup_functions(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Register the SQL lookups and evaluate them for each form and observation change event."""
    register_sql_functions(spark, input_dir)
    changes = read_table(spark, input_dir, "landing_changes")
    forms = with_position(
        deduplicate_events(filter_by_kind(changes, FORM)), "hp1"
    ).selectExpr(
        "seq",
        "form_key_json(item) AS key_json",
        "form_protocol_json(item) AS protocol_json",
        "code_field('libelle', hp1) AS habitat_label",
        f"{NATIONAL_RASTER.cell_centre('geom')} AS cell",
    )
    events = deduplicate_events(filter_by_kind(changes, OBSERVATION))
    sightings = extract_observation_values(events, "species_id", "distance_codes")
    observations = sightings.withColumn("species", read_long("species_id")).selectExpr(
        "seq",
        "species_code(species) AS codesp_euring",
        "distance_label(get(distance_codes, 0)) AS first_distance",
        "id_form_universal",
    )
    enriched_forms = _lookup_distinct_values(
        stage(forms), "cell", "altitude_at(cell) AS altitude"
    )
    enriched_observations = _lookup_distinct_values(
        stage(observations),
        "id_form_universal",
        "survey_id(id_form_universal) AS id_releve",
        f"form_has_protocol(id_form_universal, '{POINT_COUNT_PROTOCOL}') AS is_eps",
    )
    return enriched_forms.unionByName(enriched_observations, allowMissingColumns=True)
