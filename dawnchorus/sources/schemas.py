"""Table schemas, declared as mappings of column name to Spark type. No job infers a schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

POINT_TYPE = "struct<x: double, y: double>"

# Survey columns mapped to the payload slots they are decoded from.
WEATHER_SLOTS = {
    "nuage": "stoc_cloud",
    "pluie": "stoc_rain",
    "vent": "stoc_wind",
    "visibilite": "stoc_visibility",
}
HABITAT_SLOTS = {
    "p_milieu": "hp1",
    "p_type": "hp2",
    "p_cat1": "hp3A",
    "p_cat2": "hp3B",
    "p_ss_cat1": "hp4A",
    "p_ss_cat2": "hp4B",
    "s_milieu": "hs1",
    "s_type": "hs2",
    "s_cat1": "hs3A",
    "s_cat2": "hs3B",
    "s_ss_cat1": "hs4A",
    "s_ss_cat2": "hs4B",
}

# Landing tables. `site` is the portal, `item` is the JSON payload, and (site, id) is the key.
LANDED_PAYLOADS = {"id": "bigint", "site": "string", "item": "string"}
LANDED_OBSERVATIONS = {
    **LANDED_PAYLOADS,
    "id_form_universal": "string",
    "update_ts": "bigint",
}

# `seq` orders events of both kinds. Ops I and U carry the new row; D carries the old one.
CHANGES = {
    "seq": "bigint",
    "kind": "string",
    "op": "string",
    **LANDED_OBSERVATIONS,
    "landed_ts": "timestamp_ntz",
}

# One row per visit to a point. `source_id_universal` is the form key; `site` flags site surveys.
SURVEYS = {
    "id": "bigint",
    "survey_date": "date",
    "heure": "string",
    "observateur": "string",
    "carre_numnat": "bigint",
    "point_num": "int",
    "site_name": "string",
    "altitude": "int",
    **dict.fromkeys(WEATHER_SLOTS, "int"),
    **dict.fromkeys(HABITAT_SLOTS, "string"),
    "site": "boolean",
    "passage_mnhn": "string",
    "source_bdd": "string",
    "source_id": "bigint",
    "source_id_universal": "string",
    "type_eps": "string",
    "geom": POINT_TYPE,
}

OBSERVATION_VALUES = {
    "codesp_euring": "string",
    "vn_is_species": "bigint",
    "nombre": "int",
    "distance": "string",
    "details": "string",
    "source_bdd": "string",
    "source_id": "bigint",
    "source_id_universal": "string",
    "update_ts": "timestamp_ntz",
}

# One row per counted detail. `seq` and `detail_pos` identify the source event and payload
# element; external tables lack these columns, so they are read as null.
OBSERVATIONS = {
    "id": "bigint",
    "id_releve": "bigint",
    **OBSERVATION_VALUES,
    "seq": "bigint",
    "detail_pos": "int",
}

TABLES: dict[str, Schema] = {
    "forms_json": LANDED_PAYLOADS,
    "observations_json": LANDED_OBSERVATIONS,
    "observers_json": LANDED_PAYLOADS,
    "landing_changes": CHANGES,
    "stored_surveys": SURVEYS,
    "stored_observations": OBSERVATIONS,
    "merged_observations": {
        "source_name": "string",
        "source_id_data": "bigint",
        "obs_date": "timestamp_ntz",
        "date_an": "int",
        "place": "string",
        "derniere_maj": "timestamp_ntz",
    },
    "grid_squares": {
        "id": "bigint",
        "area": "double",
        "perimeter": "double",
        "carrenat": "bigint",
        "numnat": "bigint",
        "x_coord": "double",
        "y_coord": "double",
        "geom": f"array<array<{POINT_TYPE}>>",
    },
    "dem_tiles": {
        "rid": "bigint",
        "tile_col": "int",
        "tile_row": "int",
        "cells": "array<double>",
    },
    "code_lists": {
        "id": "bigint",
        "type_code": "string",
        "principal": "string",
        "colonne": "string",
        "code": "string",
        "code_vn": "string",
        "libelle": "string",
        "libelle_vn": "string",
    },
    "species_codes": {
        "id": "bigint",
        "code_euring": "string",
        "num_euring": "bigint",
        "taxref_cd_nom": "bigint",
        "vn_id_species": "bigint",
        "ref_tax": "boolean",
    },
    "portals": {"name_source": "string", "last_ts": "timestamp_ntz"},
    "visit_windows": {
        "id": "bigint",
        "protocol_name": "string",
        "visit_number": "int",
        "first_day": "string",
        "last_day": "string",
        "min_gap_days": "int",
    },
}

# Sort order within the files of the curated tables, which lets filters skip most row groups.
ROW_ORDER = {
    "stored_surveys": ["carre_numnat", "survey_date", "point_num", "id"],
    "stored_observations": ["id_releve", "id"],
}
# Lookup keys that do not benefit from the sort order get a Bloom filter per row group instead.
BLOOM_FILTER_COLUMNS = {
    "stored_surveys": ["id", "source_id_universal"],
    "stored_observations": ["source_id", "source_id_universal"],
}

# Maximum length of each string column, in characters.
SURVEY_LENGTHS = {
    "observateur": 100,
    "site_name": 250,
    **dict.fromkeys(HABITAT_SLOTS, 10),
    "passage_mnhn": 10,
    "source_bdd": 50,
    "source_id_universal": 250,
    "type_eps": 20,
}
OBSERVATION_LENGTHS = {
    "codesp_euring": 10,
    "distance": 50,
    "source_bdd": 50,
    "source_id_universal": 50,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, filling missing columns with null."""
    existing_columns = set(df.columns)
    select_exprs = [
        f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in schema.items()
    ]
    return df.selectExpr(*select_exprs)
