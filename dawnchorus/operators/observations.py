"""Parse and validate landed observations. An observation is one species recorded on a form.

Only the first element of a payload's ``observers`` is ever read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.functions.json_paths import has_key, is_json_null, json_value
from dawnchorus.functions.values import epoch_to_timestamp, read_int, read_long
from dawnchorus.operators.dictionaries import translate
from dawnchorus.operators.payloads import pushdown_barrier, extract_values, make_fault
from dawnchorus.operators.sizing import spread

_OBSERVER_PATH = "observers[0]"
_DETAILS_PATH = f"{_OBSERVER_PATH}.details"

PATHS = {
    "species_id": "species.@id",
    "seen_epoch": "date.@timestamp",
    "place_name": "place.name",
    "id_universal": f"{_OBSERVER_PATH}.id_universal",
    "uid": f"{_OBSERVER_PATH}.@uid",
    "precision": f"{_OBSERVER_PATH}.precision",
    "protocol_name": f"{_OBSERVER_PATH}.protocol.protocol_name",
    "count_texts": f"{_DETAILS_PATH}[*].count",
    "distance_codes": f"{_DETAILS_PATH}[*].distance",
}

# Parallel arrays with one entry per detail: its JSON text, its count and its distance code.
DETAIL_ARRAYS = ["elements", "counts", "distance_codes"]
# Columns added by `parse_observations`, in addition to `faults`.
OBSERVATION_COLUMNS = ["vn_is_species", "id_universal", "precision", *DETAIL_ARRAYS]


def extract_observation_values(observations: DataFrame, *names: str) -> DataFrame:
    """Add the named ``PATHS`` to landed observations as raw strings."""
    return extract_values(spread(observations), {name: PATHS[name] for name in names})


def filter_form_observations(observations: DataFrame) -> DataFrame:
    """Keep landed observations that belong to a form, renaming its key to ``form_key``."""
    renamed = observations.withColumnRenamed("id_form_universal", "form_key")
    return renamed.filter(F.isnotnull("form_key"))


def has_invalid_details() -> Column:
    """Check whether ``details`` is present but not an array.

    Requires ``count_texts``, which short-circuits the check for most rows.
    """
    return F.isnull("count_texts") & has_key("item", _DETAILS_PATH)


def _with_detail_elements(df: DataFrame) -> DataFrame:
    """Add each detail's JSON text. This needs a second parse, which Spark prunes if unused."""
    schema = "observers array<struct<details: array<string>>>, misfit string"
    parsed = F.from_json("item", schema, {"columnNameOfCorruptRecord": "misfit"})
    fast_elements = F.get("_texts.observers", 0)["details"]
    # from_json is faster but corrupts non-object elements; variants preserve them exactly.
    is_well_formed = F.isnull("_texts.misfit") & F.forall(
        fast_elements, lambda text: text.startswith("{")
    )
    variants = json_value("item", _DETAILS_PATH, "array<variant>")
    exact_elements = F.transform(variants, lambda value: F.to_json(value))
    elements = F.when(is_well_formed, fast_elements).when(
        F.isnotnull("counts"), exact_elements
    )
    return df.withColumn("_texts", parsed).withColumn("elements", elements)


def parse_observations(df: DataFrame) -> DataFrame:
    """Parse observation payloads, adding ``OBSERVATION_COLUMNS`` and ``faults``.

    An unparseable species or count and non-array details are faults; missing values are not.
    """
    fields = [
        "species_id",
        "id_universal",
        "precision",
        "count_texts",
        "distance_codes",
    ]
    typed = extract_values(df, {name: PATHS[name] for name in fields}).withColumns(
        {
            "vn_is_species": read_long("species_id"),
            "counts": F.transform("count_texts", read_int),
        }
    )
    has_invalid_species = F.isnotnull("species_id") & F.isnull("vn_is_species")
    record_faults = F.array(
        F.when(has_invalid_species, make_fault("species", "species_id")),
        F.when(has_invalid_details(), make_fault("details")),
    )
    count_faults = F.transform(
        F.coalesce("count_texts", F.array()),
        lambda text, position: F.when(
            F.isnotnull(text) & F.isnull(F.get("counts", position)),
            make_fault("count", text, position),
        ),
    )
    faults = pushdown_barrier(F.array_compact(F.concat(record_faults, count_faults)))
    validated = _with_detail_elements(typed.withColumn("faults", faults))
    return validated.selectExpr(*df.columns, *OBSERVATION_COLUMNS, "faults")


def total_count() -> Column:
    """Sum the bird counts across a parsed observation's details, or return 0 if there are none."""
    return F.expr(
        "zeroifnull(aggregate(counts, 0L, (total, count) -> total + zeroifnull(count)))"
    )


def parse_form_observations(observations: DataFrame) -> DataFrame:
    """Parse the landed observations that belong to a form, keeping both valid and invalid rows."""
    return parse_observations(spread(filter_form_observations(observations)))


def with_protocol_presence(observations: DataFrame) -> DataFrame:
    """Add ``id_universal`` and ``has_protocol``.

    ``has_protocol`` is true if the observer has the key ``protocol``, even with a null value. It
    is null if there is no observer.
    """
    paths = {
        "id_universal": PATHS["id_universal"],
        "protocol": f"{_OBSERVER_PATH}.protocol",
    }
    has_protocol = F.isnotnull("protocol") | is_json_null("item", paths["protocol"])
    has_observer = F.isnotnull("id_universal") | F.isnotnull(
        json_value("item", _OBSERVER_PATH)
    )
    return (
        extract_values(spread(observations), paths)
        .withColumn(
            "has_protocol", F.when(has_protocol, True).when(has_observer, False)
        )
        .drop("protocol")
    )


def detail_rows(
    observations: DataFrame, code_lists: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Explode parsed observations to one row per detail, with the observation table's column names.

    An observation without details still produces one row, with a null count. Other columns are
    kept, and ``update_ts`` is converted to local time in ``time_zone``.
    """
    exploded = observations.select(
        "*", F.posexplode_outer("counts").alias("_pos", "nombre")
    )
    columns = {
        "detail_pos": F.coalesce("_pos", F.lit(0)),
        "details": F.get("elements", "_pos"),
        "distance": F.get("distance_codes", "_pos"),
        "update_ts": epoch_to_timestamp(F.col("update_ts"), time_zone),
    }
    renames = {
        "site": "source_bdd",
        "id": "source_id",
        "id_universal": "source_id_universal",
    }
    details = exploded.withColumns(columns).drop(
        "_pos", "elements", "counts", "distance_codes"
    )
    return translate(
        details.withColumnsRenamed(renames), code_lists, ["distance"], "libelle"
    )
