"""Validate parsed payloads against the column length limits of the curated tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.functions.values import typed_literal
from dawnchorus.operators.dictionaries import get_code_entries, with_species_code
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.payloads import make_fault
from dawnchorus.operators.sizing import collect_bounded
from dawnchorus.operators.surveys import decode_forms
from dawnchorus.sources.schemas import OBSERVATION_LENGTHS, SURVEY_LENGTHS

_MAX_LONG_LABELS = 100_000


def _length_fault(
    column: str, value: Column | str, limit: int, detail_pos: Column | int = 0
) -> Column:
    return F.when(
        F.length(value) > limit, make_fault(f"length of {column}", value, detail_pos)
    )


def _faults(sources: Mapping[str, str], limits: Mapping[str, int]) -> Column:
    return F.array(
        *(
            _length_fault(column, source, limits[column])
            for column, source in sources.items()
        )
    )


def check_form_lengths(
    forms: DataFrame, code_lists: DataFrame, observer_names: DataFrame
) -> DataFrame:
    """Append to each parsed form's ``faults`` the survey columns that exceed their length limit."""
    name_too_long = F.length("observateur") > SURVEY_LENGTHS["observateur"]
    packed = forms.withColumn("form", F.struct(*forms.columns))
    with_names = lookup_join(
        packed, observer_names.filter(name_too_long), "observer_id"
    )
    length_faults = F.array_compact(
        _faults({name: name for name in SURVEY_LENGTHS}, SURVEY_LENGTHS)
    )
    surveys = decode_forms(with_names, code_lists, "observateur", "form")
    validated = surveys.select("form.*", length_faults.alias("overlong"))
    return validated.withColumn("faults", F.concat("faults", "overlong")).drop(
        "overlong"
    )


def check_observation_lengths(
    observations: DataFrame, code_lists: DataFrame, species_codes: DataFrame
) -> DataFrame:
    """Append to each parsed observation's ``faults`` the columns that exceed their length limit."""
    limit = OBSERVATION_LENGTHS["distance"]
    long_entries = get_code_entries(code_lists, "libelle").filter(
        F.length("libelle") > limit
    )
    long_labels = dict(
        collect_bounded(long_entries, _MAX_LONG_LABELS, "overlong labels")
    )
    label_map = typed_literal(long_labels, "map<string, string>")
    detail_faults = F.transform(
        F.coalesce("distance_codes", F.array()),
        lambda code, position: _length_fault(
            "distance", F.try_element_at(label_map, code), limit, position
        ),
    )
    sources = {
        "codesp_euring": "codesp_euring",
        "source_bdd": "site",
        "source_id_universal": "id_universal",
    }
    faults = F.array_compact(
        F.concat("faults", _faults(sources, OBSERVATION_LENGTHS), detail_faults)
    )
    with_codes = with_species_code(observations, species_codes)
    return with_codes.withColumn("faults", faults).select(*observations.columns)
