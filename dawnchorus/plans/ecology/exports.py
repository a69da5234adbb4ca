"""Export survey records as flat files for partners."""

from pyspark.sql import DataFrame, SparkSession

from dawnchorus.operators.detections import (
    SPECIES,
    SQUARE,
    YEAR,
    filter_dated_surveys,
    species_totals,
)
from dawnchorus.operators.dictionaries import get_preferred_species
from dawnchorus.operators.joins import lookup_join
from dawnchorus.sources.releases import Release
from dawnchorus.sources.tables import Inputs, read_curated, read_table
from dawnchorus.sources.text_files import write_csv

_SURVEY_COLUMNS = [
    YEAR,
    "survey_date",
    SQUARE,
    "site_name",
    "point_num",
    "passage_mnhn",
    "observateur",
]
_SPECIES_ID_COLUMNS = ["num_euring", "taxref_cd_nom"]


def export_survey_records(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Publish bird counts per survey, species and distance band as CSV, partitioned by year.

    Returns the records as read back from the files.
    """
    surveys, observations = read_curated(spark, input_dir)
    crosswalk = get_preferred_species(
        read_table(spark, input_dir, "species_codes"), "code_euring"
    )
    species_ids = crosswalk.selectExpr(
        f"code_euring AS {SPECIES}", *_SPECIES_ID_COLUMNS
    )
    counts = species_totals(observations, "distance").join(
        filter_dated_surveys(surveys), "id"
    )
    records = lookup_join(counts, species_ids, SPECIES).selectExpr(
        "id AS id_releve",
        SPECIES,
        "distance",
        "birds",
        *_SURVEY_COLUMNS,
        *_SPECIES_ID_COLUMNS,
    )
    with Release(spark, output_dir) as release:
        write_csv(
            records, release.add("survey_records", records, "csv"), folder_per=YEAR
        )
    return read_table(spark, release.folder, "survey_records").select(*records.columns)
