"""Load the dictionaries, the sampling grid and the observer directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dawnchorus.functions import geometry
from dawnchorus.operators import constraints, grid
from dawnchorus.operators.observers import accounts
from dawnchorus.operators.sizing import stage_if_large
from dawnchorus.sources.releases import Release
from dawnchorus.sources.tables import Inputs, read_table


def _read_with_valid_ids(
    spark: SparkSession, input_dir: Inputs, table: str
) -> DataFrame:
    df = read_table(spark, input_dir, table)
    constraints.enforce_constraints({table: [constraints.check_ids(df)]})
    return df


def load_code_lists(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Publish the habitat, weather and distance dictionary, failing on null or duplicate ids.

    ``in_use`` flags the row used for lookups of each portal code. ``conflicting`` flags all rows
    of a portal code that maps to more than one value.
    """
    code_window = Window.partitionBy("code_vn")
    has_code = F.isnotnull("code_vn")
    distinct_code_count = F.size(F.collect_set(F.struct("code")).over(code_window))
    flags = {
        "in_use": has_code & (F.col("id") == F.min("id").over(code_window)),
        "conflicting": has_code & (distinct_code_count > 1),
    }
    entries = _read_with_valid_ids(spark, input_dir, "code_lists")
    with Release(spark, output_dir) as release:
        return release.write("code_lists", entries.withColumns(flags))


def load_species_codes(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Publish the species crosswalk with a preferred row for every portal species.

    A species without a preferred row would get no code, so its lowest-id row is made preferred and
    flagged ``derived``. ``ambiguous`` flags species whose preferred rows have conflicting codes.
    """
    species_window = Window.partitionBy("vn_id_species")
    has_species_id = F.isnotnull("vn_id_species")
    has_no_preferred = F.count_if("ref_tax").over(species_window) == 0
    is_first = F.col("id") == F.min("id").over(species_window)
    preferred_codes = F.collect_set(F.when(F.col("ref_tax"), F.col("code_euring")))
    crosswalk = (
        _read_with_valid_ids(spark, input_dir, "species_codes")
        .withColumn("derived", has_species_id & has_no_preferred & is_first)
        .withColumn("ref_tax", F.col("derived") | F.col("ref_tax"))
        .withColumn(
            "ambiguous",
            has_species_id & (F.size(preferred_codes.over(species_window)) > 1),
        )
    )
    with Release(spark, output_dir) as release:
        return release.write("species_codes", crosswalk)


def load_grid_squares(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Publish valid sampling squares with their measurements and return every square's status."""
    polygon = F.col("geom")
    measures = {
        "measured_area": geometry.area(polygon),
        "measured_perimeter": geometry.perimeter(polygon),
        **geometry.bounds(F.get(polygon, 0)),
    }
    is_valid = F.col("status") == grid.STATUS_OK
    squares = stage_if_large(
        grid.with_status(read_table(spark, input_dir, "grid_squares"))
    )
    measured = squares.withColumns(
        {name: F.when(is_valid, value) for name, value in measures.items()}
    )
    with Release(spark, output_dir) as release:
        release.quarantine("rejected_grid_squares", squares.filter(~is_valid))
        release.write("grid_squares", measured.filter(is_valid).drop("status"))
    return measured.select("id", "numnat", "status", *measures)


def observer_directory(
    spark: SparkSession, input_dir: Inputs, *, view: str = "observer_directory"
) -> DataFrame:
    """Return distinct observer names and addresses, and register them as a temporary view."""
    directory = accounts(read_table(spark, input_dir, "observers_json")).distinct()
    directory.createOrReplaceTempView(view)
    return directory
