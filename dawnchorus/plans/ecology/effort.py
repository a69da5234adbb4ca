"""Survey effort metrics by square and by observer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dawnchorus.operators.detections import SQUARE, YEAR, filter_dated_surveys
from dawnchorus.operators.forms import get_valid_survey_forms, deduplicate_forms
from dawnchorus.operators.observers import with_observer_name
from dawnchorus.operators.sizing import stage_if_large
from dawnchorus.sources.tables import Inputs, read_curated, read_tables


def square_year_effort(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Summarise survey effort per square and year: points, visits, revisits and empty surveys."""
    stored_surveys, observations = read_curated(spark, input_dir)
    surveys = filter_dated_surveys(stored_surveys, SQUARE)
    non_empty_ids = observations.selectExpr(
        "id_releve AS id", "true AS noted"
    ).distinct()
    by_point = (
        surveys.join(non_empty_ids, "id", "left")
        .groupBy(SQUARE, YEAR, "point_num")
        .agg(
            F.count("*").alias("surveys"),
            (F.min("passage_mnhn") != F.max("passage_mnhn")).alias("revisited"),
            F.count_if(F.isnull("noted")).alias("empty_surveys"),
            F.min("survey_date").alias("first_date"),
            F.max("survey_date").alias("last_date"),
        )
    )
    by_square = by_point.groupBy(SQUARE, YEAR).agg(
        F.sum("surveys").alias("surveys"),
        F.count("point_num").alias("points"),
        F.count_if(F.col("revisited") & F.isnotnull("point_num")).alias(
            "revisited_points"
        ),
        F.sum("empty_surveys").alias("empty_surveys"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    visits = surveys.groupBy(SQUARE, YEAR).agg(
        F.count_distinct("passage_mnhn").alias("visits")
    )
    square_window = Window.partitionBy(SQUARE).orderBy(YEAR)
    previous_year = F.lag(YEAR).over(square_window).alias("previous_year")
    count_cols = ["surveys", "points", "visits", "revisited_points", "empty_surveys"]
    return by_square.join(visits, [SQUARE, YEAR]).select(
        SQUARE, YEAR, *count_cols, "first_date", "last_date", previous_year
    )


def observer_effort(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Summarise survey effort per observer and year, with consecutive years of participation."""
    forms, observers = read_tables(spark, input_dir, "forms_json", "observers_json")
    valid_forms = get_valid_survey_forms(forms).select(
        "form_key", "site", "id", "observer_id", "survey_date", SQUARE
    )
    yearly = (
        filter_dated_surveys(deduplicate_forms(valid_forms), "observer_id")
        .groupBy("observer_id", YEAR)
        .agg(
            F.count("*").alias("surveys"),
            F.count_distinct("survey_date").alias("field_days"),
            F.count_distinct(SQUARE).alias("squares"),
        )
    )
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    streak_id = F.col(YEAR) - F.row_number().over(
        Window.partitionBy("observer_id").orderBy(YEAR)
    )
    streak = F.row_number().over(Window.partitionBy("observer_id", "run").orderBy(YEAR))
    enriched = with_observer_name(stage_if_large(yearly), observers).withColumn(
        "run", streak_id
    )
    count_cols = ["surveys", "field_days", "squares"]
    return enriched.select(
        "observer_id", YEAR, "observateur", *count_cols, streak.alias("streak_years")
    )
