"""Detect duplicate visits, observations and observers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.functions.protocols import PORTAL_SOURCES, ascii_lower, matches_like
from dawnchorus.functions.values import read_long, read_second_of_day
from dawnchorus.operators.components import label_clusters
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.observations import extract_observation_values
from dawnchorus.operators.observers import accounts
from dawnchorus.operators.proximity import cluster_nearby
from dawnchorus.operators.sizing import collect_if_small, stage_if_large
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import Inputs, read_curated, read_table

_MAX_PUSHDOWN_IDS = 1_000
_VISIT_KEY = ["carre_numnat", "survey_date", "point_num"]


def duplicate_form_drilldown(
    spark: SparkSession,
    input_dir: Inputs,
    *,
    square: int = 11158,
    point: int = 1,
    first_day: str = "2019-04-20",
    last_day: str = "2019-04-24",
    sources: str = PORTAL_SOURCES,
) -> DataFrame:
    """List the observations for one square, point and date range to help spot duplicate forms.

    Each row appears once per preferred crosswalk row of its species, exposing duplicates there too.
    """
    surveys, observations = read_curated(spark, input_dir)
    survey_cols = [
        "carre_numnat",
        "passage_mnhn",
        "survey_date",
        "type_eps",
        "point_num",
    ]
    visits = (
        surveys.filter(
            (F.col("carre_numnat") == square) & (F.col("point_num") == point)
        )
        .filter(
            F.col("survey_date").between(first_day, last_day)
            & matches_like("source_bdd", sources)
        )
        .selectExpr("id AS id_releve", *survey_cols, "source_bdd")
    )
    ids = collect_if_small(visits.select("id_releve"), _MAX_PUSHDOWN_IDS)
    if ids is not None:
        # Push the ids down as an IN filter so the scan skips nearly all of the observation table.
        observations = observations.filter(
            F.col("id_releve").isin([row.id_releve for row in ids])
        )
    crosswalk = read_table(spark, input_dir, "species_codes")
    preferred_codes = crosswalk.filter("ref_tax").selectExpr(
        "code_euring AS codesp_euring"
    )
    matched = lookup_join(
        observations.select("id_releve", "codesp_euring"), visits, "id_releve", "inner"
    )
    joined = lookup_join(matched, preferred_codes, "codesp_euring")
    return joined.select("id_releve", *survey_cols, "codesp_euring", "source_bdd")


def find_duplicate_visits(surveys: DataFrame, sources: str) -> DataFrame:
    """Return surveys that share square, date and point, with ``group_size`` and ``first_id``."""
    visits = (
        surveys.filter(matches_like("source_bdd", sources))
        .select("id", *_VISIT_KEY)
        .dropna()
    )
    groups = visits.groupBy(*_VISIT_KEY).agg(
        F.count("*").alias("group_size"), F.min("id").alias("first_id")
    )
    return lookup_join(visits, groups.filter("group_size > 1"), _VISIT_KEY, "inner")


def duplicate_surveys(
    spark: SparkSession, input_dir: Inputs, *, sources: str = PORTAL_SOURCES
) -> DataFrame:
    """List portal surveys sharing square, date and point, and species overlap with the first."""
    surveys, observations = read_curated(spark, input_dir)
    duplicates = stage_if_large(find_duplicate_visits(surveys, sources))
    summaries = stage_if_large(
        lookup_join(
            observations,
            duplicates.selectExpr("id AS id_releve"),
            "id_releve",
            "left_semi",
        )
        .groupBy(F.col("id_releve").alias("id"))
        .agg(
            F.collect_set("codesp_euring").alias("codes"),
            F.sum("nombre").alias("birds"),
        )
    )
    first_codes = summaries.selectExpr("id AS first_id", "codes AS first_codes")
    joined = lookup_join(
        lookup_join(duplicates, first_codes, "first_id"), summaries, "id"
    )
    shared_codes = "array_intersect(codes, first_codes)"
    return joined.selectExpr(
        "id",
        *_VISIT_KEY,
        "group_size",
        "first_id",
        "bigint(zeroifnull(array_size(codes))) AS species",
        f"bigint(zeroifnull(array_size({shared_codes}))) AS shared_species",
        "birds",
    )


def cross_portal_copies(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Find observations whose universal id appears on several portals, as happens with hub portals.

    Loads count every copy. Each row identifies the most recently updated copy as the one to keep.
    """
    raw_df = read_table(spark, input_dir, "observations_json")
    parsed = extract_observation_values(raw_df, "id_universal").filter(
        F.isnotnull("id_universal")
    )
    observations = stage(parsed.select("id_universal", "site", "id", "update_ts"))
    groups = observations.groupBy("id_universal").agg(
        F.count("*").alias("copies"),
        F.max(F.struct("update_ts", "site", "id")).alias("newest"),
        (F.min("site") != F.max("site")).alias("on_several"),
    )
    return lookup_join(
        observations, groups.filter("on_several"), "id_universal", "inner"
    ).selectExpr(
        "site",
        "id",
        "id_universal",
        "copies",
        "newest.site AS kept_site",
        "newest.id AS kept_id",
    )


def duplicate_survey_clusters(
    spark: SparkSession, input_dir: Inputs, *, metres: float = 50, seconds: float = 600
) -> DataFrame:
    """Cluster likely duplicates by transitively linking same-day surveys close in space and time."""
    visits = read_table(spark, input_dir, "stored_surveys").select(
        "id",
        "survey_date",
        "geom.x",
        "geom.y",
        read_second_of_day("heure").alias("clock"),
    )
    clustered = cluster_nearby(
        visits, ["survey_date"], {("x", "y"): metres, ("clock",): seconds}
    )
    return clustered.filter("cluster_size > 1").select(
        "id", "cluster_id", "cluster_size"
    )


def observer_identities(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Resolve observer accounts to people using connected components over shared email addresses.

    Each account is linked only to the lowest id with the same address, however many share it.
    """
    normalized_email = F.nullif(ascii_lower(F.trim("email")), F.lit(""))
    account_emails = stage_if_large(
        accounts(read_table(spark, input_dir, "observers_json"))
        .select(
            read_long("id_universal").alias("node"), normalized_email.alias("address")
        )
        .filter(F.isnotnull("node"))
        .distinct()
    )
    owners = account_emails.groupBy("address").agg(F.min("node").alias("owner"))
    edges = lookup_join(account_emails, owners, "address", "inner").select(
        "node", "owner"
    )
    nodes = account_emails.selectExpr(
        "node", "node AS first_id", "1 AS members"
    ).distinct()
    return label_clusters(nodes, edges).toDF("observer_id", "person_id", "accounts")
