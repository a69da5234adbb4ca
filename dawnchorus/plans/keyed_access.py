"""Fetch surveys and observation rows by key, using row group pruning."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.operators.changes import FORM, OBSERVATION, filter_by_kind
from dawnchorus.operators.forms import extract_form_values
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.observations import extract_observation_values
from dawnchorus.operators.skipping import pruned_join, filter_by_keys
from dawnchorus.operators.surveys import SURVEY_KEY
from dawnchorus.plans.publishing import CuratedRelease
from dawnchorus.sources.releases import current_manifest
from dawnchorus.sources.schemas import ROW_ORDER, conform, to_ddl
from dawnchorus.sources.scratch import scratch_folder, stage
from dawnchorus.sources.tables import Inputs, prepend_source, read_curated, read_table
from dawnchorus.sources.text_files import read_csv

REQUEST_SCHEMA = {"key_kind": "string", "key_text": "string", "key_id": "bigint"}
_SURVEY_COLUMNS = ["survey_id", "form_key", "survey_date", "carre_numnat"]
_OBSERVATION_COLUMNS = ["row_id", "codesp_euring", "nombre", "distance"]
# Maps each observation key kind to the columns matched against key_text and key_id.
_ROW_KEYS = {
    "source": ["source_bdd", "source_id"],
    "universal": ["source_id_universal"],
}


def extract_feed_keys(changes: DataFrame) -> DataFrame:
    """Build a request for every key in the change feed, regardless of op, protocol or validity."""
    form_requests = extract_form_values(
        filter_by_kind(changes, FORM), "form_key"
    ).selectExpr("'form'", "form_key", "NULL")
    observations = extract_observation_values(
        filter_by_kind(changes, OBSERVATION), "id_universal"
    )
    observation_requests = observations.selectExpr(
        "stack(2, 'source', site, id, 'universal', id_universal, NULL)"
    )
    return observation_requests.union(form_requests).toDF(*REQUEST_SCHEMA)


def _select_request_keys(
    requests: DataFrame, kind: str, columns: list[str]
) -> DataFrame:
    filtered = requests.filter(F.col("key_kind") == kind)
    return filtered.select(*list(REQUEST_SCHEMA)[1 : len(columns) + 1]).toDF(*columns)


def _fetch_by_form_key(
    surveys: DataFrame, observations: DataFrame, requests: DataFrame
) -> DataFrame:
    matched_surveys = stage(
        filter_by_keys(surveys, _select_request_keys(requests, "form", ["form_key"]))
    )
    joined = stage(
        pruned_join(
            observations.select("id_releve", *_OBSERVATION_COLUMNS),
            matched_surveys,
            "id_releve",
        )
    )
    empty_surveys = matched_surveys.join(
        joined.select("id_releve").distinct(), "id_releve", "left_anti"
    )
    matches = joined.unionByName(empty_surveys, allowMissingColumns=True)
    return matches.selectExpr("*", "'form' AS key_kind", "form_key AS key_text")


def _fetch_by_row_key(
    surveys: DataFrame, observations: DataFrame, requests: DataFrame
) -> DataFrame:
    def find_matches(kind: str, columns: list[str]) -> DataFrame:
        key_cols = [F.lit(kind), *columns, F.lit(None)][: len(REQUEST_SCHEMA)]
        filtered = filter_by_keys(
            observations, _select_request_keys(requests, kind, columns)
        )
        return filtered.select(*key_cols, "id_releve", *_OBSERVATION_COLUMNS).toDF(
            *REQUEST_SCHEMA, "id_releve", *_OBSERVATION_COLUMNS
        )

    matches = stage(
        reduce(DataFrame.union, map(find_matches, _ROW_KEYS, _ROW_KEYS.values()))
    )
    parent_surveys = filter_by_keys(surveys, matches.select("id_releve").distinct())
    return lookup_join(matches, stage(parent_surveys), "id_releve", spread_by="row_id")


def fetch_by_keys(
    surveys: DataFrame, observations: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row per distinct request and match, or a single row for an unmatched request.

    Requests with a null ``key_text`` are ignored. ``key_kind`` selects the lookup:

    - ``form``: surveys whose form key is ``key_text``, each with all of its observation rows.
    - ``source``: rows for portal ``key_text`` and observation ``key_id``, each with its survey.
    - ``universal``: rows whose universal id is ``key_text``, each with its survey.
    """
    key_id = F.when(F.col("key_kind") == "source", F.col("key_id"))
    request_keys = (
        conform(requests, REQUEST_SCHEMA)
        .filter(F.isnotnull("key_text"))
        .withColumn("key_id", key_id)
    )
    request_keys = stage(request_keys.distinct())
    observations = observations.withColumnRenamed("id", "row_id")
    surveys = surveys.selectExpr(
        "id AS id_releve",
        "id AS survey_id",
        f"{SURVEY_KEY} AS form_key",
        *_SURVEY_COLUMNS[2:],
    )
    matches = _fetch_by_row_key(surveys, observations, request_keys)
    matches = matches.unionByName(
        _fetch_by_form_key(surveys, observations, request_keys),
        allowMissingColumns=True,
    )
    unmatched = request_keys.subtract(matches.select(*REQUEST_SCHEMA).distinct())
    results = matches.unionByName(unmatched, allowMissingColumns=True)
    return results.select(*REQUEST_SCHEMA, *_SURVEY_COLUMNS, *_OBSERVATION_COLUMNS)


def fetch_curated_by_keys(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    *,
    requests: DataFrame | str | None = None,
) -> DataFrame:
    """Fetch surveys and observation rows for a list of keys, from the tables in ``output_dir``.

    If the tables do not exist yet, they are first published from the input, sorted and with Bloom
    filters. ``requests`` is a DataFrame of any size with ``key_kind``, ``key_text`` and ``key_id``
    (see ``fetch_by_keys``), or the path to a Parquet or CSV file with that schema. It defaults to
    the keys in the change feed.
    """
    output_dir = output_dir or scratch_folder(spark)
    if not ROW_ORDER.keys() <= current_manifest(spark, output_dir).paths.keys():
        with CuratedRelease(
            spark, prepend_source(output_dir, input_dir), output_dir, borrow=False
        ) as release:
            release.hold_both_tables()
    if requests is None:
        requests = extract_feed_keys(read_table(spark, input_dir, "landing_changes"))
    elif isinstance(requests, str) and requests.endswith(".csv"):
        requests = read_csv(spark, requests, to_ddl(REQUEST_SCHEMA))
    elif isinstance(requests, str):
        requests = spark.read.schema(to_ddl(REQUEST_SCHEMA)).parquet(requests)
    return fetch_by_keys(*read_curated(spark, output_dir), requests)
