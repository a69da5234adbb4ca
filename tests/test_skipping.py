"""Tests that keyed operations read few row groups and shuffle few rows, using Spark's event log."""

import random
import shutil

import pytest
from pyspark.sql import functions as F

from dawnchorus.operators import rewrites, skipping
from dawnchorus.plans.audits.protocols import missing_protocol_audit
from dawnchorus.plans.keyed_access import fetch_curated_by_keys
from dawnchorus.plans.maintenance.incremental import apply_new_changes
from dawnchorus.plans.publishing import CuratedRelease
from dawnchorus.sources.releases import current_manifest
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import read_curated, read_table
from tests.support import (
    assert_same_rows,
    feed,
    form,
    observation,
    settings,
    table,
    task_totals,
    write_tables,
)

SURVEYS, ROWS, FILES = 120_000, 360_000, 30


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Publish tables with many files and row groups, and keys uncorrelated with the sort order."""
    stored_tables = {
        "stored_surveys": spark.range(SURVEYS).selectExpr(
            "id", "hash(id) AS carre_numnat", "'k' || id AS source_id_universal"
        ),
        "stored_observations": spark.range(ROWS).selectExpr(
            "id",
            f"id * 7919 % {SURVEYS} AS id_releve",
            "'vn01' AS source_bdd",
            "id AS source_id",
            "'u' || id AS source_id_universal",
        ),
    }
    many_files_conf = {
        "spark.sql.shuffle.partitions": str(FILES),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    output_dir = tmp_path_factory.mktemp("published")
    with pytest.MonkeyPatch.context() as patch, settings(spark, many_files_conf):
        patch.setattr(rewrites, "ROWS_PER_GROUP", 1_000)
        with CuratedRelease(spark, stored_tables, str(output_dir)) as release:
            release.last_ids(remember=True)
            release.hold_both_tables()
    return output_dir


@pytest.mark.parametrize(
    ("event", "sizes"),
    [
        (("D", observation(200_000, "k5")), [SURVEYS, ROWS - 1]),
        (("D", form(1, "k70000")), [SURVEYS - 1, ROWS - 3]),
        (("U", observation(5, "k70000")), [SURVEYS, ROWS + 1]),
    ],
)
def test_single_event_avoids_full_table_scan(spark, published, tmp_path, event, sizes):
    input_dir = write_tables(tmp_path / "in", landing_changes=feed(event))
    output_dir = str(shutil.copytree(published, tmp_path / "out"))
    with task_totals(spark, tmp_path) as metrics:
        apply_new_changes(
            spark,
            read_table(spark, input_dir, "landing_changes"),
            input_dir,
            output_dir,
        )
    assert [df.count() for df in read_curated(spark, output_dir)] == sizes
    # All passes combined read fewer rows than a full scan of the smaller table.
    assert metrics["rows read"] < SURVEYS


def test_point_lookups_prune_row_groups_and_publish_nothing(spark, published, tmp_path):
    lines = [
        "form,k0,",
        "form,k0,7",
        "source,vn01,1",
        "universal,u2,",
        "form,,",
        "source,vn02,1",
    ]
    (tmp_path / "keys.csv").write_text("\n".join(["key_kind,key_text,key_id", *lines]))
    expected = table(
        "key_kind key_text key_id survey_id row_id",
        *[("form", "k0", None, 0, row_id) for row_id in range(0, ROWS, SURVEYS)],
        ("source", "vn01", 1, 7919, 1),
        ("source", "vn02", 1, None, None),
        ("universal", "u2", None, 2 * 7919, 2),
    )
    with task_totals(spark, tmp_path) as metrics:
        result_df = fetch_curated_by_keys(
            spark, {}, str(published), requests=f"{tmp_path}/keys.csv"
        )
        assert_same_rows(result_df, expected)
    assert (
        metrics["rows read"] < 10_000
        and current_manifest(spark, str(published)).number == 1
    )


def test_large_key_set_is_pushed_down_as_range_predicates(spark, published, tmp_path):
    _, observations_df = read_curated(spark, str(published))
    keys_df = spark.range(SURVEYS - 2_000, SURVEYS).union(
        spark.range(0, SURVEYS // 2, 20_000)
    )
    with task_totals(spark, tmp_path) as metrics:
        assert (
            skipping.filter_by_keys(
                observations_df, stage(keys_df.toDF("id_releve"))
            ).count()
            == 3 * 2_003
        )
    assert metrics["rows read"] < ROWS / 10


@pytest.mark.parametrize("most_pushed", [3, 1_000])
def test_key_filter_matches_semi_join_on_edge_cases(
    spark, monkeypatch, as_if_huge, most_pushed
):
    monkeypatch.setattr(skipping, "MOST_PUSHED_KEYS", most_pushed)
    texts = [
        None,
        "",
        "'",
        "\\",
        "a') OR true --",
        "${x}",
        "é",
        "😀",
        "\0",
        "z" * 5_000,
    ]
    pairs = [
        (text, n)
        for text in texts
        for n in (None, -(2**63), -1, 0, 2**53 + 1, 2**63 - 1)
    ]
    df, keys_df = (
        stage(spark.createDataFrame(rows, "text string, number bigint").coalesce(2))
        for rows in (pairs * 2, random.Random(0).sample(pairs, 25))
    )
    assert_same_rows(
        skipping.filter_by_keys(df, keys_df),
        df.join(keys_df, keys_df.columns, "left_semi"),
    )
    assert skipping.filter_by_keys(df, keys_df.limit(0)).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 400_000, 20).selectExpr("int(id) AS id")
    counts = (
        skipping.prefilter_by_keys(spark.range(400_000), keys_df)
        .groupBy(F.col("id") % 20 == 0)
        .count()
    )
    counts = dict(counts.collect())
    assert counts[True] == 20_000 and counts[False] < 380_000 / 100


def test_protocol_audit_shuffles_few_payloads_of_unaffected_forms(spark, tmp_path):
    base_df = spark.range(40_000).selectExpr(
        "id", "'vn01' AS site", "string(id % 2000) AS key"
    )
    with_protocol, without_protocol = (
        observation(0, None, **fields)["item"] for fields in ({"protocol": None}, {})
    )
    item = F.when(F.col("id") < 20, without_protocol).otherwise(with_protocol)
    observations_df = base_df.withColumn("item", item).withColumnRenamed(
        "key", "id_form_universal"
    )
    forms_df = base_df.limit(100).withColumn(
        "item", F.format_string(form(0, "%s")["item"], "key")
    )
    tables = {
        "forms_json": stage(forms_df),
        "observations_json": stage(observations_df),
    }
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), task_totals(spark, tmp_path) as metrics:
        reported_ids = missing_protocol_audit(spark, tables).toArrow()["id"].to_pylist()
    assert sorted(reported_ids) == [n for n in range(40_000) if n % 2_000 < 20]
    assert metrics["rows shuffled"] < 2_000
