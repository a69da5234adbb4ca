"""Test that change batches avoid redundant scans of surveys and observation events."""

from dawnchorus.operators.change_batch import ChangeBatch
from dawnchorus.operators.changes import FORM, OBSERVATION
from dawnchorus.operators.surveys import SURVEY_KEY, upsert_surveys
from dawnchorus.sources.scratch import stage
from dawnchorus.streaming.feed import start, stream_changes
from tests.support import (
    assert_same_rows,
    feed,
    form,
    rows_of,
    table,
    task_totals,
    write_tables,
)


def test_upsert_scans_surveys_once(spark, tmp_path):
    columns = [
        "id",
        "-id AS source_id",
        f"'k' || id % 999 AS {SURVEY_KEY}",
        "'old' AS heure",
    ]
    surveys = stage(spark.range(1_000).selectExpr(*columns))
    forms = [("k0", None, None), ("k1", "new", 2_000)]
    updates = stage(
        spark.createDataFrame(forms, f"{SURVEY_KEY} string, heure string, new_id long")
    )
    with task_totals(spark, tmp_path) as totals:
        merged = rows_of(upsert_surveys(surveys, updates))
    expected = table(
        f"id source_id {SURVEY_KEY} heure outcome",
        *[(n, -n, "k0", None, "updated") for n in (0, 999)],
        *[(n, -n, f"k{n}", "old", "kept") for n in range(1, 999)],
        (2_000, None, "k1", "new", "created"),
    )
    assert_same_rows(merged, expected)
    assert totals["rows read"] < 1_100


def test_prefiltered_surveys_are_resolved_from_form_events_only(spark, tmp_path):
    def make_insert_events(kind: str, *seq_range: int):
        columns = [
            "id AS seq",
            f"'{kind}' AS kind",
            "'I' AS op",
            "'k' || id AS form_key",
        ]
        return stage(spark.range(*seq_range).selectExpr(*columns))

    events = {
        FORM: make_insert_events(FORM, 0, 3),
        OBSERVATION: make_insert_events(OBSERVATION, 3, 5_000),
    }
    matched_surveys = stage(
        spark.range(2, 5).selectExpr("id", f"'k' || id AS {SURVEY_KEY}")
    )
    with task_totals(spark, tmp_path) as totals:
        batch = ChangeBatch(events, matched_surveys, 10, serial=True, only_holders=True)
    assert_same_rows(
        batch.created_keys(), table(f"id {SURVEY_KEY}", (11, "k0"), (12, "k1"))
    )
    assert totals["rows read"] < 100


def test_stream_caps_codegen_method_size_at_jit_limit(spark, tmp_path):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    observed_values = []
    folder = write_tables(tmp_path / "in", landing_changes=feed(("I", form(1, "k1"))))
    writer = stream_changes(spark, folder).writeStream.foreachBatch(
        lambda batch, _: observed_values.append(batch.sparkSession.conf.get(conf_key))
    )
    start(spark, writer, f"{tmp_path}/out", "probe", None).awaitTermination()
    assert observed_values == ["8000"] and spark.conf.get(conf_key, None) is None
