"""Test that backfills validate all landed observations but stage only those matching a survey."""

from dawnchorus.operators.skipping import push_down_key_filter
from dawnchorus.plans.maintenance.backfills import backfill_observations
from dawnchorus.sources.scratch import stage
from dawnchorus.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    observation,
    settings,
    table,
    task_totals,
    write_tables,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_unmatched_observations_are_validated_but_not_staged(spark, tmp_path):
    surveys = table(
        "id source_id_universal source_bdd type_eps",
        (1, "open", "vn01", None),
        (2, "typed", "vn01", "Transect"),
        (3, "archived", "paper", None),
    )
    matched = [observation(row["id"], row["source_id_universal"]) for row in surveys]
    unmatched = [observation(n, f"other{n}") for n in range(10, 5_000)]
    # Add a synthetic observation with an unparseable count.
    observations = [*matched, *unmatched, observation(4, "other4", count="many")]
    folder = write_tables(
        tmp_path / "in", stored_surveys=surveys, observations_json=observations
    )
    output = str(tmp_path / "out")
    with settings(spark, NO_BROADCASTS), task_totals(spark, tmp_path) as totals:
        actual = backfill_observations(spark, folder, output)
    assert_same_rows(actual, table("id_releve source_id nombre", (1, 1, 1), (2, 2, 1)))
    assert_same_rows(read_table(spark, output, "rejected_observations"), [{"id": 4}])
    expected_types = table("id type_eps", (1, "Point"), (2, "Transect"), (3, None))
    assert_same_rows(read_table(spark, output, "stored_surveys"), expected_types)
    assert totals["rows written"] < 500 and totals["rows shuffled"] < 500


def test_key_cardinality_check_avoids_full_shuffle(spark, tmp_path):
    df, keys = (stage(spark.range(0, end, 1, 2)) for end in (40_000, 20_000))
    with settings(spark, NO_BROADCASTS), task_totals(spark, tmp_path) as totals:
        assert push_down_key_filter(df, keys).count() == 20_000
    assert totals["rows shuffled"] < 2_000
