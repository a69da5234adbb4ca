"""Test the maintenance cycle against a reference model, and the ``check_lengths`` option."""

from collections import Counter, defaultdict

import pytest

from dawnchorus.plans.audits.integrity import check_constraints
from dawnchorus.plans.loading.curated import full_rebuild
from dawnchorus.plans.maintenance import cycle
from dawnchorus.sources.releases import current_manifest, iter_manifests, read_versions
from dawnchorus.sources.schemas import OBSERVATION_LENGTHS, ROW_ORDER, SURVEY_LENGTHS
from dawnchorus.sources.tables import read_table
from tests.replay import KEY, Replay
from tests.support import assert_same_rows, form, observation, table, write_tables

VISIT_KEY = ("carre_numnat", "survey_date", "point_num")


def exceeds_length_limits(row: dict, limits: dict[str, int]) -> bool:
    return any(len(row[name] or "") > limit for name, limit in limits.items())


def birds(rows: list[dict]) -> int:
    return sum(max(row["nombre"] or 0, 0) for row in rows)


class ReferenceCycle(Replay):
    """Row-by-row reference implementation of the cycle stages. Surveys are ordered by id."""

    def _standing_rows(self, survey: dict) -> list[dict]:
        return [row for row in self._rows_of_survey[id(survey)] if not row["gone"]]

    def _fold(self, survey: dict, target: dict | None) -> None:
        self.surveys = [other for other in self.surveys if other is not survey]
        for row in self._standing_rows(survey):
            row["gone"] = True
            if target:
                self._add_row(row, target)

    def _clear_and_repair(self) -> None:
        select_clause = (
            "SELECT site, id, updated_at, len(details) AS due, is_valid, form_key"
        )
        for source in self._query(f"{select_clause} FROM observations"):
            rows = sorted(
                self._rows_of_source[source["site"], source["id"]],
                key=lambda r: r["id"],
            )
            if source["is_valid"] and source["form_key"] is not None:
                self._remove(rows[: -max(source["due"], 1)])
            for row in rows:
                row["update_ts"] = source["updated_at"]

    def _recode_and_enforce(self) -> None:
        codes = {
            e["vn_id_species"]: e["code_euring"]
            for e in self._query("FROM species_entries")
        }
        for row in self.rows:
            if (
                row["vn_is_species"] is not None
                and codes.get(row["vn_is_species"]) is not None
            ):
                row["codesp_euring"] = codes[row["vn_is_species"]]
            is_orphan = row["survey"] is None and row["id_releve"] is not None
            row["gone"] = is_orphan or exceeds_length_limits(row, OBSERVATION_LENGTHS)
        valid_surveys = [
            survey
            for survey in self.surveys
            if survey["type_eps"] in (None, "Point", "Transect")
            and not exceeds_length_limits(survey, SURVEY_LENGTHS)
        ]
        for survey in list(self.surveys):
            matches = (
                s
                for s in valid_surveys
                if s is survey or s[KEY] == survey[KEY] is not None
            )
            if (survivor := next(matches, None)) is not survey:
                self._fold(survey, survivor)

    def _retire(self) -> None:
        surveys_by_visit = defaultdict(list)
        for survey in self.surveys:
            visit_key = tuple(survey[name] for name in VISIT_KEY)
            if (survey["source_bdd"] or "").startswith("vn") and None not in visit_key:
                surveys_by_visit[visit_key].append(survey)
        for group in surveys_by_visit.values():
            by_species = defaultdict(lambda: defaultdict(list))
            for index, survey in enumerate(group):
                for row in self._standing_rows(survey):
                    code = row["codesp_euring"]
                    by_species[row["vn_is_species"] if code is None else code][
                        index
                    ].append(row)
            for by_survey in by_species.values():
                best = max(by_survey.values(), key=birds)
                self._remove(
                    row
                    for rows in by_survey.values()
                    if rows is not best
                    for row in rows
                )
            for survey in group[1:]:
                self._fold(survey, group[0])

    def listing(self) -> list[dict]:
        """Run all stages and return the rows in the job's output format."""
        limits_by_table = {
            "form_surveys": SURVEY_LENGTHS,
            "detail_rows": OBSERVATION_LENGTHS,
        }
        overlong_seqs = {
            row["seq"]
            for name, limits in limits_by_table.items()
            for row in self._query(f"FROM {name}")
            if exceeds_length_limits(row, limits)
        }
        seqs = sorted(event["seq"] for event in self._query("SELECT seq FROM feed"))
        older_seqs = set(seqs[: len(seqs) // 2])
        self._clear_and_repair()
        self.apply_feed(only=older_seqs - overlong_seqs)
        self._recode_and_enforce()
        self._retire()
        self.apply_feed(only=set(seqs) - older_seqs - overlong_seqs)

        survey_columns = {"survey_old_id": "old_id", "form_key": KEY}
        survey_columns |= {name: name for name in ("observateur", "type_eps")}
        row_columns = [
            "old_id",
            "seq",
            "detail_pos",
            "codesp_euring",
            "nombre",
            "update_ts",
        ]
        empty = [
            {"survey": survey}
            for survey in self.surveys
            if not self._standing_rows(survey)
        ]
        return [
            {
                name: row["survey"] and row["survey"][field]
                for name, field in survey_columns.items()
            }
            | {name: row.get(name) for name in row_columns}
            for row in self.rows + empty
        ]


def test_failed_cycle_resumes_and_matches_reference(
    spark, tables, tmp_path, monkeypatch
):
    def failing_stage(release) -> None:
        cycle.cleanups.mend_constraints(release)
        raise OSError("stopped in the fifth stage")

    output = str(tmp_path)
    expected = ReferenceCycle(tables).listing()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="fifth"):
        patch.setattr(cycle, "STAGES", (*cycle.STAGES[:4], failing_stage))
        cycle.maintenance_cycle(spark, tables, output)
    assert current_manifest(spark, output).number == 4

    for _ in range(2):
        result_df = cycle.maintenance_cycle(spark, tables, output)
        assert result_df.columns == list(expected[0])
        assert_same_rows(result_df, expected)
    published = [
        ROW_ORDER.keys() <= manifest.paths.keys()
        for manifest in iter_manifests(spark, output)
    ]
    assert published == [True] * len(cycle.STAGES)
    assert (
        check_constraints(spark, [output, tables])
        .filter("table_name LIKE 'stored%'")
        .isEmpty()
    )
    rejected = read_versions(spark, output, "rejected_changes").select("seq").collect()
    assert set(Counter(rejected).values()) == {1}


def test_overlong_values_are_quarantined_with_column_name(spark, tmp_path):
    def make_code(id: int, **values) -> dict:
        return {"id": id, "code_vn": f"long {id}", **values}

    site = {"protocol_name": "STOC_SITES", "site_code": "é" * 251}
    # The observer's name is synthetic.
    account = {"id": 1, "item": f'{{"id_universal": 5, "name": "{"n" * 101}"}}'}
    forms = {
        None: form(0, "k" * 250, protocol={**site, "site_code": "é" * 250}),
        "site_name": form(1, "a", protocol=site),
        "observateur": form(2, "b", **{"@uid": "5"}),
        "p_cat1": form(3, "c", protocol={"habitat": {"hp3A": "long 1"}}),
        "passage_mnhn": form(4, "d", protocol={"visit_number": -(2**31)}),
        "source_id_universal": form(5, "k" * 251),
    }
    observations = {
        None: observation(0, "k" * 250, id_universal="u" * 50),
        "codesp_euring": observation(1, "k" * 250, species=2),
        "distance": observation(2, "k" * 250, details=[{}, {"distance": "long 2"}]),
        "source_bdd": observation(3, "k" * 250, site="s" * 51),
        "source_id_universal": observation(4, "k" * 250, id_universal="u" * 51),
    }
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_tables(
        input_dir,
        forms_json=list(forms.values()),
        observations_json=list(observations.values()),
        observers_json=[account],
        code_lists=[make_code(1, code="c" * 11), make_code(2, libelle="l" * 51)],
        species_codes=[
            {"id": 1, "vn_id_species": 2, "code_euring": "S" * 11, "ref_tax": True}
        ],
    )
    report_df = full_rebuild(spark, str(input_dir), output_dir, check_lengths=True)
    assert_same_rows(report_df, [{KEY: "k" * 250, "observation_rows": 1}])
    for name, cases in (
        ("rejected_forms", forms),
        ("rejected_observations", observations),
    ):
        reasons = [
            (row["id"], [f"length of {column}"])
            for column, row in cases.items()
            if column
        ]
        rejected_df = read_table(spark, output_dir, name).select("id", "faults.field")
        assert_same_rows(rejected_df, table("id field", *reasons))
    assert full_rebuild(spark, str(input_dir)).count() == len(forms)
