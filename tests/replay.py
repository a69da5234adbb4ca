"""Naive reference implementation of the curated tables that applies events one at a time."""

from collections import defaultdict
from collections.abc import Iterable

from dawnchorus.crosscheck import with_shared_ctes
from dawnchorus.sources.schemas import OBSERVATION_VALUES
from tests.support import query

KEY = "source_id_universal"


class Replay:
    """In-memory model of the stored tables. Payloads are decoded by DuckDB, not the library."""

    def __init__(self, folder: str):
        self._folder = folder
        select_clause = "SELECT id AS old_id, * EXCLUDE (id, geom), geom.x, geom.y, 'kept' AS outcome"
        self.surveys = self._query(f"{select_clause} FROM stored_surveys ORDER BY id")
        surveys_by_id = {survey["old_id"]: survey for survey in self.surveys}
        self._rows_of_source = defaultdict(list)
        self._rows_of_survey = defaultdict(list)
        for row in self._query(
            "SELECT *, id AS old_id, NULL AS seq FROM stored_observations"
        ):
            self._add_row(
                {**row, "detail_pos": None}, surveys_by_id.get(row["id_releve"])
            )
        self._details = defaultdict(list)
        for row in self._query("FROM detail_rows"):
            self._details[row["seq"], row["source_bdd"], row["source_id"]].append(row)

    def _query(self, sql: str) -> list[dict]:
        return query(self._folder, with_shared_ctes(sql))

    @property
    def rows(self) -> list[dict]:
        """Observation rows that have not been deleted."""
        return [
            row
            for rows in self._rows_of_source.values()
            for row in rows
            if not row["gone"]
        ]

    def _add_row(self, values: dict, survey: dict | None) -> None:
        row = {**values, "survey": survey, "gone": False}
        self._rows_of_source[row["source_bdd"], row["source_id"]].append(row)
        self._rows_of_survey[id(survey)].append(row)

    @staticmethod
    def _remove(rows: Iterable[dict]) -> None:
        for row in rows:
            row["gone"] = True

    def _holding(self, key: str | None) -> list[dict]:
        return [
            survey for survey in self.surveys if key is not None and survey[KEY] == key
        ]

    def _upsert_form(self, decoded: dict) -> None:
        values = {
            name: value
            for name, value in decoded.items()
            if name not in ("seq", "form_id")
        }
        matched_surveys = self._holding(values[KEY])
        for survey in matched_surveys:
            survey.update(
                values, outcome="created" if survey["old_id"] is None else "updated"
            )
        if not matched_surveys:
            self.surveys.append(
                {**values, "old_id": None, "source_id": None, "outcome": "created"}
            )

    def _delete_form(self, key: str | None) -> None:
        for deleted_survey in self._holding(key):
            self.surveys = [
                survey for survey in self.surveys if survey is not deleted_survey
            ]
            self._remove(self._rows_of_survey[id(deleted_survey)])

    def _apply_observation(self, event: dict, replace_by: str) -> None:
        source_key = event["site"], event["id"]
        if event["op"] == "D" or replace_by == "source":
            self._remove(self._rows_of_source[source_key])
        matched_surveys = self._holding(event["form_key"])
        if event["op"] == "D" or not matched_surveys:
            return
        for survey in matched_surveys:
            if survey["type_eps"] is None:
                survey["type_eps"] = event["implied_type"]
        target = matched_surveys[0]
        code = event["codesp_euring"]
        if event["op"] == "U" and replace_by == "species" and code is not None:
            self._remove(
                r
                for r in self._rows_of_survey[id(target)]
                if r["codesp_euring"] == code
            )
        for row in self._details[event["seq"], *source_key]:
            self._add_row({**row, "old_id": None}, target)

    def apply_feed(
        self,
        kinds=("form", "observation"),
        replace_by: str = "species",
        only: set | None = None,
    ) -> "Replay":
        """Apply events of the given kinds in order. ``only`` filters them by sequence number."""
        forms_by_seq = {row["seq"]: row for row in self._query("FROM form_surveys")}
        events = self._query(
            """SELECT seq, kind, op, e.site, e.id, coalesce(f.form_key, o.form_key) AS form_key,
                      protocol_name LIKE 'STOC_%' AS is_survey,
                      is_valid, implied_type, codesp_euring
               FROM feed e LEFT JOIN all_forms f USING (seq)
               LEFT JOIN all_observations o USING (seq)"""
        )
        for event in sorted(events, key=lambda event: event["seq"]):
            is_selected = event["kind"] in kinds and (
                only is None or event["seq"] in only
            )
            if not is_selected or event["form_key"] is None:
                continue
            if event["kind"] == "observation":
                if event["op"] == "D" or event["is_valid"]:
                    self._apply_observation(event, replace_by)
            elif event["op"] == "D":
                if event["is_survey"]:
                    self._delete_form(event["form_key"])
            elif event["seq"] in forms_by_seq:
                self._upsert_form(forms_by_seq[event["seq"]])
        return self

    def backfill_forms(self) -> "Replay":
        """Upsert the landed point-count forms in (site, id) order."""
        forms = self._query(
            """SELECT s.* FROM form_surveys s JOIN forms f ON f.site = source_bdd AND f.id = form_id
               WHERE s.seq IS NULL AND protocol_name LIKE 'STOC_EPS'"""
        )
        for decoded in sorted(
            forms, key=lambda row: (row["source_bdd"], row["form_id"])
        ):
            self._upsert_form(decoded)
        return self

    def backfill_observations(self, replace_by: str) -> "Replay":
        """Apply the landed observations of portal surveys as updates in (site, id) order."""
        keys = {
            s[KEY] for s in self.surveys if (s["source_bdd"] or "").startswith("vn")
        } - {None}
        events = self._query(
            "SELECT seq, 'U' AS op, site, id, form_key, implied_type, codesp_euring "
            "FROM observations WHERE is_valid"
        )
        for event in sorted(events, key=lambda row: (row["site"], row["id"])):
            if event["form_key"] in keys:
                self._apply_observation(event, replace_by)
        return self

    def survey_listing(self, with_outcome: bool = False) -> list[dict]:
        """Return surveys in the job output format, without newly generated IDs."""
        return [
            {k: v for k, v in s.items() if with_outcome or k != "outcome"}
            for s in self.surveys
        ]

    def row_listing(self, with_seq: bool = True) -> list[dict]:
        """Return observation rows in the job output format, without newly generated IDs."""
        columns = ["old_id", "detail_pos", *OBSERVATION_VALUES] + ["seq"] * with_seq
        return [
            {
                **{name: row[name] for name in columns},
                "form_key": row["survey"] and row["survey"][KEY],
            }
            for row in self.rows
        ]

    def tallies(self) -> list[dict]:
        """Return the observation row count, distinct species count and bird total per survey."""
        report = []
        for survey in self.surveys:
            rows = [row for row in self._rows_of_survey[id(survey)] if not row["gone"]]
            counts = [row["nombre"] for row in rows if row["nombre"] is not None]
            survey_fields = {
                name: survey[name]
                for name in ("old_id", KEY, "source_bdd", "survey_date", "type_eps")
            }
            species_count = len({row["codesp_euring"] for row in rows} - {None})
            bird_count = sum(counts) if counts else None
            report.append(
                {
                    **survey_fields,
                    "observation_rows": len(rows),
                    "species": species_count,
                    "birds": bird_count,
                }
            )
        return report
