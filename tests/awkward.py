"""Generate small random tables with frequent edge-case values and key collisions.

All names, addresses and malformed values are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from dawnchorus.sources.schemas import HABITAT_SLOTS, WEATHER_SLOTS
from tests.support import write_tables

ABSENT = object()

SITES = ["vn01", "vn07", "vn07", "Vn07", "hub é", "～", "\U0001f426", ""]
HOT_KEY = "65_354745"
FORM_KEYS = (
    [HOT_KEY] * 6
    + [f"6{n % 3}_{n}" for n in range(40)]
    + ["", "65x354745", 'q"\\é' * 20]
)
# Some keys have no form in the landing table; a few of those arrive late via the change feed.
LANDED_KEYS = FORM_KEYS[:-8] + FORM_KEYS[-3:]
LATE_KEYS = FORM_KEYS[-8:-5]
STORED_FORM_KEYS = FORM_KEYS[4:30]
SPECIES = ["AAA", "BBB", "CCC", "DDD", "aaa", "", "ÉÉÉ", "～", "\U0001f426", "A" * 11]
CODES = ["SKY", "WET", "A0_A", "A1_2", "NEAR", "FAR", "sky", " SKY", "", "12"]
TEXTS = [
    "",
    " ",
    " padded ",
    'a "b", c',
    "line\nbreak",
    "cr\r\nlf\r",
    "back\\slash\\",
    "\\N",
    "é" * 260,
]
DISTANCE_BANDS = [
    "0 to 25 m",
    "25 to 100 m",
    "100 to 200 m",
    "beyond 200 m",
    "flying over",
    "",
]
EDGE_CASE_INTEGERS = [
    " 3 ",
    "03",
    "+4",
    "-2",
    7,
    "3.0",
    2.5,
    "",
    "x",
    "1e2",
    "3\n",
    "٣",
    "2147483648",
    "9" * 19,
    True,
    [1],
]
EDGE_CASE_NUMBERS = [
    "",
    "4,5",
    "1e1",
    " 3. ",
    ".5",
    "NaN",
    "1d",
    "181",
    "-180",
    "90",
    3.25,
    "1e999",
]
EDGE_CASE_DATES = [
    "2021",
    "2022-02-30",
    " 2024-02-29 ",
    "2021-1-2",
    "0000-01-01",
    "2021-01-01",
    "0001-01-01",
]
EDGE_CASE_TIMES = [
    "7:05",
    " 07:05 ",
    "7:05:09",
    "24:00",
    "7:5",
    "",
    "07:05:60",
    "23:59:59",
]
EDGE_CASE_EPOCHS = [
    "1549749332.25",
    1549749332.125,
    "-1.5",
    "1e9",
    "soon",
    "",
    "1e13",
    "253402300799.999999",
]
WRONG_TYPE_VALUES = [None, ABSENT, [], "", "text", 5, [{"hp1": "SKY"}], {}]


class _EdgeCaseGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.1
    ) -> object:
        """Return an edge case or None with probability ``edge_case_rate``, else ``default``."""
        return (
            self.choice([*edge_cases, None])
            if self.random() < edge_case_rate
            else default
        )

    def value(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.06
    ) -> object:
        """Like ``mostly``, but may also return ``ABSENT`` to omit the key from the payload."""
        return self.mostly(default, [*edge_cases, ABSENT], edge_case_rate)

    def item(self, payload: dict) -> str | None:
        """Serialise a payload to JSON with random key order, indentation and escaping.

        Occasionally returns None, an empty object or non-object JSON instead.
        """

        def prune_and_shuffle(node: object) -> object:
            if isinstance(node, dict):
                entries = self.sample(list(node.items()), len(node))
                return {
                    key: prune_and_shuffle(value)
                    for key, value in entries
                    if value is not ABSENT
                }
            return (
                [prune_and_shuffle(value) for value in node]
                if isinstance(node, list)
                else node
            )

        json_options = {
            "ensure_ascii": self.random() < 0.5,
            "indent": self.choice([None, None, 1]),
        }
        return self.mostly(
            json.dumps(prune_and_shuffle(payload), **json_options),
            ["[]", "null", "7", "{}"],
            0.03,
        )

    def moment(self) -> datetime:
        return datetime(2019, 9, 5) + timedelta(minutes=545 * self.randint(-3, 8))

    def form(self) -> dict:
        habitat_codes = {
            slot: self.value(self.choice(CODES), [12, "NEW"], 0.4)
            for slot in HABITAT_SLOTS.values()
        }
        other_protocols = ["STOC_SITES"] * 3 + [
            "STOC-EPS",
            "stoc_eps",
            "STOC_EPS ",
            "STOCK",
            "STOC",
            "OTHER",
        ]
        protocol = {
            "protocol_name": self.value("STOC_EPS", other_protocols, 0.3),
            "site_code": self.value(
                str(self.randint(11158, 11162)), EDGE_CASE_INTEGERS
            ),
            "sequence_number": self.value(str(self.randint(1, 3)), EDGE_CASE_INTEGERS),
            "visit_number": self.value(str(self.randint(1, 2)), EDGE_CASE_INTEGERS),
            "stoc_transport": self.mostly(ABSENT, ["", "FOOT"], 0.2),
            "habitat": self.value(habitat_codes, WRONG_TYPE_VALUES),
            **{
                slot: self.value(self.choice(CODES), ["NEW"], 0.2)
                for slot in WEATHER_SLOTS.values()
            },
        }
        payload = {
            "id_form_universal": self.value(self.choice(LANDED_KEYS), [12]),
            "@uid": self.value(str(self.randint(1, 8)), EDGE_CASE_INTEGERS),
            "date_start": self.value(
                f"20{self.randint(18, 24)}-05-0{self.randint(1, 3)}",
                EDGE_CASE_DATES,
                0.15,
            ),
            "time_start": self.value("06:30:00", EDGE_CASE_TIMES, 0.15),
            "lon": self.value(f"{self.uniform(2.97, 3.03):.5f}", EDGE_CASE_NUMBERS),
            "lat": self.value(f"{self.uniform(46.48, 46.52):.5f}", EDGE_CASE_NUMBERS),
            "comment": self.value(self.choice(TEXTS), ["null"], 0.3),
            "full_form": self.value("1", [0, False]),
            "protocol": self.value(protocol, WRONG_TYPE_VALUES),
            "Protocol": self.mostly(ABSENT, ["a key that differs in case"]),
        }
        return {"item": self.item(payload)}

    def observation(self) -> dict:
        def generate_detail() -> object:
            count = self.value(str(self.randint(0, 9)), EDGE_CASE_INTEGERS)
            return self.mostly(
                {"count": count, "distance": self.value(self.choice(CODES), ["NEW"])},
                ["x", 4, [1]],
                0.04,
            )

        observer = {
            "id_universal": self.value(
                f"6{self.randint(0, 2)}_{self.randint(1, 300)}",
                ["plain", "", "_1"],
                0.15,
            ),
            "@uid": self.value(str(self.randint(1, 8)), [""]),
            "precision": self.choice(
                ["spot", "transect_precise", "Transect", None, ABSENT]
            ),
            "protocol": self.value(
                {"protocol_name": self.choice(["STOC_EPS", "OTHER"])},
                WRONG_TYPE_VALUES,
                0.3,
            ),
            "details": self.value(
                [generate_detail() for _ in range(self.randint(0, 3))],
                WRONG_TYPE_VALUES,
            ),
        }
        payload = {
            "species": self.value(
                {"@id": self.value(str(self.randint(1, 9)), EDGE_CASE_INTEGERS)},
                WRONG_TYPE_VALUES,
            ),
            "date": {"@timestamp": self.value("1556176920", EDGE_CASE_EPOCHS, 0.5)},
            "place": {"name": self.value(self.choice(TEXTS), [])},
            "observers": self.value(
                [observer, *self.choice([[], [], [5], [{"details": 1}]])],
                [[], [None], [5, observer], observer],
                0.1,
            ),
        }
        epoch_seconds = int((self.moment() - datetime(1970, 1, 1)).total_seconds())
        return {
            "item": self.item(payload),
            "id_form_universal": self.mostly(
                self.choice(FORM_KEYS), ["12", "never landed"]
            ),
            "update_ts": self.mostly(
                epoch_seconds, [-1, 0, 2**62, -(2**63), 253402300799]
            ),
        }

    def landed(self, row_factory, max_rows: int) -> list[dict]:
        keys = {
            (self.choice(SITES), self.randint(474500, 474500 + max_rows // 4))
            for _ in range(max_rows)
        }
        return [
            {**row_factory(), "site": site, "id": row_id}
            for site, row_id in self.sample(sorted(keys), len(keys))
        ]

    def event(self, seq: int) -> dict:
        kind = self.choice(["form", "observation", "observation", "observation"])
        row = self.form() if kind == "form" else self.observation()
        if kind == "form" and row["item"] and self.random() < 0.3:
            row["item"] = row["item"].replace(HOT_KEY, self.choice(LATE_KEYS))
        return {
            **row,
            "seq": seq,
            "kind": kind,
            "op": self.choice("IIIUUD"),
            "site": self.choice(SITES[:4]),
            "id": self.randint(474500, 474560),
            "landed_ts": datetime(2019, 9, 6)
            + timedelta(microseconds=self.randint(0, 10**11)),
        }

    def survey(self, survey_id: int) -> dict:
        clustered_point = {
            "x": 700_000.0 + 10 * self.randint(0, 15),
            "y": 6_600_000.0 + 10 * self.randint(0, 15),
        }
        scattered_point = {
            "x": 700_000.0 + 250 * self.randint(-4, 24),
            "y": 6_600_000.0 + 250 * self.randint(-4, 24),
        }
        return {
            "id": survey_id,
            "survey_date": self.mostly(
                date(
                    self.choice([2017, 2019, 2019, 2020, 2021]), 4, self.randint(20, 21)
                ),
                [],
            ),
            "heure": self.mostly(
                f"06:{self.randrange(0, 30, 5):02}:00", EDGE_CASE_TIMES
            ),
            "observateur": self.mostly("A. Listener", TEXTS, 0.6),
            "site_name": self.mostly(None, TEXTS, 0.6),
            "carre_numnat": self.mostly(
                self.choice([11158, self.randint(11158, 11172)]), [-5]
            ),
            "point_num": self.mostly(self.randint(1, 3), []),
            "altitude": self.mostly(self.randint(-20, 900), []),
            **{
                column: self.mostly(self.randint(1, 3), [9]) for column in WEATHER_SLOTS
            },
            "p_milieu": self.mostly(self.choice("AB"), ["a", "", "B" * 11]),
            "passage_mnhn": self.mostly(
                self.choice("12"), ["01", "", "2 (done again)"]
            ),
            "source_bdd": self.mostly(self.choice(SITES[:4]), SITES),
            "source_id": self.mostly(None, [4], 0.3),
            "source_id_universal": self.mostly(None, STORED_FORM_KEYS, 0.25),
            "type_eps": self.mostly(None, ["Point", "Transect", "point", ""], 0.4),
            "geom": self.mostly(
                self.choice([clustered_point, scattered_point]), [{"x": None, "y": 1.0}]
            ),
        }

    def stored_row(self, row_id: int, survey_ids: list[int]) -> dict:
        return {
            "id": row_id,
            "id_releve": self.mostly(
                self.choice([survey_ids[0], *self.sample(survey_ids, 3)]),
                [max(survey_ids) + 1, 2**63 - 1],
            ),
            "codesp_euring": self.mostly(self.choice(SPECIES), []),
            "nombre": self.mostly(self.randint(1, 3), [0, -1, 40, 41, 2**31 - 1]),
            "distance": self.mostly(self.choice(DISTANCE_BANDS), TEXTS),
            "details": self.mostly('{"count": "1"}', []),
            "source_bdd": self.mostly(self.choice(SITES), []),
            "source_id": self.mostly(self.randint(474500, 474700), []),
            "update_ts": self.mostly(self.moment(), []),
        }

    def square(self, square_id: int) -> dict:
        def build_ring(west: float, south: float, side: float) -> list[dict]:
            corners = [
                (0, 0),
                (1, 0),
                *self.choice([[(1, 1)], [(1, 0.5), (0.5, 1)]]),
                (0, 1),
                (0, 0),
            ]
            return [{"x": west + x * side, "y": south + y * side} for x, y in corners][
                :: self.choice([1, -1])
            ]

        west = 700_000.0 + 2000 * self.randint(0, 4)
        south = 6_600_000.0 + 2000 * self.randint(0, 3)
        outer_ring = build_ring(west, south, self.choice([2000] * 5 + [250, 64_000]))
        invalid_polygons = [
            [],
            [outer_ring[:-1]],
            [outer_ring, None],
            [outer_ring[:2] + outer_ring[:1]],
            [[outer_ring[0], None, *outer_ring[2:]]],
        ]
        return {
            "id": square_id,
            "numnat": self.mostly(self.randint(11158, 11180), []),
            "x_coord": self.mostly(west + 1000, [west + 1000.5]),
            "y_coord": south + 1000,
            "geom": self.mostly(
                [
                    outer_ring,
                    *self.choice([[], [build_ring(west + 250, south + 250, 1000)]]),
                ],
                invalid_polygons,
                0.25,
            ),
        }

    def account(self) -> dict:
        payload = {
            "id_universal": self.value(
                str(self.randint(1, 40)), EDGE_CASE_INTEGERS, 0.15
            ),
            "name": self.value(
                self.choice(["Ab", "ab", "É", "～", "\U0001f426"]), [""], 0.3
            ),
            "surname": self.value("Cd", [""], 0.3),
            "email": self.value(
                f"{self.choice([' P', 'p', 'É', 'é'])}{self.randint(1, 15)}@example.org",
                ["", " "],
                0.2,
            ),
            "postcode": self.value("01000", [1000]),
        }
        return {"item": self.item(payload)}


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    """Write all input tables, deterministically for a given seed, and return their directory."""
    generator = _EdgeCaseGenerator(seed)
    survey_ids = generator.sample(range(-5, 400), 200)
    events = [
        generator.event(seq)
        for seq in generator.sample(range(10**12, 10**12 + 5000), 700)
    ]
    elevations = [100.5, 101.5, -0.5, 7.25, None, float("nan"), float("inf")]
    return write_tables(
        data_dir,
        forms_json=generator.landed(generator.form, 160),
        observations_json=generator.landed(generator.observation, 700),
        observers_json=[generator.account() for _ in range(80)],
        landing_changes=events + generator.sample(events, 60),
        stored_surveys=[generator.survey(survey_id) for survey_id in survey_ids],
        stored_observations=[
            generator.stored_row(row_id, survey_ids)
            for row_id in generator.sample(range(5000), 900)
        ],
        merged_observations=[
            {
                "source_name": generator.mostly(generator.choice(SITES[:5]), ["gone"]),
                "source_id_data": generator.mostly(
                    generator.randint(474500, 474700), []
                ),
                "obs_date": generator.mostly(generator.moment(), []),
                "place": generator.mostly("Somewhere", TEXTS),
                "derniere_maj": generator.mostly(generator.moment(), [], 0.01),
            }
            for _ in range(500)
        ],
        grid_squares=[
            generator.square(square_id)
            for square_id in generator.sample(range(100), 30)
        ],
        dem_tiles=[
            {
                "rid": rid,
                "tile_col": generator.randint(436, 438),
                "tile_row": generator.randint(374, 376),
                "cells": generator.mostly(
                    generator.choices(elevations, k=1024), [[1.0]]
                ),
            }
            for rid in generator.sample(range(50), 14)
        ],
        code_lists=[
            {
                "id": row_id,
                "type_code": generator.choice(["habitat", "cloud", "distance"]),
                "code": generator.mostly(generator.choice("123A"), [" 2", "2.0"], 0.3),
                "code_vn": generator.mostly(generator.choice(CODES), []),
                "libelle": generator.mostly(
                    generator.choice(DISTANCE_BANDS), TEXTS, 0.3
                ),
            }
            for row_id in generator.sample(range(100), 20)
        ],
        species_codes=[
            {
                "id": row_id,
                "code_euring": generator.mostly(generator.choice(SPECIES), []),
                "num_euring": generator.mostly(row_id, []),
                "vn_id_species": generator.mostly(generator.randint(1, 12), []),
                "ref_tax": generator.choice([True, True, False, None]),
            }
            for row_id in generator.sample(range(100), 30)
        ],
        portals=[
            {
                "name_source": name,
                "last_ts": generator.mostly(
                    generator.moment() + timedelta(seconds=generator.choice([0, -0.5])),
                    [],
                    0.3,
                ),
            }
            for name in [*SITES[:6], "vn01", "idle"]
        ],
        visit_windows=[
            {
                "id": row_id,
                "protocol_name": generator.mostly(
                    generator.choice(["STOC_EPS", "STOC_SITES"]), ["STOC-EPS"]
                ),
                "visit_number": generator.mostly(generator.randint(1, 2), [3]),
                "first_day": generator.mostly(
                    generator.choice(["04-01", "04-22"]), [""]
                ),
                "last_day": generator.mostly(
                    generator.choice(["04-21", "06-15"]), ["4-1"]
                ),
                "min_gap_days": generator.mostly(generator.randint(0, 30), [-1]),
            }
            for row_id in generator.sample(range(50), 12)
        ],
    )
