"""Validate observer effects against a dense least-squares fit and simulated data."""

from datetime import date

import numpy as np
import pytest

from dawnchorus.crosscheck import with_shared_ctes
from dawnchorus.operators import linear_systems
from dawnchorus.plans.models.observers import observer_effects
from tests.support import assert_same_rows, query, rows_of, write_tables

SURVEYS_SQL = """
FROM (SELECT observateur, carre_numnat, year(survey_date) AS year,
             min(year) OVER (PARTITION BY observateur) AS first_year,
             coalesce((SELECT sum(nombre) FROM detections d WHERE d.id = s.id), 0)::BIGINT AS birds
      FROM stored_surveys s WHERE observateur IS NOT NULL AND survey_date IS NOT NULL)
WHERE carre_numnat IS NOT NULL
"""


def fit_dense_model(input_dir: str, penalty: float = 10.0) -> list[dict]:
    surveys = query(input_dir, with_shared_ctes(SURVEYS_SQL))
    observer, square, year, first_year, birds = (
        np.array([row[col] for row in surveys], object) for col in surveys[0]
    )
    names = sorted(set(observer))
    penalized = np.column_stack(
        [*(observer == name for name in names), year == first_year]
    )
    unpenalized = [
        column == level for column in (square, year) for level in set(column)
    ]
    design = np.column_stack([penalized, *unpenalized]).astype(float)
    prior = np.sqrt(penalty) * np.eye(penalized.shape[1], design.shape[1])
    targets = np.append(np.log1p(birds.astype(float)), np.zeros(len(prior)))
    factors = np.exp(np.linalg.lstsq(np.vstack([design, prior]), targets)[0])
    return [
        {
            "observateur": name,
            "first_year": first_year[mask][0],
            "surveys": int(mask.sum()),
            "birds": birds[mask].sum(),
            "squares": len(set(square[mask])),
            "shared_squares": len(set(square[mask]) & set(square[~mask])),
            "observer_factor": float(factor),
            "first_year_factor": float(factors[len(names)]),
        }
        for name, mask, factor in zip(names, penalized.T, factors)
    ]


def test_effects_match_dense_least_squares(spark, tables):
    effects_df = observer_effects(spark, tables)
    expected = fit_dense_model(tables)
    assert effects_df.columns == list(expected[0])
    assert_same_rows(effects_df, expected)


def simulate_surveys(
    output_dir, count: int, effects: np.ndarray, squares: int, years: int
) -> str:
    """Write synthetic surveys in which observers count 20% fewer birds in their first year."""
    rng = np.random.default_rng(0)
    observer = rng.integers(len(effects), size=count)
    square = rng.integers(squares, size=count)
    tenure = rng.integers(years, size=count)
    year = 2010 + observer % 3 + tenure
    mean_count = 200 * np.exp(np.sin(square) + 0.1 * (year - 2010) + effects[observer])
    birds = rng.poisson(mean_count * np.where(tenure == 0, 0.8, 1)).tolist()
    return write_tables(
        output_dir,
        stored_surveys=[
            {
                "id": n,
                "observateur": f"o{obs:02}",
                "carre_numnat": sq,
                "survey_date": date(y, 5, 1),
            }
            for n, (obs, sq, y) in enumerate(zip(observer, square, year))
        ],
        stored_observations=[
            {"id": n, "id_releve": n, "codesp_euring": "A", "nombre": bird_count}
            for n, bird_count in enumerate(birds)
        ],
    )


def test_simulated_effects_are_recovered(spark, tmp_path):
    true_effects = np.linspace(-0.5, 0.5, 30)
    input_dir = simulate_surveys(tmp_path, 6_000, true_effects, squares=80, years=6)
    effects = rows_of(
        observer_effects(spark, input_dir, penalty=0.1).orderBy("observateur")
    )
    fitted = np.log([row["observer_factor"] for row in effects])
    assert fitted == pytest.approx(
        true_effects, abs=0.03
    ) and fitted.sum() == pytest.approx(0, abs=1e-6)
    assert effects[0]["first_year_factor"] == pytest.approx(0.8, abs=0.01)


def test_distributed_fit_matches_dense_least_squares(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(linear_systems, "ENTRIES_PER_TASK", 0)
    input_dir = simulate_surveys(
        tmp_path, 40, np.array([-0.3, 0.3]), squares=2, years=2
    )
    assert_same_rows(observer_effects(spark, input_dir), fit_dense_model(input_dir))
