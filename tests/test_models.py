"""Validate estimates and models against exact results, known parameters and held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from dawnchorus.crosscheck import build_job_sql, with_shared_ctes
from dawnchorus.plans.ecology.abundance import annual_abundance
from dawnchorus.plans.models import predictions, similarity, sketches, trends
from dawnchorus.plans.models.detectability import (
    DISTANCE_BANDS,
    detection_scale_fit,
    species_density,
)
from dawnchorus.plans.models.occupancy import DynamicOccupancy, occupancy_dynamics_model
from dawnchorus.sources.tables import read_curated
from tests.support import assert_same_rows, query, rows_of, write_tables

CUTOFF = date(2020, 1, 1)
MODELS = [
    DynamicOccupancy(3),
    predictions.RidgeLogistic(5, penalty=1),
    trends.LogLinearTrend([2001, 2002, 2005]),
]


def shared(input_dir: str, sql: str) -> list[dict]:
    return query(input_dir, with_shared_ctes(sql))


@pytest.fixture(params=["larger_sample", "awkward"])
def rich_tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, rich_tables):
    exact = shared(
        rich_tables,
        """SELECT site, count(*) AS landed_rows, count(DISTINCT id_universal) AS observations,
                  count(DISTINCT form_key) AS forms,
                  count(DISTINCT item ->> '$.observers[0]."@uid"') AS observers
           FROM observations GROUP BY ROLLUP (site)""",
    )
    estimates = {
        row["site"]: row
        for row in rows_of(sketches.approx_portal_census(spark, rich_tables))
    }
    assert len(estimates) == len(exact)
    for expected in exact:
        estimate = estimates[expected.pop("site")]
        assert estimate["landed_rows"] == expected["landed_rows"]
        assert {col: estimate[col] for col in expected} == pytest.approx(
            expected, rel=0.05, abs=2
        )


def test_heavy_keys_include_all_heavy_hitters_and_exclude_rare_keys(spark, rich_tables):
    landed_rows = shared(
        rich_tables,
        """SELECT form_key AS form, species_text AS species,
                  item ->> '$.observers[0]."@uid"' AS observer FROM observations""",
    )
    exact = Counter(
        pair for row in landed_rows for pair in row.items() if pair[1] is not None
    )
    estimates = {
        (kind, value): n
        for kind, value, n in sketches.approx_heavy_keys(spark, rich_tables).collect()
    }
    assert {key for key, n in exact.items() if n >= 0.01 * len(landed_rows)} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert abs(estimate - exact[key]) <= 0.005 * len(landed_rows) <= exact[key]


def test_altitude_quantile_rank_error_is_within_one_percent(spark, rich_tables):
    exact = shared(
        rich_tables,
        """SELECT codesp_euring, list(altitude ORDER BY altitude) AS altitudes
           FROM (SELECT DISTINCT id, codesp_euring, altitude FROM detections)
           WHERE altitude IS NOT NULL GROUP BY ALL""",
    )
    altitudes = {row["codesp_euring"]: row["altitudes"] for row in exact}
    for row in rows_of(sketches.approx_altitude_quantiles(spark, rich_tables)):
        values = altitudes.pop(row["codesp_euring"])
        n = len(values)
        assert row["surveys"] == n
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert row[name] in [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - q * n) <= 0.01 * n + 1
            ]
    assert not altitudes


def fit_year_indices(input_dir: str, iterations: int) -> list[dict]:
    """Compute reference year indices by fitting the square-by-year model in NumPy."""
    expected = []
    abundance = pd.DataFrame(query(input_dir, build_job_sql(annual_abundance)))
    for species, rows in abundance.groupby("codesp_euring"):
        square = pd.factorize(rows.carre_numnat)[0]
        year, years = pd.factorize(rows.survey_year, sort=True)
        birds, year_effect = np.bincount(year, rows.abundance), np.ones(len(years))
        for _ in range(iterations):
            square_effect = np.bincount(square, rows.abundance) / np.bincount(
                square, rows.points * year_effect[year]
            )
            year_effect = birds / np.bincount(year, rows.points * square_effect[square])
        base_idx = np.flatnonzero(birds)[0]
        expected += [
            {
                "codesp_euring": species,
                "survey_year": int(years[n]),
                "base_year": int(years[base_idx]),
                "squares": int((year == n).sum()),
                "birds": int(birds[n]),
                "year_index": float(year_effect[n] / year_effect[base_idx]),
            }
            for n in range(len(years))
        ]
    return expected


def test_year_index_matches_reference_fit(spark, tables):
    assert_same_rows(
        trends.population_year_index(spark, tables), fit_year_indices(tables, 30)
    )


def test_distributed_year_index_matches_reference_fit(spark, sample, as_if_huge):
    assert_same_rows(
        trends.population_year_index(spark, sample, iterations=4),
        fit_year_indices(sample, 4),
    )


@pytest.mark.parametrize("model", MODELS)
def test_model_sums_are_additive_across_partitions(model):
    rng = np.random.default_rng(6)
    visits = rng.integers(0, 4, (50, 3))
    surveys = rng.integers(1, 9, 50)
    batch = {
        "visits": visits,
        "hits": rng.binomial(visits, 0.3),
        "points": visits + 1 if isinstance(model, trends.LogLinearTrend) else surveys,
        "birds": visits,
        "traits": rng.integers(0, 5, (50, 3)),
        "surveys": surveys,
        "present": rng.binomial(surveys, 0.4),
    }
    params = model.update(model.start(), model.sums(batch, model.start()))
    head_sums = model.sums(
        {name: values[:20] for name, values in batch.items()}, params
    )
    tail_sums = model.sums(
        {name: values[20:] for name, values in batch.items()}, params
    )
    assert head_sums + tail_sums == pytest.approx(model.sums(batch, params))


@pytest.mark.parametrize("surveys", [1, 1_000])
def test_presence_model_converges_in_under_100_iterations(surveys):
    rng = np.random.default_rng(7)
    model = predictions.RidgeLogistic(41, penalty=10)
    features = np.insert(rng.integers(1, 6, (3_000, 8)) + range(0, 40, 5), 0, 0, axis=1)
    true_probs = 1 / (1 + np.exp(2 - rng.normal(0, 0.4, 41)[features].sum(axis=1)))
    batch = {"traits": features, "surveys": np.full(3_000, surveys)}
    batch["present"], params = rng.binomial(surveys, true_probs), model.start()
    for iteration in model.turns():
        prev_params = params
        params = model.update(params, model.sums(batch, params))
        if model.settled(prev_params, params):
            break

    design = np.eye(41)[features].sum(axis=1)
    exact = np.zeros(41)
    prior = np.diag([0.01] + [10] * 40)
    for _ in range(30):
        prob = 1 / (1 + np.exp(-design @ exact))
        gradient = design.T @ (surveys * prob - batch["present"]) + prior @ exact
        exact -= np.linalg.solve(
            design.T * surveys * prob * (1 - prob) @ design + prior, gradient
        )
    assert (
        design @ params[:41] == pytest.approx(design @ exact, abs=1e-4)
        and iteration < 100
    )


def test_presence_based_index_is_robust_to_outlier_count(spark, tmp_path):
    location = {"carre_numnat": 1, "point_num": 1}
    surveys = [
        {"id": n, "survey_date": date(2020 + n, 5, 1), **location} for n in (0, 1)
    ]
    observations = [
        {"id_releve": n, "codesp_euring": "AAA", "nombre": 1 + 110 * n} for n in (0, 1)
    ]
    input_dir = write_tables(
        tmp_path, stored_surveys=surveys, stored_observations=observations
    )
    indices_df = trends.population_year_index(
        spark, input_dir, measure="points_present"
    )
    assert_same_rows(indices_df, [{"year_index": 1.0}] * 2)


def test_indicator_is_geometric_mean_and_ignores_baseline_of_late_species(spark):
    growth = {"fast": 1.2, "slow": 1.05, "falling": 0.9}
    mean_growth = math.prod(growth.values()) ** (1 / 3)
    series = [
        (name, 2010 + n, rate**n) for name, rate in growth.items() for n in range(8)
    ]
    series[3] = ("fast", 2013, 0.0)
    series += [("late", 2014 + n, 50 * mean_growth**n) for n in range(4)]
    indices_df = spark.createDataFrame(
        series, "codesp_euring string, survey_year int, year_index double"
    )
    guilds_df = indices_df.selectExpr("codesp_euring", "'wood' AS guild").distinct()
    rows = sorted(
        rows_of(trends.combine_indices(indices_df, guilds_df, 2, 200)),
        key=lambda r: r["survey_year"],
    )
    expected = [mean_growth**n for n in range(8)]
    assert [row["indicator"] for row in rows] == pytest.approx(expected)
    assert [row["smoothed"] for row in rows] == pytest.approx(expected)
    assert [row["species"] for row in rows] == [3] * 4 + [4] * 4
    for n, row in enumerate(rows[1:], 1):
        assert 0.9**n < row["lower_95"] < row["smoothed"] < row["upper_95"] < 1.2**n


def test_each_species_counts_in_one_guild_and_in_overall_indicator(spark, tables):
    report = pd.DataFrame(rows_of(trends.multi_species_indicator(spark, tables)))
    is_total = report.guild == trends.ALL_SPECIES
    guild_sum = report[~is_total].groupby("survey_year").species.sum()
    assert guild_sum.to_dict() == dict(
        zip(report[is_total].survey_year, report[is_total].species)
    )
    assert (
        report.sort_values("survey_year").groupby("guild").smoothed.first() == 1
    ).all()
    assert (report.lower_95 > 0).all() and (report.lower_95 <= report.upper_95).all()


def test_detection_scale_maximises_the_likelihood(spark, tmp_path):
    counts = {
        "mixed": [10, 30, 8, 1],
        "near": [500, 1, 0, 0],
        "far": [0, 0, 1, 400],
        "middle": [0, 3, 0, 0],
    }
    degenerate_counts = {"first": [4, 0, 0, 0], "last": [0, 0, 0, 2]}
    rows = [
        {"codesp_euring": species, "nombre": 7, "distance": label}
        for species, band_counts in {**counts, **degenerate_counts}.items()
        for label, n in zip([*DISTANCE_BANDS, "flying over"], [*band_counts, 3])
        for _ in range(n)
    ]
    fitted = detection_scale_fit(
        spark, write_tables(tmp_path, stored_observations=rows)
    ).collect()
    assert len(fitted) == 6

    def log_likelihood(scale: float, band_counts: list[int]) -> float:
        survival = [
            math.exp(-(r**2) / (2 * scale**2)) for r in (0, 25, 100, 200, math.inf)
        ]
        return sum(
            n * math.log(a - b)
            for n, a, b in zip(band_counts, survival, survival[1:])
            if n
        )

    for species, banded_rows, scale in fitted:
        if species in degenerate_counts:
            assert scale is None
            continue
        assert banded_rows == sum(counts[species])
        for perturbed in (scale * 0.9999, scale * 1.0001):
            assert log_likelihood(scale, counts[species]) > log_likelihood(
                perturbed, counts[species]
            )


def test_density_estimates_correct_for_species_detectability(spark, tmp_path):
    rng = np.random.default_rng(4)
    density = 200
    radius = 600
    visits = 1000
    rows = []
    for species, scale in (("loud", 120), ("quiet", 45)):
        dist = radius * np.sqrt(
            rng.random(int(visits * density * math.pi * (radius / 1000) ** 2))
        )
        detected = dist[rng.random(len(dist)) < np.exp(-(dist**2) / (2 * scale**2))]
        for n, band in enumerate(np.searchsorted([25, 100, 200], detected)):
            fields = {
                "codesp_euring": species,
                "nombre": 1,
                "distance": list(DISTANCE_BANDS)[band],
            }
            rows.append({"id_releve": n % visits, **fields})
    survey_defaults = {"survey_date": CUTOFF, "carre_numnat": 1}
    surveys = [{"id": n, "point_num": n, **survey_defaults} for n in range(visits)]
    surveys += [
        {"id": -1, "point_num": -1, "type_eps": "Transect", **survey_defaults},
        {"id": -2},
    ]
    rows.append(
        {"id_releve": 0, "codesp_euring": "quiet", "nombre": 9000, "distance": None}
    )
    input_dir = write_tables(tmp_path, stored_surveys=surveys, stored_observations=rows)
    loud, quiet = sorted(species_density(spark, input_dir).collect())
    assert loud.surveys == visits and loud.birds > 5 * quiet.birds
    assert [loud.birds_per_km2, quiet.birds_per_km2] == pytest.approx(
        [density] * 2, rel=0.08
    )

    surveys += [{"id": -3, "survey_date": CUTOFF}, {**surveys[5], "id": -4}]
    bulk_import = [{**row, "id_releve": -3, "distance": "0 to 25 m"} for row in rows]
    duplicates = [{**row, "id_releve": -4} for row in rows if row["id_releve"] == 5]
    rows += bulk_import + duplicates
    input_dir = write_tables(
        tmp_path / "more", stored_surveys=surveys, stored_observations=rows
    )
    assert sorted(species_density(spark, input_dir).collect()) == [loud, quiet]


def test_occupancy_model_recovers_simulated_rates(spark, tmp_path):
    rng = np.random.default_rng(3)
    surveys = []
    observations = []
    occupied = rng.random(3000) < 0.6
    true_occupancy = {}
    for year in range(2015, 2019):
        true_occupancy[year] = occupied.mean()
        for point, is_occupied in enumerate(occupied):
            for day in range(1, 1 + rng.choice([0, 2, 3, 4])):
                location = {"carre_numnat": point // 10, "point_num": point % 10}
                surveys.append(
                    {"id": len(surveys), "survey_date": date(year, 5, day), **location}
                )
                if is_occupied and rng.random() < 0.45:
                    observations.append(
                        {
                            "id_releve": surveys[-1]["id"],
                            "codesp_euring": "AAA",
                            "nombre": 1,
                        }
                    )
        occupied = rng.random(3000) < np.where(occupied, 1 - 0.3, 0.15)
    input_dir = write_tables(
        tmp_path, stored_surveys=surveys, stored_observations=observations
    )
    fitted = sorted(
        rows_of(occupancy_dynamics_model(spark, input_dir)),
        key=lambda row: row["survey_year"],
    )

    estimates = {row["survey_year"]: row["occupancy"] for row in fitted}
    assert estimates == pytest.approx(true_occupancy, abs=0.03)
    assert all(row["naive_occupancy"] < row["occupancy"] - 0.04 for row in fitted)
    assert fitted[0]["detection"] == pytest.approx(0.45, abs=0.02)
    assert fitted[0]["colonisation"] is None and fitted[0]["extinction"] is None
    assert [row["colonisation"] for row in fitted[1:]] == pytest.approx(
        [0.15] * 3, abs=0.05
    )
    assert [row["extinction"] for row in fitted[1:]] == pytest.approx(
        [0.3] * 3, abs=0.05
    )


def test_occupancy_model_reports_naive_occupancy_and_valid_rates(spark, tables):
    fitted = rows_of(occupancy_dynamics_model(spark, tables))
    expected = shared(
        tables,
        """SELECT codesp_euring, survey_year, count(*) AS points,
                  count(birds) / count(*) AS naive_occupancy
           FROM (FROM point_years, (SELECT DISTINCT codesp_euring FROM point_counts))
           LEFT JOIN point_counts USING (carre_numnat, point_num, survey_year, codesp_euring)
           GROUP BY ALL""",
    )
    assert_same_rows(fitted, expected)
    for row in fitted:
        assert row["converged"] and (row["occupancy"] is None) == (
            row["detection_error"] > 0.5
        )
        assert row["occupancy"] is None or (
            0 < row["occupancy"] < 1 and 0 < row["detection"] < 1
        )


def test_occupancy_is_estimated_for_rare_species_and_null_without_redetections(
    spark, tmp_path
):
    rng = np.random.default_rng(5)
    surveys = []
    observations = []
    for year, point, day in product((2015, 2016, 2017), range(2000), (1, 2, 3)):
        location = {"carre_numnat": point // 10, "point_num": point % 10}
        surveys.append(
            {"id": len(surveys), "survey_date": date(year, 5, day), **location}
        )
        detected = {
            "rare": point % 50 == 0 and rng.random() < 0.4,
            "stray": len(surveys) % 997 == 0,
        }
        fields = {"id_releve": surveys[-1]["id"], "nombre": 1}
        observations += [
            {"codesp_euring": code, **fields} for code in detected if detected[code]
        ]
    input_dir = write_tables(
        tmp_path, stored_surveys=surveys, stored_observations=observations
    )
    estimates = [
        r.occupancy
        for r in sorted(occupancy_dynamics_model(spark, input_dir).collect())
    ]
    assert (
        estimates[:3] == pytest.approx([0.02] * 3, abs=0.004)
        and estimates[3:] == [None] * 3
    )


def test_occupancy_estimates_are_stable_under_tighter_tolerance(spark, larger_sample):
    default_fit, strict_fit = (
        occupancy_dynamics_model(spark, larger_sample, **options)
        .toPandas()
        .set_index(["codesp_euring", "survey_year"])
        .sort_index()[["occupancy", "colonisation", "extinction", "detection"]]
        for options in ({}, {"tolerance": 1e-11})
    )
    assert default_fit.occupancy.count() > 100
    pd.testing.assert_frame_equal(default_fit, strict_fit, atol=0.001)


def test_models_handle_high_cardinality_habitat_classes(spark, tmp_path):
    surveys, rows = [], []
    for class_id, year in product(range(1001), [2015] * 8 + [2021]):
        fields = {"p_milieu": str(class_id), "survey_date": date(year, 5, 1)}
        surveys.append({"id": len(surveys), **fields})
        codes = [f"digit {n} is {digit}" for n, digit in enumerate(f"{class_id:04d}")]
        for code in codes + ["even"] * (class_id % 2 == 0):
            rows.append(
                {"id_releve": surveys[-1]["id"], "codesp_euring": code, "nombre": 1}
            )
    input_dir = write_tables(tmp_path, stored_surveys=surveys, stored_observations=rows)
    scored = predictions.species_presence_model(
        spark, input_dir, least_share=0.4, penalty=1
    )
    scored = scored.where("codesp_euring = 'even'").collect()
    assert len(scored) == 1001 and all(
        abs(row.present - row.probability) < 0.25 for row in scored
    )
    imputed = predictions.impute_habitat_class(spark, input_dir).collect()
    assert len(imputed) == 1001 and all(
        row.predicted_milieu == row.p_milieu for row in imputed
    )


def test_trends_satisfy_likelihood_equation(spark, tables):
    abundance = pd.DataFrame(query(tables, build_job_sql(annual_abundance)))
    abundance = abundance[
        abundance.groupby("carre_numnat").survey_year.transform("nunique") > 1
    ]
    fitted = {
        row[0]: row for row in trends.species_trend_status(spark, tables).collect()
    }
    assert fitted.keys() == set(abundance.codesp_euring)
    for species, rows in abundance.groupby("codesp_euring"):
        trend, square, year = (
            fitted[species],
            rows.carre_numnat,
            rows.survey_year - CUTOFF.year,
        )
        assert (trend.squares, trend.birds) == (square.nunique(), rows.abundance.sum())
        boundary_masks = (
            year == year.groupby(square).transform(agg) for agg in ("min", "max")
        )
        if any(rows.abundance[mask].sum() == trend.birds for mask in boundary_masks):
            assert trend[3:] == (None, None, None, "unknown")
            continue
        log_share = np.log(rows.points) + math.log(trend.yearly_factor) * year
        share = np.exp(log_share - log_share.groupby(square).transform("max"))
        share /= share.groupby(square).transform("sum")
        offset = year - (share * year).groupby(square).transform("sum")
        scores = (rows.abundance * offset).groupby(square).sum()
        fisher_info = (
            share * rows.abundance.groupby(square).transform("sum") * offset**2
        ).sum()
        margin = math.exp(
            1.96 * math.sqrt(max((scores**2).sum(), fisher_info)) / fisher_info
        )
        assert scores.sum() / fisher_info == pytest.approx(0, abs=1e-8)
        assert trend[4:6] == pytest.approx((trend[3] / margin, trend[3] * margin))


def test_trend_status_classification(spark, tmp_path):
    counts = {
        "increase": (100, 200),
        "decline": (200, 100),
        "stable": (9_000, 9_000),
        "uncertain": (3, 3),
        "unknown": (0, 5),
    }
    location = {"carre_numnat": 1, "point_num": 1}
    surveys = [
        {"id": n, "survey_date": date(2020 + n, 5, 1), **location} for n in (0, 1)
    ]
    observations = [
        {"id_releve": n, "codesp_euring": name, "nombre": counts[name][n]}
        for name, n in product(counts, (0, 1))
    ]
    input_dir = write_tables(
        tmp_path, stored_surveys=surveys, stored_observations=observations
    )
    expected = [
        {
            "codesp_euring": name,
            "status": name,
            "yearly_factor": last / first if first else None,
        }
        for name, (first, last) in counts.items()
    ]
    assert_same_rows(trends.species_trend_status(spark, input_dir), expected)


def test_presence_model_outperforms_training_frequency_baseline(spark, sample):
    frequencies = shared(
        sample,
        f"""SELECT codesp_euring, count(DISTINCT id) /
                   (SELECT count(*) FROM stored_surveys WHERE survey_date < '{CUTOFF}') AS share
            FROM detections WHERE survey_date < '{CUTOFF}' GROUP BY codesp_euring""",
    )
    prevalence = {
        row["codesp_euring"]: row["share"]
        for row in frequencies
        if row["share"] >= 0.05
    }
    detected = {
        (row["id"], row["codesp_euring"]) for row in shared(sample, "FROM detections")
    }
    holdout = query(
        sample, f"SELECT id FROM stored_surveys WHERE survey_date >= '{CUTOFF}'"
    )
    scored = rows_of(predictions.species_presence_model(spark, sample))
    assert_same_rows(
        scored,
        [
            {**s, "codesp_euring": code, "present": (s["id"], code) in detected}
            for s in holdout
            for code in prevalence
        ],
    )

    def log_loss(probs: list[float]) -> float:
        return -sum(
            math.log(p if row["present"] else 1 - p) for row, p in zip(scored, probs)
        )

    assert all(0 < row["probability"] < 1 for row in scored)
    model_loss = log_loss([row["probability"] for row in scored])
    assert model_loss < log_loss([prevalence[row["codesp_euring"]] for row in scored])


def test_presence_model_does_not_leak_holdout_labels(spark, awkward):
    surveys_df, obs_df = read_curated(spark, awkward)
    holdout_df = surveys_df.where(surveys_df.survey_date >= CUTOFF).selectExpr(
        "id AS id_releve"
    )
    masked = [
        {"stored_observations": obs_df.join(holdout_df, "id_releve", "left_anti")},
        awkward,
    ]
    assert_same_rows(
        predictions.species_presence_model(spark, masked),
        predictions.species_presence_model(spark, awkward).drop("present"),
    )


def test_habitat_imputation_outperforms_majority_class_baseline(spark, sample):
    surveys = shared(
        sample, "SELECT DISTINCT id, p_milieu, survey_date FROM detections"
    )
    training = [
        s
        for s in surveys
        if s["p_milieu"] is not None and (s["survey_date"] or CUTOFF) < CUTOFF
    ]
    classes = Counter(survey["p_milieu"] for survey in training)
    scored = rows_of(predictions.impute_habitat_class(spark, sample))
    assert_same_rows(
        scored,
        [
            {"id": s["id"], "p_milieu": s["p_milieu"]}
            for s in surveys
            if s not in training
        ],
    )
    assert all(
        row["predicted_milieu"] in classes and 0 <= row["confidence"] <= 1
        for row in scored
    )
    num_correct = sum(row["predicted_milieu"] == row["p_milieu"] for row in scored)
    assert num_correct > sum(
        row["p_milieu"] == classes.most_common(1)[0][0] for row in scored
    )


def test_habitat_imputation_handles_unseen_species_and_empty_training_set(
    spark, tmp_path
):
    fields = {"survey_date": date(2015, 5, 1)}
    surveys = [
        {"id": n, "p_milieu": name, **fields}
        for n, name in enumerate(["A", "A", "B", None, None])
    ]
    codes = ["AAA", "AAA", "BBB", "BBB", "NEW"]
    rows = [
        {"id_releve": n, "codesp_euring": code, "nombre": 1}
        for n, code in enumerate(codes)
    ]
    input_dir = write_tables(tmp_path, stored_surveys=surveys, stored_observations=rows)
    unseen_df = predictions.impute_habitat_class(spark, input_dir).where("id = 4")
    assert_same_rows(unseen_df, [{"predicted_milieu": "A", "confidence": 2 / 3}])
    untrained_df = predictions.impute_habitat_class(
        spark, input_dir, cutoff="2000-01-01"
    )
    assert_same_rows(untrained_df, [{"predicted_milieu": None, "confidence": None}] * 5)


@pytest.mark.parametrize("block_size", [24, 1024])
def test_similar_squares_approximate_exact_nearest_neighbours(
    spark, rich_tables, block_size
):
    species = defaultdict(set)
    for row in shared(
        rich_tables, "SELECT DISTINCT carre_numnat, codesp_euring FROM detections"
    ):
        species[row["carre_numnat"]].add(row["codesp_euring"])
    del species[None]
    exact = {
        a: {b: len(x & y) / len(x | y) for b, y in species.items() if b != a}
        for a, x in species.items()
    }
    optimal_total = sum(sum(sorted(scores.values())[-5:]) for scores in exact.values())

    matches = defaultdict(list)
    for square, rank, neighbour, jaccard in sorted(
        similarity.similar_squares(spark, rich_tables, block_size=block_size).collect()
    ):
        assert jaccard == exact[square][neighbour] > 0
        matches[square].append((-jaccard, neighbour))
        assert rank == len(matches[square]) <= 5
    assert all(neighbours == sorted(set(neighbours)) for neighbours in matches.values())
    total = -sum(
        jaccard for neighbours in matches.values() for jaccard, _ in neighbours
    )
    assert total >= optimal_total * (0.9 if block_size < len(species) else 1 - 1e-9)


def test_communities_meet_k_means_quality_thresholds(spark, rich_tables):
    shares = shared(
        rich_tables,
        """SELECT carre_numnat, coalesce('=' || codesp_euring, 'none') AS species, surveys,
                  count(DISTINCT id) / surveys AS share
           FROM (SELECT carre_numnat, count(*) AS surveys FROM stored_surveys GROUP BY ALL)
           LEFT JOIN detections USING (carre_numnat)
           WHERE carre_numnat IS NOT NULL GROUP BY carre_numnat, species, surveys""",
    )
    profiles = (
        pd.DataFrame(shares)
        .pivot(index="carre_numnat", columns="species", values="share")
        .fillna(0)
    )
    result = pd.DataFrame(
        rows_of(similarity.square_community_clusters(spark, rich_tables))
    )
    result = result.set_index("carre_numnat").sort_index()
    assert result.surveys.to_dict() == {
        row["carre_numnat"]: row["surveys"] for row in shares
    }
    assert list(result.community.drop_duplicates()) == list(range(6))

    centroids = profiles.groupby(result.community).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_dist = distances[np.arange(len(result)), result.community]
    assert list(result.centre_distance) == pytest.approx(list(assigned_dist))
    assert np.mean(assigned_dist <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_dist**2).sum() <= 0.9 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_empty_clusters_are_filled_with_farthest_profiles(spark):
    squares = [
        (n, [share], 0) for n, share in enumerate([0.0, 0.0, 0.1, 0.5, 1.0, 1.0])
    ]
    clustered_df = spark.createDataFrame(
        squares, "carre_numnat bigint, profile array<double>, group int"
    )
    filled = sorted(similarity._fill_empty_clusters(clustered_df, 3).collect())
    assert [row.group for row in filled] == [0, 0, 0, 2, 1, 1]


@pytest.mark.parametrize("everywhere", [0, 150])
def test_few_distinct_profiles_get_one_community_each(spark, tmp_path, everywhere):
    surveys = [{"id": n, "carre_numnat": n} for n in range(9)]
    detections = [(n, f"own {n % 3}") for n in range(9) if n % 3]
    detections += [
        (n, f"common {code}") for n in range(9) for code in range(everywhere)
    ]
    observations = [
        {"id_releve": n, "codesp_euring": code, "nombre": 1} for n, code in detections
    ]
    input_dir = write_tables(
        tmp_path, stored_surveys=surveys, stored_observations=observations
    )
    expected = [
        {"carre_numnat": n, "community": n % 3, "centre_distance": 0.0}
        for n in range(9)
    ]
    assert_same_rows(similarity.square_community_clusters(spark, input_dir), expected)
