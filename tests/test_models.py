"""Tests for the logistic models: a zero likelihood gradient verifies a fit, and an exact separation test its existence."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from gradtrail.operators import newton
from gradtrail.operators.logistic import fit_logistic
from gradtrail.plans.odds import queries
from gradtrail.plans.outcomes.queries import persistence_risk_model
from gradtrail.session import settings
from tests.support import run_sql, stated


def has_finite_maximum(rows: np.ndarray) -> bool:
    """Return whether a finite MLE exists: no line completely or quasi-completely separates admitted from denied points."""
    gpas_by_group = defaultdict(list)
    for gpa, act, outcome in np.rint(rows * [1000, 1000, 1]).astype(np.int64):
        gpas_by_group[act, outcome].append(gpa)
    points = np.array(
        [(agg(gpas), *key) for key, gpas in gpas_by_group.items() for agg in (min, max)]
    )
    unique_points = np.unique(points[:, :2], axis=0)
    for p1, p2 in combinations(unique_points, 2):
        margins = (
            (points[:, :2] - p1)
            @ [p1[1] - p2[1], p2[0] - p1[0]]
            * (2 * points[:, 2] - 1)
        )
        if (margins >= 0).all() or (margins <= 0).all():
            return False
    return len(unique_points) > 2


def predicted(rows: np.ndarray, coefficients) -> np.ndarray:
    return (
        1 + np.tanh((coefficients[0] + rows[:, :2] @ np.array(coefficients[1:])) / 2)
    ) / 2


def assert_maximizes_likelihood(rows: np.ndarray, probabilities: np.ndarray) -> None:
    design = np.column_stack([np.ones(len(rows)), rows[:, :-1]])
    assert np.abs(design.T @ (rows[:, -1] - probabilities)).max() < 1e-7 * len(rows)


def fit_irls(rows: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using damped iteratively reweighted least squares."""
    design = np.column_stack([np.ones(len(rows)), rows[:, :2]])
    coefficients = np.zeros(3)
    for _ in range(200):
        p = predicted(rows, coefficients)
        coefficients += (
            np.linalg.solve(
                design.T * (p * (1 - p)) @ design, design.T @ (rows[:, 2] - p)
            )
            / 2
        )
    return coefficients


def mean_log_loss(rows: np.ndarray, coefficients) -> float:
    log_odds = coefficients[0] + rows[:, :2] @ np.array(coefficients[1:])
    return np.logaddexp(0, log_odds * (1 - 2 * rows[:, 2])).mean()


def members(data_dir: str) -> dict[str, list[int]]:
    ids_by_case = defaultdict(list)
    for row in stated(data_dir, "odds_case_slices").to_pylist():
        ids_by_case[row["case_name"]].append(row["result_id"])
    return ids_by_case


def features(data_dir: str, variant: str = "school") -> dict[int, tuple]:
    rows = stated(data_dir, "odds_features").to_pylist()
    return {
        row["result_id"]: (row["gpa"], row["act"], row["y"])
        for row in rows
        if row["variant"] == variant
    }


def select_usable_rows(ids, features_by_id: dict) -> np.ndarray:
    return np.array(
        [features_by_id[result_id] for result_id in ids if result_id in features_by_id]
    ).reshape(-1, 3)


def assert_models_match_reference(models, data_dir: str, variant: str) -> None:
    ids_by_case = members(data_dir)
    features_by_id = features(data_dir, variant)
    rows_by_case = {
        name: select_usable_rows(ids, features_by_id)
        for name, ids in ids_by_case.items()
    }
    cases_with_both_outcomes = [
        name for name, rows in rows_by_case.items() if len(set(rows[:, 2])) == 2
    ]
    assert sorted(model.case_name for model in models) == sorted(
        cases_with_both_outcomes
    )
    assert {model.intercept is None for model in models} == {True, False}
    for model in models:
        rows, coefficients = rows_by_case[model.case_name], (
            model.intercept,
            model.gpa_coef,
            model.act_coef,
        )
        assert (model.n, model.n_used) == (len(ids_by_case[model.case_name]), len(rows))
        if not has_finite_maximum(rows):
            assert (*coefficients, model.score, model.loss) == (None,) * 5
            continue
        probabilities = predicted(rows, coefficients)
        assert_maximizes_likelihood(rows, probabilities)
        assert model.score == pytest.approx(
            np.mean((probabilities.round(9) > 0.5) == rows[:, 2])
        )
        assert model.loss == pytest.approx(mean_log_loss(rows, coefficients))


def test_admission_odds(spark, any_dir):
    assert_models_match_reference(
        queries.admission_odds(spark, any_dir).collect(), any_dir, "school"
    )


def test_relative_admission_odds(spark, any_dir):
    models = queries.admission_odds_relative(spark, any_dir).collect()
    for variant in ("act25", "act50"):
        assert_models_match_reference(
            [model for model in models if model.variant == variant], any_dir, variant
        )


def test_scoring_applies_each_model_to_all_its_applications(spark, any_dir):
    features_by_id = features(any_dir)
    labeled_results = run_sql(
        any_dir, "SELECT * REPLACE ('1' AS y) FROM admission_results"
    )
    feature_rows = stated(
        any_dir, "odds_features", admission_results=labeled_results
    ).to_pylist()
    scorable = {
        row["result_id"]: row for row in feature_rows if row["variant"] == "school"
    }
    expected = {}
    for name, ids in members(any_dir).items():
        if len(rows := select_usable_rows(ids, features_by_id)) and has_finite_maximum(
            rows
        ):
            scored = [scorable[result_id] for result_id in ids if result_id in scorable]
            probabilities = predicted(
                np.array([(row["gpa"], row["act"]) for row in scored]), fit_irls(rows)
            )
            for row, probability in zip(scored, probabilities, strict=True):
                expected[name, row["result_id"], row["result_id"] in features_by_id] = (
                    probability
                )
    scores = queries.admission_scoring(spark, any_dir).collect()
    assert len(scores) == len(expected)
    actual = {
        (score.case_name, score.result_id, score.trained_on): score.probability
        for score in scores
    }
    assert actual == pytest.approx(expected, abs=1e-8)


def test_backtest_trains_on_earlier_classes_only(spark, any_dir):
    classes = run_sql(
        any_dir,
        "SELECT result_id, hs_class FROM admission_results WHERE hs_class SIMILAR TO '[0-9]{4}'",
    )
    classes, features_by_id, expected = (
        dict(zip(*classes.to_pydict().values(), strict=True)),
        features(any_dir),
        {},
    )
    latest_class = max(classes.values())
    for name, ids in members(any_dir).items():
        train = select_usable_rows(
            (n for n in ids if classes.get(n, latest_class) < latest_class),
            features_by_id,
        )
        test = select_usable_rows(
            (n for n in ids if classes.get(n) == latest_class), features_by_id
        )
        if len(test) and len(set(train[:, 2])) == 2:
            metrics = (None, None, None)
            if has_finite_maximum(train):
                probabilities = predicted(test, coefficients := fit_irls(train))
                brier = np.mean((probabilities - test[:, 2]) ** 2)
                metrics = (
                    probabilities.mean(),
                    brier,
                    mean_log_loss(test, coefficients),
                )
            expected[name] = pytest.approx(
                (len(train), len(test), test[:, 2].mean(), *metrics), abs=1e-7
            )
    assert {
        row[0]: row[1:]
        for row in queries.admission_odds_backtest(spark, any_dir).collect()
    } == expected


def test_risk_model_maximizes_likelihood_on_labeled_rows(spark, sample_dir):
    in_college = {
        (r["contact_id"], r["check_no"]): r["in_college"]
        for r in stated(sample_dir, "term_status").to_pylist()
    }
    features_by_contact = {
        row["contact_id"]: (row["hs_gpa"], row["highest_act"], row["initial_grad_rate"])
        for row in stated(sample_dir, "cohort_student_detail").to_pylist()
        if in_college[row["contact_id"], 0]
        and None not in (row["hs_gpa"], row["highest_act"])
    }
    risks = persistence_risk_model(spark, sample_dir).collect()
    outcomes = {
        contact_id: (
            None if (contact_id, 3) not in in_college else not in_college[contact_id, 3]
        )
        for contact_id in features_by_contact
    }
    assert sorted((row.contact_id, row.left_college) for row in risks) == sorted(
        outcomes.items()
    )

    labeled_rows = [row for row in risks if row.left_college is not None]
    examples = np.array(
        [
            (*features_by_contact[row.contact_id], row.left_college)
            for row in labeled_rows
        ]
    )
    assert_maximizes_likelihood(examples, np.array([row.risk for row in labeled_rows]))
    design = np.array([(1, *features_by_contact[row.contact_id]) for row in risks])
    log_odds = np.log([row.risk / (1 - row.risk) for row in risks])
    assert design @ np.linalg.lstsq(design, log_odds)[0] == pytest.approx(log_odds)


def test_distributed_fit_generalizes_to_held_out_rows(spark, small_tasks):
    rng = np.random.default_rng(19)
    true_coefficients = [-9.0, 1.5, 0.2]
    points = np.column_stack([rng.uniform(1, 4, 6000), rng.integers(12, 36, 6000)])
    rows = np.column_stack(
        [points, rng.random(6000) < predicted(points, true_coefficients)]
    )
    train, held_out = rows[:4000], rows[4000:]
    datasets = {
        "large": train,
        "large and separated": np.column_stack([train[:60, :2], train[:60, 1] > 24]),
        "large and collinear": train[:60] * [1, 0, 1],
        "tied on the line": np.array(
            [(3.1, 21, 0), (3.2, 22, 1), (3.3, 23, 0), (3.3, 25, 1), (3.1, 18, 0)]
        ),
        "tied on an axis": np.array(
            [(2, 0, 0), (2, 0, 1), (3, 0, 0), (3, 0, 1), (3, 1, 1), (2, -1, 0)]
        ),
        "with an outlier": np.vstack([train[:19], (1e6, 20, 1)]),
        "infinite": np.vstack([train[:19], (np.inf, 20, 1)]),
    }
    examples = [
        (name, float(a), float(b), int(y))
        for name, dataset in datasets.items()
        for a, b, y in dataset
    ]
    examples = spark.createDataFrame(examples, "name string, a double, b double, y int")
    models_df = fit_logistic(examples, ["name"], ["a", "b"], "y")
    fits = {row.name: row.coefficients for row in models_df.collect()}

    assert {name for name, coefficients in fits.items() if coefficients} == {
        "large",
        "with an outlier",
    }
    for name in ("large", "with an outlier"):
        assert_maximizes_likelihood(
            datasets[name], predicted(datasets[name], fits[name])
        )
    assert (
        mean_log_loss(held_out, fits["large"])
        < mean_log_loss(held_out, true_coefficients) + 0.005
    )


def make_typical_applications() -> np.ndarray:
    rng = np.random.default_rng(1)
    rows = np.column_stack(
        [rng.uniform(2, 4, 400).round(1), rng.integers(15, 33, 400), np.zeros(400)]
    )
    rows[:, 2] = rng.random(400) < predicted(rows, [-10, 1.7, 0.2])
    return rows


def search_coefficients(rows: np.ndarray) -> list[float] | None:
    solver = newton.NewtonSolver(np.abs(rows[:, :2]).max(axis=0))
    while not solver.done:
        solver.update(
            newton.compute_likelihood_sums(
                rows[:, :2], np.ones(len(rows)), rows[:, 2], solver
            )
        )
    return solver.result and solver.result[0]


@pytest.mark.parametrize("across_tasks", [False, True])
def test_fit_converges_with_extreme_act_score(spark, request, across_tasks):
    if across_tasks:
        request.getfixturevalue("small_tasks")
    rows = [
        ("case", *row)
        for row in [*make_typical_applications().tolist(), (3.0, 9999999999999.0, 1.0)]
    ]
    applications = spark.createDataFrame(
        rows, "name string, gpa double, act double, y double"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        model = fit_logistic(applications, ["name"], ["gpa", "act"], "y").first()
    assert model.coefficients == pytest.approx(fit_irls(make_typical_applications()))


@pytest.mark.parametrize(
    "outlier", [(3, 1e6, 1), (3, 1e100, 1), (3, 1e300, 1), (1e13, 1e13, 1)]
)
def test_correctly_classified_outlier_does_not_change_coefficients(outlier):
    rows = make_typical_applications()
    assert search_coefficients(np.vstack([rows, outlier])) == pytest.approx(
        fit_irls(rows)
    )


def test_misclassified_outlier_shrinks_feature_coefficient_to_zero():
    assert search_coefficients(np.vstack([make_typical_applications(), (3, 1e13, 0)]))[
        2
    ] == pytest.approx(0, abs=1e-10)


def test_fit_is_null_iff_outcomes_are_linearly_separable():
    rng = np.random.default_rng(2)
    seen_results = set()
    for _ in range(600):
        rows = rng.integers(0, [4, 4, 2], (rng.integers(2, 10), 3)).astype(float)
        seen_results.add(mle_exists := has_finite_maximum(rows))
        assert (search_coefficients(rows) is not None) == mle_exists, rows
    assert seen_results == {True, False}
