import random

import numpy as np
import pyarrow as pa
import pytest

from gradtrail.llm import quality
from gradtrail.llm.linear import SparseRows
from gradtrail.llm.quality import QualityModel, grade_documents, ordinal_loss
from gradtrail.llm.sampling import bounded_sample, sample_labelled_texts
from tests.llm.brute_force import to_dense, minimize_newton
from tests.llm.corpora import create_test_df, make_edge_case_docs, prose
from tests.support import values

GRADES = (1, 2, 3, 5)


def generate_rated_text(rng: random.Random, grade: int) -> str:
    """Generate synthetic text in which lower grades have more corrupted words."""
    corruption_rate = {1: 0.9, 2: 0.5, 3: 0.2, 5: 0}[grade]
    return " ".join(
        word + "###" * (rng.random() < corruption_rate)
        for word in prose(rng, 100).split()
    )


def create_rated_df(spark, rows):
    return spark.createDataFrame(rows, "text string, label int").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    return QualityModel.fit(
        create_rated_df(
            spark,
            [
                (None, 1),
                ("ba", None),
                *((generate_rated_text(rng, g), g) for g in GRADES * 100),
            ],
        )
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = SparseRows(rng.integers(0, 5, 60), rng.random(60), np.full(20, 3))
    params = rng.normal(size=8)
    loss_args = (features, np.arange(20) % 4, 5, 0.1)
    loss_diffs = [
        ordinal_loss(params + step, *loss_args)[0]
        - ordinal_loss(params - step, *loss_args)[0]
        for step in 1e-6 * np.eye(8)
    ]
    assert ordinal_loss(params, *loss_args)[1] == pytest.approx(
        np.array(loss_diffs) / 2e-6, abs=1e-6
    )


def test_predicts_grades_for_held_out_texts(spark, model):
    rng = random.Random(12)
    docs_df = create_test_df(
        spark, [(grade, generate_rated_text(rng, grade)) for grade in GRADES * 50]
    )
    graded_rows = grade_documents(docs_df, model, min_grade=3).collect()
    assert (np.diff(model.thresholds) > 0).all()
    assert (
        np.mean([abs(row.expected_grade - row.doc_id) < 0.5 for row in graded_rows])
        > 0.9
    )
    assert np.mean([row.keep == (row.doc_id >= 3) for row in graded_rows]) > 0.97


def test_grades_edge_case_rows_and_rejects_empty_texts(spark, model):
    graded_rows = grade_documents(
        create_test_df(spark, make_edge_case_docs()).withColumnRenamed("row", "keep"),
        model,
        min_grade=1,
    ).collect()
    assert [row.keep for row in graded_rows] == [
        bool(text) for _, text in make_edge_case_docs()
    ]
    assert all(
        1 <= round(row.expected_grade, 9) <= 5 and row.tail_probability == 1
        for row in graded_rows
    )
    assert grade_documents(create_test_df(spark, []), model, 3).collect() == []


@pytest.mark.parametrize(
    "rows, expected", [([], (None, None, True)), ([("ba", 2)], (2, 0, False))]
)
def test_model_trained_on_fewer_than_two_grades(spark, rows, expected):
    graded_df = grade_documents(
        create_test_df(spark, [(1, "ke")]),
        QualityModel.fit(create_rated_df(spark, rows)),
        min_grade=3,
    )
    assert values(graded_df, "expected_grade", "tail_probability", "keep") == [expected]


def test_training_sample_respects_row_and_byte_limits_and_ignores_partitioning(spark):
    docs_df = spark.range(500).selectExpr(
        "id AS doc_id", "rpad(string(id), 100, 'x') AS text"
    )
    labelled_df = sample_labelled_texts(
        docs_df, docs_df.selectExpr("doc_id", "1 AS label"), 200
    )
    for max_rows, max_bytes, expected_size in [
        (300, 10**6, 200),
        (50, 10**6, 50),
        (50, 2050, 20),
    ]:
        assert (
            len(bounded_sample(labelled_df, "text", max_rows, max_bytes))
            == expected_size
        )
    assert bounded_sample(labelled_df, "text", 50) == bounded_sample(
        labelled_df.repartition(3), "text", 50
    )


def test_fit_matches_dense_reference_and_min_probability_is_inclusive(spark):
    rows = [
        ("a a", 0),
        ("a b", 0),
        ("a b", 1),
        ("b b", 1),
        ("b c", 2),
        ("c c", 2),
        ("c a", 1),
        ("b b", 2),
    ]
    design_matrix = to_dense(
        quality._extract_features(pa.array([text for text, _ in rows]))
    )
    grades = [grade for _, grade in rows]

    def predict_proba(params: np.ndarray) -> np.ndarray:
        cumulative_probs = 1 / (
            1 + np.exp((design_matrix @ params[2:])[:, None] - params[:2])
        )
        return np.diff(cumulative_probs, prepend=0, append=1)

    def compute_loss(params: np.ndarray) -> float:
        return (
            -np.log(predict_proba(params)[np.arange(len(rows)), grades]).sum()
            + 0.1 / 2 * params[2:] @ params[2:]
        )

    best_params = minimize_newton(
        compute_loss, np.concatenate([[-1, 1], np.zeros(design_matrix.shape[1])])
    )
    docs_df = create_rated_df(spark, rows)
    fitted_model = QualityModel.fit(create_rated_df(spark, rows), penalty=0.1)
    graded_rows = grade_documents(docs_df, fitted_model, min_grade=2).collect()
    assert [row.expected_grade for row in graded_rows] == pytest.approx(
        predict_proba(best_params) @ [0, 1, 2], abs=5e-3
    )
    assert (
        grade_documents(
            docs_df, fitted_model, 2, min_probability=graded_rows[0].tail_probability
        )
        .first()
        .keep
    )
