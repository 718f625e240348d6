"""The insults in these tests are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gradtrail.llm import string_kernel
from gradtrail.llm.arrays import sizes_to_offsets
from gradtrail.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, score_toxicity
from tests.llm.corpora import create_test_df, make_edge_case_docs, prose
from tests.support import values

INSULTS = ["nincompoop", "blockhead", "dimwit", "numbskull"]


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, label int").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    toxic = [
        (f"{prose(rng, 4)} {rng.choice(INSULTS)} {prose(rng, 3)}.", 1)
        for _ in range(150)
    ]
    clean = [(f"{prose(rng, 8)}.", 0) for _ in range(600)]
    return ToxicityModel.fit(
        create_labelled_df(
            spark, [*toxic, *clean, (None, 1), ("", 1), ("ba ke", None)]
        ),
        landmarks=150,
    )


def test_kernel_matches_brute_force_reference():
    def extract_features(word: str) -> Counter:
        padded, weights = f"\0{word}\0", Counter()
        for size in string_kernel.SUBSEQUENCE_LENGTHS:
            for indices in combinations(range(len(padded)), size):
                num_skipped = indices[-1] - indices[0] + 1 - size
                weights["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**num_skipped
                )
        return weights

    words = ["dimwit", "dimxwit", "dimxyzzywit", "bananana", "aaaaaa", "a", "wit水"]
    gram = np.array(
        [
            [sum(a[key] * b[key] for key in a) for b in map(extract_features, words)]
            for a in map(extract_features, words)
        ]
    )
    lengths = np.array(list(map(len, words)))
    strings = string_kernel.PackedStrings(
        np.array(list(map(ord, "".join(words)))),
        sizes_to_offsets(lengths)[:-1],
        lengths,
    )
    expected = gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    assert string_kernel.compute_kernel_matrix(strings, strings) == pytest.approx(
        expected, abs=1e-5
    )

    ((_, first_features),) = strings[np.array([0])].features()
    feature_weights = first_features.transposed_times(
        np.ones(1), 2**string_kernel.FEATURE_BITS
    )
    assert strings.dot(feature_weights) == pytest.approx(expected[0], abs=1e-5)


def test_flags_obfuscated_insults_but_not_unseen_clean_text(model):
    obfuscated = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "blockxhead",
        "nincommpoop",
        "numb5skull",
        "ba,dimwit",
    ]
    obfuscated += ["dim wit", "bl ock he ad", "dxixmxwxixt", "n1u1m1b1s1k1u1l1l"]
    assert (
        model.scores(pa.array([f"keli {insult} monu" for insult in obfuscated]))
        >= THRESHOLD
    ).all()
    rng = random.Random(8)
    assert (
        model.scores(pa.array([prose(rng, 30) for _ in range(300)])) < THRESHOLD
    ).all()


def test_insult_fragments_do_not_match_across_documents(model):
    assert (model.scores(pa.array(["keli di", "mw", "it monu"])) < THRESHOLD).all()


def test_learns_toxic_phrase_made_of_benign_words():
    rng = random.Random(10)

    def make_sentences(phrases: list[str], count: int) -> list[str]:
        return [
            f"{prose(rng, 4)} {rng.choice(phrases)} {prose(rng, 3)}."
            for _ in range(count)
        ]

    train_texts = make_sentences(["waste of space"], 150) + make_sentences(
        ["waste", "of", "space"], 600
    )
    fitted_model = ToxicityModel.of_sample(
        pa.array(train_texts), np.arange(len(train_texts)) < 150, landmarks=150
    )
    assert (
        fitted_model.scores(
            pa.array(make_sentences(["waste of space", "Waste, of SPACE!"], 100))
        )
        >= THRESHOLD
    ).all()
    assert (
        fitted_model.scores(pa.array(make_sentences(["waste", "space of waste"], 100)))
        < THRESHOLD
    ).all()


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    docs_df = create_test_df(
        spark,
        [*make_edge_case_docs(), (1, prose(random.Random(9), 50_000) + " numbskull")],
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [row.doc_id for row in scored_rows if row.predicted] == [1]
    assert all(
        0 < row.score <= 1 if (row.text or "").strip() else row.score == 0
        for row in scored_rows
    )
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:-1]
    assert score_toxicity(create_test_df(spark, []), model).collect() == []


def test_toxicity_threshold_is_inclusive(spark, model):
    docs_df, (score,) = (
        create_test_df(spark, [(1, "ba dimwit")]),
        model.scores(pa.array(["ba dimwit"])).tolist(),
    )
    assert (
        values(score_toxicity(docs_df, model, score), "predicted") == [1]
        and drop_toxic(docs_df, model, score).isEmpty()
    )


@pytest.mark.parametrize(
    "rows", [[], [("ba ke", 0)], [("dimwit", 1)], [("ba", 0), ("ba", 1)]]
)
def test_degenerate_training_data_yields_zero_score(spark, rows):
    untrained_model = ToxicityModel.fit(create_labelled_df(spark, rows))
    assert values(
        score_toxicity(create_test_df(spark, [(1, "dimwit")]), untrained_model), "score"
    ) == [0]
