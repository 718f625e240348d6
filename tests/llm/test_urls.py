"""The URLs in these tests are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gradtrail.llm import urls
from gradtrail.llm.queries import url_verdicts
from gradtrail.llm.urls import ALLOW, BLOCK, Rule, UrlModel, classify_urls
from tests.llm.brute_force import to_dense, minimize_newton
from tests.llm.corpora import create_test_df, prose
from tests.support import values

PAGE_SCHEMA = "page_id long, url string"


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. "casino" blocks a URL only in the host, and "tracker" only in the path."""
    rng, rows = random.Random(seed), []
    templates = [
        ("casino", "", True),
        ("", "tracker", True),
        ("", "casino", False),
        ("tracker", "", False),
    ]
    for host, path, blocked in rng.choices([*templates, ("", "", False)], k=count):
        rows.append(
            (
                f"https://{prose(rng, 1)}{host}.example/{prose(rng, 1)}/{path}{rng.randrange(99)}",
                blocked,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_labelled_urls(1, 400), (None, True), ("http://a.example", None)]
    return UrlModel.fit(create_test_df(spark, rows, "url string, blocked boolean"))


def test_classifies_held_out_urls(spark, model):
    classified_df = classify_urls(
        create_test_df(
            spark, make_labelled_urls(2, 300), "url string, blocked boolean"
        ),
        model,
    )
    assert (
        sum(row.blocked == (row.verdict == BLOCK) for row in classified_df.collect())
        >= 294
    )


def test_model_trained_on_duplicate_labels_generalizes_to_unseen_hosts(spark):
    unseen = [
        (url.replace(".example", f"{n}.invalid"), blocked)
        for n, (url, blocked) in enumerate(make_labelled_urls(4, 300))
    ]
    labels_df = create_test_df(
        spark, make_labelled_urls(3, 200) * 100, "url string, blocked boolean"
    )
    verdicts_df = url_verdicts(
        create_test_df(
            spark, [(n, url) for n, (url, _) in enumerate(unseen)], PAGE_SCHEMA
        ),
        labels_df,
    )
    assert (
        np.mean(
            [
                unseen[row.page_id][1] == (row.verdict == BLOCK)
                for row in verdicts_df.collect()
            ]
        )
        > 0.9
    )


def test_fit_matches_dense_reference(spark):
    addresses = ["ad.x/", "ad.y/a", "ok.x/ad", "ok.y/", "ok.x/", "ad.x/a"]
    blocked = np.array([1, 1, 1, 0, 0, 0])
    design = np.column_stack(
        [to_dense(urls._extract_features(pa.array(addresses))), np.ones(len(addresses))]
    )
    optimal_weights = minimize_newton(
        lambda w: np.log1p(np.exp((1 - 2 * blocked) * (design @ w))).sum()
        + 0.1 / 2 * w @ w,
        np.zeros(design.shape[1]),
    )
    rows = [
        (f"http://{address}", bool(label))
        for address, label in zip(addresses, blocked, strict=True)
    ]
    fitted_model = UrlModel.fit(
        create_test_df(spark, rows, "url string, blocked boolean"), penalty=0.1
    )
    assert fitted_model.scores(pa.array(addresses)).to_numpy() == pytest.approx(
        1 / (1 + np.exp(-design @ optimal_weights)), abs=2e-3
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    rules = [
        Rule(ALLOW, "test"),
        Rule(BLOCK, "news.test", "/en/"),
        Rule(ALLOW, "www.news.test", "/en/"),
    ]
    rules += [Rule(ALLOW, "tie.example"), Rule(BLOCK, "tie.example")]
    expected = {
        "https://NEWS.test/en/A?b=/c#d": ("news.test", "/en/A", "news.test/en/", BLOCK),
        "https://m.www.news.test/en/": (
            "m.www.news.test",
            "/en/",
            "www.news.test/en/",
            ALLOW,
        ),
        "https://badnews.test/en/": ("badnews.test", "/en/", "test/", ALLOW),
        "https://news.test/EN/": ("news.test", "/EN/", "test/", ALLOW),
        "https://casino.test/tracker": ("casino.test", "/tracker", "test/", ALLOW),
        "https://casino.example/tracker": ("casino.example", "/tracker", None, BLOCK),
        "x://tie.example/a://b": ("tie.example", "/a://b", "tie.example/", BLOCK),
    }
    classified_df = classify_urls(
        create_test_df(spark, enumerate(expected), PAGE_SCHEMA), model, rules
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in classified_df.collect()
    } == expected


def test_classifies_null_empty_and_malformed_urls(spark, model):
    long_path = "/ba" * 100_000
    expected = {
        None: ("", ""),
        "": ("", ""),
        "a.test/b": ("", ""),
        "://Ä.Test?/x": ("Ä.test", ""),
        f"://{long_path}": ("", long_path),
    }
    pages_df = create_test_df(
        spark, [(None, url) for url in expected] * 2, PAGE_SCHEMA
    ).withColumnRenamed("row", "host")
    classified_rows = classify_urls(pages_df, model, [Rule(BLOCK, "test")]).collect()
    assert [(row.host, row.path, row.rule) for row in classified_rows] == [
        (*parts, None) for parts in expected.values()
    ] * 2
    assert all(
        row.verdict == (BLOCK if row.score > 0.5 else ALLOW) for row in classified_rows
    )


def test_empty_tables(spark, model):
    assert classify_urls(create_test_df(spark, [], PAGE_SCHEMA), model).collect() == []
    untrained_model = UrlModel.fit(
        create_test_df(spark, [], "url string, blocked boolean")
    )
    classified_df = classify_urls(
        create_test_df(spark, [(1, "http://a.test/")], PAGE_SCHEMA), untrained_model
    )
    assert values(classified_df, "score", "verdict") == [(0.5, ALLOW)]
