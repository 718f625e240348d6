"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from gradtrail.llm import pii, terms
from gradtrail.llm.disclosure import DisclosurePolicy, find_revealing_terms
from gradtrail.llm.identifiers import find_identifiers
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_test_df,
    make_edge_case_docs,
    prose,
)
from tests.support import assert_same_rows, values

FILLER_TEXTS = ["please write to us in 60699 about the drug or ask at the desk"] * 200


def sanitise_texts(
    spark, texts: list[str], policy: DisclosurePolicy | None = None
) -> list[str]:
    """Return `texts` sanitised alongside filler documents, asserting that the filler is unchanged."""
    result = values(
        pii.sanitise(create_test_df(spark, enumerate(texts + FILLER_TEXTS)), policy),
        "doc_id",
        "text",
    )
    assert [text for _, text in result[len(texts) :]] == FILLER_TEXTS
    return [text for _, text in result[: len(texts)]]


def test_identifier_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "é😀",
        "_",
        "@",
        "@b.c",
        ".",
        ".",
        "-",
        " ",
        "+",
        "+1",
        "(",
        "0",
        "25",
        "256",
        "1.2.",
        "4111",
        "1111",
    ]
    texts = ["".join(rng.choices(fragments + ["41111111"], k=60)) for _ in range(3000)]
    rows = values(
        pii.find_personal_data(create_test_df(spark, enumerate(texts))),
        "doc_id",
        "spans",
    )
    spans = [
        [
            (span.kind, span.start, span.end)
            for span in doc_spans
            if span.kind != pii.TERM
        ]
        for _, doc_spans in rows
    ]
    assert spans == [brute_force.find_identifier_spans(text) for text in texts]
    assert (
        min(
            Counter(kind for doc_spans in spans for kind, _, _ in doc_spans)[kind]
            for kind in pii.KINDS[:4]
        )
        > 20
    )


@pytest.mark.parametrize("run", ["a", "1", "1 ", "1.", "+1", "a@"])
def test_long_repetitive_input_is_scanned_in_linear_time(run):
    assert {mention.kind for mention in find_identifiers(f"@ {run * 300_000}")} <= {
        "ip"
    }


def test_disclosure_scores_match_brute_force(spark):
    rng = random.Random(2)
    policy = DisclosurePolicy(max_disclosure=0.5, window=3)
    texts = [prose(rng, 30) for _ in range(300)]
    texts += [
        f"{prose(rng, 5)} 10.0.0.{n % 9} pet{n % 6} {prose(rng, rng.randrange(5))}"
        for n in range(90)
    ]
    texts += texts[-5:]
    doc_freqs = Counter(term for text in texts for term in set(text.split()))
    contexts = defaultdict(list)
    for words in (text.split() for text in texts if "10.0" in text):
        context_terms = frozenset(words[2:5] + words[6:9])
        for term in context_terms:
            contexts[words[5], term].append(context_terms)
    expected = {}
    for (entity, term), pair_contexts in contexts.items():
        p_entity, p_term, p_joint = (
            n / len(texts)
            for n in (doc_freqs[entity], doc_freqs[term], len(pair_contexts))
        )
        disclosure = math.log(p_joint / (p_entity * p_term)) / -math.log(p_entity)
        if disclosure > policy.max_disclosure and (
            len(set(pair_contexts)) > 1 or len(pair_contexts) == doc_freqs[term]
        ):
            expected[term] = max(disclosure, expected.get(term, 0))
    actual = values(
        find_revealing_terms(create_test_df(spark, enumerate(texts)), policy),
        "term",
        "disclosure",
    )
    assert dict(actual) == pytest.approx(expected) and 0.5 < expected["pet0"] < 1


def test_revealing_term_is_redacted_even_when_entity_is_absent(spark):
    texts = [
        "write to “Żórawski” in 60614 at jz@example.org",
        "ask ŻÓRAWSKI, JZ@example.org, 60614",
        "ask Żórawski",
    ]
    assert sanitise_texts(spark, texts) == [
        "write to “[REMOVED]” in [606**] at [EMAIL]",
        "ask [REMOVED], [EMAIL], [606**]",
        "ask [REMOVED]",
    ]


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(terms, "MAX_SIEVE_BITS", 64)
    texts = [f"ask name{n} at 10.0.{n % 200}.{n // 200}" for n in range(500)]
    assert sanitise_texts(spark, texts) == ["ask [REMOVED] at [IP]"] * 500


def test_duplicate_passages_do_not_cause_redaction_in_other_documents(spark):
    texts = ["ask Quill about Norbury at 10.1.2.3"] * 30 + ["ask about Norbury"]
    assert sanitise_texts(spark, texts) == [
        "ask [REMOVED] about Norbury at [IP]"
    ] * 30 + ["ask about Norbury"]


def test_term_is_generalised_via_taxonomy_until_safe(spark):
    policy = DisclosurePolicy(
        ["blue fever"],
        {"Zelvira": "antiviral", "antiviral": "drug", "drug": "zelvira2"},
    )
    texts = [
        "Blue Fever: ask about Zelvira",
        "the antiviral Zelvira in blue fever",
        "ask about Zelvira",
    ]
    assert sanitise_texts(spark, texts, policy) == [
        "[PROTECTED]: ask about [drug]",
        "the [drug] [drug] in [PROTECTED]",
        "ask about [drug]",
    ]


def test_allows_disclosure_at_threshold_and_merges_overlapping_spans(spark):
    texts = ["Quill +3056 9309 0259 04.", "1.2.3.4@example.org!"]
    assert sanitise_texts(spark, texts, DisclosurePolicy(max_disclosure=1)) == [
        "Quill [PHONE].",
        "[EMAIL]!",
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = "la " * 300_000
    rows = make_edge_case_docs() + [
        (None, f"{long_text}a@b.cd"),
        (7, "la a@b.cd"),
        (7, "la a@b.cd"),
    ]
    expected = [
        (doc_id, text and re.sub("a@b.cd", "[EMAIL]", text)) for doc_id, text in rows
    ]
    extra_cols = {name: lit(1) for name in ("key", "spans", "term", "entity")}
    assert_same_rows(
        pii.sanitise(create_test_df(spark, rows).withColumns(extra_cols)),
        create_test_df(spark, expected).withColumns(extra_cols),
    )
    result_df = pii.find_personal_data(create_test_df(spark, rows))
    assert result_df.count() == len(rows)
    assert values(
        result_df.selectExpr("doc_id", "inline(spans)"), "doc_id", "start"
    ) == [(None, len(long_text)), (7, 3), (7, 3)]


def test_empty_input_returns_no_rows(spark):
    result_df = pii.sanitise(create_test_df(spark, []))
    assert (
        result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
        and result_df.collect() == []
    )
