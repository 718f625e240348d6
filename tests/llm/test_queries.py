"""Validate corpus queries on the sample tables against reference SQL or held-out labels."""

import hashlib
import html
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from gradtrail.llm import queries
from tests.llm import brute_force
from tests.support import assert_same_rows, run_sql


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_components",
        "repeated_passages",
        "archived_pages",
        "benchmark_contamination",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    tables = {
        table: pq.read_table(f"{sample_dir}/{table}.parquet")
        for table in ("documents", "pages", "benchmark")
    }
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir),
        run_sql(sample_dir, queries.get_reference_sql(name), **tables),
    )


def test_main_text_matches_article_element(spark, sample_dir):
    articles = {
        row["page_id"]: re.search("(?s)<article>.*</article>", row["html"])[0]
        for row in read_table_rows(sample_dir, "pages")
    }
    expected = {
        page_id: " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for page_id, article in articles.items()
    }
    actual = queries.page_main_texts(spark, sample_dir).collect()
    assert (
        len(actual) == len(expected)
        and np.mean([row.text == expected[row.page_id] for row in actual]) >= 0.99
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    held_out = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    y_true, y_pred = np.array(
        [
            (labels[row.doc_id], row.predicted)
            for row in held_out
            if row.doc_id in labels
        ]
    ).T
    assert y_true[y_pred == 1].mean() > 0.95 and y_pred[y_true == 1].mean() > 0.85


def test_nearest_embeddings_recall(spark, sample_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    }
    unit_vectors = {
        vec_id: vector / np.linalg.norm(vector) for vec_id, vector in vectors.items()
    }
    expected = {
        (query_id, vec_id)
        for query_id in unit_vectors.keys()
        & range(0, max(unit_vectors) + 1, queries.QUERY_STRIDE)
        for _, vec_id in sorted(
            (-unit_vectors[query_id] @ unit_vectors[vec_id], vec_id)
            for vec_id in unit_vectors.keys() - {query_id}
        )[:5]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_personal_data_reports_identifiers_and_revealing_terms(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    actual = queries.personal_data(spark, sample_dir).collect()
    for row in actual:
        spans = [
            ":".join(map(str, span))
            for span in brute_force.find_identifier_spans(texts[row.doc_id])
        ]
        serialized_spans = ",".join(spans)
        assert row[1:5] == tuple(
            map(serialized_spans.count, ("email", "ip", "card", "phone"))
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert re.findall(
            "(?:email|ip|card|phone)[0-9:]+", row.spans
        ) == spans and bool(row.spans) == bool(spans)
    assert len(actual) == len(texts) and any("term:" in row.spans for row in actual)
