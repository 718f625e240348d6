"""Pipeline tests on a synthetic corpus with one injected case per stage. The toxic text is also synthetic."""

import random

import pytest

import corpus_pipeline
from gradtrail.llm.queries import load_tokenizer
from tests.llm.corpora import CONFLICTING_COLUMNS, create_test_df, prose
from tests.support import sort_nulls_first, values

DOC_SCHEMA = "doc_id long, text string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(13)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean = [(n, prose(rng, 80)) for n in range(150)]
    toxic = [(n, f"{prose(rng, 20)} dimwit {prose(rng, 20)}") for n in range(150, 210)]
    question = prose(rng, 15)
    unique_text = prose(rng, 50)
    edge_cases = [
        (300, None),
        (301, ""),
        *[(None, clean[0][1])] * 2,
        (302, prose(rng, 20_000)),
    ]
    injected = [
        clean[0],
        (400, clean[1][1].upper().replace("Ä", "ä")),
        (401, f"{clean[2][1]} ba"),
        (402, f"{unique_text}\n{' '.join(clean[3][1].split()[:55])}"),
        (403, " ".join(clean[4][1].split()[:20])),
        (404, f"{prose(rng, 30)} {question}"),
    ]
    docs_df = create_test_df(
        spark,
        [
            (n, text, text and len(text) or 0)
            for n, text in (*clean, *toxic, *edge_cases, *injected)
        ],
        DOC_SCHEMA,
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n >= 150)) for n in range(210)]
    create_test_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_test_df(spark, [(1, question)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir), [*clean, *edge_cases, (402, unique_text)]


def test_pipeline_removes_only_injected_cases(spark, corpus):
    data_dir, expected = corpus
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.columns == [
        "doc_id",
        "text",
        "n_chars",
        *CONFLICTING_COLUMNS,
        "token_ids",
        "n_tokens",
    ]
    actual = values(
        result_df,
        "doc_id",
        "text",
        "n_chars",
        load_tokenizer(spark).decode("token_ids"),
        "row",
    )
    assert actual == sort_nulls_first(
        (n, text, len(text or ""), text or "", "row") for n, text in expected
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, corpus, name):
    docs_df = create_test_df(spark, [], DOC_SCHEMA)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus[0])
    assert (
        result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
        and result_df.collect() == []
    )
