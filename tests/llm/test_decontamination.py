import random
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradtrail.llm.decontamination import (
    decontaminate,
    find_contamination,
    longest_matches,
)
from gradtrail.llm.suffix_array import SuffixArray
from gradtrail.llm.words import TokenizedTexts
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    create_test_df,
    make_edge_case_docs,
    prose,
)
from tests.support import sort_nulls_first, values

ITEM_SCHEMA = "item_id long, text string"


def make_contaminated_corpus() -> tuple[list, list]:
    rng = random.Random(5)
    items = list(
        enumerate(prose(rng, n_words) for n_words in (3, 9, 10, 11, *[30] * 8))
    )
    quotes = (
        ", ".join(
            apply_random_edits(rng, text, rng.randint(0, 2))
            for _, text in rng.sample(items, 2)
        )
        for _ in range(40)
    )
    return [
        (doc_id, f"{prose(rng, 5)} ({quote.title()})")
        for doc_id, quote in enumerate(quotes)
    ], items


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=60), min_size=1, max_size=5))
def test_suffixes_are_sorted(texts):
    index = SuffixArray(TokenizedTexts.split(pa.array(texts)))
    symbols = index.symbols.tolist()
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [2**20, 800])
def test_contamination_matches_brute_force_in_single_and_multiple_passes(
    spark, block_bytes
):
    docs, items = make_contaminated_corpus()
    docs += make_edge_case_docs()
    items += [
        items[4],
        (40, None),
        (41, "?!"),
        (42, "la " * 12),
        (None, docs[-3][1]),
        (43, docs[-11][1][-200:]),
    ]
    result_df = find_contamination(
        create_test_df(spark, docs),
        create_test_df(spark, items, ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    expected = sort_nulls_first(brute_force.contamination(docs, items))
    assert values(result_df, "doc_id", "n_words", "hit_words", "item_ids") == expected


def test_locates_longest_match_within_document_boundaries(spark):
    docs_df = create_test_df(
        spark, enumerate(["x a b c y b c d e z a b c d", "x a b", "c d"])
    )
    benchmark_df = create_test_df(spark, [(1, "a b c d e")], ITEM_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df, window=3)
    assert values(result_df, "doc_id", "longest_match", "longest_start") == [
        (0, 4, 5),
        (1, 0, None),
        (2, 0, None),
    ]
    assert (
        decontaminate(docs_df, benchmark_df, window=3).collect()
        == docs_df.collect()[1:]
    )


def test_finds_longest_match_per_benchmark_suffix_across_shards(spark):
    docs, items = make_contaminated_corpus()
    words_by_doc = {
        doc_id: brute_force.split_normalized_words(text) for doc_id, text in docs
    }
    item_suffixes = {
        (str(item_id), i): text.split()[i:]
        for item_id, text in items
        for i in range(len(text.split()))
    }
    doc_suffixes = [
        words[i:] for words in words_by_doc.values() for i in range(len(words))
    ]
    expected = {
        key: max(len(commonprefix([suffix, doc_suffix])) for doc_suffix in doc_suffixes)
        for key, suffix in item_suffixes.items()
    }
    actual = longest_matches(
        create_test_df(spark, docs), create_test_df(spark, items, ITEM_SCHEMA)
    ).collect()
    assert {(row.item_id, row.item_word): row.length for row in actual} == {
        key: n for key, n in expected.items() if n
    }
    for row in actual:
        assert (
            words_by_doc[row.doc_id][row.doc_word :][: row.length]
            == item_suffixes[row.item_id, row.item_word][: row.length]
        )


def test_empty_tables(spark):
    assert (
        decontaminate(
            create_test_df(spark, [(1, "a b")]), create_test_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_contamination(
            create_test_df(spark, []), create_test_df(spark, [(1, "a b")], ITEM_SCHEMA)
        ).collect()
        == []
    )
