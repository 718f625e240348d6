import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gradtrail.llm import bpe
from gradtrail.llm.queries import RANK_FILE
from gradtrail.llm.transducer import MergeTransducer
from gradtrail.llm.utf8 import Utf8StreamDecoder
from tests.llm.corpora import create_test_df, make_edge_case_docs

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.=-0aeZéж水😀\0",
    "  ",
    "'s",
    "'ll",
    " the",
    "123",
    "<|endoftext|>",
]


def build_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="module")
def encoders(ranks):
    return bpe.ShardCodec(ranks), build_tiktoken_encoding(ranks)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_tiktoken_and_round_trip(encoders, texts):
    codec, reference = encoders
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_character_classes_match_tiktoken():
    # These ranks merge a character's first byte with a preceding letter, digit or punctuation only within a pre-token.
    pairs = (
        prefix + byte for prefix in (b"a", b"0", b".") for byte in SINGLE_BYTE_RANKS
    )
    ranks = SINGLE_BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x40000))
    ]
    texts = [prefix + prefix.join(characters) for prefix in "a0."]
    actual = bpe.ShardCodec(ranks).encode(pa.array(texts))
    assert actual.equals(
        pa.array(
            map(build_tiktoken_encoding(ranks).encode_ordinary, texts), actual.type
        )
    )


def encode_pieces(transducer: MergeTransducer, pieces: list[bytes]) -> list[int]:
    return transducer.encode(
        np.frombuffer(b"".join(pieces), np.uint8), np.array(list(map(len, pieces)))
    )[0].tolist()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.text("abc", min_size=6, max_size=40),
)
def test_single_and_batched_encoding_match_tiktoken_for_any_merge_table(tokens, text):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    transducer = MergeTransducer(ranks, max_transitions=10)
    for batch_size in (100, 1, 100):
        assert (
            encode_pieces(transducer, [text.encode()] * batch_size)
            == build_tiktoken_encoding(ranks).encode_ordinary(text) * batch_size
        )


def test_pretoken_in_vocabulary_skips_merges():
    assert bpe.ShardCodec(SINGLE_BYTE_RANKS | {b"abc": 256}).encode(
        pa.array(["abc.abca"])
    ).to_pylist() == [[256, *b".abca"]]


def test_lookahead_is_bounded_for_long_inputs(ranks):
    transducer = MergeTransducer(ranks)
    encode_pieces(
        transducer,
        [
            b"a" * 50_000,
            b"." * 50_000,
            bytes(random.Random(1).choices(b"etaoinsh", k=50_000)),
        ],
    )
    assert transducer.lookahead <= 2 * max(map(len, ranks))


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_utf8_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join([*map(decoder.feed, chunks), decoder.finish()]) == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_emits_character_on_its_last_token():
    assert list(bpe.ShardCodec(SINGLE_BYTE_RANKS).stream("a水".encode() + b"\xf0")) == [
        "a",
        "",
        "",
        "水",
        "",
        "\ufffd",
    ]


def test_tokenizes_edge_case_rows_without_truncation(spark, ranks, encoders):
    tokenizer = bpe.Tokenizer(spark, ranks)
    docs_df = create_test_df(spark, make_edge_case_docs()).withColumnRenamed(
        "row", "token_ids"
    )
    rows = (
        tokenizer.tokenize(docs_df)
        .withColumn("decoded", tokenizer.decode("token_ids"))
        .collect()
    )
    assert len(rows) == len(make_edge_case_docs())
    for row in rows:
        assert row.token_ids == encoders[1].encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (len(row.token_ids), row.text or "")
    assert tokenizer.tokenize(create_test_df(spark, [])).collect() == []
    assert (
        spark.sql("SELECT cast(NULL AS array<int>) AS ids")
        .select(tokenizer.decode("ids"))
        .first()[0]
        == ""
    )
