"""Byte-level BPE for Spark columns, with transducer-based encoding and streaming decoding.

No shuffle is needed. The vocabulary is broadcast, and each Python worker caches its lazily built
transducer across tasks.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from gradtrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    distinct,
    concat_ranges,
    reduce_rows,
    find_runs,
)
from gradtrail.llm.shards import make_sharded_udf, to_python_strings, share
from gradtrail.llm.transducer import MergeTransducer
from gradtrail.llm.utf8 import Utf8StreamDecoder

# Pre-tokenizer: contractions and runs of letters, digits, symbols or whitespace. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters with the Unicode White_Space property. Python's whitespace class matches four extra control characters.
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

MAX_RANK_FILE_BYTES = 64 * 2**20
TOKENS_PER_CHUNK = 256

# UTF-8 lead bytes of all Unicode whitespace. A space followed by any other byte always starts a pre-token.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*b" \t\n\v\f\r", 0xC2, 0xE1, 0xE2, 0xE3]
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one Base64-encoded token and its rank per line."""
    if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _compile_split_pattern() -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` with explicit character ranges, so splitting is independent of the worker environment.

    The letter and digit classes vary by Unicode version. They are taken from Arrow's Unicode tables.
    """
    code_points = np.r_[1:0xD800, 0xE000 : sys.maxunicode + 1].astype(np.uint32)
    characters = pa.array(code_points.view("U1"))

    def to_char_ranges(is_member: pa.Array) -> str:
        members = code_points[is_member.to_numpy(False)]
        starts, sizes = find_runs(members - np.arange(len(members)))
        return "".join(
            map(
                "{:c}-{:c}".format,
                members[starts].tolist(),
                members[starts + sizes - 1].tolist(),
            )
        )

    letters = to_char_ranges(pc.utf8_is_alpha(characters))
    digits = to_char_ranges(pc.utf8_is_numeric(characters))
    char_classes = {
        r"[^\s\p{L}\p{N}]": f"^{_WHITE_SPACE}{letters}{digits}",
        r"\p{L}": letters,
        r"\p{N}": digits,
        r"\s": _WHITE_SPACE,
        r"\S": f"^{_WHITE_SPACE}",
    }
    return re.compile(
        re.sub(
            "|".join(map(re.escape, char_classes)),
            lambda m: f"[{char_classes[m[0]]}]",
            SPLIT_PATTERN,
        )
    )


class Tokenizer:
    """BPE column functions for one vocabulary. Special tokens are not supported and are encoded as ordinary text.

    Null and empty text encode to an empty array, and null ids decode to an empty string. Text is never
    truncated. Merges of equal rank are applied left to right. Rows are processed independently, so duplicate
    rows produce duplicate results and empty input produces empty output. Decoding an unknown id raises an error.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        self._codec = share(spark, ShardCodec(ranks))

    def encode(self, text: Column | str) -> Column:
        codec = self._codec
        return make_sharded_udf(lambda texts: codec.value.encode(texts), "array<int>")(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        codec = self._codec

        def decode(batch: pa.Array) -> pa.Array:
            return codec.value.decode(batch)

        return arrow_udf(decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` text, for validating a vocabulary in one pass."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            return to_struct_array(ids=ids, decoded=codec.value.decode(ids))

        return make_sharded_udf(encode_and_decode, "ids array<int>, decoded string")(
            text
        )

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` and add or overwrite the ``token_ids`` and ``n_tokens`` columns."""
        encoded_df = docs.withColumn("token_ids", self.encode("text"))
        return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


class ShardCodec:
    """Worker-side BPE encoder and decoder that processes one shard at a time."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        self._ranks = ranks
        self._split = _compile_split_pattern()

    @cached_property
    def transducer(self) -> MergeTransducer:
        return MergeTransducer(self._ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split the texts into words at guaranteed pre-token boundaries, and encode each distinct word once."""
        texts = [text.encode() for text in to_python_strings(texts)]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        word_offsets, _ = distinct(
            np.concatenate(
                [text_offsets, spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]]
            )
        )
        words = pa.Array.from_buffers(
            pa.large_string(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        ids, token_counts = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        tokens_per_word = token_counts[word_indices]
        tokens_per_text = reduce_rows(
            np.add,
            tokens_per_word,
            np.diff(np.searchsorted(word_offsets, text_offsets)),
        )
        return to_list_array(
            ids[
                concat_ranges(
                    sizes_to_offsets(token_counts)[word_indices], tokens_per_word
                )
            ],
            tokens_per_text,
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each word."""
        matches = pa.array(
            map(self._split.findall, words.to_numpy(False)),
            pa.list_(pa.large_binary()),
            size=len(words),
        )
        pretokens = matches.flatten()
        sizes = pc.binary_length(pretokens).to_numpy()
        ids, counts = self.transducer.encode(
            np.frombuffer(pretokens.buffers()[2], np.uint8)[: sizes.sum()], sizes
        )

        # A pre-token found in the vocabulary encodes to that single token, even if no merge sequence produces it.
        vocab_ids = pc.index_in(pretokens, self._tokens).fill_null(-1).to_numpy()
        starts = sizes_to_offsets(counts)[:-1]
        in_vocab = vocab_ids >= 0
        ids[starts[in_vocab]], counts[in_vocab] = vocab_ids[in_vocab], 1
        return ids[concat_ranges(starts, counts)], reduce_rows(
            np.add, counts, matches.value_lengths().to_numpy()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row by feeding its token bytes to an incremental UTF-8 decoder in chunks."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise KeyError("an id is not in the vocabulary")
        _, offsets, data = tokens.buffers()
        offsets, data, texts = np.frombuffer(offsets, np.int64), data.to_pybytes(), []
        for start, stop in pairwise(
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()).tolist()
        ):
            decoder, chunk_offsets = Utf8StreamDecoder(), [
                *offsets[start:stop:TOKENS_PER_CHUNK].tolist(),
                offsets[stop],
            ]
            texts.append(
                "".join(
                    [
                        *(
                            decoder.feed(data[lo:hi])
                            for lo, hi in pairwise(chunk_offsets)
                        ),
                        decoder.finish(),
                    ]
                )
            )
        return pa.array(texts, pa.string())

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Decode ids incrementally, yielding the text completed by each token and then flushing the decoder."""
        decoder = Utf8StreamDecoder()
        for token_id in ids:
            yield decoder.feed(self._tokens[token_id].as_py())
        yield decoder.finish()
