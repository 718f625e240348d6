"""Main-text extraction with a recurrent block labeller (based on Leonhardt et al., "Boilerplate Removal using a
Neural Sequence Labeling Model", 2020).

A page is represented as a sequence of leaf blocks, each with one embedding for its tag path and one for its hashed
words. A bidirectional LSTM runs over the sequence, so each block is classified with the whole page as context.
The model is fitted on a bounded sample and broadcast. Pages are scanned once, with no shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gradtrail.llm.arrays import (
    to_struct_array,
    sizes_to_offsets,
    distinct,
    sizes_to_row_indices,
    concat_ranges,
)
from gradtrail.llm.html_blocks import Block, leaf_blocks
from gradtrail.llm.linear import SparseRows
from gradtrail.llm.lstm import Bags, BiLstm, CumulativeBags
from gradtrail.llm.page_layouts import generate_synthetic_pages
from gradtrail.llm.sampling import bounded_sample
from gradtrail.llm.shards import make_sharded_udf, to_python_strings, share
from gradtrail.llm.words import ASCII_NON_ALPHANUMERIC, TokenizedTexts
from gradtrail.sources.store import StoredTable

NUM_FEATURES = 2**16
PATH_VECTOR, WORD_VECTOR, UNITS = 24, 8, 24

MAX_TRAINING_PAGES = 3_600
PROSE_SAMPLE_PAGES = 300
PAGES_PER_BATCH = 24
TRAINING_STEPS = 750
LEARNING_RATE = 0.02

# Keep shards small: a few bytes of markup can produce a block that takes a kilobyte of memory in the model.
_SHARD_BYTES = 2**19


@dataclass(frozen=True)
class BlockLabeller:
    network: BiLstm

    @classmethod
    def fit(
        cls, labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
    ) -> BlockLabeller:
        """Fit on up to ``max_pages`` pages whose ``html`` marks its main text with ``data-main-text="1"``."""
        return cls.of_pages(_sample_html(labelled_pages, max_pages))

    @classmethod
    def bootstrap(
        cls,
        pages: DataFrame,
        max_pages: int = MAX_TRAINING_PAGES,
        prose_pages: int = PROSE_SAMPLE_PAGES,
    ) -> BlockLabeller:
        """Fit without manual labels, on ``max_pages`` synthetic pages using text from ``prose_pages`` sampled pages."""
        sampled = map(leaf_blocks, _sample_html(pages, prose_pages))
        paragraphs = [
            max((block.text for block in blocks), key=len)
            for blocks in sampled
            if blocks
        ]
        return cls.of_pages(generate_synthetic_pages(paragraphs, max_pages))

    @classmethod
    def of_pages(
        cls, labelled_html: Sequence[str], steps: int = TRAINING_STEPS
    ) -> BlockLabeller:
        # Batch pages by length, since a batch needs one time step per block of its longest page.
        pages = sorted(filter(None, map(leaf_blocks, labelled_html)), key=len)
        batches = []
        for start in range(0, len(pages), PAGES_PER_BATCH):
            batch = pages[start : start + PAGES_PER_BATCH]
            batches.append(
                (
                    *_build_sequences(batch),
                    np.array([block.is_main for block in chain(*batch)], np.float32),
                )
            )
        rng = np.random.default_rng(0)
        network = _init_network()
        shuffled_batches = (
            batches[index]
            for _ in range(steps)
            for index in rng.permutation(len(batches))
        )
        network.train(
            shuffled_batches, np.linspace(LEARNING_RATE, 0, steps, endpoint=False)
        )
        return cls(network)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BlockLabeller:
        """Load the labeller most recently saved at ``path``."""
        stored = StoredTable(spark, path).read().toArrow()
        network = _init_network()
        for name, parameter in _get_parameters(network).items():
            parameter[:] = stored[name][0].values.to_numpy().reshape(parameter.shape)
        return cls(network)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights as a single-row table, so later runs extract the same text from a page in any dataset."""
        row = {
            name: pa.array([parameter.ravel()])
            for name, parameter in _get_parameters(self.network).items()
        }
        StoredTable(spark, path).replace(spark.createDataFrame(pa.table(row)))

    def main_texts(self, html: Sequence[str]) -> list[str]:
        pages = [leaf_blocks(page) for page in html]
        is_main = iter((self.network.log_odds(*_build_sequences(pages)) > 0).tolist())
        return [
            " ".join(block.text for block in compress(blocks, is_main))
            for blocks in pages
        ]


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add the main ``text`` of each page's ``html`` and its ``n_chars``, replacing existing columns with those names.

    Blocks labelled as main text are joined in page order with single spaces. Character references are decoded and
    whitespace is collapsed. Scripts, styles, controls and hidden elements are always excluded.

    Null or empty HTML and pages with no main text produce an empty string. Malformed markup is parsed on a
    best-effort basis, and there is no limit on page length or depth. A block with a probability of exactly 0.5 is
    excluded. Rows are processed independently, so duplicates are preserved and empty input returns no rows.
    """
    broadcast_labeller = share(pages.sparkSession, labeller)

    def extract(html: pa.Array) -> pa.Array:
        texts = broadcast_labeller.value.main_texts(to_python_strings(html))
        return to_struct_array(
            text=pa.array(texts, pa.string()),
            n_chars=pa.array(map(len, texts), pa.int64()),
        )

    extracted = make_sharded_udf(extract, "text string, n_chars long", _SHARD_BYTES)(
        "html"
    )
    return pages.withColumns(
        {"text": extracted["text"], "n_chars": extracted["n_chars"]}
    )


def _init_network() -> BiLstm:
    return BiLstm([(NUM_FEATURES, PATH_VECTOR), (NUM_FEATURES, WORD_VECTOR)], UNITS)


def _get_parameters(network: BiLstm) -> dict[str, np.ndarray]:
    return network.weights | dict(
        zip(("path_vectors", "word_vectors"), network.embeddings, strict=True)
    )


def _sample_html(pages: DataFrame, max_pages: int) -> list[str]:
    return to_python_strings(
        bounded_sample(pages.select("html"), "html", max_pages)["html"]
    )


def _hash_tokens(rows: Sequence[tuple[str, ...]]) -> SparseRows:
    tokens = pa.array(rows, pa.list_(pa.binary()))
    encoded = tokens.flatten().dictionary_encode()
    hashes = np.array(
        [zlib.crc32(token) % NUM_FEATURES for token in encoded.dictionary.to_pylist()],
        np.uint16,
    )
    return SparseRows(
        hashes[encoded.indices.to_numpy()],
        np.ones(len(encoded), np.float32),
        tokens.value_lengths().to_numpy(),
    )


def _build_sequences(pages: Sequence[Sequence[Block]]) -> tuple[Bags, np.ndarray]:
    """Return the tag-path and word feature bags for all blocks, and the block count of each page."""
    blocks = list(chain(*pages))
    changes = _hash_tokens([block.left + block.entered for block in blocks])
    num_removed = np.array([len(block.left) for block in blocks], np.int64)
    changes.values[concat_ranges(sizes_to_offsets(changes.sizes)[:-1], num_removed)] = (
        -1
    )
    path_bags = CumulativeBags(
        _hash_tokens([block.tokens for block in blocks]), changes
    )

    words = TokenizedTexts.split(
        pa.array([block.text for block in blocks], pa.string()),
        ASCII_NON_ALPHANUMERIC,
        lower=True,
    )
    # Deduplicate words within each block so that a heavily repeated word cannot outweigh the tag path.
    flat_indices, _ = distinct(
        sizes_to_row_indices(words.sizes) * NUM_FEATURES
        + (words.hashes() % NUM_FEATURES).astype(np.int64)
    )
    row_indices, columns = np.divmod(flat_indices, NUM_FEATURES)
    weights = 2 / (words.sizes + 2).astype(np.float32)
    word_bags = SparseRows(
        columns.astype(np.uint16),
        weights[row_indices],
        np.bincount(row_indices, minlength=len(blocks)),
    )
    return (path_bags, word_bags), np.array(list(map(len, pages)), np.int64)
