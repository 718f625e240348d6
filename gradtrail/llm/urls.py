"""URL filtering with allow and block rules, falling back to logistic regression on character n-grams."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

from gradtrail.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_row_indices,
    hash_pairs,
    concat_ranges,
    hash_windows,
)
from gradtrail.llm.linear import SparseRows, minimise, sigmoid
from gradtrail.llm.sampling import bounded_sample
from gradtrail.llm.shards import (
    make_sharded_udf,
    to_python_strings,
    shard_slices,
    share,
)

ALLOW, BLOCK = "allow", "block"

NGRAM_LENGTHS = (3, 4, 5)
FEATURE_BITS = 18
L2_PENALTY = 0.01
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 2**20

# Each URL byte produces three features, so shards are smaller than for document text.
_SHARD_BYTES = 2**18


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``.

    Returns an empty string if the URL has no ``://``.
    """
    host = regexp_extract(url, "://([^/?#]*)", 1)
    return coalesce(
        translate(host, string.ascii_uppercase, string.ascii_lowercase), lit("")
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        penalty: float = L2_PENALTY,
    ) -> UrlModel:
        """Fit on up to ``max_rows`` rows of ``url`` and ``blocked`` (boolean). With no rows, every URL scores 0.5."""
        train_df = labelled_df.dropna(subset=["url", "blocked"])
        train_df = train_df.select(
            concat(extract_host("url"), extract_path("url")).alias("address"),
            col("blocked").cast("double"),
        )
        sample = bounded_sample(train_df, "address", max_rows, MAX_TRAINING_BYTES)
        addresses = sample["address"].combine_chunks()
        labels = sample["blocked"].to_numpy()
        features = SparseRows.stack(
            [
                _extract_features(addresses[shard])
                for shard in shard_slices(addresses, _SHARD_BYTES)
            ]
        )

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = features.times(parameters) + parameters[-1]
            errors = sigmoid(log_odds) - labels
            gradient = np.append(
                features.transposed_times(errors, 2**FEATURE_BITS), errors.sum()
            )
            loss = np.logaddexp(0, log_odds).sum() - labels @ log_odds
            return (
                loss + penalty / 2 * (parameters @ parameters),
                gradient + penalty * parameters,
            )

        parameters = minimise(objective, np.zeros(2**FEATURE_BITS + 1))
        return cls(parameters[:-1], float(parameters[-1]))

    def scores(self, addresses: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(_extract_features(addresses).times(self.weights) + self.intercept)
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the matching ``rule``, the ``verdict`` and the model's ``score``.

    The longest matching rule takes precedence. Ties prefer the longer host, then block over allow. If no rule
    matches, a URL is blocked when its score exceeds ``threshold``. Existing columns with these names are overwritten.

    A null URL, or one without ``://``, has an empty host and path, so it is scored as an empty feature
    vector. URLs are never truncated. Rows are scored independently, so duplicates are preserved and empty input
    produces empty output. Does not shuffle.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    host = col("host")
    path = col("path")
    shared_model = share(pages.sparkSession, model)
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = [
        concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(rule.path)
        for rule in sorted_rules
    ]

    def select_first_match(values: Sequence[str], default: Column) -> Column:
        return coalesce(*map(when, matches, values), default)

    score = make_sharded_udf(
        lambda addresses: shared_model.value.scores(addresses), "double", _SHARD_BYTES
    )(concat(host, path))
    model_verdict = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    scored_df = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    ).withColumn("score", score)
    return scored_df.withColumns(
        {
            "rule": select_first_match(
                [rule.host + rule.path for rule in sorted_rules],
                lit(None).cast("string"),
            ),
            "verdict": select_first_match(
                [rule.verdict for rule in sorted_rules], model_verdict
            ),
        }
    )


def _extract_features(addresses: pa.Array) -> SparseRows:
    """Extract character n-gram features from each address (host + path), hashing host and path separately."""
    split_addresses = (
        address.partition("/") for address in to_python_strings(addresses)
    )
    parts = [
        part
        for host, slash, path in split_addresses
        for part in (f".{host}.", f"{slash}{path.lower()}/")
    ]
    char_hashes = mix64(np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32))
    sizes = np.array([len(part) for part in parts], np.int64)
    part_indices, hashes = [], []
    for length in NGRAM_LENGTHS:
        counts = np.maximum(sizes - length + 1, 0)
        part_indices.append(sizes_to_row_indices(counts))
        hashes.append(
            hash_windows(char_hashes, length)[
                concat_ranges(sizes_to_offsets(sizes)[:-1], counts)
            ]
        )
    row_indices, is_path = np.divmod(np.concatenate(part_indices), 2)
    return SparseRows.of_hashes(
        row_indices,
        hash_pairs(np.concatenate(hashes), is_path),
        len(addresses),
        FEATURE_BITS,
    )
