"""Quality classification by cumulative-link ordinal regression (McCullagh, "Regression Models for Ordinal Data", 1980).

A single weight vector over hashed text features gives each document a latent score, and ordered thresholds divide the
scores into grades: P(grade above k) = sigmoid(w . x - threshold_k). The cumulative probabilities therefore never
cross, and rare grades share their weights with all other grades.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, zeroifnull

from gradtrail.llm.arrays import (
    to_struct_array,
    sizes_to_offsets,
    sizes_to_row_indices,
    hash_pairs,
)
from gradtrail.llm.linear import SparseRows, minimise, sigmoid
from gradtrail.llm.sampling import bounded_sample
from gradtrail.llm.shards import make_sharded_udf, shard_slices, share
from gradtrail.llm.words import TokenizedTexts

FEATURE_BITS = 18
L2_PENALTY = 0.02
MAX_TRAINING_ROWS = 5_000

# Regularise the thresholds just enough to keep them finite.
_THRESHOLD_PENALTY = 1e-4

# Number of preceding words that each word is compared with to detect repetitive text.
_REPEAT_LOOKBACK_WORDS = 3

# Byte classes for word-shape features: lowercase and non-ASCII map to "a", uppercase to "A" and digits to "0".
_BYTE_CLASS = np.arange(256)
_BYTE_CLASS[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_CLASS[[*string.ascii_uppercase.encode()]] = ord("A")
_BYTE_CLASS[[*string.digits.encode()]] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """An ordinal regression model in which ``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        penalty: float = L2_PENALTY,
    ) -> QualityModel:
        """Fit on up to ``max_rows`` rows of ``text`` and ``label``, a numeric grade where higher is better.

        The scale consists of the grades in the sample. Rows with nulls are dropped, and duplicate rows count once.
        """
        sample = bounded_sample(
            labelled.select("text", col("label").cast("double")).dropna(),
            "text",
            max_rows,
        )
        texts = sample["text"].combine_chunks()
        features = SparseRows.stack(
            [_extract_features(texts[shard]) for shard in shard_slices(texts)]
        )
        grades, levels = np.unique(sample["label"].to_numpy(), return_inverse=True)
        initial_params = np.zeros(2**FEATURE_BITS + max(len(grades) - 1, 0))
        fitted_params = minimise(
            lambda params: ordinal_loss(
                params, features, levels, 2**FEATURE_BITS, penalty
            ),
            initial_params,
        )
        return cls(
            fitted_params[: 2**FEATURE_BITS],
            _decode_thresholds(fitted_params[2**FEATURE_BITS :]),
            grades,
        )

    def assess(self, texts: pa.Array, min_grade: float) -> pa.StructArray:
        """Predict each text's expected grade and the probability that its grade is at least ``min_grade``."""
        if not len(self.grades):
            return to_struct_array(
                expected=pa.nulls(len(texts), pa.float64()),
                tail=pa.nulls(len(texts), pa.float64()),
            )
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        tail_probs = sigmoid(
            _extract_features(texts).times(self.weights)[:, None] - cutpoints
        )
        return to_struct_array(
            expected=-np.diff(tail_probs) @ self.grades,
            tail=tail_probs[:, np.searchsorted(self.grades, min_grade)],
        )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Score ``text`` and add ``expected_grade``, ``tail_probability`` (of at least ``min_grade``) and ``keep``.

    ``keep`` is true if that probability is at least ``min_probability``. Existing columns with these names are
    overwritten. Null texts are graded as empty, and neither is kept. Texts are never truncated. A model trained on one
    grade always predicts it; one trained on no data predicts nulls and keeps all non-empty texts. Rows are scored
    independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    """
    bc_model = share(docs.sparkSession, model)
    prediction = make_sharded_udf(
        lambda texts: bc_model.value.assess(texts, min_grade),
        "expected double, tail double",
    )("text")
    has_text = zeroifnull(octet_length("text")) > 0
    should_keep = has_text & coalesce(prediction["tail"] >= min_probability, lit(True))
    return docs.withColumns(
        {
            "expected_grade": prediction["expected"],
            "tail_probability": prediction["tail"],
            "keep": should_keep,
        }
    )


def ordinal_loss(
    params: np.ndarray,
    features: SparseRows,
    levels: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised negative log-likelihood and its gradient.

    ``params`` holds ``num_features`` weights, the first threshold, and the log gaps between consecutive thresholds.
    """
    weights = params[:num_features]
    cut_params = params[num_features:]
    cuts = np.concatenate([[-np.inf], _decode_thresholds(cut_params), [np.inf]])
    latent = features.times(weights)
    lower = cuts[levels] - latent
    upper = cuts[levels + 1] - latent
    # Numerically stable form: sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * factor.
    factor = -np.expm1(lower - upper)
    loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(factor)).sum()
    grad_lower = sigmoid(lower) + (1 - factor) / factor
    grad_upper = -sigmoid(-upper) - (1 - factor) / factor

    grad_cuts = (
        np.bincount(levels, grad_lower, len(cuts))
        + np.bincount(levels + 1, grad_upper, len(cuts))
    )[1:-1]
    grad_cut_params = np.cumsum(grad_cuts[::-1])[::-1] * np.exp(
        cut_params * (np.arange(len(cut_params)) > 0)
    )
    grad_weights = features.transposed_times(-grad_lower - grad_upper, num_features)
    loss += penalty / 2 * (weights @ weights) + _THRESHOLD_PENALTY / 2 * (
        cut_params @ cut_params
    )
    return loss, np.concatenate(
        [
            grad_weights + penalty * weights,
            grad_cut_params + _THRESHOLD_PENALTY * cut_params,
        ]
    )


def _decode_thresholds(cut_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([cut_params[:1], np.exp(cut_params[1:])]))


def _extract_features(texts: pa.Array) -> SparseRows:
    """Extract three hashed features per word: the word, its shape, and which of the preceding few words it repeats."""
    words = TokenizedTexts.split(texts)
    data = np.frombuffer(words.data, np.uint8)
    hashes = words.hashes()
    doc_idx = sizes_to_row_indices(words.sizes)
    shapes = np.log2(words.stops - words.starts).astype(np.int64)
    for boundary in (words.starts, words.stops - 1, words.stops):
        shapes = shapes << 8 | _BYTE_CLASS[data[boundary]]
    repeats = np.zeros(len(hashes), np.int64)
    offsets = np.arange(len(hashes)) - sizes_to_offsets(words.sizes)[doc_idx]
    for lag in range(1, _REPEAT_LOOKBACK_WORDS + 1):
        repeats = repeats << 1 | (hashes == np.roll(hashes, lag)) & (offsets >= lag)
    features = np.concatenate([hashes, hash_pairs(shapes, 1), hash_pairs(repeats, 2)])
    return SparseRows.of_hashes(np.tile(doc_idx, 3), features, len(texts), FEATURE_BITS)
