"""Toxicity scoring with a subsequence string-kernel support vector machine.

An insult may be only a few characters of a very long text, so the kernel compares short *spans*, and a sentence
or document is scored by its highest-scoring spans. A span is a word with punctuation and repeated filler characters
removed (so "i.d.i.o.t" and "ixdxixoxt" are equivalent), a punctuation-delimited part of a word, or a run of single
letters such as "i d i o t". The kernel tolerates gaps, so it handles inserted and substituted letters.

Spans can also cross word boundaries. Training merges phrases that are associated with toxic texts even though their
individual words are not. Scoring merges adjacent words while they form a substring of a frequent toxic span, and
scores those that match it in full. This detects both toxic phrases and insults split across several words.

The SVM is trained on labelled sentences, each represented by its highest-scoring span (a multiple-instance SVM:
Andrews et al., 2002). When a label covers several sentences, every sentence of a clean text is labelled clean, and
the highest-scoring sentences of a toxic text are labelled toxic. Training alternates between selection and fitting.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gradtrail.llm.arrays import (
    argmax_per_row,
    sizes_to_offsets,
    distinct,
    mix64,
    sizes_to_row_indices,
    concat_ranges,
    reduce_rows,
    find_runs,
    hash_windows,
)
from gradtrail.llm.linear import minimise, sigmoid
from gradtrail.llm.sampling import bounded_sample
from gradtrail.llm.shards import make_sharded_udf, share
from gradtrail.llm.string_kernel import KernelMachine, PackedStrings
from gradtrail.llm.words import TokenizedTexts

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_BYTES = 8 * 2**20
NUM_LANDMARKS = 600
SVM_COST = 5.0
NUM_FITS = 3

# Maximum hard negatives (top-scoring spans of clean sentences) added to the training examples per fit.
CLEAN_SPANS_PER_FIT = 1_000

# Data augmentation: the number of toxic spans with an inserted letter per fit, and their cost relative to SVM_COST.
NUM_OBFUSCATIONS = 500
OBFUSCATION_COST = 0.1

# A score combines the top k words, since an ambiguous word is likely an insult when it occurs with other insults.
# Values are clipped to the SVM's margins, because its loss does not distinguish between words beyond them.
TOP_K_WORDS = 3
MARGINS = (-1.0, 1.0)

# Longer spans are split into sliding windows of this length with 50% overlap.
MAX_SPAN_LETTERS = 20

# Before the first fit, a span is scored by the highest log-likelihood ratio among its character n-grams.
CUE_LETTERS = 5
MIN_EVIDENCE = 9.0

# Phrases (of up to PHRASE_WORDS words) far outnumber words, so they need a higher evidence threshold.
PHRASE_WORDS = 4
MIN_PHRASE_EVIDENCE = 20.0

# A span must represent at least this many toxic sentences to be matched across word boundaries.
MIN_INSULT_SENTENCES = 5

# Minimum word length for detecting a filler character at every second position.
MIN_FILLED_LETTERS = 7

_CUE_BITS = 20
_MEMO_BITS = 21
_IS_SENTENCE_END = np.isin(np.arange(256), [*b".!?\n"])


@dataclass(frozen=True)
class ToxicityModel:
    """Scores a text as sigmoid(``slopes`` . top-k word margins + ``offset``), or 0 if ``machine`` is None.

    ``insults`` holds the hashes of the frequent toxic landmarks, and ``fragments`` their sorted substring hashes.
    """

    machine: KernelMachine | None = None
    insults: np.ndarray | None = None
    fragments: np.ndarray | None = None
    slopes: np.ndarray | None = None
    offset: float = 0.0

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        max_bytes: int = MAX_TRAINING_BYTES,
        landmarks: int = NUM_LANDMARKS,
    ) -> ToxicityModel:
        """Fit on a row- and byte-limited sample of ``text`` (sentences or documents) and ``label`` (1 toxic, 0 clean).

        Rows with nulls and duplicate rows are dropped. Returns an untrained model unless both classes are present.
        """
        sample = bounded_sample(
            labelled_df.select("text", col("label").cast("int")).dropna(),
            "text",
            max_rows,
            max_bytes,
        )
        return cls.of_sample(
            sample["text"].combine_chunks(), sample["label"].to_numpy() > 0, landmarks
        )

    @classmethod
    def of_sample(
        cls, texts: pa.Array, is_toxic: np.ndarray, landmarks: int = NUM_LANDMARKS
    ) -> ToxicityModel:
        sentences = _Sentences.of(texts, is_toxic)
        if sentences.in_toxic_text.all() or not sentences.in_toxic_text.any():
            return cls()
        span_scores = sentences.evidence() - MIN_EVIDENCE
        clean_ids = np.empty(0, np.int64)
        rng = np.random.default_rng(0)
        for _ in range(NUM_FITS):
            toxic_ids, counts, hard_negative_ids = sentences.worst_spans(span_scores)
            if not len(toxic_ids):
                return cls()
            clean_ids = np.concatenate(
                [hard_negative_ids, np.setdiff1d(clean_ids, hard_negative_ids)]
            )
            sampled_ids = rng.choice(
                toxic_ids, NUM_OBFUSCATIONS, p=counts**2 / (counts**2).sum()
            )
            obfuscated = sentences.spans[sampled_ids].with_insertion(rng)
            examples = sentences.spans[
                np.concatenate([clean_ids, toxic_ids])
            ].followed_by(obfuscated)
            labels = np.repeat(
                [-1, 1], [len(clean_ids), len(toxic_ids) + NUM_OBFUSCATIONS]
            )
            costs = SVM_COST * np.concatenate(
                [
                    np.ones(len(clean_ids)),
                    np.sqrt(counts),
                    np.full(NUM_OBFUSCATIONS, OBFUSCATION_COST),
                ]
            )
            landmark_spans = sentences.spans[
                np.concatenate([toxic_ids[: landmarks // 2], clean_ids])[:landmarks]
            ]
            svm = KernelMachine.fit(examples, labels, costs, landmark_spans)
            span_scores = svm.margins(sentences.spans)
        frequent_spans = sentences.spans[
            toxic_ids[counts >= min(MIN_INSULT_SENTENCES, counts[0])][: landmarks // 2]
        ]
        model_args = (
            svm,
            frequent_spans.hashes(),
            np.unique(frequent_spans.substrings().hashes()),
        )
        return cls(
            *model_args,
            *_fit_platt_scaling(cls(*model_args)._worst_margins(texts), is_toxic),
        )

    @cached_property
    def _memo(self) -> tuple[np.ndarray, ...]:
        """Per-worker direct-mapped cache of recent word hashes and their ``_judge`` results."""
        return tuple(
            np.zeros(2**_MEMO_BITS, dtype)
            for dtype in (np.uint64, np.float32, bool, bool)
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.machine is None:
            return np.zeros(len(texts))
        margins = self._worst_margins(texts)
        return sigmoid(
            np.clip(margins, *MARGINS) @ self.slopes + self.offset
        ) * np.isfinite(margins[:, 0])

    def _worst_margins(self, texts: pa.Array) -> np.ndarray:
        """Return the top-k word margins of each text in descending order, padded with negative infinity."""
        words = _merge_spelled_out_words(TokenizedTexts.split(texts))
        margins, is_fragment, is_insult = self._judge(words)
        is_partial_match = is_fragment & ~is_insult
        can_extend = np.append(is_partial_match, False)
        can_extend[sizes_to_offsets(words.sizes)] = False
        phrase_starts = np.flatnonzero(is_partial_match)
        length = 1
        while len(phrase_starts := phrase_starts[can_extend[phrase_starts + length]]):
            phrases = replace(
                words,
                starts=words.starts[phrase_starts],
                stops=words.stops[phrase_starts + length],
            )
            phrase_margins, is_fragment, is_insult = self._judge(phrases)
            margins[phrase_starts] = np.maximum(
                margins[phrase_starts], np.where(is_insult, phrase_margins, -np.inf)
            )
            phrase_starts = phrase_starts[is_fragment]
            length = length + 1

        top_margins = np.full((len(texts), TOP_K_WORDS), -np.inf)
        for rank in range(TOP_K_WORDS):
            top_indices = argmax_per_row(margins, words.sizes)
            top_margins[words.sizes > 0, rank], margins[top_indices] = (
                margins[top_indices],
                -np.inf,
            )
        return top_margins

    def _judge(self, words: TokenizedTexts) -> list[np.ndarray]:
        """Return each word's maximum span margin, whether all its spans are fragments, and whether any is an insult."""
        hashes, (cached_hashes, *cache_tables) = words.hashes(), self._memo
        slots = (hashes >> 64 - _MEMO_BITS).astype(np.intp)
        results = [table[slots] for table in cache_tables]
        misses = np.flatnonzero(cached_hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        spans, counts = _extract_spans(words, misses[first_indices])
        span_hashes = spans.hashes()
        is_fragment = (
            self.fragments.take(
                np.searchsorted(self.fragments, span_hashes), mode="clip"
            )
            == span_hashes
        )
        computed = (
            reduce_rows(np.maximum, self.machine.margins(spans), counts, -np.inf),
            reduce_rows(np.logical_and, is_fragment, counts),
            reduce_rows(np.logical_or, np.isin(span_hashes, self.insults), counts),
        )
        for table, result, values in zip(cache_tables, results, computed, strict=True):
            table[slots[misses]] = result[misses] = values[inverse]
        cached_hashes[slots[misses]] = hashes[misses]
        return results


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` (0 to 1) for ``text``, and ``predicted`` (1 if at least ``threshold``, otherwise 0).

    Existing columns with these names are overwritten. Null texts and texts without letters or digits score 0.
    Texts are never truncated. Rows are scored independently, so duplicates are preserved and empty input
    produces empty output. Does not shuffle.
    """
    scored_df = docs.withColumn("score", _score_column(docs, model))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows of ``docs`` that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    shared_model = share(docs.sparkSession, model)
    return make_sharded_udf(
        lambda texts: pa.array(shared_model.value.scores(texts)), "double"
    )("text")


def _merge_spelled_out_words(words: TokenizedTexts) -> TokenizedTexts:
    """Merge each run of three or more single characters into one word."""
    lengths = words.stops - words.starts
    data = np.frombuffer(words.data, "S1")
    is_single = lengths == 1
    two_byte_indices = np.flatnonzero(lengths == 2)
    is_single[two_byte_indices] = ~np.strings.isalnum(
        data[words.starts[two_byte_indices] + 1]
    )
    single_indices = np.flatnonzero(is_single)
    text_ids = sizes_to_row_indices(words.sizes)
    run_starts, sizes = find_runs(
        single_indices - np.arange(len(single_indices)), text_ids[single_indices]
    )
    return _merge_with_previous(
        words,
        concat_ranges(
            single_indices[run_starts[sizes >= 3]] + 1, sizes[sizes >= 3] - 1
        ),
    )


def _merge_toxic_phrases(words: TokenizedTexts, is_toxic: np.ndarray) -> TokenizedTexts:
    """Merge each phrase associated with toxic texts into one word, unless it contains a shorter such phrase.

    Occurrences are deduplicated by their preceding and following words, so duplicate toxic texts add no evidence.
    """
    _, first_indices, word_ids = np.unique(
        words.hashes(), return_index=True, return_inverse=True
    )
    spans, counts = _extract_spans(words, first_indices)
    word_hashes = reduce_rows(np.add, spans.hashes(), counts)[word_ids]
    text_ids = sizes_to_row_indices(words.sizes)
    if len(np.unique(labels := is_toxic[text_ids])) < 2:
        return words
    starts, merge_indices = np.arange(len(text_ids)), []
    for length in range(1, PHRASE_WORDS + 1):
        _, phrase_ids = np.unique(
            hash_windows(word_hashes, length)[starts], return_inverse=True
        )
        _, deduped = np.unique(
            hash_windows(np.pad(word_hashes, 1), length + 2)[starts], return_index=True
        )
        toxic_counts, clean_counts = (
            np.bincount(phrase_ids[deduped], labels[starts[deduped]] == label)
            for label in (True, False)
        )
        threshold = MIN_PHRASE_EVIDENCE if length > 1 else MIN_EVIDENCE
        is_toxic_phrase = (
            _log_likelihood_ratio(toxic_counts, clean_counts, labels.mean()) > threshold
        )[phrase_ids]
        merge_indices.append(
            concat_ranges(
                starts[is_toxic_phrase] + 1, np.full(is_toxic_phrase.sum(), length - 1)
            )
        )
        clean_starts = starts[~is_toxic_phrase]
        starts = clean_starts[:-1][
            (np.diff(clean_starts) == 1) & (np.diff(text_ids[clean_starts]) == 0)
        ]
    return _merge_with_previous(words, np.unique(np.concatenate(merge_indices)))


def _merge_with_previous(words: TokenizedTexts, indices: np.ndarray) -> TokenizedTexts:
    """Merge each word at ``indices`` into the preceding word."""
    sizes = words.sizes - np.bincount(
        sizes_to_row_indices(words.sizes)[indices], minlength=len(words.sizes)
    )
    return replace(
        words,
        starts=np.delete(words.starts, indices),
        stops=np.delete(words.stops, indices - 1),
        sizes=sizes,
    )


def _extract_spans(
    words: TokenizedTexts, indices: np.ndarray
) -> tuple[PackedStrings, np.ndarray]:
    """Return the spans of the words at ``indices``, grouped by word, and the span count per word."""
    starts = words.starts[indices]
    stops = words.stops[indices]
    data = np.maximum(
        np.frombuffer(words.data, np.uint8)[concat_ranges(starts, stops - starts + 1)],
        1,
    )
    data[sizes_to_offsets(stops - starts + 1)[1:] - 1] = 0
    codepoints = np.frombuffer(
        data.tobytes().decode(errors="replace").lower().encode("utf-32-le"), np.uint32
    )
    alnum_indices = np.flatnonzero(np.strings.isalnum(codepoints.view("U1")))
    word_ids = np.cumsum(codepoints == 0, dtype=np.int32)[alnum_indices]
    keep_mask = ~_is_filler(codepoints[alnum_indices], find_runs(word_ids)[1])
    alnum_indices = alnum_indices[keep_mask]
    word_ids = word_ids[keep_mask]

    word_starts, word_lengths = find_runs(word_ids)
    part_starts, part_lengths = find_runs(alnum_indices - np.arange(len(alnum_indices)))
    is_subword = (part_lengths >= 3) & (
        part_lengths
        < word_lengths[np.searchsorted(word_starts, part_starts, "right") - 1]
    )
    starts = np.concatenate([word_starts, part_starts[is_subword]])
    lengths = np.concatenate([word_lengths, part_lengths[is_subword]])

    stride = MAX_SPAN_LETTERS // 2
    excess = np.maximum(lengths - MAX_SPAN_LETTERS, 0)
    num_windows = 1 - (-excess // stride)
    starts = np.repeat(starts, num_windows) + np.minimum(
        stride * concat_ranges(0, num_windows), np.repeat(excess, num_windows)
    )
    order = np.argsort(starts, kind="stable")
    spans = PackedStrings(
        codepoints[alnum_indices], starts, np.repeat(lengths - excess, num_windows)
    )[order]
    return spans, np.bincount(word_ids[starts], minlength=len(indices))


def _is_filler(chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a filler mask over concatenated words. A filler repeats at every second position of its word."""
    is_odd_index = concat_ranges(0, lengths) % 2 == 1
    differs = is_odd_index & (
        chars
        != np.repeat(
            chars.take(sizes_to_offsets(lengths)[:-1] + 1, mode="clip"), lengths
        )
    )
    has_filler = (lengths >= MIN_FILLED_LETTERS) & ~reduce_rows(
        np.logical_or, differs, lengths
    )
    return is_odd_index & np.repeat(has_filler, lengths)


@dataclass(frozen=True)
class _Sentences:
    """The sentences of a sample that have at least one span. ``members`` holds their span IDs, grouped by sentence."""

    spans: PackedStrings
    members: np.ndarray
    sizes: np.ndarray
    texts: np.ndarray
    in_toxic_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_toxic: np.ndarray) -> _Sentences:
        words = _merge_toxic_phrases(
            _merge_spelled_out_words(TokenizedTexts.split(texts)), is_toxic
        )
        _, first_indices, word_ids = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        spans, counts = _extract_spans(words, first_indices)
        _, first_indices, span_ids = np.unique(
            spans.hashes(), return_index=True, return_inverse=True
        )

        data = np.frombuffer(words.data, np.uint8)
        text_ids = sizes_to_row_indices(words.sizes)
        ends_sentence = (
            _IS_SENTENCE_END[data[words.stops - 1]]
            | _IS_SENTENCE_END[data[words.stops]]
        )
        sentence_starts, word_counts = find_runs(
            text_ids, np.cumsum(ends_sentence) - ends_sentence
        )
        sizes = reduce_rows(np.add, counts[word_ids], word_counts)
        members = span_ids[
            concat_ranges(sizes_to_offsets(counts)[word_ids], counts[word_ids])
        ]
        sentence_text_ids = text_ids[sentence_starts[sizes > 0]]
        return cls(
            spans[first_indices],
            members,
            sizes[sizes > 0],
            sentence_text_ids,
            is_toxic[sentence_text_ids],
        )

    @cached_property
    def _text_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Document frequency of each span in toxic texts and in clean texts."""
        pairs, _ = distinct(
            self.members << 32
            | np.repeat(self.texts << 1 | self.in_toxic_text, self.sizes)
        )
        return tuple(
            np.bincount(pairs[pairs & 1 == label] >> 32, minlength=len(self.spans))
            for label in (1, 0)
        )

    def evidence(self) -> np.ndarray:
        """Return each span's highest toxicity log-likelihood ratio over its character n-grams and the whole span."""
        spans = self.spans
        widths = np.maximum(self.spans.lengths + 2, CUE_LETTERS)
        padded = np.zeros(widths.sum(), np.uint64)
        char_hashes = mix64(spans.codes[concat_ranges(spans.starts, spans.lengths)])
        padded[concat_ranges(sizes_to_offsets(widths)[:-1] + 1, spans.lengths)] = (
            char_hashes
        )
        counts = widths - CUE_LETTERS + 1
        ngram_hashes = hash_windows(padded, CUE_LETTERS)[
            concat_ranges(sizes_to_offsets(widths)[:-1], counts)
        ]
        buckets = (ngram_hashes >> 64 - _CUE_BITS).astype(np.intp)
        toxic_counts, clean_counts = self._text_counts
        prior = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
        bucket_llr = _log_likelihood_ratio(
            *(
                np.bincount(buckets, np.repeat(freq, counts))
                for freq in (toxic_counts, clean_counts)
            ),
            prior,
        )
        return np.maximum(
            reduce_rows(np.maximum, bucket_llr[buckets], counts),
            _log_likelihood_ratio(toxic_counts, clean_counts, prior),
        )

    def worst_spans(
        self, span_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Label the sentences and select the highest-scoring span to represent each.

        Returns the toxic span IDs (most frequent first), their sentence counts, and the top-scoring clean span IDs.
        """
        # A span that occurs in at least as many clean texts as toxic ones cannot explain a toxic label.
        toxic_counts, clean_counts = self._text_counts
        is_excluded = (
            np.repeat(self.in_toxic_text, self.sizes)
            & (clean_counts >= toxic_counts)[self.members]
        )
        masked_scores = np.where(is_excluded, -np.inf, span_scores[self.members])
        top_indices = argmax_per_row(masked_scores, self.sizes)
        is_toxic = masked_scores[top_indices] > 0
        is_toxic[
            argmax_per_row(masked_scores[top_indices], find_runs(self.texts)[1])
        ] = True
        toxic_ids, counts = distinct(
            self.members[
                top_indices[is_toxic & self.in_toxic_text & ~is_excluded[top_indices]]
            ]
        )
        clean_ids = np.setdiff1d(
            self.members[top_indices[~self.in_toxic_text]], toxic_ids
        )
        by_count = np.argsort(-counts, kind="stable")
        by_score = np.argsort(-span_scores[clean_ids], kind="stable")
        return (
            toxic_ids[by_count],
            counts[by_count],
            clean_ids[by_score[:CLEAN_SPANS_PER_FIT]],
        )


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Return the log-likelihood ratio of occurring almost only in toxic texts versus at the base rate ``prior``."""
    noise_rate = 0.02 * (1 - prior)
    return toxic_counts * np.log((1 - noise_rate) / prior) + clean_counts * np.log(
        noise_rate / (1 - prior)
    )


def _fit_platt_scaling(
    margins: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit Platt scaling with positive slopes. Label smoothing keeps the parameters finite on separable data."""
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    margins = np.clip(margins, *MARGINS)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        slopes = np.exp(parameters[:-1])
        log_odds = margins @ slopes + parameters[-1]
        errors = sigmoid(log_odds) - targets
        loss = (
            np.logaddexp(0, log_odds).sum() - targets @ log_odds + slopes @ slopes / 2
        )
        return loss, np.append(slopes * (errors @ margins + slopes), errors.sum())

    parameters = minimise(objective, np.zeros(TOP_K_WORDS + 1))
    return np.exp(parameters[:-1]), float(parameters[-1])
