"""Measure how much corpus terms disclose about protected entities (Sánchez and Batet, "C-sanitized", 2016).

An entity *c* has information content IC(c) = -log p(c), of which a term *t* reveals PMI(c; t) = log p(c | t) / p(c).
The ratio PMI / IC is the term's *disclosure*: 1 if the term never occurs without the entity, and 0 if the two are
independent. All probabilities are relative document frequencies, computed exactly over the whole corpus.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    inline_outer,
    lit,
    log,
    struct,
    try_divide,
)

from gradtrail.llm.arrays import sizes_to_offsets, distinct, concat_ranges, reduce_rows
from gradtrail.llm.identifiers import Mention, find_identifiers
from gradtrail.llm.shards import (
    make_sharded_udf,
    to_python_strings,
    shard_slices,
    share,
)
from gradtrail.llm.terms import TermBitmapFilter, Terms, hash_terms, lower_case
from gradtrail.session import scratch_tables, write_and_reread

PROTECTED = "protected"

# The policy is broadcast, so the combined length of its names and taxonomy is capped.
MAX_POLICY_CHARACTERS = 2**24

# A number is generalised by masking all but this many leading digits, then progressively more of them.
UNMASKED_DIGITS = 4

# Hashing a shard's terms uses about 30 bytes of memory per character.
SHARD_BYTES = 2**19


@dataclass(frozen=True)
class DisclosurePolicy:
    """The entities to protect and the disclosure thresholds to apply.

    Entities are all e-mail addresses, IP addresses, card numbers and phone numbers, plus the ``protected`` names
    (case-insensitive). A term co-occurs with an entity if it is within ``window`` terms on either side of a mention.
    It is *revealing* if its disclosure of any entity exceeds ``max_disclosure``. A term that also occurs without the
    entity must co-occur with it in at least ``min_contexts`` distinct contexts, so that one passage and its duplicates
    cannot get a word redacted from other documents. ``broader`` maps a term to a more general one.
    """

    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    max_disclosure: float = 0.8
    min_contexts: int = 2
    window: int = 12


class PolicyScanner:
    """Extracts entity mentions, contexts and term counts from a shard of texts according to a policy."""

    def __init__(self, policy: DisclosurePolicy):
        if (
            sum(
                map(len, (*policy.protected, *policy.broader, *policy.broader.values()))
            )
            > MAX_POLICY_CHARACTERS
        ):
            raise ValueError("the policy is too large to be sent to every task")
        names = "|".join(
            map(
                re.escape, sorted(filter(None, policy.protected), key=len, reverse=True)
            )
        )
        self._names = (
            re.compile(rf"(?<!\w)(?:{names})(?!\w)", re.IGNORECASE) if names else None
        )
        self._broader = {
            lower_case(term): lower_case(parent)
            for term, parent in policy.broader.items()
        }
        self._narrow = np.sort(hash_terms(list(self._broader)))
        self._window = policy.window

    def mentions(self, text: str) -> list[Mention]:
        matches = self._names.finditer(text) if self._names else ()
        return find_identifiers(text) + [
            Mention(*match.span(), PROTECTED, lower_case(match[0])) for match in matches
        ]

    def ladder(self, term: str) -> list[str]:
        """Return a term's generalisation hierarchy, starting with the term: ``60614``, ``6061*``, ``606**``..."""
        levels = [term]
        while (parent := self._broader.get(levels[-1])) and parent not in levels:
            levels.append(parent)
        if len(levels) == 1 and term.isascii() and term.isdigit():
            levels += [
                term[:n].ljust(len(term), "*")
                for n in range(min(len(term) - 1, UNMASKED_DIGITS), 0, -1)
            ]
        return levels

    def contexts(self, shard: pa.Array) -> pa.Array:
        """Return each text's entities with the distinct terms around their mentions, including generalisations."""
        texts = to_python_strings(shard)
        mentions = [self.mentions(text) for text in texts]
        terms = Terms.split(
            [
                text if spans else ""
                for text, spans in zip(texts, mentions, strict=True)
            ],
            mentions,
        )

        def iter_contexts(text_idx: int) -> Iterator[tuple[str, list[str]]]:
            indices_by_entity, (first, stop) = (
                defaultdict(set),
                terms.firsts[text_idx : text_idx + 2],
            )
            for start, _, kind, value in mentions[text_idx]:
                position = np.searchsorted(
                    terms.starts, terms.offsets[text_idx] + start
                )
                context_window = range(
                    max(position - self._window, first),
                    min(position + self._window, stop),
                )
                indices_by_entity[f"{kind}:{value}"].update(context_window)
            for entity, term_idx in indices_by_entity.items():
                context_terms = set(terms.spelled(np.fromiter(term_idx, np.int64)))
                yield entity, sorted(
                    {level for term in context_terms for level in self.ladder(term)}
                )

        arrow_type = pa.list_(
            pa.struct({"entity": pa.string(), "terms": pa.list_(pa.string())})
        )
        return pa.array(
            [
                list(iter_contexts(i)) if spans else []
                for i, spans in enumerate(mentions)
            ],
            arrow_type,
        )

    def sift(
        self, terms: Terms, term_filter: TermBitmapFilter
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Select the terms that pass the filter at any level of their generalisation hierarchy.

        Return the term indices, the index of each term's hierarchy, and the list of hierarchies.
        """
        hashes = terms.hashes()
        is_candidate = term_filter.passes(hashes) | terms.start_with_digit()
        if len(self._narrow):
            is_candidate |= (
                self._narrow.take(np.searchsorted(self._narrow, hashes), mode="clip")
                == hashes
            )
        term_idx = np.flatnonzero(is_candidate)
        _, first_idx, hierarchy_idx = np.unique(
            hashes[term_idx], return_index=True, return_inverse=True
        )
        hierarchies = pa.array(
            map(self.ladder, terms.spelled(term_idx[first_idx])), pa.list_(pa.string())
        )
        level_mask = term_filter.passes(hash_terms(hierarchies.values.to_pylist()))
        term_mask = reduce_rows(
            np.logical_or, level_mask, hierarchies.value_lengths().to_numpy()
        )[hierarchy_idx]
        return term_idx[term_mask], hierarchy_idx[term_mask], hierarchies

    def document_counts(
        self, shard: pa.Array, term_filter: TermBitmapFilter
    ) -> pa.RecordBatch:
        """For each term that passes the filter, count the texts containing it or one of its narrower terms."""
        texts = to_python_strings(shard)
        terms = Terms.split(texts, map(self.mentions, texts))
        term_idx, hierarchy_idx, hierarchies = self.sift(terms, term_filter)
        hierarchy_idx, text_idx = np.divmod(
            distinct(hierarchy_idx * len(texts) + terms.texts_of(term_idx))[0],
            len(texts),
        )
        depths = hierarchies.value_lengths().to_numpy()
        levels = hierarchies.values.dictionary_encode()
        codes = levels.indices.to_numpy().astype(np.int64)[
            concat_ranges(
                sizes_to_offsets(depths)[hierarchy_idx], depths[hierarchy_idx]
            )
        ]
        unique_codes, counts = distinct(
            distinct(codes * len(texts) + np.repeat(text_idx, depths[hierarchy_idx]))[0]
            // len(texts)
        )
        return pa.record_batch(
            [levels.dictionary.take(unique_codes), counts], ["term", "term_docs"]
        )


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy | None = None
) -> DataFrame:
    """Return each revealing ``term`` with its maximum ``disclosure`` and the corresponding ``entity``.

    ``together``, ``entity_docs`` and ``term_docs`` count the documents with both, with the entity and with the term. A
    generalisation is counted wherever one of its narrower terms occurs. Ties go to the entity that sorts last. An
    entity present in every document carries no information, so no term reveals it. ``docs`` is scanned more than once.
    """
    policy = policy or DisclosurePolicy()
    spark = docs.sparkSession
    scanner = share(spark, PolicyScanner(policy))
    schema = "array<struct<entity: string, terms: array<string>>>"
    contexts_udf = make_sharded_udf(
        lambda shard: scanner.value.contexts(shard), schema, SHARD_BYTES
    )
    with scratch_tables(spark) as persist:
        doc_contexts = docs.select(inline_outer(contexts_udf("text"))).dropna(
            subset="entity"
        )
        contexts = persist(
            doc_contexts.groupBy("entity", "terms").agg(count("*").alias("docs"))
        )
        entities = persist(
            contexts.groupBy("entity").agg(F.sum("docs").alias("entity_docs"))
        )
        by_entity_term = contexts.withColumn("term", explode("terms")).groupBy(
            "entity", "term"
        )
        pairs = persist(
            by_entity_term.agg(
                F.sum("docs").alias("together"), count("*").alias("contexts")
            )
        )
        frequencies = persist(
            _count_document_frequencies(
                docs, scanner, TermBitmapFilter.of(pairs.select("term").distinct())
            )
        )

        information_content = log(lit(float(docs.count())) / col("entity_docs"))
        disclosure = 1 + try_divide(
            log(col("together") / col("term_docs")), information_content
        )
        # All three join inputs are materialised tables, so AQE can split the skewed partition of a hot term or entity.
        supported = pairs.join(frequencies, "term").filter(
            f"contexts >= {policy.min_contexts} OR together = term_docs"
        )
        scored = (
            persist(supported)
            .join(entities, "entity")
            .withColumn("disclosure", disclosure)
        )
        top_disclosure = F.max(
            struct("disclosure", "entity", "together", "entity_docs", "term_docs")
        )
        revealing = persist(scored.filter(col("disclosure") > policy.max_disclosure))
        return write_and_reread(
            revealing.groupBy("term")
            .agg(top_disclosure.alias("worst"))
            .select("term", "worst.*")
        )


def _count_document_frequencies(
    docs: DataFrame, scanner: Broadcast, candidates: TermBitmapFilter
) -> DataFrame:
    """Count the documents with each candidate term. A shard filters out most terms and emits one count per term."""
    term_filter = share(docs.sparkSession, candidates)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in shard_slices(batch["text"], SHARD_BYTES):
                yield scanner.value.document_counts(
                    batch["text"][shard], term_filter.value
                )

    counts = docs.select("text").mapInArrow(
        count_partition, "term string, term_docs long"
    )
    return counts.groupBy("term").agg(F.sum("term_docs").alias("term_docs"))
