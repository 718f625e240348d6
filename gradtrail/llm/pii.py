"""Detect and redact personally identifiable information (PII) in text.

Masking an address is not enough if a rare surname or postcode that always co-occurs with it remains. Terms that
``disclosure`` flags as revealing are therefore also generalised or removed, even in documents without the entity.
The term table grows with the corpus, so it is joined. Only a bounded-size bitmap filter is broadcast to scan tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    signum,
    size,
    struct,
    unhex,
    when,
)

from gradtrail.llm import identifiers
from gradtrail.llm.arrays import to_list_array, to_struct_array
from gradtrail.llm.disclosure import (
    PROTECTED,
    SHARD_BYTES,
    DisclosurePolicy,
    PolicyScanner,
    find_revealing_terms,
)
from gradtrail.llm.shards import make_sharded_udf, to_python_strings, share
from gradtrail.llm.terms import TermBitmapFilter, Terms
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.session import write_and_reread

TERM = "term"

# Spans with the same start are listed in this order.
KINDS = (*identifiers.KINDS, PROTECTED, TERM)

REDACTION_PLACEHOLDER = "[REMOVED]"

_SCAN_RESULT_SCHEMA = """struct<
    mentions: array<struct<start: long, end: long, kind: string, replacement: string>>,
    suspects: array<struct<start: long, end: long, ladder: array<string>>>>"""


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy | None = None
) -> DataFrame:
    """Return one row per row of ``docs``, with its ``doc_id`` and the ``spans`` of its ``text`` to redact.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` from ``KINDS``, and a ``replacement``.
    Spans are ordered by start and then by kind. An entity is replaced by its kind, e.g. ``[EMAIL]``. A term that is
    revealing, or has a revealing generalisation, is generalised one level above the highest revealing level, e.g.
    ``[606**]``, or becomes ``[REMOVED]`` if there is no such level. Disclosure equal to the policy's limit is allowed.

    Null or empty text has no spans, and long texts are not truncated. Ids may be null or duplicated. Duplicate rows
    get the same spans; each counts as a document, and together they count as one context. Other columns are ignored,
    and empty input produces no rows. The texts are scanned three times and never shuffled.
    """
    return _find_spans(docs, col("doc_id"), policy or DisclosurePolicy()).toDF(
        "doc_id", "spans"
    )


def sanitise(docs: DataFrame, policy: DisclosurePolicy | None = None) -> DataFrame:
    """Return ``docs`` with the spans from ``find_personal_data`` replaced in ``text`` and all else unchanged.

    Overlapping spans are merged and use the first span's replacement. Null text stays null.
    """
    digest = unhex(sha2("text", 256))
    spans_df = (
        _find_spans(docs, digest, policy or DisclosurePolicy())
        .filter(size("spans") > 0)
        .distinct()
    )
    joined_df = docs.select(digest.alias("key"), struct("*").alias("row")).join(
        broadcast_if_small(spans_df), "key", "left"
    )
    redacted_text = make_sharded_udf(_redact_shard, "string")(
        when(isnotnull("spans"), col("row.text")), "spans"
    )
    return joined_df.select(
        col("row").withField("text", coalesce(redacted_text, "row.text")).alias("row")
    ).select("row.*")


def _find_spans(docs: DataFrame, key: Column, policy: DisclosurePolicy) -> DataFrame:
    revealing_terms_df = find_revealing_terms(docs, policy).select("term")
    broadcast_state = share(
        docs.sparkSession,
        (PolicyScanner(policy), TermBitmapFilter.of(revealing_terms_df)),
    )
    scan_udf = make_sharded_udf(
        lambda shard: _scan_shard(shard, *broadcast_state.value),
        _SCAN_RESULT_SCHEMA,
        SHARD_BYTES,
    )
    scanned_df = docs.select(key.alias("key"), scan_udf("text").alias("found"))
    scanned_df = write_and_reread(
        scanned_df.select(
            monotonically_increasing_id().alias("row_no"), "key", "found.*"
        )
    )

    levels_df = scanned_df.select("row_no", inline("suspects")).select(
        "*", posexplode("ladder").alias("rung", "term")
    )
    grouped_matches = levels_df.join(
        broadcast_if_small(revealing_terms_df), "term", "semi"
    ).groupBy("row_no", "start", "end", "ladder")
    generalisation = concat(lit("["), get("ladder", F.max("rung") + 1), lit("]"))
    replacements_df = grouped_matches.agg(
        lit(TERM).alias("kind"),
        coalesce(generalisation, lit(REDACTION_PLACEHOLDER)).alias("replacement"),
    )
    span = struct("start", "end", "kind", "replacement")
    term_spans_df = replacements_df.groupBy("row_no").agg(
        collect_list(span).alias("terms")
    )

    # Terms never share a start offset with mentions, so a stable sort preserves the mentions' ordering by kind.
    merged_spans = array_sort(
        concat("mentions", "terms"), lambda a, b: signum(a.start - b.start).cast("int")
    )
    return scanned_df.join(term_spans_df, "row_no", "left").select(
        "key", coalesce(merged_spans, "mentions").alias("spans")
    )


def _scan_shard(
    shard: pa.Array, scanner: PolicyScanner, term_filter: TermBitmapFilter
) -> pa.StructArray:
    """Return the entity mentions and candidate revealing terms for each text."""
    texts = to_python_strings(shard)
    mentions = [
        sorted(scanner.mentions(text), key=lambda m: (m.start, KINDS.index(m.kind)))
        for text in texts
    ]
    mention_spans = [
        [
            (start, end, kind, f"[{kind.upper()}]")
            for start, end, kind, _ in text_mentions
        ]
        for text_mentions in mentions
    ]
    span_type = pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "replacement": pa.string(),
        }
    )

    terms = Terms.split(texts, mentions)
    term_indices, hierarchy_indices, hierarchies = scanner.sift(terms, term_filter)
    text_indices = terms.texts_of(term_indices)
    starts, ends = (
        bounds[term_indices] - terms.offsets[text_indices]
        for bounds in (terms.starts, terms.stops)
    )
    candidates = to_struct_array(
        start=starts, end=ends, ladder=hierarchies.take(hierarchy_indices)
    )
    candidate_counts = np.bincount(text_indices, minlength=len(texts))
    return to_struct_array(
        mentions=pa.array(mention_spans, pa.list_(span_type)),
        suspects=to_list_array(candidates, candidate_counts),
    )


def _redact_shard(shard: pa.Array, spans: pa.Array) -> pa.Array:
    def redact_text(text: str, text_spans: list[dict]) -> str:
        pieces, offset = [], 0
        for span in text_spans:
            if span["start"] >= offset:
                pieces += text[offset : span["start"]], span["replacement"]
            offset = max(offset, span["end"])
        return "".join([*pieces, text[offset:]])

    texts_with_spans = zip(to_python_strings(shard), spans.to_pylist(), strict=True)
    return pa.array(
        [
            redact_text(text, text_spans) if text_spans else None
            for text, text_spans in texts_with_spans
        ],
        pa.string(),
    )
