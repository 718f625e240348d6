"""Size-bounded sampling of labelled rows. Models are fitted only on these samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    lit,
    octet_length,
    xxhash64,
)

from gradtrail.session import checkpoint

MAX_SAMPLE_BYTES = 32 * 2**20


def sample_by_lowest_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the lowest values of the 64-bit ``hash_col``, sorted by hash.

    Rows are prefiltered by a hash threshold; otherwise every task would send its local top-k to a single task. The
    threshold is based on the number of distinct hashes, so duplicates do not reduce the sample size.
    """
    fraction = (2 * max_rows + 100) / max(
        df.agg(approx_count_distinct(hash_col)).first()[0], 1
    )
    candidates = (
        df.filter(hash_col < int((fraction - 0.5) * 2**64)) if fraction < 1 else df
    )
    return candidates.distinct().orderBy(hash_col).limit(max_rows)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` of ``labels`` (``doc_id``, ``label``) by hash and return their ``text`` and ``label``.

    Only the sampled labels are broadcast, so the texts are never shuffled. Null ids and labels are ignored. If an
    id has several labels, the maximum is used.
    """
    deduplicated = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = checkpoint(
        sample_by_lowest_hash(deduplicated, xxhash64("doc_id"), max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


def bounded_sample(
    df: DataFrame, text_col: str, max_rows: int, max_bytes: int = MAX_SAMPLE_BYTES
) -> pa.Table:
    """Collect up to ``max_rows`` distinct rows in hash order, with at most ``max_bytes`` of ``text_col`` in total.

    Texts are never truncated. Rows whose text is null or exceeds a quarter of ``max_bytes`` are skipped.
    """
    text_bytes = octet_length(text_col)
    row_hash = xxhash64(*df.columns)
    candidates = checkpoint(
        sample_by_lowest_hash(df, row_hash, max_rows).filter(
            text_bytes <= max_bytes // 4
        )
    )
    sizes = candidates.select(
        row_hash.alias("draw"), text_bytes.alias("size")
    ).toArrow()
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) <= max_bytes
    ]
    sample = candidates.filter(
        row_hash <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    ).toArrow()
    return sample.take(
        np.unique(selected_hashes, return_index=True)[1]
    ).combine_chunks()
