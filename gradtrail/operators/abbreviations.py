"""Dictionary encoding to reduce the shuffle size of frequently repeated strings, such as college descriptions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    isnull,
    monotonically_increasing_id,
    octet_length,
    when,
)

from gradtrail.session import checkpoint

# Together these limit the size of the broadcast dictionary.
MAX_ABBREVIATIONS = 20_000
MAX_ENCODED_BYTES = 500

DICTIONARY_ID_COLUMN = "_abbreviation"


def shuffle_dictionary_encoded(
    rows: DataFrame,
    texts: Sequence[str],
    shuffle: Callable[[DataFrame], DataFrame],
    sample_fraction: float,
) -> DataFrame:
    """Return ``shuffle(rows)``, dictionary-encoding the ``texts`` columns for the shuffle and decoding them after.

    The dictionary holds the most frequent value combinations in a sample of ``rows``, which should be cheap to read.
    All other combinations are shuffled unencoded.
    """
    sample_df = rows.select(*texts).sample(sample_fraction, seed=0)
    sample_df = sample_df.filter(
        octet_length(concat_ws("", *texts)) <= MAX_ENCODED_BYTES
    )
    most_frequent_df = (
        sample_df.groupBy(*texts)
        .count()
        .orderBy(desc("count"))
        .limit(MAX_ABBREVIATIONS)
    )
    aliases = {name: f"_spelled_{name}" for name in texts}
    dictionary_df = most_frequent_df.select(monotonically_increasing_id(), *texts).toDF(
        DICTIONARY_ID_COLUMN, *aliases.values()
    )
    lookup_df = broadcast(checkpoint(dictionary_df))

    joined_df = rows.join(
        lookup_df,
        [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()],
        "left",
    )
    encoded_df = joined_df.withColumns(
        {name: when(isnull(DICTIONARY_ID_COLUMN), col(name)) for name in texts}
    )
    shuffled_df = shuffle(encoded_df.select(*rows.columns, DICTIONARY_ID_COLUMN)).join(
        lookup_df, DICTIONARY_ID_COLUMN, "left"
    )
    return shuffled_df.withColumns(
        {name: coalesce(name, alias) for name, alias in aliases.items()}
    ).select(*rows.columns)
