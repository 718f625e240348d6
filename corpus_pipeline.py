"""Corpus pipeline: toxicity filtering, near-duplicate removal, substring deduplication, decontamination, tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the ``documents``, ``labels`` and
``benchmark`` tables. All stages but the last preserve the input schema, including extra columns with any
name. In every stage, null or empty text passes through, long text is never truncated, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct, when

from gradtrail.llm import decontamination, jaccard, substrings, toxicity
from gradtrail.llm.queries import fit_toxicity, load_tokenizer, read_table
from gradtrail.session import scratch_tables, write_and_reread


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Duplicate rows are all kept or all dropped.

    No columns are added, so an existing ``score`` column is preserved.
    """
    return toxicity.drop_toxic(docs, fit_toxicity(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and deduplicate identical rows. Rows with a null id are kept.

    The 0.8 similarity threshold is inclusive. No columns are added, so an existing ``component_id`` is preserved.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and recompute ``n_chars`` for modified rows.

    Documents that lose all their words are dropped. Rows with null or equal ids are not deduplicated against each other.
    No columns are added, so existing ``n_words`` and ``n_removed`` columns are preserved.
    """
    deduped_df = substrings.remove_repeats(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updated_row = deduped_df.row.withField("text", deduped_df.text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(deduped_df.text).cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(
        when(deduped_df.n_removed > 0, updated_row)
        .otherwise(deduped_df.row)
        .alias("row")
    ).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Duplicate rows are all kept or all dropped. No columns are added, so an existing ``item_ids`` column is preserved.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``token_ids`` and ``n_tokens`` columns. Null text produces no tokens."""
    return load_tokenizer(spark).tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_and_reread(final_stage(spark, docs, sf_dir))
