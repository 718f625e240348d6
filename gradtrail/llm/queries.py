"""Queries that run the corpus operators with their production parameters on the tables in a folder."""

from __future__ import annotations

import os
from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from gradtrail.llm import (
    bpe,
    decontamination,
    jaccard,
    main_text,
    neighbours,
    pii,
    quality,
    substrings,
    toxicity,
    urls,
    warc,
)
from gradtrail.llm.identifiers import KINDS as IDENTIFIER_KINDS
from gradtrail.llm.sampling import sample_labelled_texts
from gradtrail.llm.urls import ALLOW, BLOCK, Rule
from gradtrail.session import make_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Vectors whose id is a multiple of this are used as nearest-neighbour queries.
QUERY_STRIDE = 50

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
NUM_LABELLED_URLS = 2_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that reproduces the named query on the same tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def is_held_out() -> Column:
    """Return a predicate for the one third of documents held out for classifier evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def fit_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on labelled documents that are not held out."""
    labels = (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", col("toxic").alias("label"))
    )
    return toxicity.ToxicityModel.fit(
        sample_labelled_texts(
            read_table(spark, folder, "documents"), labels, toxicity.MAX_TRAINING_ROWS
        )
    )


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer(
        spark,
        bpe.read_ranks(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
        ),
    )


def page_main_texts(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate.

    ``model`` is the path of a saved labeller. If omitted, a labeller is first fitted on these pages.
    """
    pages = read_table(spark, folder, "pages")
    labeller = (
        main_text.BlockLabeller.load(spark, model)
        if model
        else main_text.BlockLabeller.bootstrap(pages)
    )
    return main_text.extract_main_text(pages, labeller).select(
        "page_id", "url", "text", "n_chars"
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    round_trips = read_table(spark, folder, "documents").select(
        "doc_id", load_tokenizer(spark).round_trip("text").alias("trip")
    )
    return round_trips.select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("trip.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its connected component of near-duplicates."""
    return jaccard.near_duplicate_components(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = toxicity.score_toxicity(
        read_table(spark, folder, "documents"), fit_toxicity(spark, folder)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that duplicate a passage of an earlier document, and hash the remaining words."""
    normalised_text = trim(regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    deduplicated = substrings.remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalised_text, lit("")), 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new content-addressed archive and return metadata of the reconstructed WARC records."""
    archive = warc.ContentArchive(spark, make_scratch_path(spark, "archive"))
    archive.add(
        warc.build_warc_records(read_table(spark, folder, "pages"), datetime.now(UTC))
    )
    return archive.records().select(
        warc.extract_header_field("record", "Page-ID").cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        warc.extract_header_field("record", "WARC-Type").alias("record_type"),
        warc.extract_header_field("record", "Refers-To-Page-ID")
        .cast("long")
        .alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth id, find the five nearest neighbours among all vectors by cosine similarity."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def quality_grades(docs: DataFrame, ratings: DataFrame, min_grade: int) -> DataFrame:
    """Return each document's expected grade, its probability of at least ``min_grade``, and its ``keep`` flag.

    ``ratings`` has the columns ``doc_id`` and ``label`` (the grade). Held-out ratings are excluded from training.
    """
    model = quality.QualityModel.fit(
        sample_labelled_texts(
            docs, ratings.filter(~is_held_out()), quality.MAX_TRAINING_ROWS
        )
    )
    graded = quality.grade_documents(docs, model, min_grade=min_grade)
    return graded.select("doc_id", "keep", "expected_grade", "tail_probability")


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page by the longest matching rule, falling back to a model fitted on ``url`` and ``blocked``."""
    model = urls.UrlModel.fit(labelled_urls, NUM_LABELLED_URLS)
    return urls.classify_urls(pages, model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarise the matching items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document identifier counts by kind, a digest of their spans, and all spans with sensitive terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
