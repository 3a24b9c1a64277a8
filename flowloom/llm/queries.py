"""Predefined queries over a corpus folder. Each takes ``(spark, data_dir)`` and runs one operator on a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    lower,
    lpad,
    sha2,
    size,
)

from flowloom.llm import corpus
from flowloom.llm.decontamination import find_contamination
from flowloom.llm.language import identify_languages
from flowloom.llm.licenses import scan_licenses
from flowloom.llm.mixing import plan_mix, assign_cyclic_weights
from flowloom.llm.neighbours import NeighbourIndex
from flowloom.llm.quality import score_quality
from flowloom.llm.simhash import find_near_duplicate_groups
from flowloom.llm.toxicity import score_toxicity
from flowloom.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from flowloom.llm.warc import list_records, read_chunks, write_archives
from flowloom.sources.storage import create_scratch_dir

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Phrases whose exact match counts and positions appear in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = corpus.read(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings, k=5).search(
        embeddings.filter("vec_id % 50 = 0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    identified = identify_languages(
        corpus.read(spark, data_dir, "documents"),
        corpus.language_model(spark, data_dir),
    )
    return identified.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host as written, its path, the longest matching rule, and the verdict."""
    rules = spark.createDataFrame(list(URL_RULES), RULE_SCHEMA)
    return apply_url_rules(
        corpus.read(spark, data_dir, "pages"), rules, bare_hosts=False
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        corpus.read(spark, data_dir, "documents"), **corpus.NEAR_DEDUP_PARAMS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the terms that contribute to it."""
    lexicon = corpus.toxicity_lexicon(spark, data_dir)
    scored = score_toxicity(
        corpus.read(spark, data_dir, "documents"), lexicon, corpus.TOXICITY_THRESHOLD
    )
    terms = array_join("terms", ",").alias("terms")
    return scored.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", "predicted", terms
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes when sources are mixed to their target weights."""
    documents = corpus.read(spark, data_dir, "documents")
    plan = plan_mix(
        documents,
        assign_cyclic_weights(documents, corpus.SOURCE_WEIGHTS),
        **corpus.MIX_PARAMS,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read back and list the records."""
    folder = create_scratch_dir(spark, "archives")
    write_archives(corpus.read(spark, data_dir, "pages"), folder, min_revisit_bytes=0)
    records = list_records(read_chunks(spark, folder))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labelled documents."""
    scored = score_quality(
        corpus.read(spark, data_dir, "documents"), corpus.quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching benchmark items."""
    documents, benchmark = (
        corpus.read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(
        documents, benchmark, **corpus.DECONTAMINATION_PARAMS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of exact base phrase matches."""
    scanned = scan_licenses(corpus.read(spark, data_dir, "documents"))
    base_matches = F.filter(
        "notices",
        lambda notice: (notice.edits == 0) & notice.phrase.isin(*BASE_PHRASES),
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )
