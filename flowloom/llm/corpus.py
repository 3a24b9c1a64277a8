"""Table readers, settings and models shared by the corpus queries and pipeline.

A corpus is a directory of Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from flowloom.llm.language import LanguageModel, train_language_model
from flowloom.llm.quality import QualityModel, train_quality_model
from flowloom.llm.toxicity import Lexicon, train_lexicon
from flowloom.operators.scaling import LookupTable
from flowloom.sources.storage import escape_glob

TOXICITY_THRESHOLD = 0.7
NEAR_DEDUP_PARAMS = {"shingle_words": 4, "max_distance": 4}
DECONTAMINATION_PARAMS = {"window": 13, "words_per_hit": 20}
SOURCE_WEIGHTS = (5, 2, 1)
MIX_PARAMS = {"budget_share": 1.5, "max_repeats": 2}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents excluded from training for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _load_labelled_texts(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load training texts with a non-null ``label_col``, taking the maximum if a document has multiple labels."""
    train_labels_df = read(spark, data_dir, "labels").filter(
        ~is_held_out() & col(label_col).isNotNull()
    )
    label_lookup = LookupTable.of(
        train_labels_df.groupBy("doc_id").agg(F.max(label_col).alias(label_col))
    )
    return label_lookup.join_to(
        read(spark, data_dir, "documents").select("doc_id", "text"), ["doc_id"]
    )


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language identification model on the ``lang`` labels of the training split."""
    return train_language_model(
        read(spark, data_dir, "documents").filter(~is_held_out())
    )


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the ``toxic`` labels of the training split."""
    return train_lexicon(_load_labelled_texts(spark, data_dir, "toxic"))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the ``quality`` labels of the training split."""
    return train_quality_model(_load_labelled_texts(spark, data_dir, "quality"))
