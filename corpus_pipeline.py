"""Build a training mix from a raw corpus: language and toxicity filtering, deduplication, decontamination, mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the corpus directory containing the training labels and the benchmark. Empty input produces empty
output, and columns outside the ``documents`` schema pass through regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from flowloom.llm import corpus
from flowloom.llm.decontamination import decontaminate
from flowloom.llm.language import filter_by_language
from flowloom.llm.mixing import mix_sources, assign_cyclic_weights
from flowloom.llm.simhash import drop_near_duplicates
from flowloom.llm.toxicity import drop_toxic
from flowloom.session import build_session
from flowloom.sources.storage import create_scratch_dir, scratch_scope
from flowloom.sources.tables import save_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose top language probability exceeds 0.5. Texts that are null or have no letters are dropped."""
    return filter_by_language(docs, corpus.language_model(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Rows are scored independently; null and empty texts are kept."""
    return drop_toxic(
        docs, corpus.toxicity_lexicon(spark, sf_dir), corpus.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, **corpus.NEAR_DEDUP_PARAMS)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest. Null and empty texts are kept."""
    return decontaminate(
        docs,
        corpus.read(spark, sf_dir, "benchmark"),
        **corpus.DECONTAMINATION_PARAMS,
        length="n_chars",
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering copies in ``copy_no``. Null is treated as a separate source."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, corpus.SOURCE_WEIGHTS), **corpus.MIX_PARAMS
    )


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and return the training mix.

    Each stage writes a new Parquet table at ``<output>/<stage>``, which the next stage reads.
    ``output`` defaults to a shared scratch directory.
    """
    docs = corpus.read(spark, sf_dir, "documents")
    output = output or create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            docs = save_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into a training mix."
    )
    parser.add_argument(
        "corpus",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    args = parser.parse_args()
    run(build_session(), args.corpus, args.output)


if __name__ == "__main__":
    main()
