"""Test that the corpus pipeline filters injected bad records and preserves clean ones. All texts are synthetic."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from flowloom.cli import discover_queries
from flowloom.llm import corpus, queries
from tests.llm.support import (
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows

PASSAGE = generate_text("passage", 20)
CLEAN_DOCS = [
    (n, generate_text(n, 400), "xa", f"source {n % 4}") for n in range(40)
] + [(n, generate_text(n, 400, "sch ür ach ei tz"), "xb", None) for n in range(40, 60)]
TOXIC_DOCS = [
    (n, generate_text(n, 100) + " you idiot, you m0ron" * 2, "xa", "source 0")
    for n in range(100, 112)
]
LABELS = [(row[0], row[0] % 2, 0) for row in CLEAN_DOCS] + [
    (row[0], 1, 1) for row in TOXIC_DOCS[:9]
]


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    long_text = f"{generate_text('long', 3000)} " * 100
    dropped_by_stage = {
        "language_id": [
            (200, None, "xa", "source 0"),
            (201, "", None, None),
            (202, "12 34 !", "xa", "source 1"),
        ],
        "toxicity": TOXIC_DOCS,
        "simhash_near_dedup": [
            (300, CLEAN_DOCS[0][1].upper(), "xa", "source 1"),
            (301, long_text + "ka", None, None),
            CLEAN_DOCS[1],
        ],
        "benchmark_decontamination": [
            (400, f"{generate_text(400, 100)} {PASSAGE}", "xa", "source 2")
        ],
    }
    low_overlap_doc = (70, f"{generate_text(70, 900)} {PASSAGE}", "xa", "source 2")
    remaining = sum(
        dropped_by_stage.values(),
        [
            *CLEAN_DOCS,
            low_overlap_doc,
            (71, long_text, "xa", "source 3"),
            (None, generate_text(72, 50), None, None),
        ],
    )
    corpus_dir = write_corpus(
        tmp_path, documents=remaining, labels=LABELS, benchmark=[(1, PASSAGE)]
    )
    docs_df = with_conflicting_columns(table(spark, "documents", remaining))
    expected_dtypes = docs_df.dtypes

    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        for row in dropped_by_stage[name]:
            remaining.remove(row)
        assert docs_df.dtypes == expected_dtypes
        assert_same_rows(
            docs_df.select("doc_id", "score"),
            [dict(doc_id=row[0], score="mine") for row in remaining],
        )

    texts = dict(docs_df.select("doc_id", "text").collect())
    assert texts == {row[0]: row[1].replace(PASSAGE, "\n") for row in remaining}
    output_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert all(row.text == texts[row.doc_id] for row in output_rows) and {
        row.copy_no for row in output_rows
    } == {1, 2}


def test_empty_tables_return_empty_results(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    all_queries = [*discover_queries([queries]).values(), corpus_pipeline.run]
    with ThreadPoolExecutor() as pool:
        assert (
            list(
                pool.map(lambda query: query(spark, corpus_dir).collect(), all_queries)
            )
            == [[]] * 11
        )


@pytest.mark.parametrize(
    "train, learned",
    [
        (
            corpus.language_model,
            lambda model: (
                model.languages,
                model.idf.tobytes(),
                model.weights.tobytes(),
            ),
        ),
        (corpus.toxicity_lexicon, lambda lexicon: lexicon),
        (corpus.quality_model, lambda model: model.weights.tobytes()),
    ],
    ids=["language", "toxicity", "quality"],
)
def test_held_out_documents_do_not_leak_into_training(
    spark, tmp_path_factory, train, learned
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    docs = CLEAN_DOCS + TOXIC_DOCS
    modified_docs = [
        (row[0], "something else", "xz") if is_held_out(row[0]) else row for row in docs
    ]
    modified_labels = [
        (row[0], 1 - row[1], 1 - row[2]) if is_held_out(row[0]) else row
        for row in LABELS
    ]
    corpus_dirs = [
        write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
        )
        for documents, labels in ((docs, LABELS), (modified_docs, modified_labels))
    ]
    with ThreadPoolExecutor() as pool:
        baseline_params, modified_params = pool.map(
            lambda corpus_dir: learned(train(spark, corpus_dir)), corpus_dirs
        )
    assert baseline_params == modified_params
