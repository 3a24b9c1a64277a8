"""Test language identification components against reference results, and check held-out accuracy."""

from collections import Counter

import numpy as np
import pytest

from flowloom.llm import learning, queries
from flowloom.llm.language import (
    Ftrl,
    fit_temperature,
    identify_languages,
    compute_idf,
    filter_by_language,
    softmax,
    tf_idf,
    train_language_model,
)
from flowloom.llm.learning import sample_stratified, count_ngrams
from tests.llm.support import (
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import data_dir, read_table, collect_rows

SYLLABLES = {"xa": "ka lo mi ne su", "xb": "sch ür ach ei tz", "xc": "да по жи ли ну"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 30, syllables), lang)
        for n in range(12)
        for lang, syllables in SYLLABLES.items()
    ]
    edge_cases = [
        (90, None, "xa"),
        (91, "", "xb"),
        (92, "123 !", "digits"),
        (93, generate_text(0, 9), None),
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(table(spark, "documents", rows + edge_cases))
    )


def test_ngram_counts_are_independent_of_window_size(monkeypatch):
    symbols = np.random.default_rng(0).integers(1, 5, 500, np.uint32)
    expected_counts = Counter(
        tuple(symbols[start : start + n]) for n in (1, 2, 3) for start in range(501 - n)
    )
    features, counts = count_ngrams(symbols, 3, 18)
    assert sorted(counts) == sorted(expected_counts.values())
    monkeypatch.setattr(learning, "WINDOW_SYMBOLS", 83)
    np.testing.assert_equal(count_ngrams(symbols, 3, 18), (features, counts))


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    examples_df = spark.range(3000).selectExpr(
        "lpad(id, 10, 'x') AS text", "IF(id < 20, 'rare', 'common') AS label"
    )
    sample = sorted(sample_stratified(examples_df, 100, 10**6).collect())
    assert 40 < len(sample) <= 100 and sum(row.label == "rare" for row in sample) == 20
    assert (
        sorted(sample_stratified(examples_df.repartition(3), 100, 305).collect())
        == sample[:30]
    )


def test_document_frequencies_cover_all_texts(spark):
    idf = compute_idf(make_documents(spark, ["a a a", "a b", "a", None]).repartition(3))
    assert set(np.round(5 / np.exp(idf - 1) - 1)) == {0, 1, 3}
    assert np.linalg.norm(tf_idf(b"a b b", idf)[1]) == pytest.approx(1)


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    classes = rng.integers(0, 3, 600)
    vectors = [
        (np.array([label, rng.integers(3, 200)]), np.array([0.8, 0.6]))
        for label in classes
    ]
    weights = Ftrl(l1=1.0).fit(vectors, classes, (200, 3))
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()
    assert Ftrl(l1=0.0).fit(vectors, classes, (200, 3))[3:].any()


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    logits = 6 * rng.normal(size=(5000, 3))
    classes = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits / 3)]
    )
    assert fit_temperature(logits, classes) == pytest.approx(3, rel=0.1)


def test_language_identification_handles_edge_cases(spark, model):
    # The long text starts in one language, then switches to its dominant language.
    long_text = (
        generate_text(1, 5_000, SYLLABLES["xa"])
        + f" {generate_text(2, 1_000, SYLLABLES['xb'])}" * 200
    )
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 — ½ ☃", "und"),
        (long_text, "xb"),
        *[("ДАПО ЖИЛИ", "xc")] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [text for text, _ in cases])
    )
    rows = (
        identify_languages(docs_df, model)
        .orderBy("doc_id")
        .select("lang_pred", "score")
        .collect()
    )
    assert [row.lang_pred for row in rows] == [lang for _, lang in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 < row.score <= 1
        for row in rows
    )
    assert (
        filter_by_language(docs_df, model, ["xc"]).collect()
        == docs_df.filter("doc_id > 3").collect()
    )


def test_model_without_labeled_examples_predicts_undetermined(spark):
    docs_df = make_documents(spark, ["words", "1"])
    empty_model = train_language_model(docs_df)
    assert {
        row.lang_pred for row in identify_languages(docs_df, empty_model).collect()
    } == {"und"}
    assert [row.text for row in filter_by_language(docs_df, empty_model).collect()] == [
        "words"
    ]


def test_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_table(data_dir(), "documents")}
    rows = collect_rows(queries.document_languages(spark, data_dir()))
    assert len(rows) == len(labels)
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )
