"""Test the quality classifier's optimizer, edge-case handling and held-out accuracy."""

import numpy as np

from flowloom.llm import queries
from flowloom.llm.quality import (
    fit_hinge_loss,
    log_count_ratios,
    score_quality,
    train_quality_model,
)
from tests.llm.support import make_documents, generate_text, with_conflicting_columns
from tests.support import data_dir, read_table, collect_rows


def test_log_count_ratios():
    indicators = [
        np.array(features) for features in ([0, 1], [0], [0, 1], [0, 1], [0, 2], [0])
    ]
    ratios = log_count_ratios(indicators, np.array([True] * 4 + [False] * 2))
    np.testing.assert_allclose(
        ratios[:4], np.log([1, 1.25 / 0.5, 0.5 / 1, 1]), rtol=1e-6
    )


def test_coordinate_descent_minimizes_primal_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 3))
    labels = np.sign(points @ [1, -2, 0.5] + 0.5 + rng.normal(size=80))
    weights, bias = fit_hinge_loss(
        [(np.arange(3), point) for point in points], labels, 0.5, 1e-4, 5000
    )

    def objective(solution):
        return (
            solution @ solution / 2
            + 0.5
            * np.maximum(0, 1 - labels * (points @ solution[:3] + solution[3])).sum()
        )

    fitted = np.append(weights[:3], bias)
    assert all(
        objective(fitted) <= objective(fitted + delta) + 1e-3
        for delta in 0.03 * rng.normal(size=(500, 4))
    )


def test_handles_edge_cases_and_detects_repetition_of_unseen_words(spark):
    def repeat_words(text):
        return " ".join(word for word in text.split() for _ in range(9))

    rows = [(generate_text(n, 80), 1) for n in range(40)] + [
        (repeat_words(generate_text(n, 9)), 0) for n in range(20)
    ]
    train_df = spark.createDataFrame(
        rows + rows[:3] + [(None, 1), ("", 0), ("x", None)], "text string, quality int"
    )
    model = train_quality_model(with_conflicting_columns(train_df))
    texts = [
        None,
        "",
        generate_text(99, 80),
        generate_text(99, 80),
        f"{generate_text(98, 200)} " * 1500,
        repeat_words("never seen before"),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    scored = (
        score_quality(docs_df, model)
        .orderBy("doc_id")
        .select("score", "predicted")
        .collect()
    )
    assert [row.predicted for row in scored[2:]] == [1, 1, 1, 0]
    assert scored[0] == scored[1] and 0 < scored[0].score < 1 and scored[2] == scored[3]
    assert train_quality_model(train_df.filter("quality = 0")).score(b"any") < 0.5
    assert train_quality_model(train_df.limit(0)).score(b"any") == 0.5


def test_held_out_accuracy(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table(data_dir("sf0.1"), "labels")
    }
    rows = collect_rows(queries.quality_scores(spark, data_dir("sf0.1")))
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    is_high_quality, predicted = np.array(pairs, bool).T
    assert (
        predicted[is_high_quality].mean() >= 0.97
        and predicted[~is_high_quality].mean() <= 0.1
    )
