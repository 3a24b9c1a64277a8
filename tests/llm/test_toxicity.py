"""Test text normalization, term matching and toxicity lexicon training. Abusive and obfuscated texts are synthetic."""

import itertools
import math
import random

import numpy as np
import pytest

from flowloom.llm import queries
from flowloom.llm.folding import normalize_text
from flowloom.llm.toxicity import (
    STARTER_LEXICON,
    Lexicon,
    TermMatcher,
    drop_toxic,
    score_toxicity,
    train_lexicon,
)
from tests.llm.support import make_documents, generate_text, with_conflicting_columns
from tests.support import data_dir, read_table, collect_rows


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("ID10T!!!", "idiot"),
        ("іdіоt", "idiot"),
        ("ｉｄ\u200bｉｏｔ", "idiot"),
        ("«id!ot»$$$", "idiot"),
        ("1o53r", "loser"),
        ("$tup1d a$$hole", "stupid asshole"),
        ("ΜΟRΟΝ", "moron"),
        ("ÄRGER", "ärger"),
    ],
)
def test_obfuscated_text_normalizes_to_plain_form(disguised, plain):
    assert normalize_text(disguised.encode()) == normalize_text(plain.encode())


@pytest.mark.parametrize("harmless, rude", [("room 455", "room ass"), ("año", "ano")])
def test_numbers_and_accents_are_not_treated_as_obfuscation(harmless, rude):
    assert normalize_text(harmless.encode()) != normalize_text(rude.encode())


def test_term_densities_match_brute_force():
    terms = ["ab", "a*", "b ab", "c"]
    exceptions = ["c ab c", "b c*"]
    matcher = TermMatcher(terms, exceptions)
    rng = random.Random(0)

    def find_spans(phrase, words):
        size = len(phrase.split())
        windows = (
            (start, " ".join(words[start : start + size]))
            for start in range(len(words) - size + 1)
        )
        is_match = (
            (lambda text: text.startswith(phrase[:-1]))
            if phrase.endswith("*")
            else phrase.__eq__
        )
        return [(start, start + size) for start, text in windows if is_match(text)]

    for _ in range(300):
        words = rng.choices(["a", "ab", "abc", "b", "c", "cab"], k=rng.randint(0, 12))
        exception_spans = [
            span for phrase in exceptions for span in find_spans(phrase, words)
        ]
        counts = [
            sum(
                not any(low <= start and end <= high for low, high in exception_spans)
                for start, end in find_spans(term, words)
            )
            for term in terms
        ]
        expected = {
            term_index: 100 * count / (len(words) + 50)
            for term_index, count in enumerate(counts)
            if count
        }
        assert matcher.densities(", ".join(words).encode()) == pytest.approx(expected)


def test_scores_reflect_term_density_over_full_text(spark):
    clean_text = generate_text(0, 1000) + " "
    cases = [
        (None, 0),
        ("", 0),
        ("you 1d1ot", 1),
        ("you 1d1ot", 1),
        ("an idiot-proof trash can", 0),
        (clean_text + "idiot", 0),
        (clean_text * 200 + "moron " * 20_000, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [text for text, _ in cases])
    )
    rows = score_toxicity(docs_df).orderBy("doc_id").drop("text").collect()
    assert [row.predicted for row in rows] == [expected for _, expected in cases]
    assert rows[2].terms == ["idiot*"] and rows[2].score == pytest.approx(
        1 / (1 + math.exp(4 - 3.5 * 100 / 52))
    )
    assert rows[0].score == rows[1].score == rows[4].score < rows[5].score
    assert (
        drop_toxic(docs_df).collect()
        == docs_df.filter("doc_id IN (0, 1, 4, 5)").collect()
    )
    assert drop_toxic(docs_df, Lexicon({})).count() == len(cases)


def test_training_learns_new_terms_and_ignores_benign_words_in_near_duplicates(spark):
    def make_toxic_text(seed):
        return generate_text(seed, 60) + "".join(
            f" zorg{suffix}" for suffix in random.Random(seed).choices("aeu", k=3)
        )

    benign_words = "quux wibble frob"
    rows = [(make_toxic_text(n), 1) for n in range(30)] + [
        (generate_text(n, 60), 0) for n in range(100, 300)
    ]
    rows += [(f"{make_toxic_text(0)} {benign_words} {n}", 1) for n in range(40)] + [
        (None, 1),
        ("", 0),
        ("x", None),
        ("x", 7),
    ]
    train_df = with_conflicting_columns(
        spark.createDataFrame(rows, "text string, toxic int")
    )
    texts = [
        generate_text(999, 60) + " zorgo zorgox zorgy",
        f"{generate_text(999, 60)} {benign_words}",
    ]
    scored_df = score_toxicity(make_documents(spark, texts), train_lexicon(train_df))
    assert [row.predicted for row in scored_df.collect()] == [1, 0]
    assert train_lexicon(train_df.filter("toxic = 0")) == STARTER_LEXICON


def _make_training_rows(insults):
    rows = [
        (f"{generate_text(n, 20)} {insult} {insult} {insult}", 1)
        for n, insult in enumerate(insults)
    ]
    return rows + [(generate_text(f"clean {n}", 200), 0) for n in range(1000)]


def _train_and_predict(spark, rows, texts, **options):
    lexicon = train_lexicon(
        spark.createDataFrame(rows, "text string, toxic int"), **options
    )
    return [
        row.predicted
        for row in score_toxicity(make_documents(spark, texts), lexicon)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.mark.parametrize("ending", ["", " reply {}"], ids=["copies", "near copies"])
def test_training_learns_terms_despite_many_duplicates_of_long_toxic_text(
    spark, ending
):
    benign_text = generate_text(0, 4000, "ba de fu go hy ja ke wo xu ze")
    rows = _make_training_rows(["zorg"] * 6 + ["vrask"] * 6)
    rows += [(f"{benign_text} zorg{ending.format(n)}", 1) for n in range(300)]
    texts = ["zorg zorg zorg", "vrask vrask vrask", benign_text[:600]]
    assert _train_and_predict(spark, rows, texts) == [1, 1, 0]


def test_terms_masked_by_loosely_similar_texts_are_learned_from_false_negatives(spark):
    words = generate_text(0, 400, "ba de fu go hy ja ke wo xu ze").split()
    rng = random.Random(0)
    rows = _make_training_rows(["vrask"] * 6) + [
        (f"{generate_text(n, 200)} vrask", 0) for n in range(100, 103)
    ]
    rows += [(" ".join(rng.sample(words, 350)) + " idiot" * 20, 1) for _ in range(300)]
    assert _train_and_predict(
        spark, rows, ["vrask vrask vrask", generate_text(999, 60)]
    ) == [1, 0]


def test_training_handles_thousands_of_predictive_terms(spark):
    insults = [
        "".join(letters) + "zorg" for letters in itertools.product("bcdfg", repeat=4)
    ]
    texts = [f"{insult} {insult} {insult}" for insult in insults]
    assert _train_and_predict(spark, _make_training_rows(insults * 4), texts) == [
        1
    ] * len(insults)


def test_duplicates_do_not_dominate_training_sample(spark):
    rows = _make_training_rows(["vrask"] * 6) + [("you idiot", 1)] * 20_000
    assert _train_and_predict(
        spark, rows, ["vrask vrask vrask", generate_text(999, 60)], max_sample_rows=100
    ) == [1, 0]


def test_held_out_accuracy(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table(data_dir("sf0.1"), "labels")
    }
    rows = collect_rows(queries.toxicity_scores(spark, data_dir("sf0.1")))
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    is_toxic, predicted = np.array(pairs, bool).T
    assert predicted[is_toxic].mean() >= 0.9 and is_toxic[predicted].mean() >= 0.95
