"""Toxicity scoring with a weighted lexicon.

Texts are normalized, then a single Aho-Corasick automaton matches all terms and exception phrases.
Matches inside an exception phrase are ignored. The score is the logistic function of the weighted
matches per 100 words. A lexicon can be written by hand, or extended and reweighted from labelled
texts in any language. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, log, struct, xxhash64

from flowloom.llm.folding import normalize_text
from flowloom.llm.learning import sample_stratified, collect_sample, sigmoid
from flowloom.llm.simhash import find_near_duplicate_groups
from flowloom.llm.texts import map_texts, with_struct_fields
from flowloom.operators.scaling import LookupTable
from flowloom.sources.tables import materialize, materialize_with_metric

# Smoothing added to every word count, so that one mild term does not flag a very short text as toxic.
PADDING_WORDS = 50

# Mined terms are whole words and prefixes of these lengths. Prefixes also match unseen inflections.
STEM_LENGTHS = range(4, 9)
MIN_TOXIC_OCCURRENCES = 3
MIN_RATE_RATIO = 8


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. Each weight is the log-odds that one match per 100 words adds to ``bias``.

    Terms and exceptions match whole words; a trailing ``*`` makes the last word a prefix match.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


# Default English abusive terms, grouped by weight: attacks, plain insults, and words that are often harmless.
_STARTER_TERMS = {
    5.0: (
        "kill yourself",
        "go die",
        "fuck you",
        "fuck off",
        "piece of shit",
        "son of a bitch",
        "motherfuck*",
    ),
    3.5: (
        "asshole*",
        "bastard*",
        "bitch*",
        "cretin*",
        "dickhead*",
        "dumbass*",
        "idiot*",
        "imbecile*",
        "moron*",
    ),
    2.0: (
        "fuck*",
        "jerk",
        "loser",
        "losers",
        "scum*",
        "shit*",
        "shut up",
        "stupid",
        "worthless",
    ),
    1.0: (
        "clown",
        "disgusting",
        "dumb",
        "fool",
        "freak",
        "garbage",
        "hate you",
        "pathetic",
        "trash",
        "ugly",
    ),
}

# Harmless phrases that contain one of the terms above.
_STARTER_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb terminal*",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "losers bracket",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "trash cans",
    "ugly duckling",
)

STARTER_LEXICON = Lexicon(
    {term: weight for weight, terms in _STARTER_TERMS.items() for term in terms},
    _STARTER_EXCEPTIONS,
)


def _term_to_pattern(term: str) -> str:
    """Convert a term to the pattern that matches it in normalized text."""
    normalized = normalize_text(term.encode())
    return normalized.rstrip() if term.endswith("*") else normalized


class TermMatcher:
    """Matches terms in text. If several terms normalize to the same pattern, matches count towards the first."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self.automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *((None, exception) for exception in exceptions),
            *enumerate(terms),
        ]:
            pattern = _term_to_pattern(phrase)
            if pattern.strip() and pattern not in self.automaton:
                self.automaton.add_word(pattern, (len(pattern), term_id))
        self.automaton.make_automaton()

    def densities(self, data: bytes) -> dict[int, float]:
        """Return matches per 100 words, keyed by term index, excluding matches inside exception phrases."""
        text = normalize_text(data)
        matches = self.automaton.iter(text) if len(self.automaton) else ()
        counts, exception_end = Counter(), -1
        spans = (
            (end - length + 1, term_id is not None, end, term_id)
            for end, (length, term_id) in matches
        )
        for _, is_term, end, term_id in sorted(spans):
            if not is_term:
                exception_end = max(exception_end, text.index(" ", end))
            elif end > exception_end:
                counts[term_id] += 1
        length_norm = (text.count(" ") - 1 + PADDING_WORDS) / 100
        return {term_id: count / length_norm for term_id, count in counts.items()}


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = STARTER_LEXICON,
    threshold: float = 0.7,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1), the sorted matching ``terms``, and ``predicted`` (1 if ``score >= threshold``).

    Every row, including duplicates, is scored on its full text. Null and empty texts have no matches,
    so their score depends only on the bias. Existing columns with these three names are replaced, and
    empty input returns no rows.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    matcher = TermMatcher(terms, lexicon.exceptions)

    def score_text(data: bytes) -> tuple[float, list[str], int]:
        densities = matcher.densities(data)
        score = float(
            sigmoid(
                lexicon.bias
                + sum(
                    weights[term_id] * density for term_id, density in densities.items()
                )
            )
        )
        return (
            score,
            sorted(terms[term_id] for term_id in densities),
            int(score >= threshold),
        )

    return with_struct_fields(
        docs,
        map_texts(score_text, "score double, terms array<string>, predicted int", text),
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = STARTER_LEXICON,
    threshold: float = 0.7,
    text: str = "text",
) -> DataFrame:
    """Return rows scoring below ``threshold`` unchanged, even if their column names clash with the scoring output."""
    packed = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return (
        score_toxicity(packed, lexicon, threshold)
        .filter("predicted = 0")
        .select("row.*")
    )


def train_lexicon(
    docs: DataFrame,
    text: str = "text",
    label: str = "toxic",
    start: Lexicon = STARTER_LEXICON,
    max_sample_rows: int = 20_000,
    max_sample_bytes: int = 128 * 2**20,
) -> Lexicon:
    """Extend and reweight the ``start`` lexicon from texts labelled 1 (toxic) or 0; other labels are ignored.

    Discriminative words and stems are mined from all labelled texts. The weights are then fitted on a
    sample of distinct, non-empty examples, limited to ``max_sample_rows`` and ``max_sample_bytes`` in
    total. Fitting drops terms that merely co-occur with toxic terms. In both steps, a group of exact
    or near duplicates counts once per label. A large number of similar texts can still make terms from
    other texts look rare, so mining is repeated on the false negatives for as long as recall improves.
    Returns ``start`` unchanged unless both classes are present.
    """
    examples = docs.select(
        col(text).alias("text"), col(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    unique, duplicates = _split_unique_and_duplicates(examples)
    deduplicated = (
        duplicates.groupBy("component_id", "label")
        .agg(F.min("text").alias("text"))
        .drop("component_id")
    )
    sample_df = sample_stratified(
        unique.unionByName(deduplicated), max_sample_rows, max_sample_bytes
    )
    toxic_df = sample_df.filter("label = 1")
    # Represent each duplicate group by the union of its members' words.
    group_words = (
        _explode_words(duplicates, "component_id", "label")
        .distinct()
        .drop("component_id")
    )
    counts = materialize(
        _count_by_label(_explode_words(unique, "label").unionByName(group_words))
    )

    def fit_and_evaluate(new_terms: list[str]) -> tuple[Lexicon, DataFrame, int]:
        fitted = _fit_lexicon(start, new_terms, sample_df)
        return fitted, *materialize_with_metric(
            drop_toxic(toxic_df, fitted), F.count("*")
        )

    terms = _select_discriminative_terms(counts, toxic_df)
    lexicon, false_negatives, fn_count = fit_and_evaluate(terms)
    while fn_count >= MIN_TOXIC_OCCURRENCES:
        residual_counts = counts.withColumn("toxic", lit(0)).unionByName(
            _count_by_label(_explode_words(false_negatives, "label"))
        )
        candidate_terms = list(
            dict.fromkeys(
                [
                    *terms,
                    *_select_discriminative_terms(residual_counts, false_negatives),
                ]
            )
        )
        if candidate_terms == terms:
            break
        candidate_lexicon, false_negatives, candidate_fn_count = fit_and_evaluate(
            candidate_terms
        )
        # A useful term should flag the texts it was mined from; treat a smaller improvement as noise.
        if fn_count - candidate_fn_count < MIN_TOXIC_OCCURRENCES:
            break
        terms = candidate_terms
        lexicon = candidate_lexicon
        fn_count = candidate_fn_count
    return lexicon


def _fit_lexicon(
    start: Lexicon, new_terms: Sequence[str], sample_df: DataFrame
) -> Lexicon:
    """Fit weights for the existing and new terms on the sample, keeping only terms with a positive weight."""
    terms = list(dict.fromkeys([*start.weights, *new_terms]))
    matcher = TermMatcher(terms, start.exceptions)

    def extract_features(data: bytes) -> tuple[list[int], list[float]]:
        densities = matcher.densities(data)
        return list(densities), list(densities.values())

    features = map_texts(
        extract_features, "term_nos array<int>, densities array<double>", "text"
    )
    sample = collect_sample(with_struct_fields(sample_df, features).drop("text"))
    if len(set(sample["label"])) < 2:
        return start
    priors = np.array([*(start.weights.get(term, 0.0) for term in terms), start.bias])
    *weights, bias = _fit_weights(
        sample["term_nos"], sample["densities"], np.array(sample["label"]), priors
    ).tolist()
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights) if weight > 0},
        start.exceptions,
        bias,
    )


def _split_unique_and_duplicates(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into unique rows and exact or near duplicates, tagging the latter with ``component_id``."""
    keyed = examples.withColumn("doc_id", xxhash64("text"))
    doc_counts = (
        find_near_duplicate_groups(keyed)
        .groupBy("doc_id", "component_id")
        .agg(F.count("*").alias("rows"))
    )
    duplicate_ids = doc_counts.filter("rows > 1 OR doc_id != component_id")
    groups = LookupTable.of(
        duplicate_ids.selectExpr(
            "explode(array(doc_id, component_id)) AS doc_id", "component_id"
        ).distinct()
    )
    unique, duplicates = (
        groups.join_to(keyed, ["doc_id"], how).drop("doc_id")
        for how in ("left_anti", "inner")
    )
    return unique, materialize(duplicates)


def _explode_words(examples: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each example into one row per distinct normalized word (``term``), retaining ``keep_cols``."""
    distinct_words = map_texts(
        lambda data: list(set(normalize_text(data).split())), "array<string>", "text"
    )
    return examples.select(*keep_cols, distinct_words.alias("words")).selectExpr(
        *keep_cols, "explode(words) AS term"
    )


def _with_stems(words: DataFrame) -> DataFrame:
    """Return each input row plus one row for each stem of its ``term``."""
    stems = [
        expr(f"IF(length(term) >= {size}, left(term, {size}) || '*', NULL)")
        for size in STEM_LENGTHS
    ]
    return words.withColumn("term", explode(array("term", *stems))).dropna()


def _count_by_label(words: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` occurrences of each term."""
    return words.groupBy("term").agg(
        expr("sum(label) AS toxic"), expr("sum(1 - label) AS clean")
    )


def _select_discriminative_terms(counts: DataFrame, toxic_df: DataFrame) -> list[str]:
    """Return words and stems in ``toxic_df`` that ``counts`` shows are far more frequent in toxic texts, best first.

    Terms absent from the sampled toxic examples would keep a zero weight, so they are not collected.
    """
    sums = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    total_toxic, total_clean = counts.agg(*sums).first()
    if not total_toxic or not total_clean:
        return []

    terms = _with_stems(counts).groupBy("term").agg(*sums)
    ratio = (col("toxic") / total_toxic) / ((col("clean") + 0.25) / total_clean)
    discriminative = terms.filter(
        (col("toxic") >= MIN_TOXIC_OCCURRENCES) & (ratio >= MIN_RATE_RATIO)
    )
    candidates = discriminative.join(
        _with_stems(_explode_words(toxic_df).distinct()).distinct(), "term", "left_semi"
    )
    return [
        row.term
        for row in candidates.orderBy(
            (col("toxic") * log(ratio)).desc(), "term"
        ).collect()
    ]


def _fit_weights(
    term_ids: Sequence[np.ndarray],
    densities: Sequence[np.ndarray],
    labels: np.ndarray,
    priors: np.ndarray,
    l1: float = 0.3,
    l2: float = 0.01,
    num_epochs: int = 60,
) -> np.ndarray:
    """Fit logistic regression by coordinate descent with damped Newton steps. The last weight is the bias.

    ``l2`` regularizes all weights towards their priors. Term weights are constrained to be non-negative,
    and those without a prior stay at zero unless their gradient overcomes the ``l1`` penalty.
    """
    all_rows = np.arange(len(labels))
    match_rows = np.repeat(all_rows, [len(ids) for ids in term_ids])
    match_terms = np.concatenate(term_ids)
    match_values = np.concatenate(densities)
    by_term = np.split(
        np.argsort(match_terms, kind="stable"), np.cumsum(np.bincount(match_terms))
    )
    columns = [(len(priors) - 1, all_rows, np.ones(len(labels)), -np.inf)]
    columns += [
        (term_id, match_rows[idx], match_values[idx], 0.0)
        for term_id, idx in enumerate(by_term)
        if len(idx)
    ]

    weights = priors.copy()
    logits = np.full(len(labels), priors[-1])
    for _ in range(num_epochs):
        for index, rows, values, lower_bound in columns:
            probs = sigmoid(logits[rows])
            penalty = l2 * (weights[index] - priors[index]) + l1 * (priors[index] == 0)
            gradient = values @ (probs - labels[rows]) + penalty
            step = gradient / (values**2 @ (probs * (1 - probs)) + l2)
            new_weight = max(weights[index] - min(max(step, -0.5), 0.5), lower_bound)
            logits[rows] += (new_weight - weights[index]) * values
            weights[index] = new_weight
    return weights
