"""Text quality classification with a naive Bayes support vector machine (NBSVM).

N-gram indicators are scaled by their log-count ratio between good and bad texts (Wang and Manning,
"Baselines and Bigrams", ACL 2012), and a linear hinge-loss model is fitted to them by dual
coordinate descent (Hsieh et al., ICML 2008). Scoring is one pass without a shuffle.
"""

from __future__ import annotations

import itertools
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowloom.llm.learning import (
    sample_stratified,
    count_ngrams,
    collect_sample,
    sigmoid,
)
from flowloom.llm.texts import WORD_BYTES, map_texts, iter_word_blocks

FEATURE_BITS = 20

# Texts on the positive margin score 0.95, and those on the negative margin score 0.05.
LOGIT_AT_MARGIN = 3.0

# Maps bytes to character classes: lowercase and non-ASCII to "a", uppercase to "A", digits to "0".
_SHAPE_BYTES = bytes.maketrans(
    bytes(range(128, 256))
    + (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode(),
    b"a" * (128 + 26) + b"A" * 26 + b"0" * 10,
)


def ngram_indicators(data: bytes) -> np.ndarray:
    """Return the distinct hashed n-gram features from three views of a text.

    Word unigrams and bigrams capture vocabulary. Character class runs capture case and punctuation.
    Flags for consecutive identical words capture repetition, even for out-of-vocabulary words.
    """
    all_words = itertools.chain.from_iterable(
        iter_word_blocks(data.translate(WORD_BYTES))
    )
    words = np.fromiter(map(zlib.crc32, all_words), np.uint32)
    classes = np.frombuffer(b"\n" + data.translate(_SHAPE_BYTES), np.uint8)
    views = [
        (words, 2),
        (classes[1:].compress(classes[1:] != classes[:-1]), 3),
        (words[1:] == words[:-1], 5),
    ]
    ngrams = [
        count_ngrams(view, max_n, FEATURE_BITS, salt)[0]
        for salt, (view, max_n) in enumerate(views, 1)
    ]
    features = np.sort(np.concatenate(ngrams))
    return features[np.diff(features, prepend=-1) > 0]


def log_count_ratios(
    indicators: Sequence[np.ndarray], is_good: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each feature's relative document frequency in good versus bad texts.

    Both frequencies use additive smoothing of 1 / minority class size, so unseen features get 0.
    """
    counts = np.zeros((2, 2**FEATURE_BITS), np.float32)
    for features, label in zip(indicators, is_good.astype(int)):
        counts[label, features] += 1
    class_sizes = np.maximum(np.bincount(is_good, minlength=2), 1)
    bad_freq, good_freq = counts / class_sizes[:, None] + 1 / class_sizes.min()
    return np.log(good_freq / bad_freq).astype(np.float32)


def _normalize_ratios(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """L2-normalize the features' ratios so text length does not dominate the score."""
    values = ratios.take(features)
    return values / (np.sqrt(values @ values) or 1)


def fit_hinge_loss(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimize half their squared norm plus ``cost`` times the total hinge loss.

    Each step solves the dual problem exactly for one example's multiplier, clipped to [0, ``cost``].
    Training stops early once no projected gradient in an epoch exceeds ``tolerance``.
    """
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    bias = 0.0
    alphas = [0.0] * len(vectors)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(vectors)):
            (features, values), sign, old_alpha = (
                vectors[row],
                float(signs[row]),
                alphas[row],
            )
            gradient = sign * (float(weights.take(features) @ values) + bias) - 1
            if (old_alpha == 0 and gradient >= 0) or (
                old_alpha == cost and gradient <= 0
            ):
                continue
            max_gradient = max(max_gradient, abs(gradient))
            alphas[row] = min(
                max(old_alpha - gradient / (float(values @ values) + 1), 0.0), cost
            )
            step = (alphas[row] - old_alpha) * sign
            weights[features] += step * values
            bias += step
        if max_gradient <= tolerance:
            break
    return weights, bias


@dataclass(frozen=True)
class QualityModel:
    """A trained, fixed-size text quality classifier."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, data: bytes) -> float:
        """Return the sigmoid of the text's scaled margin, from 0 to 1 with the decision boundary at 0.5."""
        features = ngram_indicators(data)
        margin = (
            float(
                self.weights.take(features) @ _normalize_ratios(features, self.ratios)
            )
            + self.bias
        )
        return float(sigmoid(LOGIT_AT_MARGIN * margin))


def train_quality_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "quality",
    cost: float = 1.0,
    max_sample_rows: int = 8_000,
    max_sample_bytes: int = 24 * 2**20,
) -> QualityModel:
    """Train on texts labelled 1 (good) or 0 (bad), ignoring other labels and null or empty texts.

    The training sample is limited to ``max_sample_rows`` distinct examples and ``max_sample_bytes`` in
    total. A model trained on a single class predicts that class; with no examples, it scores 0.5.
    """
    examples = docs.select(
        col(text).alias("text"), col(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    features = map_texts(ngram_indicators, "array<int>", "text").alias("features")
    sample_df = sample_stratified(examples, max_sample_rows, max_sample_bytes)
    sample = collect_sample(sample_df.select("draw", "label", features))
    is_good = np.array(sample["label"], bool)
    ratios = log_count_ratios(sample["features"], is_good)
    vectors = [
        (indicators, _normalize_ratios(indicators, ratios))
        for indicators in sample["features"]
    ]
    return QualityModel(
        ratios, *fit_hinge_loss(vectors, np.where(is_good, 1, -1), cost)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) to every row, including duplicates.

    Texts are not truncated. Null and empty texts have no n-grams and are scored by the bias alone.
    Existing columns with these names are replaced, and empty input returns no rows.
    """
    scored = docs.withColumn("score", map_texts(model.score, "double", text))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
