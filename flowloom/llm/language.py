"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all training texts. The weights are trained on a bounded
sample using FTRL-Proximal with elastic-net penalties (McMahan et al., "Ad Click Prediction: a View from
the Trenches", KDD 2013), and a held-out split of that sample calibrates the softmax temperature
(Guo et al., "On Calibration of Modern Neural Networks", ICML 2017). Prediction is a single pass with
no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct

from flowloom.llm.learning import sample_stratified, count_ngrams, collect_sample
from flowloom.llm.texts import (
    WORD_BYTES,
    map_texts,
    normalize_whitespace,
    encode_utf8,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
CALIBRATION_STRIDE = 5

_LETTER_BYTES = WORD_BYTES.translate(bytes.maketrans(b"0123456789", b" " * 10))

# The (feature indices, values) of one text.
SparseVector = tuple[np.ndarray, np.ndarray]


def _count_character_ngrams(data: bytes) -> SparseVector:
    """Count lowercased n-grams, treating ASCII non-letters as word boundaries. Empty if the text has no letters."""
    text = normalize_whitespace(data.translate(_LETTER_BYTES))
    letters = text.lower() if any(map(str.isalpha, text)) else ""
    return count_ngrams(
        np.frombuffer(letters.encode("utf-32-le"), np.uint32),
        MAX_NGRAM_LENGTH,
        FEATURE_BITS,
    )


def tf_idf(data: bytes, idf: np.ndarray) -> SparseVector:
    """Return the L2-normalized TF-IDF vector of a text, using log-scaled n-gram counts."""
    features, counts = _count_character_ngrams(data)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / (np.sqrt(values @ values) or 1)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader optimizer. ``alpha`` and ``beta`` control the per-coordinate learning rate."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self,
        vectors: Sequence[SparseVector],
        labels: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix. Weights whose accumulated gradient is within ``l1`` are exactly 0."""
        z = np.zeros(shape, np.float32)
        n = np.zeros(shape, np.float32)
        for _ in range(self.epochs):
            for (features, values), label in zip(vectors, labels):
                z_active = z.take(features, 0)
                n_active = n.take(features, 0)
                weights = self._leader(z_active, n_active)
                errors = softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                n[features] = n_updated = n_active + gradient**2
                z[features] = (
                    z_active
                    + gradient
                    - (np.sqrt(n_updated) - np.sqrt(n_active)) / self.alpha * weights
                )
        return self._leader(z, n)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature in [1/20, 20] that minimizes cross-entropy.

    The targets are smoothed with one pseudo-count per class; otherwise, a perfectly classified sample
    would drive the temperature to zero. The loss is convex in the inverse temperature, so bisection
    on the sign of its derivative finds the minimum.
    """
    n_samples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_samples + 1) / (n_samples + n_classes)
    low, high = 1 / 20, 20.0
    while high / low > 1 + 1e-6:
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size depends on the number of languages, not the corpus size."""

    languages: Sequence[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language (``lang_pred``) and its calibrated probability (``score``)."""
        return map_texts(self._predict, "lang_pred string, score double", text)

    def _predict(self, data: bytes) -> tuple[str, float]:
        features, values = tf_idf(data, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0
        probabilities = softmax(
            values @ self.weights.take(features, 0) / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def compute_idf(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Compute each feature's smoothed IDF over all texts. Each task emits one partial count per observed feature."""
    total_docs_idx = 2**FEATURE_BITS

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(total_docs_idx + 1, np.int64)
        for batch in batches:
            counts[total_docs_idx] += len(batch)
            for data in batch.column(0):
                counts[_count_character_ngrams(data.as_py())[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_df = docs.select(encode_utf8(text).alias("data")).mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = partial_df.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    counts = 1 + np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), total_docs_idx + 1
    )
    return (1 + np.log(counts[total_docs_idx] / counts[:total_docs_idx])).astype(
        np.float32
    )


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    optimizer: Ftrl = Ftrl(),
    max_sample_rows: int = 8_000,
    max_sample_bytes: int = 24 * 2**20,
) -> LanguageModel:
    """Train a classifier for the languages in the ``label`` column, ignoring rows with a null label.

    The weights and temperature are fitted on at most ``max_sample_rows`` distinct texts totaling at
    most ``max_sample_bytes``. Texts without letters are excluded from the sample. If there are no
    usable rows, the returned model has no languages.
    """
    labeled_df = docs.select(col(text).alias("text"), col(label).alias("label")).filter(
        "label IS NOT NULL"
    )
    idf = compute_idf(labeled_df)
    vector_col = map_texts(
        lambda data: tf_idf(data, idf),
        "features array<int>, values array<float>",
        "text",
    )
    sampled_df = with_struct_fields(
        sample_stratified(labeled_df, max_sample_rows, max_sample_bytes), vector_col
    )
    sample = collect_sample(sampled_df.drop("text").filter(size("features") > 0))
    if not sample["label"]:
        return LanguageModel([], idf, np.zeros((len(idf), 0), np.float32), 1.0)

    languages, labels = np.unique(sample["label"], return_inverse=True)
    vectors = list(zip(sample["features"], sample["values"]))
    train_rows, calibration_rows = _split_train_calibration(labels)
    weights = optimizer.fit(
        [vectors[row] for row in train_rows],
        labels[train_rows],
        (len(idf), len(languages)),
    )
    logits = np.array(
        [vectors[row][1] @ weights[vectors[row][0]] for row in calibration_rows], float
    )
    return LanguageModel(
        languages.tolist(),
        idf,
        weights,
        fit_temperature(logits, labels[calibration_rows]),
    )


def _split_train_calibration(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return training and calibration row indices. They are identical if every class is too small to split."""
    holdout_slice = slice(CALIBRATION_STRIDE - 1, None, CALIBRATION_STRIDE)
    holdout_rows = np.concatenate(
        [np.flatnonzero(labels == label)[holdout_slice] for label in np.unique(labels)]
    )
    train_rows = np.setdiff1d(np.arange(len(labels)), holdout_rows)
    return train_rows, holdout_rows if len(holdout_rows) else train_rows


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, including duplicates, using the full text.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model has
    no languages. Ties go to the first language in code point order. Existing columns with these names
    are replaced, and empty input returns an empty DataFrame.
    """
    return with_struct_fields(docs, model.predict(text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the unmodified rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Null texts and texts without letters are
    dropped. If the model has no languages, only those rows are dropped.
    """
    if not model.languages:
        return docs.filter(col(text).rlike(r"\p{L}"))
    prediction = model.predict(text)
    allowed = model.languages if languages is None else languages
    pred_df = docs.select(struct("*").alias("row"), prediction.alias("guess"))
    return pred_df.filter(
        col("guess.lang_pred").isin(*allowed) & (col("guess.score") >= min_score)
    ).select("row.*")
