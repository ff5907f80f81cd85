"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: unlabelled texts are a mixture of
toxic and harmless ones, in a known proportion (the class prior).  Taking the
toxic part out of their risk leaves an estimate of the harmless texts' risk.
When that estimate turns negative the model has begun to memorise, and the
step is taken the other way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.hashing import raw_texts, word_hashes

_FEATURE_BITS = 20
_STEM_BYTES = 5

#: ASCII letters in lower case and all bytes of other characters; the rest separates words.
_LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))


def text_features(text: bytes) -> np.ndarray:
    """Numbers of the features a whole text has: its words and their first
    bytes, which inflected and compound words share."""
    words = list(set(text.translate(_LETTERS).split()))
    stems = list({b"^" + word[:_STEM_BYTES] for word in words})
    return np.unique(word_hashes(words + stems) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)


def telling_features(positive: list[np.ndarray], unlabelled: list[np.ndarray], most: int = 4096,
                     least_texts: int = 3, least_deviations: float = 4.0) -> np.ndarray:
    """Features that toxic texts have clearly more often than texts at large, clearest first."""
    counts = [np.bincount(np.concatenate([np.zeros(0, np.int32), *texts]), minlength=1 << _FEATURE_BITS) for texts in (positive, unlabelled)]
    usual = (counts[1] + 1) / (len(unlabelled) + 2)
    deviations = (counts[0] - len(positive) * usual) / np.sqrt(len(positive) * usual * (1 - usual) + 1)
    chosen = np.flatnonzero((counts[0] >= least_texts) & (deviations >= least_deviations))
    return chosen[np.argsort(-deviations[chosen], kind="stable")][:most]


class _Examples:
    """The chosen features of many texts, side by side."""

    def __init__(self, texts: list[np.ndarray], column: np.ndarray, columns: int):
        text = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        feature = column[np.concatenate([np.zeros(0, np.int32), *texts])]
        self.n, self.columns = len(texts), columns
        self.text, self.feature = text[feature >= 0], feature[feature >= 0]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights[self.feature], minlength=self.n) + weights[-1]

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(self.feature, slopes[self.text], minlength=self.columns), slopes.sum())


def fit_non_negative_pu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                        steps: int = 500, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights of all features, and a bias, of the linear model with the least
    non-negative positive-unlabelled risk under the logistic loss."""
    chosen = telling_features(positive, unlabelled)
    column = np.full(1 << _FEATURE_BITS, -1)
    column[chosen] = np.arange(len(chosen))
    toxic, mixed = (_Examples(texts, column, len(chosen)) for texts in (positive, unlabelled))
    weights = np.zeros(len(chosen) + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        t, m = toxic.scores(weights), mixed.scores(weights)
        harmless_risk = np.logaddexp(0, m).mean() - prior * np.logaddexp(0, t).mean()
        slope = mixed.gradient(_sigmoid(m) / mixed.n) - prior * toxic.gradient(_sigmoid(t) / toxic.n)
        if harmless_risk >= 0:
            slope -= prior * toxic.gradient(_sigmoid(-t) / toxic.n)
        else:
            slope = -slope
        slope[:-1] += decay * weights[:-1]
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope * slope - square)
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    spread = np.zeros(1 << _FEATURE_BITS, np.float32)
    spread[chosen] = weights[:-1]
    return spread, float(weights[-1])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 toxic_column: str = "toxic", max_toxic: int = 4000, max_unlabelled: int = 8000) -> tuple[np.ndarray, float]:
    """Learn a model for ``score_toxicity`` from ``documents`` and the labels of some of them.

    Rows of ``labels`` with 1 in ``toxic_column`` name the confirmed toxic
    texts.  The other documents count as unlabelled; labels of 0 only serve to
    estimate the class prior, the toxic share of labelled rows.  At most
    ``max_toxic`` and ``max_unlabelled`` documents, those with the smallest
    hashes of their ids, are learnt from.  Without a confirmed toxic document
    the model scores every text 0.
    """
    labels = labels.select(F.col(id_column).alias("id"), F.col(toxic_column).cast("int").alias("toxic")).where("id is not null and toxic is not null")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    prior = labels.agg(F.avg("toxic")).first()[0]
    chosen = (labels.where("toxic = 1").select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(max_toxic).withColumn("toxic", F.lit(True))
                    .union(texts.select("id").orderBy(F.xxhash64("id"), "id").limit(max_unlabelled).withColumn("toxic", F.lit(False))))

    def features(batches):
        for batch in batches:
            found = [text_features(text).tobytes() for text in raw_texts(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], names=["features", "toxic"])

    rows = (texts.join(F.broadcast(chosen), "id").select("text", "toxic")
                 .mapInArrow(features, "features binary, toxic boolean").collect())
    read = [[np.frombuffer(row.features, np.int32) for row in rows if row.toxic == toxic] for toxic in (True, False)]
    if not read[0]:
        return np.zeros(1 << _FEATURE_BITS, np.float32), -np.inf
    return fit_non_negative_pu(*read, prior)


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, float], text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add each whole text's probability of being toxic, in place of a column
    with that name.  A null or empty text gets the score of a text without
    telling words."""
    weights, bias = documents.sparkSession.sparkContext.broadcast(model[0]), model[1]

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(_sigmoid(weights.value[text_features((text or "").encode())].sum() + bias)) for text in texts], dtype="float64")

    return documents.withColumn(score_column, score(F.col(f"`{text_column}`")))
