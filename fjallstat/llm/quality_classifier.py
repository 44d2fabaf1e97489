"""A quality classifier: logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates (FTRL-Proximal)
on a bounded sample of labelled texts and scores a text by one sparse dot
product, so scoring is a single pass over the corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjallstat.llm.words import utf8_texts, word_hashes

_LOWER_CASE = b"abcdefghijklmnopqrstuvwxyz"
_SHAPES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", b"A" * 26 + b"0" * 10)


@dataclass(frozen=True)
class FtrlSettings:
    """Size and learning settings of the model.

    bits: log2 of the number of weights.  alpha and beta set the step size,
    l1 and l2 the regularisation.  passes: times that each learner reads its
    texts.  learners: models trained side by side and averaged.
    """

    bits: int = 18
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.1
    passes: int = 3
    learners: int = 6


def text_features(text: bytes, bits: int) -> np.ndarray:
    """Indices of a text's features, repeats included.

    Features are words, word pairs and word shapes (what is left of a word
    without its lower-case letters, with capitals as A and digits as 0).  A
    word that follows itself gives one common feature, whichever word it is.
    """
    words = word_hashes(text)
    pairs = words[:-1] * np.uint32(0x85EBCA6B) + words[1:]
    pairs[words[:-1] == words[1:]] = 1
    shapes = word_hashes(text.translate(_SHAPES, _LOWER_CASE)) + np.uint32(0x27D4EB2F)
    return np.concatenate([words, pairs, shapes]) * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 12_000,
    settings: FtrlSettings = FtrlSettings(),
) -> np.ndarray:
    """Weights learned from the labelled documents; the last one is the bias.

    At most about `max_documents` labelled documents are used, chosen by a
    hash of their doc_id, so the training time doesn't grow with the corpus.
    Labels that are null are skipped; of several labels for a doc_id the
    lowest counts.  Without any labelled document all weights are 0.
    """
    known = labels.groupBy("doc_id").agg(F.min(label).cast("int").alias("label")).where("label IS NOT NULL")
    share = min(1.0, max_documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")
    models = (
        texts.withColumn("learner", F.pmod(F.xxhash64("doc_id"), F.lit(settings.learners)))
        .groupBy("learner")
        .applyInPandas(_learner(settings), "weights binary, documents long")
        .collect()
    )
    if not models:
        return np.zeros(2**settings.bits + 1, dtype=np.float32)
    stacked = np.stack([np.frombuffer(m["weights"], dtype=np.float32) for m in models])
    return np.average(stacked, axis=0, weights=[m["documents"] for m in models]).astype(np.float32)


def _learner(settings: FtrlSettings):
    def learn(texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values(["doc_id", "text"], ignore_index=True)
        size = 2**settings.bits
        z, n = np.zeros(size + 1), np.zeros(size + 1)

        def current(indices: np.ndarray) -> np.ndarray:
            kept = np.sign(z[indices]) * np.maximum(np.abs(z[indices]) - settings.l1, 0)
            return -kept / ((settings.beta + np.sqrt(n[indices])) / settings.alpha + settings.l2)

        rows = []
        for text, label in zip(texts["text"], texts["label"], strict=True):
            indices, counts = np.unique(text_features((text or "").encode(), settings.bits), return_counts=True)
            rows.append((np.append(indices, size), np.append(counts / np.sqrt(max(1, counts.sum())), 1.0), label))
        order = np.random.default_rng(3)
        for _ in range(settings.passes):
            for row in order.permutation(len(rows)):
                indices, values, label = rows[row]
                weights = current(indices)
                gradient = (_sigmoid(weights @ values) - label) * values
                step = (np.sqrt(n[indices] + gradient**2) - np.sqrt(n[indices])) / settings.alpha
                z[indices] += gradient - step * weights
                n[indices] += gradient**2
        weights = current(np.arange(size + 1)).astype(np.float32)
        return pd.DataFrame({"weights": [weights.tobytes()], "documents": [len(rows)]})

    return learn


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The documents with their quality score, a double from 0 to 1.

    Null and empty texts get the score of the bias alone.  A column of
    `docs` named score is replaced; the others are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    bits = len(weights).bit_length() - 1

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            out = []
            for text in utf8_texts(batch):
                indices = text_features(text, bits)
                out.append(_sigmoid(model[indices].sum(dtype=float) / np.sqrt(max(1, len(indices))) + model[-1]))
            yield pa.array(out, pa.float64())

    return docs.withColumn("score", score("text"))


def in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the doc_id's text form falls in a fold; false without a doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def keep_good_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose score reaches the threshold, with their columns as they were.

    The model is trained on those of `labels` whose documents are in `docs`.
    """
    scored = score_quality(docs.select(F.struct("*").alias("document"), "text"), train_quality_model(docs, labels))
    return scored.where(F.col("score") >= threshold).select("document.*")
