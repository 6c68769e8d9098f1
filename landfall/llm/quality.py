"""Score text quality by the votes of the most similar labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import table
from landfall.llm.labelled import labelled_sample, part_of
from landfall.llm.shingles import shingle_sets

#: Columns that hashed runs of signs and hashed words fall into.
RUNS, WORDS = 2048, 2048
TERMS = RUNS + WORDS
#: Weight of a word beside a run of signs; words tell the topic more than the quality.
WORD_WEIGHT = 0.25
#: Length of the latent vectors, and neighbours that vote.
LATENT, NEIGHBOURS = 48, 15
#: Texts that are compared with the labelled ones together.
BLOCK = 256

# Terms are the text's words, and runs of three signs with letters reduced to small and capital ones, digits to one.
_SHAPE = np.arange(256)
_SHAPE[ord("a") : ord("z") + 1], _SHAPE[ord("A") : ord("Z") + 1], _SHAPE[ord("0") : ord("9") + 1] = 97, 65, 48
_SHAPE[128:] = 97


def term_counts(texts: list[str]) -> np.ndarray:
    """Shares of hashed terms in each text; the last column tells how far its words repeat."""
    out = np.zeros((len(texts), TERMS + 1))
    words = shingle_sets(pa.array(texts, pa.string()), 1)
    for row, text, distinct in zip(out, texts, words):
        shape = _SHAPE[np.frombuffer(text.encode(), np.uint8)]
        if len(shape) > 2:
            runs = (shape[:-2] * 7919 + shape[1:-1] * 104_729 + shape[2:] * 1_299_709) >> 3
            row[:RUNS] = np.bincount(runs % RUNS, minlength=RUNS) / len(runs)
        if len(distinct):
            row[RUNS:TERMS] = np.bincount((distinct % np.uint64(WORDS)).astype(np.int64), minlength=WORDS) / len(distinct)
            row[TERMS] = max(0.0, 1 - len(distinct) / len(text.split())) ** 2 if text.split() else 0
    return out


def strongest_axes(rows: np.ndarray, passes: int = 8) -> np.ndarray:
    """The directions in which the rows are longest, as columns: their first right singular vectors."""
    basis = np.random.default_rng(0).normal(size=(rows.shape[1], LATENT + 16))
    for _ in range(passes):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    return basis @ np.linalg.svd(rows @ basis, full_matrices=False)[2][:LATENT].T


@dataclass
class QualityModel:
    """The way into the latent space, and the labelled vectors there."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, texts: list[str]) -> np.ndarray:
        vectors = np.sqrt(term_counts(texts)) * self.weights @ self.axes
        return vectors / np.maximum(np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1e-12)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, each counted by its similarity."""
        k = min(NEIGHBOURS, len(self.labels))
        out = np.full(len(texts), self.labels.mean() if k else 0.5)
        for at in range(0, len(texts) if k else 0, BLOCK):
            own = self.latent(texts[at : at + BLOCK])
            cosines = own @ self.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6) ** 8
            score = (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)
            # Nothing is similar to a text without terms.
            out[at : at + BLOCK] = np.where(own.any(axis=1), score, out[at : at + BLOCK])
        return out


def fit_quality(texts: list[str], labels: list[int]) -> QualityModel:
    """Latent-semantic vectors of labelled texts: weighted terms, reduced to the strongest axes."""
    if not texts:
        return QualityModel(np.ones(TERMS + 1), np.eye(TERMS + 1, 1), np.zeros((0, 1)), np.zeros(0))
    counts = np.sqrt(term_counts(texts))
    weights = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))) + 1
    weights[RUNS:TERMS] *= WORD_WEIGHT
    model = QualityModel(weights, strongest_axes(counts * weights), np.zeros((0, LATENT)), np.asarray(labels, dtype=float))
    model.vectors = model.latent(texts)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality", into: str = "quality") -> DataFrame:
    """Add a column ``into`` from 0 to 1 to all documents, by whole texts.

    The labelled vectors are a bounded sample, sent to every task; each document is
    compared with all of them. Null texts are scored as empty ones, which get the share of
    label 1 among the labelled. Without any label every score is 0.5.
    """
    sample = labelled_sample(docs, labels, label_column, id_column, text_column).orderBy("id", "text").toPandas()
    model = fit_quality(sample["text"].tolist(), sample["label"].tolist())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.fillna("").tolist()))

    return docs.withColumn(into, score(F.col(text_column)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a third of the labels is held out of the fit, to measure it."""
    docs, labels = table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "labels")
    held_out = part_of("doc_id", 3) == 1
    scored = quality_scores(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.5).cast("int").alias("predicted"))
