"""Find toxic documents by telling word stems, in windows that a dictionary of such stems compresses better.

The labelled texts teach the stems. How often they occur in those windows makes the score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import table
from landfall.llm.labelled import labelled_sample, part_of

#: Bytes that are compressed together, and the size of the dictionary of ordinary text.
WINDOW, ORDINARY_BYTES = 150, 16_384
LEVEL = 5
#: Letters of the longest stem, and how many stems the toxic dictionary holds.
LONGEST, MOST_STEMS = 12, 200
_WORDS = re.compile(r"[^\W\d_]+").findall


def _windows(text: str) -> list[bytes]:
    data = text.lower().encode()
    return [data[k : k + WINDOW] for k in range(0, len(data), WINDOW)]


def telling_stems(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Beginnings of words that toxic texts use far more often than ordinary ones, the most used last.

    A word counts once for each word before it, so that copies of a text count as one.
    Of the beginnings of one word the one counts that covers the most letters in all.
    """
    counts = []
    for texts in (toxic, ordinary):
        pairs = {p for t in texts for w in [_WORDS(t.lower())] for p in zip(["", *w], w)}
        words = Counter(w for _, w in pairs)
        stems: Counter = Counter()
        for w, c in words.items():
            for k in range(4, min(len(w), LONGEST) + 1):
                stems[w[:k]] += c
        counts.append((stems, max(1, sum(words.values())), words))
    (bad, n, words), (fine, m, _) = counts
    telling = {s: c for s, c in bad.items() if c >= max(3, len(toxic) / 12) and c / n > 6 * (fine[s] + 1) / m}
    best: Counter = Counter()
    for w, c in words.items():
        own = [w[:k] for k in range(4, min(len(w), LONGEST) + 1) if w[:k] in telling]
        if own:
            best[max(own, key=lambda s: telling[s] * (len(s) - 2))] += c
    return [s for s, _ in reversed(best.most_common(MOST_STEMS))]


def _trained(samples: list[bytes]) -> bytes:
    """The content of a dictionary trained on the samples; of too few for that, the samples themselves."""
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b" ".join(samples)[:ORDINARY_BYTES]


@dataclass
class ToxicityModel:
    """Two dictionaries, what a window holds in toxic and in ordinary texts, and the calibrated cut."""

    ordinary: bytes
    stems: list[str]
    toxic_rate: float = 1.0
    ordinary_rate: float = 0.1
    cut: float = 0.0

    def found(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text its windows, and the toxic stems in those that the toxic dictionary compresses better."""
        toxic = "".join(" " + s for s in self.stems).encode()
        compress = []
        for content in (self.ordinary + bytes(len(toxic)), self.ordinary + toxic):  # of one length, or distances differ
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            compress.append(zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False).compress)
        one, two = compress
        stems = re.compile(rb"(?<![a-z\x80-\xff])(?:" + b"|".join(re.escape(s.encode()) for s in self.stems) + b")").findall
        windows = [_windows(t) for t in texts]
        hits = [sum(len(stems(w)) for w in x if len(two(w)) < len(one(w))) for x in windows]
        return np.array([len(x) for x in windows], dtype=float), np.array(hits, dtype=float)

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Logarithm of how much likelier the stems found are in a toxic text."""
        windows, hits = self.found(texts)
        return hits * np.log(self.toxic_rate / self.ordinary_rate) - windows * (self.toxic_rate - self.ordinary_rate)

    def scores(self, texts: list[str], threshold: float = 0.3) -> np.ndarray:
        """From 0 to 1; the calibrated cut has the score ``threshold``."""
        if not self.stems:
            return np.zeros(len(texts))
        return 1 / (1 + (1 / threshold - 1) * np.exp(-np.clip(self.evidence(texts) - self.cut, -30, 30)))


def fit_toxicity(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Train both dictionaries and calibrate the cut between toxic and ordinary texts.

    The toxic dictionary holds the stems that tell toxic texts from ordinary ones. Half
    the texts train the dictionaries, the other half calibrate. Without any telling stem,
    as with texts of one label only, every score is 0.
    """
    halves = [[[t for t, y in list(zip(texts, labels))[k::2] if y == label] for label in (0, 1)] for k in (0, 1)]
    (ordinary, toxic), rest = halves
    stems = telling_stems(toxic, ordinary)
    common = _trained([w for t in ordinary for w in _windows(t)])
    for stem in stems:  # ordinary text has them by chance
        common = common.replace(stem.encode(), b"")
    model = ToxicityModel(common, stems)
    if stems and all(rest):
        (n, fine), (m, bad) = (tuple(map(np.sum, model.found(t))) for t in rest)
        model.ordinary_rate = (fine + 1) / (n + 1)
        model.toxic_rate = max((bad + 1) / (m + 1), 2 * model.ordinary_rate)
        fine, bad = (np.sort(model.evidence(t)) for t in rest)
        # The cut with the fewest errors, where a share of ordinary texts weighs three times as much as one of toxic texts.
        cuts = np.unique(np.concatenate([fine, bad]))
        errors = np.searchsorted(bad, cuts) / len(bad) + 3 * (1 - np.searchsorted(fine, cuts) / len(fine))
        best = int(errors.argmin())
        model.cut = (cuts[best] + cuts[max(0, best - 1)]) / 2
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "toxic", into: str = "toxicity") -> DataFrame:
    """Add a column ``into`` from 0 to 1 to all documents; 0.3 is the calibrated cut.

    Labels come from ``labels``, which may cover a part of the documents. Null and
    empty texts have no windows and score low. Every window of a text counts.
    """
    sample = labelled_sample(docs, labels, label_column, id_column, text_column).orderBy("id", "text").toPandas()
    model = fit_toxicity(sample["text"].tolist(), sample["label"].tolist())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.fillna("").tolist()))

    return docs.withColumn(into, score(F.col(text_column)))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a quarter of the labels is held out of the fit, to measure it."""
    docs, labels = table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "labels")
    held_out = part_of("doc_id", 4) == 2
    scored = toxicity_scores(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
