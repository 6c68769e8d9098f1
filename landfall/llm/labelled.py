"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of each label that a fit may use, and the longest text among them, in characters.
FIT_ROWS, FIT_CHARACTERS = 1500, 20_000


def part_of(id_column: str, parts: int):
    """The part, from 0, that an id falls in by the checksum of its digits."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id",
                    text_column: str = "text", rows: int = FIT_ROWS) -> DataFrame:
    """Texts with their label, at most ``rows`` of label 0 and of label 1, by the order of a hash.

    Labels without a document, other labels and null, empty or very long texts aren't used.
    Only the chosen ids are sent to the documents, so these aren't shuffled.
    """
    own = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).distinct()
    chosen = [own.where(F.col("label") == k).orderBy(F.xxhash64(F.lit(3), "id"), "id").limit(rows) for k in (0, 1)]
    # At most twice `rows` short rows.
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(
        F.length("text").between(1, FIT_CHARACTERS))
    return texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").select("id", "text", "label")
