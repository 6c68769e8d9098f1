"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a table, which is written and read
again as the next one's documents. All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import free_name, table
from landfall.llm.mixing import mixture
from landfall.llm.near_duplicates import without_near_duplicates
from landfall.llm.packing import packed, token_pieces
from landfall.llm.pseudonyms import pseudonymised, session_key
from landfall.llm.tokens import vocabulary
from landfall.llm.toxicity import toxicity_scores
from landfall.session import scratch_path

#: Documents that score this much or more are toxic.
TOXIC = 0.3


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that aren't toxic by what the labels teach."""
    score = free_name(docs, "toxicity")
    return toxicity_scores(docs, table(spark, sf_dir, "labels"), into=score).where(F.col(score) < TOXIC).drop(score)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    return without_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data."""
    return pseudonymised(docs, session_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight in the mix asks."""
    return mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Say for every piece of a document in which sequence of 1024 tokens it lies, and where."""
    return packed(token_pieces(docs, vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
