"""Exact top-k search by inner product with MaxScore bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import table
from landfall.llm.vectors import _finite

#: Rows in one shard of the index, and queries that visit a shard together.
SHARD, QUERIES = 8192, 1024
#: Terms whose postings are read between two looks at the bounds.
STEP = 8


def best_of_shard(ids: np.ndarray, postings: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best rows of a shard for one query; rows that tie with the last are all returned.

    ``postings`` has a term's weights in all rows one after another. Terms are taken
    by the most that they can add in this shard. The first ones, read for every row,
    give the score to beat; the essential terms are those without which no row can
    reach it. The others are probed only for rows that can still reach it.
    """
    most = np.maximum(query * postings.max(axis=1), query * postings.min(axis=1))
    order = np.argsort(-most, kind="stable")
    left = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    rows = np.flatnonzero(ids != query_id)
    score, beat, at = np.zeros(len(ids)), -np.inf, 0
    while at < len(order) and len(rows):
        terms = order[at : at + STEP]
        at += len(terms)
        if len(rows) == len(ids) or len(rows) > len(ids) // 2:
            score += query[terms] @ postings[terms]
        else:
            score[rows] += query[terms] @ postings[np.ix_(terms, rows)]
        if len(rows) > k:
            lead = rows[np.argpartition(-score[rows], k - 1)[:k]]
            rest = order[at:]
            beat = max(beat, (score[lead] + query[rest] @ postings[np.ix_(rest, lead)]).min())
            rows = rows[score[rows] + left[at] >= beat]
    return ids[rows], score[rows]


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the k rows with the highest inner product, ties to the smaller id.

    Both tables have the columns id and vector (whole numbers, as long as sums stay
    below 2^53). A row is no candidate for a query of the same id. Null vectors and
    those of another length than the query's take no part. Returns query_id, rank
    (from 1), id, score; fewer rows where there are fewer candidates.

    Rows are dealt to shards and queries to groups of fixed size; each shard meets
    each group in one task and hands on its best rows, which a window merges.
    """
    vectors, queries = (x.select("id", "vector").where("vector is not null").distinct() for x in (vectors, queries))
    shards, groups = 1 + vectors.count() // SHARD, 1 + queries.count() // QUERIES

    def deal(df: DataFrame, own: str, parts: int, other: str, others: int, asks: bool) -> DataFrame:
        return df.select(F.pmod(F.xxhash64("id"), F.lit(parts)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
                         F.size("vector").alias("length"), "id", "vector", F.lit(asks).alias("asks"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows, asked = pdf[~pdf["asks"]], pdf[pdf["asks"]]
        out = []
        if len(rows) and len(asked):
            ids, postings = rows["id"].to_numpy(), np.vstack(rows["vector"].to_numpy()).astype(np.float64).T.copy()
            for query_id, query in zip(asked["id"], asked["vector"]):
                found, score = best_of_shard(ids, postings, query_id, np.asarray(query, np.float64), k)
                best = np.lexsort((found, -score))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "id": found[best], "score": score[best].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    both = deal(vectors, "shard", shards, "part", groups, False).unionByName(deal(queries, "part", groups, "shard", shards, True))
    found = both.groupBy("shard", "part", "length").applyInPandas(run, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth embedding the five others with the highest inner product, in 256ths of a component."""
    rows = table(spark, sf_dir, "embeddings").where(_finite(F.col("embedding")))
    rows = rows.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    found = top_k_inner_product(rows, rows.where("id % 50 = 0"))
    return found.withColumnRenamed("id", "vec_id")
