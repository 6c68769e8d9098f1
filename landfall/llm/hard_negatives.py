"""Mine hard negatives: rows of other labels that score almost as high as an anchor's positives.

Vectors are laid along a Hilbert curve and written in blocks of neighbours. Each
block's smallest and largest value in every dimension, its zone, bounds the inner
product of an anchor with any of its rows. So a block is read for a part of the
anchors only if one of them may find a row there whose score lies in a wanted window
and beats what is known already.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import placed, settled, table
from landfall.llm.vectors import _finite
from landfall.session import scratch_path

#: Rows of one block, as a power of two.
BLOCK_BITS = 10
#: Dimensions that the curve runs through, those in which values spread most, and bits of each.
CURVE_DIMENSIONS, CURVE_BITS = 12, 5
#: Zones that one task compares with a part of the anchors.
ZONES = 4096
#: Anchors that are searched for together, about; those of sixteen blocks always are.
ANCHORS = 1024
#: Windows of scores, or anchors, that are compared with many rows or zones at once.
TOGETHER = 128


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with whole coordinates below 2**bits, one point in each row.

    Works from the highest bit down: each bit says in which half of a dimension a point
    lies, and a half that the curve runs through turned or mirrored is turned back.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(n):
            upper = (x[k] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[k] ^= swap
    for k in range(1, n):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            place = place << 1 | (x[k] >> level & 1)
    return place


def _curve_places(rows: DataFrame) -> Column:
    """Each vector's place on a curve through the dimensions that spread most over all rows."""
    spread = rows.select(F.posexplode("vector").alias("k", "x")).groupBy("k").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("width"))
    axes = spread.orderBy(F.desc("width"), "k").limit(CURVE_DIMENSIONS).collect()
    top = float((1 << CURVE_BITS) - 1)

    def cell(k: int, mean: float, width: float) -> Column:
        value = (1 + (F.get("vector", F.lit(k)) - mean) / (2 * width or 1)) * top / 2
        return F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(top), value)), F.lit(0.0)).cast("int")

    @F.pandas_udf("long")
    def place(*cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_place(np.column_stack(cells), CURVE_BITS))

    return place(*[cell(*axis) for axis in axes]) if axes else F.lit(0).cast("long")


def write_blocks(rows: DataFrame, path: str) -> None:
    """Write ``id, label, vector`` in blocks of neighbours on the Hilbert curve; vectors of one length lie together.

    Of rows that repeat an id the smallest by label and vector counts.
    """
    # Places are found before rows are grouped, as the steps after a shuffle run twice when rows are put in order.
    own = F.min(F.struct("label", "vector", "curve")).alias("own")
    rows = rows.withColumn("curve", _curve_places(rows)).groupBy("id").agg(own).select("id", "own.*")
    rows = placed(rows.withColumn("group", F.size("vector")), "curve", "id")
    rows.select("id", "label", "vector", F.col("group").alias("length"), F.shiftright("place", BLOCK_BITS).alias("block")).write.parquet(path)


def zone_maps(blocks: DataFrame) -> DataFrame:
    """For each block the smallest and largest value in every dimension, and the labels in it."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        values = np.vstack(pdf["vector"].to_numpy())
        return pd.DataFrame({"length": pdf["length"].iloc[:1], "block": pdf["block"].iloc[:1], "least": [values.min(axis=0)],
                             "most": [values.max(axis=0)], "labels": [np.unique(pdf["label"])]})

    return blocks.groupBy("length", "block").applyInPandas(
        run, "length int, block long, least array<long>, most array<long>, labels array<long>")


def _reach(vectors: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest inner product that each vector can have with any row of a zone."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ least + down @ most, up @ most + down @ least


def _best(asked: pd.DataFrame, rows: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """For each anchor's windows, numbered through all anchors, the k best rows; ties go to the smaller id."""
    rows = rows.sort_values("id")
    of = np.repeat(np.arange(len(asked)), asked["lows"].map(len))
    lows, highs, names = (np.concatenate(asked[c].to_numpy())[:, None] for c in ("lows", "highs", "names"))
    anchors, vectors = (np.vstack(x["vector"].to_numpy(), dtype=np.float64) for x in (asked, rows))
    (own_ids, own_labels), (ids, labels) = ((x["id"].to_numpy(), x["label"].to_numpy()) for x in (asked, rows))
    lower, upper = _reach(anchors, vectors.min(axis=0)[:, None], vectors.max(axis=0)[:, None])
    wanted = np.flatnonzero((upper[of] >= lows) & (lower[of] <= highs))
    out = [np.zeros((3, 0), np.int64)]
    for at in range(0, len(wanted), TOGETHER):
        nth = wanted[at : at + TOGETHER]
        who, back = np.unique(of[nth], return_inverse=True)
        scores = anchors[who] @ vectors.T
        scores[(own_ids[who, None] == ids) | ((own_labels[who, None] == labels) != same_label)] = np.nan
        scores = scores[back]
        fits = (scores >= lows[nth]) & (scores <= highs[nth])
        many = np.flatnonzero(fits.sum(axis=1) > k)
        if len(many):
            last = np.partition(np.where(fits[many], scores[many], -np.inf), -k, axis=1)[:, -k, None]
            above, tied = fits[many] & (scores[many] > last), fits[many] & (scores[many] == last)
            fits[many] = above | tied & (np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True))
        window, row = np.divmod(np.flatnonzero(fits), len(ids))
        out.append(np.stack([nth[window], ids[row], scores[window, row].astype(np.int64)]))
    nth, found, score = np.hstack(out)
    return pd.DataFrame({"nth": nth, "id": own_ids[of[nth]], "window": names[nth, 0], "found": found, "score": score})


def _apart(df: DataFrame) -> DataFrame:
    """The same rows under columns of their own, so that a table can meet one it was made from."""
    return df.toDF(*df.columns)


_ASKED = "part long, length int, block long, id long, label long, vector array<long>, names array<long>, lows array<long>, highs array<long>"


def anchor_parts(anchors: DataFrame) -> DataFrame:
    """Add the part that each anchor belongs to: anchors of neighbouring blocks, about ``ANCHORS`` of them.

    Each part reads its blocks anew, so parts shouldn't be small where anchors are rare.
    """
    anchors, near = anchors.withColumn("near", F.shiftright("block", 4)), ["length", "near"]
    of_length = Window.partitionBy("length")
    counts = anchors.groupBy(*near).agg(F.count("*").alias("n")).select(
        *near, (F.sum("n").over(of_length.orderBy("near")) - F.col("n")).alias("before"), F.sum("n").over(of_length).alias("all"))
    parts = F.greatest(F.lit(1), F.round(F.col("all") / ANCHORS))
    counts = settled(counts.select(*near, F.floor(F.col("before") * parts / F.col("all")).alias("part")))
    return anchors.join(counts, near).drop("near")


def best_in_windows(blocks: DataFrame, zones: DataFrame, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each anchor and window of scores the k best rows of the anchor's label, or of all others.

    ``asked`` has the anchors with their home block, the part of neighbours that they
    belong to, and the names, lows and highs of their windows. Returns id, window, rank, found and score.
    The home block is searched first: where it holds k rows of a window, only blocks that
    may hold better ones are read. Scores are exact while they stay below 2**53.
    """

    def raise_lows(own: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if len(own):
            best = _best(own, rows, k, same_label).groupby("nth")["score"].agg(["size", "min"])
            best, lows = best[best["size"] == k], np.concatenate(own["lows"].to_numpy())
            lows[best.index] = best["min"]
            own["lows"] = pd.Series(np.split(lows, np.cumsum(own["lows"].map(len))[:-1]), own.index)
        return own

    home = ["length", "block"]
    asked = settled(asked.groupBy(*home).cogroup(_apart(blocks).groupBy(*home)).applyInPandas(raise_lows, _ASKED))

    def choose(own: pd.DataFrame, maps: pd.DataFrame) -> pd.DataFrame:
        if own.empty or maps.empty:
            return pd.DataFrame({"part": [], "length": [], "block": []})
        least, most = (np.vstack(maps[c].to_numpy()).astype(np.float64).T for c in ("least", "most"))
        read = np.zeros(len(maps), dtype=bool)
        single = np.array([x[0] if len(x) == 1 else -1 for x in maps["labels"]]), np.array([len(x) == 1 for x in maps["labels"]])
        for label, part in own.groupby("label"):
            if same_label:
                fits = np.array([label in x for x in maps["labels"]])
            else:
                fits = ~(single[1] & (single[0] == label))
            for at in range(0, len(part), TOGETHER):
                some = part.iloc[at : at + TOGETHER]
                reach = _reach(np.vstack(some["vector"].to_numpy(), dtype=np.float64), least, most)
                for lows, highs, lower, upper in zip(some["lows"], some["highs"], *reach):
                    for low, high in zip(lows, highs):
                        read |= fits & (upper >= low) & (lower <= high)
        return pd.DataFrame({"part": own["part"].iloc[0], "length": maps["length"][read], "block": maps["block"][read]})

    groups = 1 + zones.count() // ZONES
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("zone")
    parts = asked.select("part", "length").distinct()
    own = asked.select("*", each)
    maps = _apart(zones.withColumn("zone", F.pmod(F.xxhash64("block"), F.lit(groups))).join(parts, "length"))
    chosen = settled(own.groupBy("part", "length", "zone").cogroup(maps.groupBy("part", "length", "zone")).applyInPandas(
        choose, "part long, length int, block long"))

    def search(own: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return _best(own, rows, k, same_label).drop(columns="nth")

    key = ["part", "length", "block"]
    own = asked.drop("block").join(chosen, ["part", "length"]).groupBy(*key)
    found = own.cogroup(_apart(blocks.join(chosen, home)).groupBy(*key)).applyInPandas(search, "id long, window long, found long, score long")
    order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95) -> DataFrame:
    """For each anchor and each of its best positives the best rows of other labels that stay clearly below.

    ``rows`` has id, label and vector (whole numbers); ``is_anchor`` picks anchors by
    these. A row's score is its inner product with the anchor; ties go to the smaller id.
    An anchor's positives are the other rows of its label with the highest scores. A
    negative's score lies between ``low`` and ``high`` percent of the positive's, so a
    negative score has none. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows with a null id, label, vector or component take no part, nor do empty vectors;
    vectors of different length never meet. Of rows that repeat an id the smallest by
    label and vector counts. Blocks are written to the shared folder.
    """
    spark = rows.sparkSession
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).where(whole)
    path = scratch_path(spark, "vector-blocks")
    write_blocks(rows, path)
    blocks = spark.read.parquet(path)
    zones = settled(zone_maps(blocks))

    anchors = anchor_parts(blocks.where(is_anchor))
    every = [F.array(F.lit(x).cast("long")).alias(name) for name, x in (("names", 0), ("lows", -(1 << 62)), ("highs", 1 << 62))]
    near = settled(best_in_windows(blocks, zones, anchors.select("*", *every), positives, True))

    windows = near.where("score >= 0").groupBy("id").agg(F.collect_set("score").alias("names")).select(
        "id", "names", F.expr(f"transform(names, x -> (x * {low} + 99) div 100)").alias("lows"),
        F.expr(f"transform(names, x -> x * {high} div 100)").alias("highs"))
    far = best_in_windows(blocks, zones, anchors.join(windows, "id"), negatives, False)
    near = near.select("id", F.col("score").alias("window"), F.col("found").alias("positive_id"))
    return near.join(far, ["id", "window"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
        F.col("window").alias("positive_score"), F.col("score").alias("negative_score"))


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                  scale: int = 256) -> DataFrame:
    """Id, label and vector in whole steps of 1 / ``scale``, rounded down; vectors that aren't finite are left out."""
    rows = vectors.where(_finite(F.col(vector_column)))
    return rows.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                       F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding."""
    return hard_negatives(whole_vectors(table(spark, sf_dir, "embeddings")), F.col("id") % 50 == 0)
