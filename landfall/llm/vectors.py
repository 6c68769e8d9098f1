"""Near-duplicate vectors and exact nearest vectors, in blocks that fit one task."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import settled, table, uniform
from landfall.llm.components import connected_components

#: Rows on either side of one block of products, and the most components that they may have together.
BLOCK, BLOCK_COMPONENTS = 16_384, 1 << 20
#: Components of the products that a task holds at once.
PRODUCTS = 1 << 22
#: The cell centres are fitted on about this many vectors; every vector is then assigned.
FIT_VECTORS = 20_000
#: At most one centre for so many vectors, and at most MOST_CELLS.
CELL_VECTORS, MOST_CELLS = 2000, 2048
#: Numbers of cells are compared by where this many of the sampled vectors would go.
TRIED = 2000


def _finite(vector: Column) -> Column:
    """True for a vector whose components are all there and finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def spherical_kmeans(vectors: np.ndarray, cells: int, passes: int = 12) -> np.ndarray:
    """Unit centres such that each of the unit vectors has a high cosine with its nearest one."""
    centres = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)]
    for _ in range(passes):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _cells_of(unit: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each unit vector, and a table of the cells that it goes to: its own and earlier ones as a guest.

    If v is nearest to centre c and w to centre d, then v·(c - d) is at most
    |v - w| |c - d|, and a cosine fixes |v - w|. Of such a pair the one from the later
    cell is the guest, so the two meet once.
    """
    between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) * math.sqrt(2 - 2 * cosine) + 1e-9
    products = unit @ centres.T
    home = products.argmax(axis=1)
    near = products.max(axis=1)[:, None] - products <= between[home]
    return home, near & (np.arange(len(centres)) <= home[:, None])


def _centres(some: np.ndarray, most: int, together: float, cosine: float) -> np.ndarray:
    """Centres for the number of cells, up to ``most``, that makes the fewest copies of vectors.

    ``together`` is how many blocks the vectors of one label fill without cells. A vector
    is copied to each cell it goes to, and there once for every block. Vectors that lie in
    clusters gain by many cells; those spread evenly would be guests in most of them.
    """
    best, copies, cells = some[:1], max(1.0, together), 1
    while cells < most and copies > 1:
        cells = min(most, 4 * cells)
        centres = spherical_kmeans(some, cells)
        goes = _cells_of(some[:: -(-len(some) // TRIED)], centres, cosine)[1]
        held = goes.mean(axis=0)
        made = float((held * np.maximum(1, together * held)).sum())
        if made < copies:
            best, copies = centres, made
    return best


def _with_cells(vectors: DataFrame, centres: np.ndarray, cosine: float) -> DataFrame:
    """Each vector once, as a unit vector, with its home cell and the list of all cells that it goes to."""

    def run(batches):
        for pdf in batches:
            for _, part in pdf.groupby(pdf["vector"].map(len)):
                for at in range(0, len(part), 1024):
                    rows = part.iloc[at : at + 1024]
                    unit = _unit(np.vstack(rows["vector"].to_numpy()))
                    if unit.shape[1] == centres.shape[1]:
                        home, goes = _cells_of(unit, centres, cosine)
                        cells = [np.flatnonzero(x) for x in goes]
                    else:  # of another length than most: one cell for all of that length
                        home = np.full(len(rows), -unit.shape[1])
                        cells = list(home[:, None])
                    yield pd.DataFrame({"id": rows["id"].to_numpy(), "label": rows["label"].to_numpy(), "home": home,
                                        "cells": cells, "vector": list(unit)})

    return vectors.mapInPandas(run, "id long, label long, home int, cells array<int>, vector array<double>")


def _links_of_block(cosine: float):
    """Links between two blocks of a cell, or within one: counts for each id, and pairs of ids that connect what is linked."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf["block"] == pdf["i"]
        own, other = pdf[first], pdf[~first]
        within = pdf["i"].iloc[0] == pdf["j"].iloc[0]
        if within:
            other = own
        if own.empty or other.empty:
            return pd.DataFrame({"id": [], "n_links": [], "least": []})
        a, b = own["id"].to_numpy(), other["id"].to_numpy()
        guest_a, guest_b = own["guest"].to_numpy(), other["guest"].to_numpy()
        x, y = np.vstack(own["vector"].to_numpy()), np.vstack(other["vector"].to_numpy()).T
        # The smallest id that each vector is known to reach stands for all its links here.
        left = a.copy()
        right = left if within else b.copy()
        links_a, links_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        joined = []
        step = max(1, PRODUCTS // len(b))
        for at in range(0, len(a), step):
            part = slice(at, at + step)
            rows, columns = np.nonzero(x[part] @ y >= cosine)
            rows += at
            # Two guests meet at the home of one of them.
            real = (a[rows] != b[columns]) & ~(guest_a[rows] & guest_b[columns])
            rows, columns = rows[real], columns[real]
            if not len(rows):
                continue
            links_a += np.bincount(rows, minlength=len(a))
            links_b += np.bincount(columns, minlength=len(b))
            was = left.copy(), right.copy()
            while (left[rows] != right[columns]).any():
                least = np.minimum(left[rows], right[columns])
                np.minimum.at(left, rows, least)
                np.minimum.at(right, columns, least)
            # What was reached before stays connected with what is reached now.
            for old, new in zip(was, (left, right)):
                moved = old != new
                joined.append(np.unique(np.stack([old[moved], new[moved]]), axis=1))
        sides = [(a, links_a, left)] + [(b, links_b, right)] * (not within)
        found = [pd.DataFrame({"id": i, "n_links": n, "least": to})[n > 0] for i, n, to in sides]
        return pd.concat(found + [pd.DataFrame({"id": old, "n_links": 0, "least": new}) for old, new in joined])

    return run


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", cosine: float = 0.98) -> DataFrame:
    """Group vectors of equal label that are linked by a cosine of at least ``cosine``.

    Returns one row for each input row: id, n_links (other vectors linked directly),
    component_id (smallest id that links reach), kept (true for that vector).
    Vectors that are null, empty, zero or hold a null or non-finite component have no
    links, nor have those without a label. A repeated id stands for all its vectors.

    Spherical k-means on a bounded sample gives the cells; a vector near a border is
    also a guest next door, so cells lose no link. There are only as many cells as save
    copies of vectors. Large cells are cut into blocks that are compared in pairs, and
    only a pair's counts and reached ids leave its task.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    fit = rows.where(F.col("label").isNotNull() & _finite(F.col("vector"))).where(F.exists("vector", lambda x: x != 0)).distinct()
    sizes = fit.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    every = rows.select(F.col("id").alias(id_column))
    if sizes is None:
        return every.select(id_column, F.lit(0).cast("long").alias("n_links"), F.col(id_column).alias("component_id"),
                            F.lit(True).alias("kept"))
    some = fit.where(F.size("vector") == sizes["n"]).where(uniform("id", seed=7) <= FIT_VECTORS / sizes["count"])
    some = some.orderBy("id").limit(2 * FIT_VECTORS).select("vector").toPandas()["vector"]
    some = _unit(np.vstack(some.to_numpy())) if len(some) else np.eye(1, sizes["n"])
    most = min(MOST_CELLS, len(some), 1 + sizes["count"] // CELL_VECTORS)
    size = max(1, min(BLOCK, BLOCK_COMPONENTS // sizes["n"]))
    labels = fit.groupBy("label").count()
    together = labels.agg(F.sum(F.col("count") * F.col("count").cast("double")) / F.sum("count")).first()[0] / size

    placed = settled(_with_cells(fit, _centres(some, most, together, cosine), cosine))
    placed = placed.select("id", "label", "home", F.explode("cells").alias("cell"), "vector")
    blocks = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    placed = placed.join(blocks, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = placed.select("label", "cell", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "block",
                          "id", (F.col("cell") != F.col("home")).alias("guest"), "vector")
    found = settled(pairs.groupBy("label", "cell", "i", "j").applyInPandas(
        _links_of_block(cosine), "id long, n_links long, least long"))

    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.where("id <> least").select("id", "least"))
    out = every.join(counts.withColumnRenamed("id", id_column), id_column, "left")
    out = out.join(groups.withColumnRenamed("node", id_column), id_column, "left")
    component = F.coalesce("component", id_column)
    return out.select(id_column, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (F.col(id_column) == component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its group of near copies under the same label."""
    return near_duplicate_vectors(table(spark, sf_dir, "embeddings"))
