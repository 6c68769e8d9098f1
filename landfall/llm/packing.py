"""Pack documents into as few token sequences of fixed length as possible."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import returning_memory, settled, slices, table
from landfall.llm.tokens import TOGETHER, TOGETHER_BYTES, encoder, vocabulary

#: Pieces of one length that are numbered together.
NUMBERED = 1000


def token_pieces(docs: DataFrame, path: str, kind: str = "byte", end_id: int = 2, length: int = 1024,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts, add the end id, and cut what is longer than a sequence.

    Returns id, piece (from 0), start (ids of the document before the piece), length
    and ids_crc32 (of the piece's ids as little-endian 32-bit numbers). Only the first
    piece of a cut document may be short. A null text is an empty one: its only id is
    the end id.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        encode_all = encoder(path, kind).encode_all
        for batch in batches:
            for part in slices(batch, TOGETHER, (1,), TOGETHER_BYTES):
                out = []
                for key, ids in zip(part.column(0).to_pylist(), encode_all([t or "" for t in part.column(1).to_pylist()])):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % length + 1, n + 1, length)]
                    out += [(key, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(returning_memory(run), "id long, piece int, start long, length long, ids_crc32 long")
    return rows.withColumnRenamed("id", id_column)


def dominant_sets(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Take out the sets of lengths that no other choice can beat, and return them with their numbers.

    If length a shares a sequence with one more piece at most, its best company is the
    longest b that fits, since any other could take b's place elsewhere; the same holds
    for any a whose complement is there, as the two leave no room. A piece that nothing
    fits beside stays alone. Each set taken out shrinks the rest and may settle more.
    """
    fixed, moved = [], True
    while moved:
        moved = False
        for a in sorted(counts, reverse=True):
            while counts[a] > 0:
                there = sorted(x for x in counts if counts[x] - (x == a) > 0)
                fitting = [x for x in there if a + x <= capacity]
                if not fitting:
                    chosen, n = (a,), counts[a]
                else:
                    b, low = fitting[-1], there[0]
                    # The two shortest others: the shortest one twice if there are two of it.
                    second = low if counts[low] - (low == a) > 1 else next(iter(there[1:]), capacity)
                    if a + b < capacity and a + low + second <= capacity:
                        break
                    chosen, n = (a, b), counts[a] // 2 if a == b else min(counts[a], counts[b])
                for x in chosen:
                    counts[x] -= n
                fixed.append((chosen, n))
                moved = True
    return fixed


def best_fit(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit decreasing over numbers of equal pieces: each goes where it leaves the least room."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for a in sorted((x for x in counts if counts[x] > 0), reverse=True):
        left = counts[a]
        while left:
            space = min((r for r in room if r >= a and room[r]), default=capacity)
            held, n = room[space].pop() if room.get(space) else ((), left)
            each = min(space // a, left)  # a sequence just opened or used is the tightest for the next one
            used = min(n, left // each)
            if used < n and held:
                room[space].append((held, n - used))
            room.setdefault(space - each * a, []).append((held + (a,) * each, used))
            left -= used * each
    return [x for sets in room.values() for x in sets]


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first number, end number, first sequence, offset)."""
    counts = Counter(counts)
    taken, plan, sequence = Counter(), [], 0
    for lengths, n in dominant_sets(counts, capacity) + best_fit(counts, capacity):
        offset = 0
        for x in lengths:
            plan.append((x, taken[x], taken[x] + n, sequence, offset))
            taken[x] += n
            offset += x
        sequence += n
    return plan


def packed(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add to pieces of at most ``capacity`` tokens their sequence_id and offset there.

    ``pieces`` has a column length; other columns stay. How many pieces have each
    length, at most ``capacity`` numbers, decides the whole packing, so the driver
    plans it for any number of rows. The pieces are then numbered within their length
    and look up their place.
    """
    pieces = settled(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(packing_plan(counts, capacity), "_length long, _from long, _to long, _first long, _offset long")
    groups = 1 + max(counts.values(), default=0) // NUMBERED
    names = [c for c in pieces.columns if c != "length"]
    rows = pieces.withColumn("_group", F.pmod(F.xxhash64(*names), F.lit(groups)))
    before = rows.groupBy("length", "_group").count()
    before = before.select("length", "_group", (F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*names))
    rows = rows.withColumn("_nth", nth).join(before, ["length", "_group"]).withColumn("_nth", F.col("_before") + F.col("_nth") - 1)
    # One row for each place of a length in a set of lengths: bounded by the capacity, not by the data.
    rows = rows.join(F.broadcast(plan), F.expr("length = _length and _nth >= _from and _nth < _to"))
    return rows.select(*pieces.columns, (F.col("_first") + F.col("_nth") - F.col("_from")).alias("sequence_id"), F.col("_offset").alias("offset"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces of packed sequences of 1024 tokens."""
    return packed(token_pieces(table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json")))
