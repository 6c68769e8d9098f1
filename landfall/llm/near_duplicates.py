"""Near-duplicate documents by SetSketch registers.

A sketch holds, for each of 512 registers, the smallest of the exponentially
distributed numbers that a document's shingles draw there, rounded down to a
power of ``BASE``. Equal shingles draw equal numbers, so sketches of overlapping
sets agree in many registers, and the sketch of a union is the larger of both
registers. Eight of the first 256 registers make a band; documents that share a band are
candidates. The likelihood of how often one sketch is above, below or equal to
the other gives a joint estimate of the similarity, and what it doesn't rule out
is decided on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import free_name, returning_memory, settled, slices, table, word_count
from landfall.llm.components import connected_components
from landfall.llm.shingles import mix, shingle_sets

REGISTERS = 512
#: The first registers, which make the bands and a first quick comparison.
BANDED = 256
BASE = 1.2
#: Register of the number 1; larger numbers, from sets of a few shingles, lie below it.
ZERO = 24
#: How far below the wanted similarity an estimate may lie before a pair is dropped: over four standard errors.
SLACK = 0.07
#: Members of a bucket that one task compares with as many others.
BLOCK = 1000


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The sketches of non-empty sets of 64-bit hashes, one row of bytes for each set.

    Each hash seeds a random process of ever larger numbers that fall into random
    registers. Numbers beyond what a set of that size can need aren't drawn; sets
    with a register still open are drawn again further.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    low = np.full((len(sets), REGISTERS), np.inf)
    reach = (np.log(REGISTERS) + 3) / sizes
    todo = np.arange(len(sets))
    while len(todo):
        seeds = np.concatenate([sets[i] for i in todo])
        owner = np.repeat(todo, sizes[todo].astype(np.int64))
        at, drawn, step = np.zeros(len(seeds)), 0, 2
        while len(seeds):
            turn = np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            bits = mix(seeds[:, None] + turn)
            gaps = np.log(((bits >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / -REGISTERS
            gaps[:, 0] += at
            times = np.cumsum(gaps, axis=1)
            near = times < reach[owner][:, None]
            np.minimum.at(low.reshape(-1), (owner[:, None] * REGISTERS + (bits & np.uint64(REGISTERS - 1)).astype(np.int64))[near], times[near])
            go_on = near[:, -1]
            seeds, owner, at = seeds[go_on], owner[go_on], times[go_on, -1]
            drawn, step = drawn + step, min(64, step * 2)
        todo = todo[np.isinf(low[todo]).any(axis=1)]
        reach[todo] *= 2
    return np.clip(np.floor(1 - np.log(low) / np.log(BASE)) + ZERO, 0, 255).astype(np.uint8)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which the two sketches' register comparisons are likeliest."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    u = size_a / (size_a + size_b)
    v = 1 - u

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = chance(u - v * j), chance(v - u * j)
        return above * np.log(p) + below * np.log(q) + equal * np.log(np.maximum(1 - p - q, 1e-12))

    left, right = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(40):
        third = (right - left) / 3
        up = likelihood(left + third) < likelihood(right - third)
        left, right = np.where(up, left + third, left), np.where(up, right, right - third)
    return (left + right) / 2


def sketches(docs: DataFrame, words: int = 5) -> DataFrame:
    """Each document's number of shingles, two checksums that equal sets share, and its registers.

    ``docs`` has the columns id and text. Without any word the number is 0 and the registers are null.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, 500, (1,)):
                sets = list(shingle_sets(part.column(1), words))
                full = [s for s in sets if len(s)]
                rows = iter(registers(full)) if full else iter(())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum().view(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(mix(s).sum().view(np.int64)) for s in sets], pa.int64()),
                    pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
                ], ["id", "n_shingles", "sum1", "sum2", "sketch"])

    return docs.select(F.col("id").cast("long"), "text").mapInArrow(
        returning_memory(run), "id long, n_shingles long, sum1 long, sum2 long, sketch binary")


def _most_apart(similarity: float) -> int:
    """Banded registers in which two sketches of that similarity differ at most, but for one pair in 100,000."""
    share = -2 * np.log1p(-(1 - similarity) / 2 * (BASE - 1) / BASE) / np.log(BASE)
    return int(np.ceil(BANDED * share + 4.3 * np.sqrt(BANDED * share * (1 - share))))


def _between_groups(members: DataFrame, least: float) -> DataFrame:
    """Pairs of one bucket and different groups whose estimated similarity isn't below ``least``.

    ``members`` has key, band, id, component, n_shingles and sketch. Large buckets are
    cut into blocks that meet in pairs, each in a task of its own; a pair is returned
    for the first band that it shares, once.
    """
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "key").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    members = members.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("key", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"), (F.col("own") <= F.col("met")).alias("left"),
                             "band", "id", "component", "n_shingles", "sketch")
    apart = _most_apart(least + SLACK)

    def compared(unit: pa.Table):
        """Both ids of the pairs found in the rows of one pair of blocks."""
        left, band, same = unit["left"].to_numpy(), unit["band"][0].as_py(), unit["i"][0] == unit["j"][0]
        ids, group, size = (unit[c].to_numpy() for c in ("id", "component", "n_shingles"))
        sketch = np.frombuffer(b"".join(unit["sketch"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
        other = np.flatnonzero(left if same else ~left)
        for at in range(0, len(ids), 64):
            own = np.arange(at, min(at + 64, len(ids)))
            own = own[left[own]]
            wanted = group[own][:, None] != group[other] if not same else group[own][:, None] < group[other]
            if wanted.any():
                wanted &= (sketch[own][:, None, :BANDED] != sketch[other][None, :, :BANDED]).sum(axis=2, dtype=np.int16) <= apart
                x, y = np.nonzero(wanted)
                x, y = own[x], other[y]
                first = (sketch[x].view(np.uint64) == sketch[y].view(np.uint64)).argmax(axis=1) == band
                x, y = x[first], y[first]
                near = estimated_similarity(sketch[x], sketch[y], size[x], size[y]) >= least
                yield ids[x[near]], ids[y[near]]

    def run(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if not rows.num_rows:
                continue
            names = np.stack([rows[c].to_numpy() for c in ("key", "i", "j")])
            ends = [*(np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1).tolist()]
            for a, b in zip([0, *ends], ends):
                yield from batches_of(compared(rows.slice(a, b - a)))
            held = rows.slice(ends[-1] if ends else 0)
        if held is not None:
            yield from batches_of(compared(held))

    def batches_of(pairs):
        for a, b in pairs:
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return members.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(returning_memory(run), "a long, b long")


def _likely(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The pairs whose estimated similarity isn't below ``least``."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, REGISTERS) for c in (2, 3))
                n, m = (batch.column(c).to_numpy().astype(np.float64) for c in (4, 5))
                keep = estimated_similarity(a, b, n, m) >= least
                yield batch.select([0, 1]).filter(pa.array(keep))

    one = classes.select(F.col("id").alias("a"), F.col("sketch").alias("sa"), F.col("n_shingles").alias("na"))
    two = classes.select(F.col("id").alias("b"), F.col("sketch").alias("sb"), F.col("n_shingles").alias("nb"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "sa", "sb", "na", "nb").mapInArrow(returning_memory(run), "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, 200, (2, 3)):
                both = zip(shingle_sets(part.column(2), words), shingle_sets(part.column(3), words))
                keep = []
                for x, y in both:
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    one, two = texts.toDF("a", "ta"), texts.toDF("b", "tb")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "ta", "tb").mapInArrow(returning_memory(run), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents that are linked by a shingle similarity of ``percent`` or more.

    Returns one row for each input row: id, n_shingles, component_id (the smallest
    id that links reach) and kept (true for that document). Other columns of
    ``docs`` don't matter. Null and blank texts have no shingles and no links.
    Rows that repeat an id are kept as rows, each by its own text.

    Documents with equal sets count as one class, whose sketch is compared once.
    First each class is paired with its neighbour and the first member in every
    band's bucket, which joins most of a group with a number of pairs that grows
    with its size alone. Then every pair in a bucket whose members still lie in
    different groups is compared. A link is missed only if its two sketches share no band
    and no other links join their groups: by estimate fewer than 1 pair in 10,000 at a
    similarity of 0.85, and about 1 in 1,000 at 0.8.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = settled(sketches(source, words))
    classes = settled(rows.where("n_shingles > 0").groupBy("sum1", "sum2", "n_shingles").agg(
        F.min("id").alias("id"), F.any_value("sketch").alias("sketch")))

    bands = BANDED // 8
    keys = classes.select("id", F.array(*[F.xxhash64(F.lit(k), F.substring("sketch", 8 * k + 1, 8)) for k in range(bands)]).alias("keys"))
    keyed = keys.select("id", F.explode(F.arrays_zip(
        F.col("keys").alias("key"), F.array(*map(F.lit, range(bands))).alias("band"), F.concat(F.slice("keys", 2, bands - 1), F.slice("keys", 1, 1)).alias("next"))).alias("k"))
    keyed = keyed.select("id", "k.key", "k.band", "k.next")
    order = Window.partitionBy("key").orderBy("next", "id")
    mates = settled(keyed.select(
        "key", "band", "id", F.lag("id").over(order).alias("before"), F.lead("id").over(order).alias("after"),
        F.first("id").over(order).alias("head")).where("before is not null or after is not null"))
    pairs = mates.where("before is not null").select("id", F.explode(F.array("before", "head")).alias("other"))
    pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).where("a < b").distinct()
    least = percent / 100 - SLACK
    tried = settled(_likely(pairs, classes, least))
    texts = settled(source.join(mates.select("id").distinct(), "id", "left_semi").distinct())
    links = settled(_confirmed(tried, texts, words, percent))

    groups = connected_components(links)
    now = mates.select("key", "band", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    now = now.select("key", "band", "id", F.coalesce("component", "id").alias("component"))
    mixed = now.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = now.join(mixed.select("key"), "key").join(classes.select("id", "n_shingles", "sketch"), "id")
    more = settled(_between_groups(rest, least).distinct().join(tried, ["a", "b"], "left_anti"))
    links = links.union(_confirmed(more, texts, words, percent))

    groups = connected_components(links)
    named = classes.select("sum1", "sum2", "n_shingles", F.col("id").alias("node")).join(groups, "node", "left")
    named = named.select("sum1", "sum2", "n_shingles", F.coalesce("component", "node").alias("component"))
    out = rows.drop("sketch").join(named, ["sum1", "sum2", "n_shingles"], "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                      (F.col("id") == component).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all its columns.

    Rows are told apart by id and text together, so rows that share an id, or have none,
    go only as near copies. A null id comes after all others. Of rows that repeat both
    id and text one stays; rows with neither id nor words all stay.
    """
    key, nth, lone = (free_name(docs, x) for x in ("row_key", "nth", "lone"))
    keyed = docs.withColumn(key, F.xxhash64(id_column, text_column))
    groups = near_duplicates(keyed, key, text_column, **options).groupBy(key).agg(F.min("component_id").alias("group"))
    ids = keyed.groupBy(F.col(key)).agg(F.min(id_column).alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", F.col(key).alias("key")))
    kept = groups.join(ids, key).groupBy("group").agg(first.alias("first")).select(F.col("first.key").alias(key))
    unknown = F.col(id_column).isNull() & (word_count(text_column) == 0)
    rows = keyed.join(kept, key, "left_semi").withColumn(lone, F.when(unknown, F.monotonically_increasing_id()))
    one = F.row_number().over(Window.partitionBy(key, lone).orderBy(id_column))
    return rows.withColumn(nth, one).where(F.col(nth) == 1).select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near copies at a similarity of 0.85."""
    return near_duplicates(table(spark, sf_dir, "documents"), percent=85)
