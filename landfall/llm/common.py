"""What the operators share: reading tables, cutting lineage, word counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.session import ensure_checkpoint_dir

#: White space is a space or one of the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """The same rows, kept in the shared checkpoint folder, so that later steps don't compute them again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's place in its ``group``, from 0, and ``of``, the group's number of rows.

    Rows are sorted in ranges of the whole order, so no task sorts a group. They are kept,
    because a lost range that is made again may be cut elsewhere.
    """
    rows = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    rows = settled(rows.withColumn("nth", F.monotonically_increasing_id())).withColumn("range", F.shiftright("nth", 33))
    ranges = rows.groupBy("group", "range").agg(F.count("*").alias("n"), F.min("nth").alias("first"))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("range")) - F.col("n") - F.col("first")
    ranges = ranges.select("group", "range", before.alias("before"), F.sum("n").over(group).alias("of"))
    return rows.join(ranges, ["group", "range"]).withColumn("place", F.col("before") + F.col("nth")).drop("range", "nth", "before")


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*columns: Column | str, seed: int) -> Column:
    """A number above 0 and below 1 that depends on nothing but the columns' values and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)


def free_name(df: DataFrame, name: str) -> str:
    """The name, with as many underscores after it as no column of the table has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """A function over Arrow batches that gives unused memory back at its end.

    Spark keeps Python workers for later tasks, and Arrow would keep what the largest batch took.
    """

    def task(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return task


def slices(batch: pa.RecordBatch, rows: int, texts: tuple[int, ...], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of so many rows and bytes of text at most; a longer row is a part of its own."""
    long = np.zeros(batch.num_rows, np.int64)
    for column in texts:
        long += pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(long), 0
    while at < batch.num_rows:
        before = ends[at] - long[at]
        to = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + size, "right"))))
        yield batch.slice(at, to - at)
        at = to
