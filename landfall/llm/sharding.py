"""Deal documents to shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import settled, table

#: Rows that are ranked together; larger groups are cut by the order's own leading bits.
RANKED = 1000


def interleaved_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
                       source_column: str = "source", seed: int = 1) -> DataFrame:
    """Give each document a shard and its place there.

    Returns id, size (UTF-8 bytes of the text and 16 for the row), text_crc32, shard
    and slot, from 0 without gaps. Rows are shuffled within their source by a seeded
    hash and ranked; the rank over the source's number of rows says how far through
    the corpus a row comes. Sorted by that and cut into equal runs, every shard holds
    the same mixture, and numbers of rows differ by one at most. Null texts have no
    bytes, null sources are a source; repeated rows each get a place.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(source_column)), F.lit("")).alias("source"),
                       (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "text_crc32"), 2)
    rows = settled(rows.withColumn("draw", draw))
    total = rows.count()
    parts = 1 + total // RANKED

    first = (F.col("draw").cast("double") / float(1 << 62) * parts).cast("long")
    rows = rows.withColumn("part", F.least(first, F.lit(parts - 1)))
    counts = rows.groupBy("source", "part").count()
    by_source = Window.partitionBy("source")
    counts = counts.select("source", "part", (F.sum("count").over(by_source.orderBy("part")) - F.col("count")).alias("before"),
                           F.sum("count").over(by_source).alias("of"))
    own = Window.partitionBy("source", "part").orderBy("draw", "id", "text_crc32", "size")
    rows = rows.withColumn("rank", F.row_number().over(own)).join(counts, ["source", "part"])
    rows = rows.withColumn("way", (F.col("before") + F.col("rank") - 0.5) / F.col("of"))
    rows = settled(rows.select("id", "source", "size", "text_crc32", "draw", "way", F.floor(F.col("way") * parts).alias("run")))

    runs = rows.groupBy("run").count()
    runs = runs.select("run", (F.sum("count").over(Window.orderBy("run")) - F.col("count")).alias("before"))
    within = Window.partitionBy("run").orderBy("way", "draw", "source", "id", "text_crc32", "size")
    out = rows.withColumn("nth", F.row_number().over(within)).join(runs, "run").withColumn("place", F.col("before") + F.col("nth") - 1)
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return out.withColumn("shard", shard).select(F.col("id").alias(id_column), "size", "text_crc32", F.col("shard").cast("int"),
                                                 (F.col("place") - start).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards with nearly equal numbers of rows."""
    placed = interleaved_shards(table(spark, sf_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
