"""Write documents as compressed token ids in document order, and read them back.

The files are Parquet, so Spark commits them whole and any store can hold them. A
row is a run of whole documents: their ids and lengths, and one block of
``range_coder``, which can be decoded and checked alone.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import slices, table
from landfall.llm.range_coder import decode_block, encode_block
from landfall.llm.tokens import TOGETHER, TOGETHER_BYTES, encoder, vocabulary
from landfall.session import scratch_path

#: A block is closed once it has this many ids; a longer document makes a longer block.
BLOCK_IDS = 2_000_000
_FILE = "part int, block int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, kind: str = "word", vocabulary_size: int = 49_408,
                      end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write whole texts, each followed by the end id, in ascending order of their ids.

    A null text is an empty one and has only the end id. Rows that repeat an id follow
    one another by text. The rows' part and block numbers give the files' order.
    """

    def run(batches):
        encode_all = encoder(tokenizer, kind).encode_all
        end = np.array([end_id], dtype="<u4").tobytes()
        part, block, keys, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def closed():
            ids = encode_block(np.frombuffer(b"".join(held), "<u4"), vocabulary_size)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([keys], pa.list_(pa.int64())),
                pa.array([[len(x) // 4 for x in held]], pa.list_(pa.int64())), pa.array([size // 4], pa.int64()),
                pa.array([ids], pa.binary())], ["part", "block", "doc_ids", "lengths", "n_tokens", "ids"])

        for texts in (part for batch in batches for part in slices(batch, TOGETHER, (1,), TOGETHER_BYTES)):
            for key, ids in zip(texts.column(0).to_pylist(), encode_all([t or "" for t in texts.column(1).to_pylist()])):
                held.append(ids + end)
                keys.append(key)
                size += len(held[-1])
                if size >= 4 * BLOCK_IDS:
                    yield closed()
                    block, keys, held, size = block + 1, [], [], 0
        if keys:
            yield closed()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    rows.mapInArrow(run, _FILE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row for each document in the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is taken over the
    document's ids as little-endian 32-bit numbers. ``with_ids`` adds the ids themselves.
    """
    files = spark.read.schema(_FILE).parquet(path)
    # One row for each block: small beside the ids.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    blocks = files.select("part", "block", "n_tokens").withColumn("block_start", F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("block")) - F.col("n_tokens"))
    starts = blocks.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("before"))

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                part, block, keys, lengths, data = (batch.column(c)[k].as_py() for c in range(5))
                ids = decode_block(data).astype("<u4")
                ends = np.cumsum(lengths)
                pieces = [ids[b - n : b] for b, n in zip(ends.tolist(), lengths)]
                columns = [pa.array([part] * len(keys), pa.int32()), pa.array([block] * len(keys), pa.int32()), pa.array(keys, pa.int64()),
                           pa.array(ends - lengths, pa.int64()), pa.array(lengths, pa.int64()),
                           pa.array([zlib.crc32(x.tobytes()) for x in pieces], pa.int64())]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int32) for x in pieces], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "part int, block int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [x.split()[0] for x in schema.split(", ")]
    rows = files.select("part", "block", "doc_ids", "lengths", "ids").mapInArrow(run, schema)
    return rows.join(starts, ["part", "block"]).select("doc_id", (F.col("before") + F.col("start")).alias("start"), *names[4:])


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files in the shared folder, and say what a reader finds there."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, sf_dir, "documents"), path, vocabulary("word_bpe_49k.json"))
    return read_token_files(spark, path)
