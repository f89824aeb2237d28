"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.encoding import encoder
from cohortkit.session import run_folder


def tokenise(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids with its place among the tokens of its partition.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read. Columns: the
    document's id, ``part`` and ``part_start`` (tokens before it in its partition), ``doc_tokens`` and
    ``ids`` (little-endian unsigned 32-bit numbers, ``end_id`` last). A null text is an empty one.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        encode_text = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [encode_text(t or "") + end for t in rows.column(1).to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                starts = total + np.cumsum(sizes) - sizes
                total += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts), pa.array(sizes),
                     pa.array(ids, pa.binary())], ["doc", "part", "part_start", "doc_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"doc {kind}, part int, part_start long, doc_tokens long, ids binary")
    return out.withColumnRenamed("doc", id_col)


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Concatenate all documents and cut the stream into sequences of ``length`` tokens.

    Every sequence but the last one is full. Two passes: the first encodes the documents once, into a
    table in the shared folder, and counts each partition's tokens; running sums over those counts
    give every document its place in the whole stream. The second cuts documents where a sequence
    ends and returns one row for each piece: the document's id, ``start`` (its ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (tokens before the piece in its sequence).

    Null and empty texts give one ``end_id`` token; repeated rows are packed each time they occur, and
    null or repeated ids are passed on; an empty table gives no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'packing')}/tokens"
    tokenise(docs, tokenizer, end_id, id_col, text_col).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    # One row for each partition of the first pass, however many documents it held.
    before = (tokens.groupBy("part").agg(F.max(F.col("part_start") + F.col("doc_tokens")).alias("total"))
              .select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before")))
    at = tokens.join(F.broadcast(before), "part").withColumn("at", F.col("before") + F.col("part_start"))
    cut = F.transform(
        F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)),
        lambda s: _piece(s, length))
    return at.select(id_col, "doc_tokens", F.inline(cut)).select(
        id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def _piece(sequence, length: int):
    """What one sequence holds of the document in the current row."""
    start = F.greatest(F.lit(0).cast("long"), sequence * length - F.col("at"))
    size = F.least(F.col("doc_tokens"), (sequence + 1) * length - F.col("at")) - start
    ids = F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (size * 4).cast("int"))
    return F.struct(start.alias("start"), size.alias("length"), ids.alias("ids"), sequence.alias("sequence_id"),
                    (F.col("at") + start - sequence * length).alias("offset"))
