"""Packing documents into training sequences: concatenate and cut.

The first pass encodes the texts and lands the ids with their place in the task
that wrote them. The tasks' token totals give every document its offset in one
long stream. The second pass cuts that stream into fixed windows: a document
gives one piece, a boundary record, for each window it lies in. Only the last
window of the corpus can need padding, and no ids are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.corpus import default_tokenizer, documents
from gridlens.llm.encode import encoder
from gridlens.session import job_folder
from gridlens.sources.sinks import land

END_ID = 1
LENGTH = 2048
TOKENS = "part int, in_part long, doc_id long, doc_tokens long, width int, packed binary"
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


def encode_in_place(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Each document's packed ids, the end id last, and the ids before it in its task."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, at = encoder(tokenizer), TaskContext.get().partitionId(), 0
        width = ids_of.dtype.itemsize
        end = np.array([END_ID], ids_of.dtype).tobytes()
        for batch in batches:
            packed = [ids_of(t) + end for t in batch.column(1).to_pylist()]
            counts = np.array([len(p) // width for p in packed], np.int64)
            before = at + np.cumsum(counts) - counts
            at += int(counts.sum())
            yield pa.record_batch({
                "part": pa.array(np.full(len(packed), part, np.int32)), "in_part": pa.array(before),
                "doc_id": batch.column(0).cast(pa.int64()), "doc_tokens": pa.array(counts),
                "width": pa.array(np.full(len(packed), width, np.int32)),
                "packed": pa.array(packed, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(encode, TOKENS)


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut documents (offset, doc_id, doc_tokens, width, packed) at every window's end."""
    for batch in batches:
        offsets, doc_ids, totals, widths, packed = (c.to_pylist() for c in batch.columns)
        rows: list[tuple] = []
        for offset, doc_id, total, width, data in zip(offsets, doc_ids, totals, widths, packed):
            ids = np.frombuffer(data, f"<u{width}").astype("<u4")
            start = 0
            while start < total:
                sequence, place = divmod(offset + start, LENGTH)
                length = min(total - start, LENGTH - place)
                rows.append((doc_id, start, length, total, sequence, place,
                             ids[start:start + length].tobytes()))
                start += length
        columns = zip(*rows) if rows else [()] * 7
        names = [c.split()[0] for c in PIECES.split(", ")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if n == "ids" else pa.int64())
             for n, c in zip(names, columns)], names)


def pack(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """The pieces of all ``docs`` (doc_id, text) in sequences of at most :data:`LENGTH` ids.

    The ids are landed in ``folder``, so that a lost executor can't change the
    offsets. A null text has the end id alone; repeated rows are packed each. The
    offsets of the tasks are one row per task of the first pass and are broadcast.
    """
    landed = land(encode_in_place(docs, tokenizer), f"{folder}/tokens")
    totals = landed.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    bases = F.broadcast(totals.select("part", before.alias("before")))
    return (landed.join(bases, "part")
            .select((F.col("before") + F.col("in_part")).alias("offset"), "doc_id", "doc_tokens",
                    "width", "packed")
            .mapInArrow(cut, PIECES))


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences: their ids, and the documents and lengths of their pieces in order."""
    piece = F.struct("offset", "doc_id", "length", "ids")
    parts = F.sort_array(F.collect_list(piece))
    return (pieces.groupBy("sequence_id").agg(parts.alias("p"))
            .select("sequence_id", F.col("p.doc_id").alias("doc_ids"),
                    F.col("p.length").alias("lengths"),
                    F.aggregate("p.ids", F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids")))


def pack_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    pieces = pack(documents(spark, base_dir), job_folder(spark, "packing"),
                  tokenizer or default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
