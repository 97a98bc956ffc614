"""Token ids in Arrow files of equal-length sequences.

Documents follow each other in order of their ids. Each file is an Arrow IPC
file with two fixed-size-list columns, ``ids`` and ``mask``, so that sequence i
of a memory-mapped file is a slice at a known place. The last sequence of a file
is filled up with zeros under a false mask. The schema's metadata holds the
file's place in the corpus and a table of its documents with their lengths.
"""

from __future__ import annotations

import gc
import io
import json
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

MAGIC = "ARROW1"      # the bytes that end an Arrow IPC file
END_ID = 1
PART_BYTES = 16_000_000
ENCODED = "part int, doc_id long, width int, packed binary"
ROWS = "part int, file int, place int, doc_id long, n_tokens long, ids binary"


def file_bytes(doc_ids: list[int], tokens: list[bytes], dtype: np.dtype, length: int,
               place: dict) -> bytes:
    """An Arrow file of the documents' ids in sequences of ``length``."""
    ids = np.frombuffer(b"".join(tokens), dtype)
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, dtype)
    padded[:len(ids)] = ids
    mask = np.zeros(len(padded), bool)
    mask[:len(ids)] = True
    index = pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(
        [len(t) // dtype.itemsize for t in tokens], pa.int64())})
    columns = {"ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
               "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length)}
    batch = pa.record_batch(columns).replace_schema_metadata(
        {"place": json.dumps(place), "documents": table_bytes(index)})
    return table_bytes(batch)


def table_bytes(batch: pa.RecordBatch) -> bytes:
    out = io.BytesIO()
    with pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    return out.getvalue()


def part_bounds(docs: DataFrame) -> list[int]:
    """Ids that cut ``docs`` into parts of about :data:`PART_BYTES` of text each."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    shares = [i / parts for i in range(1, parts)]
    return docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * parts))).first()[0] or [] \
        if shares else []


def encode_in_parts(docs: DataFrame, tokenizer: str, bounds: list[int]) -> DataFrame:
    """Each document's part, id, and packed ids with the end id, of ``width`` bytes each."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer)
        end = np.array([END_ID], ids_of.dtype).tobytes()
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            doc_ids = batch.column(0).cast(pa.int64())
            part = np.searchsorted(bounds, doc_ids.fill_null(0).to_numpy(), side="right")
            part[doc_ids.is_null().to_numpy(zero_copy_only=False)] = 0
            yield pa.record_batch({
                "part": pa.array(part, pa.int32()), "doc_id": doc_ids,
                "width": pa.array([ids_of.dtype.itemsize] * len(part), pa.int32()),
                "packed": pa.array((ids_of(text.as_py()) + end for text in batch.column(1)),
                                   pa.binary())})
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, length: int = 2048,
                      tokens_per_file: int = 1 << 20) -> None:
    """Encode ``docs`` (doc_id, text) and write the files to the new folder ``path``.

    Each text is followed by the end id; a null text has only that. A file is
    closed after the document that fills it. Rows without doc_id come first.
    Only ids are shuffled and sorted, by tasks that hold no vocabulary.
    Spark's text writer puts each file's bytes out as they are, to any file
    system, with Arrow's closing bytes as its line separator.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()       # a worker keeps what its task of the stage before has loaded
        gc.collect()
        pa.default_memory_pool().release_unused()
        part, file = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        tokens: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            data = file_bytes(doc_ids, tokens, np.dtype(f"<u{width}"), length,
                              {"part": part, "file": file})
            return pa.record_batch({"value": pa.array([data.removesuffix(MAGIC.encode())],
                                                      pa.binary())})

        for batch in batches:
            for doc_id, width, packed in zip(*batch.columns):
                width = width.as_py()
                doc_ids.append(doc_id.as_py())
                tokens.append(packed.as_py())
                held += len(tokens[-1]) // width
                if held >= tokens_per_file:
                    yield close()
                    doc_ids, tokens, held, file = [], [], 0, file + 1
        if doc_ids:
            yield close()

    bounds = part_bounds(docs)
    (encode_in_parts(docs, tokenizer, bounds).repartitionById(len(bounds) + 1, "part")
     .sortWithinPartitions("doc_id").select("doc_id", "width", "packed")
     .mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", MAGIC).option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place, length and ids, packed as little-endian 32-bit integers."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield file_documents(content.as_buffer())
        pa.default_memory_pool().release_unused()

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(unpack, ROWS))


def file_documents(content: pa.Buffer) -> pa.RecordBatch:
    """The documents of one file. The ids are read from the file's own memory."""
    table = pa.ipc.open_file(content).read_all()
    about = table.schema.metadata
    index = pa.ipc.open_file(about[b"documents"]).read_all()
    place = json.loads(about[b"place"])
    ids, mask = (table.column(c).combine_chunks().flatten() for c in ("ids", "mask"))
    values = ids.to_numpy()[:mask.true_count].astype("<u4")
    lengths = index.column("n_tokens").to_numpy()
    n = len(lengths)
    # Arrow never frees memory views that it converts one by one, so the array takes the buffer.
    ends = np.concatenate([[0], 4 * np.cumsum(lengths)]).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(values)])
    return pa.record_batch({
        "part": pa.array([place["part"]] * n, pa.int32()),
        "file": pa.array([place["file"]] * n, pa.int32()), "place": pa.array(range(n), pa.int32()),
        "doc_id": index.column("doc_id").combine_chunks(), "n_tokens": pa.array(lengths),
        "ids": packed})


def with_starts(found: DataFrame) -> DataFrame:
    """Adds ``start``, the number of ids before each document in the whole corpus.

    Sums run within a file, then over the files of a part, then over the parts.
    There are as many parts as tasks that wrote the files, so the last sum is small.
    """
    files = found.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    parts = files.groupBy("part").agg(F.sum("n").alias("n"))
    before_part = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    before_file = F.sum("n").over(Window.partitionBy("part").orderBy("file")) - F.col("n")
    starts = files.withColumn("in_part", before_file).drop("n").join(
        parts.select("part", before_part.alias("before")), "part")
    own = Window.partitionBy("part", "file").orderBy("place")
    return found.join(starts, ["part", "file"]).withColumn(
        "start", F.col("before") + F.col("in_part") + F.sum("n_tokens").over(own)
        - F.col("n_tokens"))


def encode_documents(spark: SparkSession, base_dir: str,
                     tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids to Arrow files, read them back and report what they hold."""
    path = job_folder(spark, "token-files")
    write_token_files(documents(spark, base_dir), f"{path}/files", tokenizer or default_tokenizer())
    found = land(read_token_files(spark, f"{path}/files")
                 .withColumn("ids_crc32", F.crc32("ids")).drop("ids"), f"{path}/documents")
    return with_starts(found).select("doc_id", "start", "n_tokens", "ids_crc32")
