"""Document fingerprints from closed syncmers.

A window of K bytes is an anchor when the smallest of its S-byte pieces, by a
fixed hash, stands first or last in it. Whether a window is chosen depends on
its own bytes alone, so two texts that share a passage share its anchors,
whatever surrounds it. A fingerprint lists the anchors' hashes in text order;
two fingerprints are compared by the anchors that match in the same order.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.corpus import documents

# Any passage of 2 * K - S - 1 = 10 bytes holds an anchor, so short texts are compared as well.
# K is the width of the machine words that the hashes are made of.
K, S = 8, 5
PIECE = np.uint64((1 << 8 * S) - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)
HIGH = np.uint64(32)
BLOCK = 1 << 20

RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def anchors(data: bytes) -> np.ndarray:
    """Hashes of the chosen windows in text order.

    A text in which no window is chosen has one anchor, the checksum of the whole;
    an empty text has none.
    """
    found = [_block_anchors(data[i:i + BLOCK + K - 1])
             for i in range(0, len(data) - K + 1, BLOCK)]
    total = np.concatenate(found) if found else np.zeros(0, "<u4")
    if data and not len(total):
        return np.array([zlib.crc32(data)], "<u4")
    return total


def _block_anchors(data: bytes) -> np.ndarray:
    windows = np.ndarray(len(data) - S + 1, "<u8", data + bytes(K - S), strides=(1,))
    rank = ((windows & PIECE) * MIX >> HIGH).astype(np.uint32)
    least, width, wanted = rank, 1, K - S + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = np.flatnonzero((rank[:len(least)] == least) | (rank[wanted - 1:] == least))
    value = windows[at] * MIX
    value = (value ^ value >> HIGH) * MIX
    return (value >> HIGH).astype("<u4")


def encode_anchors(found: np.ndarray) -> str:
    return base64.b64encode(found.tobytes()).decode()


def in_order(places: np.ndarray) -> int:
    """Length of the longest increasing run of ``places``, gaps allowed."""
    if len(places) < 2 or (np.diff(places) > 0).all():
        return len(places)
    ends: list[int] = []
    for p in places.tolist():
        i = bisect_left(ends, p)
        if i == len(ends):
            ends.append(p)
        else:
            ends[i] = p
    return len(ends)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct anchors of both texts that match in the same order, 0 to 1.

    Two empty texts are alike, an empty and another one are not.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if a is b or np.array_equal(a, b):
        return 1.0
    values_a, first_a = np.unique(a, return_index=True)
    values_b, first_b = np.unique(b, return_index=True)
    _, at_a, at_b = np.intersect1d(values_a, values_b, assume_unique=True, return_indices=True)
    places = first_b[at_b][np.argsort(first_a[at_a])]
    return 2 * in_order(places) / (len(values_a) + len(values_b))


def with_neighbours(docs: DataFrame) -> DataFrame:
    """Spread ``docs`` (doc_id, text) over ranges of ids so that each task can see every text
    together with the next one.

    Adds ``bucket`` and ``guest``: the first document of a range is also sent, as
    a guest, to the range before it, and the very first to the last range. Ranges
    hold about equally many rows. Only their bounds and first ids reach the
    driver, four for each shuffle partition. Rows without an id have no place in
    the order and are left out.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    bounds = np.unique(np.asarray(cuts, np.float64)).astype(np.int64)

    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="right"), dtype="int32")

    firsts = sorted((r[1], r[0]) for r in docs.select(
        F.pandas_udf(range_of, "int")("doc_id").alias("bucket"), "doc_id")
        .groupBy("bucket").agg(F.min("doc_id")).collect())
    guests = {first: firsts[i - 1][1] for i, (first, _) in enumerate(firsts)}

    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, ids.to_numpy(), side="right").tolist()
        return pd.Series([[{"bucket": b, "guest": False}]
                          + ([{"bucket": guests[i], "guest": True}] if i in guests else [])
                          for b, i in zip(own, ids.tolist())])

    place = F.pandas_udf(places, "array<struct<bucket:int,guest:boolean>>").asNondeterministic()
    return (docs.withColumn("place", F.explode(place("doc_id")))
            .select("place.bucket", "place.guest", "doc_id", "text")
            .repartition("bucket")
            .sortWithinPartitions("bucket", "guest", "doc_id", "text"))


def edit(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RESULT.split(", ")]
    held = None
    for batch in batches:
        rows: list[tuple] = []
        for bucket, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text or ""
            data = text.encode()
            found = anchors(data)
            if held is not None and held[0] == bucket and not held[1]:
                rows.append(_compare(*held[2:], text, found))
            held = bucket, guest, doc_id, text, found
        columns = list(zip(*rows)) or [()] * len(names)
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _compare(doc_id: int, text: str, own: np.ndarray, following: str, after: np.ndarray) -> tuple:
    data = edit(text, following).encode()
    edited = anchors(data)
    return (doc_id, len(text), hashlib.sha256(data).hexdigest(), encode_anchors(own),
            encode_anchors(edited), likeness(own, edited), likeness(own, after))


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of its half-replaced text and of the
    next document. A null text counts as an empty one."""
    return with_neighbours(documents(spark, base_dir)).mapInArrow(fingerprint_rows, RESULT)
