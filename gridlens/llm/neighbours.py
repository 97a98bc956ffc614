"""Nearest neighbours by cosine, found with randomly rotated one-bit codes.

A vector's direction is turned by a random rotation into ``bits`` numbers, of which
only the signs are kept. With one correction scalar, the cosine of the code with its
vector, the packed signs give an unbiased estimate of the cosine with any query, and a
bound on its error that shrinks with the number of bits. A query reads the codes of all
vectors, and computes exact cosines only for those whose bound reaches its k-th best.

Vectors and queries are dealt into blocks of bounded size. Each pair of blocks is one
group, so neither side is broadcast, and a group returns k rows for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.session import job_folder, ship_package
from gridlens.sources.sinks import land
from gridlens.sources.tables import read_table

BITS = 256
DEVIATIONS = 3.0      # how many standard errors the bound allows an estimate to be off
QUERY_BITS = 4        # a rotated query is rounded to integers of so many bits
VECTOR_BLOCK = 8192
QUERY_BLOCK = 8192
INDEX = "vec_id long, vector array<double>, code binary, fit double"
FOUND = "query_id long, vec_id long, score double"


def rotation(dims: int, bits: int, seed: int = 7) -> np.ndarray:
    """A random matrix (bits x dims) that keeps lengths, the same wherever it is made."""
    square = np.random.default_rng(seed).standard_normal((bits, dims))
    return np.linalg.qr(square)[0]


def code_bits(dims: int) -> int:
    """Bits of a code: :data:`BITS`, or the next multiple of 64 that holds all dimensions."""
    return max(BITS, -(-dims // 64) * 64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and the cosine of each vector with its code."""
    bits = code_bits(vectors.shape[1])
    turned = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ rotation(
        vectors.shape[1], bits).T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(bits)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, folder: str) -> DataFrame:
    """Codes of all ``vectors`` (vec_id, vector), landed in the new folder ``folder``.

    Rows without an id and vectors without a direction take no part. Of rows that
    share an id, the one with the least vector stays.
    """
    def run(batches):
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            for dims in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dims))
                values = part.column(1).flatten().to_numpy().reshape(-1, dims)
                codes, fit = encode(values)
                yield pa.record_batch({
                    "vec_id": part.column(0), "vector": part.column(1),
                    "code": pa.array([c.tobytes() for c in codes], pa.binary()),
                    "fit": pa.array(fit)})

    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("vector").cast("array<double>").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    return land(rows.mapInArrow(run, INDEX), folder)


def estimates(planes: np.ndarray, low: float, step: float, codes: np.ndarray, ones: np.ndarray,
              total: float) -> np.ndarray:
    """Inner products of one rounded query with the sign vectors of all codes.

    The query's components are ``low + step * u``. ``planes`` holds the bits of all u,
    so the sum of u over a code's ones is a weighted count of common bits.
    """
    common = np.zeros(codes.shape[1], np.int64)
    for place, plane in enumerate(planes):
        for word, query_word in zip(codes, plane):
            common += np.bitwise_count(word & query_word).astype(np.int64) << place
    return (2 * (low * ones + step * common) - total) / np.sqrt(64 * len(codes))


def search_block(ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, fit: np.ndarray,
                 query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """The k best (query_id, vec_id, score) of a block for each query.

    ``codes`` has one row of 64-bit words for each word of a code.
    """
    bits = 64 * len(codes)
    lengths = np.linalg.norm(vectors, axis=1)
    query_lengths = np.linalg.norm(queries, axis=1)
    turned = (queries / query_lengths[:, None]) @ rotation(queries.shape[1], bits).T
    ones = np.bitwise_count(codes).sum(axis=0, dtype=np.int64)
    spread = DEVIATIONS * np.sqrt((1 - np.minimum(fit, 1) ** 2) / (bits - 1)) / fit
    found = []

    for query_id, query, length, t in zip(query_ids, queries, query_lengths, turned):
        low = t.min()
        step = max(t.max() - low, 1e-12) / (2 ** QUERY_BITS - 1)
        rounded = np.rint((t - low) / step).astype(np.uint8)
        planes = np.stack([np.packbits(rounded >> p & 1).view(np.uint64)
                           for p in range(QUERY_BITS)])
        likely = estimates(planes, low, step, codes, ones, low * bits + step * rounded.sum()) / fit
        reach = likely + spread + DEVIATIONS * step / np.sqrt(12) / fit
        reach[ids == query_id] = -np.inf

        def exact(rows):
            return (vectors[rows] * query).sum(axis=1) / (lengths[rows] * length)

        first = np.argpartition(-reach, min(4 * k, len(ids) - 1))[:4 * k]
        first = first[ids[first] != query_id]
        if len(first) > k:
            limit = np.partition(exact(first), -k)[-k]
            first = np.union1d(first, np.flatnonzero(reach >= limit))
        scores = exact(first)
        best = np.lexsort((ids[first], -scores))[:k]
        found += [(int(query_id), int(ids[first[b]]), float(scores[b])) for b in best]
    return found


def nearest(index: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of each vector in ``index`` that ``is_query`` selects.

    Returns query_id, rank (from 1), vec_id and score, the exact cosine; equal scores
    rank by vec_id. Only vectors of the same length are compared.
    """
    def match(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        rows = []
        if len(vectors) and len(queries):
            x, q = (np.stack(t.column("vector").to_numpy()) for t in (vectors, queries))
            codes = np.frombuffer(b"".join(vectors.column("code").to_pylist()), np.uint64)
            rows = search_block(
                vectors.column("vec_id").to_numpy(), x,
                np.ascontiguousarray(codes.reshape(len(x), -1).T), vectors.column("fit").to_numpy(),
                queries.column("vec_id").to_numpy(), q, k)
        ids, others, scores = zip(*rows) if rows else ((), (), ())
        return pa.table({"query_id": pa.array(ids, pa.int64()), "vec_id": pa.array(others, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    total, asked = index.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    vector_blocks, query_blocks = -(-total // VECTOR_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1

    def dealt(column: str, blocks: int, other: str, others: int) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(column)
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return index.select("*", F.size("vector").alias("dims"), own, every)

    key = ["dims", "vector_block", "query_block"]
    pairs = (dealt("vector_block", vector_blocks, "query_block", query_blocks).groupBy(*key)
             .cogroup(dealt("query_block", query_blocks, "vector_block", vector_blocks)
                      .filter(is_query).drop("code", "fit").groupBy(*key)))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (pairs.applyInArrow(match, FOUND).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one."""
    ship_package(spark)
    vectors = read_table(spark, base_dir, "embeddings").select(
        "vec_id", F.col("embedding").alias("vector"))
    index = build_index(vectors, f"{job_folder(spark, 'neighbours')}/index")
    return nearest(index, F.col("vec_id") % 50 == 0)
