"""Near-duplicate documents by fast similarity sketching and exact verification.

A document is the set of its word shingles. Its sketch has a fixed number of
bins. In every round each shingle is hashed to one bin, and the smallest value
of the first round that reaches a bin stays there; after as many rounds as
there are bins, every bin still empty takes the smallest value of all shingles,
so that each coordinate fills. Documents that agree in a whole band of
coordinates meet in a bucket.

Verification runs on the full sets in two steps, neither of which lists all
pairs of a bucket. First each member is compared with the bucket's smallest
document. Buckets whose members are then not all connected are compared in
blocks, where documents already connected are skipped. So only the sketch,
whose chance to miss a pair at the threshold is at most ``MISS``, can lose a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.corpus import DOCUMENT_COLUMNS, documents
from gridlens.session import job_folder
from gridlens.sources.sinks import land

BINS = 256
MISS = 1e-6
BASE = 0x5851F42D4C957F2D
MIX = np.uint64(0x9E3779B97F4A7C15)
WORDS_AT_ONCE = 100_000
BLOCK = 512                # documents that one task holds to compare others with
SLICES = 64                # the copies of one text are joined in so many slices

SIGNATURES = "doc_id long, set_id binary, n_shingles long, bands array<long>"
LINKS = "a long, b long"


@dataclass(frozen=True)
class Rule:
    """Shingles of ``words`` words; a link needs ``percent`` % of the union in common."""
    words: int = 5
    percent: int = 80

    def rows_per_band(self) -> int:
        """The longest band with which a pair at the threshold is missed at most at ``MISS``."""
        share = self.percent / 100
        return max(r for r in range(1, 17)
                   if r == 1 or (1 - share ** r) ** (BINS // r) <= MISS)


@lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the base and of its inverse, modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    def of(base: int) -> np.ndarray:
        found = np.ones(1, np.uint64)
        while len(found) < 1 << bits:
            found = np.concatenate([found, found * np.uint64(pow(base, len(found), 1 << 64))])
        return found
    return of(BASE), of(inverse)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles.

    Words are what ASCII white space parts, with A-Z in lower case. A text with
    fewer words is one shingle; without words it has none.
    """
    found = (text or "").encode().lower().split()
    parts = [_hashes(found[i:i + WORDS_AT_ONCE + words - 1], words)
             for i in range(0, max(len(found) - words + 1, min(len(found), 1)), WORDS_AT_ONCE)]
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def _hashes(found: list[bytes], words: int) -> np.ndarray:
    """A polynomial hash of every window of words, from running sums over the bytes."""
    line = np.frombuffer(b" ".join(found) + b" ", np.uint8)
    power, inverse = powers(max(20, len(line).bit_length()))
    sums = np.zeros(len(line) + 1, np.uint64)
    np.cumsum((line + np.uint64(1)) * power[:len(line)], out=sums[1:])
    ends = np.flatnonzero(line == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(found))
    first, last = starts[:len(starts) - size + 1], ends[size - 1:]
    return mixed((sums[last] - sums[first]) * inverse[first])


def sketch(values: np.ndarray) -> np.ndarray:
    """``BINS`` coordinates; two sets agree in each with the chance of their Jaccard likeness."""
    filled = np.zeros(BINS, np.uint64)
    empty = np.ones(BINS, bool)
    at = 0
    while at < BINS and empty.any():
        rounds = np.arange(at, min(BINS, at + max(1, 4 * BINS // len(values))), dtype=np.uint64)
        at += len(rounds)
        drawn = mixed(values + (rounds[:, None] + np.uint64(1)) * MIX)
        # bin, round and value in one number: the smallest of each bin comes first
        key = ((drawn >> np.uint64(56)) << np.uint64(56)) | (rounds[:, None] << np.uint64(48)) \
            | (drawn & np.uint64((1 << 48) - 1))
        key = np.sort(key, axis=None)
        bins = (key >> np.uint64(56)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        first = first[empty[bins[first]]]
        filled[bins[first]] = key[first]
        empty[bins[first]] = False
    if empty.any():
        left = np.flatnonzero(empty).astype(np.uint64)
        filled[empty] = mixed(values + (left[:, None] + np.uint64(BINS + 1)) * MIX).min(1)
    return filled


def band_keys(coordinates: np.ndarray, rows: int) -> np.ndarray:
    bands = BINS // rows
    table = coordinates[:bands * rows].reshape(bands, rows)
    key = np.arange(1, bands + 1, dtype=np.uint64) * MIX
    for i in range(rows):
        key = mixed(key ^ table[:, i])
    return key.view(np.int64)


def signatures(docs: DataFrame, rule: Rule) -> DataFrame:
    """Set size, a digest of the whole set and the band keys of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = rule.rows_per_band()
        for batch in batches:
            sets = [shingles(t, rule.words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch({
                "doc_id": batch.column(0).cast(pa.int64()),
                "set_id": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                                    for s in sets], pa.binary()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "bands": pa.array([band_keys(sketch(s), rows) if len(s) else [] for s in sets],
                                  pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNATURES)


class Block:
    """Documents of one part that the others are compared with."""

    def __init__(self, percent: int):
        self.percent = percent
        self.nodes: list[int] = []
        self.sets: list[np.ndarray] = []
        self.groups: list[int] = []

    def add(self, node: int, group: int, values: np.ndarray) -> None:
        self.nodes.append(node)
        self.groups.append(group)
        self.sets.append(values)

    def close(self) -> Iterator[tuple[int, int]]:
        """Index the shingles, then link the block's own documents."""
        self.sizes = np.array([len(s) for s in self.sets])
        owner = np.repeat(np.arange(len(self.sets)), self.sizes)
        values = np.concatenate(self.sets) if self.sets else np.zeros(0, np.uint64)
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], owner[order]
        self.group = np.array(self.groups, np.int64)
        if len(self.nodes) > 1:
            for i, node in enumerate(self.nodes):
                yield from self.links(node, int(self.group[i]), self.sets[i])
        self.sets = []

    def links(self, node: int, group: int, values: np.ndarray) -> Iterator[tuple[int, int]]:
        """One link to each group of block members that the document is similar to."""
        if not len(self.group) or (self.group == group).all():
            return
        low = np.searchsorted(self.values, values, "left")
        count = np.searchsorted(self.values, values, "right") - low
        total = int(count.sum())
        at = np.arange(total) + np.repeat(low - (np.cumsum(count) - count), count)
        common = np.bincount(self.owner[at], minlength=len(self.sizes))
        union = len(values) + self.sizes - common
        similar = np.flatnonzero((100 * common >= self.percent * union) & (self.group != group))
        found, first = np.unique(self.group[similar], return_index=True)
        for i in similar[first].tolist():
            yield node, self.nodes[i]
        self.group[np.isin(self.group, found)] = group


def compare(placed: DataFrame, texts: DataFrame, rule: Rule) -> DataFrame:
    """Links between documents that share a part.

    ``placed`` has part (two columns, key and slice), held, node and group. The
    held documents of a part are kept in memory, at most about ``BLOCK``, and the
    others stream past them. Documents of the same group aren't compared.
    """
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, open_ = None, Block(rule.percent), False
        for batch in batches:
            links: list[tuple[int, int]] = []
            for key, slice_, guest, node, group, text in zip(*(c.to_pylist() for c in batch.columns)):
                if part != (key, slice_):
                    if open_:
                        links += block.close()
                    part, block, open_ = (key, slice_), Block(rule.percent), True
                values = shingles(text, rule.words)
                if not guest:
                    block.add(node, group, values)
                    continue
                if open_:
                    links += block.close()
                    open_ = False
                links += block.links(node, group, values)
            yield _link_batch(links)
        if open_:
            yield _link_batch(list(block.close()))

    return (placed.join(texts, "node")
            .select("key", "slice", "guest", "node", "group", "text")
            .repartition("key", "slice").sortWithinPartitions("key", "slice", "guest", "node")
            .mapInArrow(match, LINKS))


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def stars(met: DataFrame) -> DataFrame:
    """Places every document beside the smallest one of each of its buckets."""
    edges = met.filter("node != center").select("center", "node").distinct()
    sizes = edges.groupBy("center").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("slices"))
    guests = edges.join(sizes, "center").select(
        F.col("center").alias("key"), F.pmod(F.hash("node"), "slices").alias("slice"),
        F.lit(True).alias("guest"), "node", F.col("node").alias("group"))
    held = sizes.select(
        F.col("center").alias("key"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)),
        F.lit(False), F.col("center").alias("node"), F.col("center").alias("group"))
    return guests.union(held)


def blocks(met: DataFrame, roots: DataFrame) -> DataFrame:
    """Places the documents of buckets that aren't connected yet, each pair of blocks once.

    Buckets with the same members are compared once.
    """
    grouped = (met.filter("members > 2").join(roots, "node", "left")
               .select("key", "node", F.coalesce("root", "node").alias("group")))
    apart = (grouped.groupBy("key")
             .agg(F.min("group").alias("low"), F.max("group").alias("high"),
                  F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("same"))
             .filter("low != high").groupBy("n", "same", "low", "high")
             .agg(F.min("key").alias("key"))
             .select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("slices")))
    own = F.pmod(F.hash("node"), "slices")
    return (grouped.join(apart, "key").withColumn("own", own)
            .select("key", F.explode(F.sequence(F.lit(0), F.col("own"))).alias("slice"),
                    "own", "node", "group")
            .select("key", "slice", (F.col("slice") != F.col("own")).alias("guest"), "node",
                    "group"))


def near_duplicates(docs: DataFrame, folder: str, rule: Rule = Rule()) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a document is connected with,
    itself included, and is kept. Texts without words are linked with nothing.
    Rows that share a doc_id count as one document. Working tables are landed in
    ``folder``.
    """
    signed = land(signatures(docs, rule), f"{folder}/signatures")
    worded = signed.filter("n_shingles > 0 and doc_id is not null")
    sets = worded.groupBy("set_id").agg(F.min("doc_id").alias("node"))
    firsts = worded.join(sets.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    keys = firsts.select(F.col("doc_id").alias("node"), F.explode("bands").alias("key")).distinct()
    buckets = (keys.groupBy("key").agg(F.min("node").alias("center"), F.count("*").alias("members"))
               .filter("members > 1"))
    met = land(keys.join(buckets, "key"), f"{folder}/buckets")
    texts = land(docs.select(F.col("doc_id").alias("node"), "text")
                 .join(met.select("node").distinct(), "node", "left_semi"), f"{folder}/texts")
    close = land(compare(stars(met), texts, rule), f"{folder}/star-links")
    roots = connected_components(close, f"{folder}/stars")
    rest = land(compare(blocks(met, roots), texts, rule), f"{folder}/block-links")
    roots = connected_components(close.union(rest), f"{folder}/all")
    named = (sets.join(roots, "node", "left")
             .select("set_id", F.coalesce("root", "node").alias("found")))
    return (with_group(signed.select("doc_id", "set_id", "n_shingles"), named)
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("found", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def with_group(rows: DataFrame, named: DataFrame) -> DataFrame:
    """Adds ``found`` of each row's set, where one set may be that of a third of all rows.

    The row of a set in ``named`` is repeated for each slice its copies lie in, so
    that the copies are joined by several tasks.
    """
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
    places = sliced.select("set_id", "slice").distinct().join(named, "set_id")
    return sliced.join(places, ["set_id", "slice"], "left")


def keep_one_of_each(docs: DataFrame, folder: str, rule: Rule = Rule()) -> DataFrame:
    """The documents that represent their group of near duplicates, with their columns.

    Of rows that share a doc_id one stays, even if their texts differ. Rows without a
    doc_id belong to no group; one of each different text stays.
    """
    kept = near_duplicates(docs, folder, rule).filter("kept").select("doc_id").distinct()
    rows = docs.select(*DOCUMENT_COLUMNS)
    return (rows.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(rows.filter("doc_id is null").dropDuplicates(["text"])))


def link_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, base_dir), job_folder(spark, "near-duplicates"),
                           Rule(words=3, percent=85))
