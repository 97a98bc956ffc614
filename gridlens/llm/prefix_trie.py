"""The tree of shared beginnings of conversations, with what caching them would save.

Every sequence of first turns is a node, from the root without turns on. A turn is named
by a digest of its role and text, and by the text's length. Eight turns in a row are the
columns of one row, and one ROLLUP over these columns groups the conversations by all
eight beginnings together. A longer conversation goes on in further rows, which are keyed
by the node that the row before ended in, so depth has no limit and needs no loop.

Sums over subtrees come from a second ROLLUP: each node's own figures are credited to its
smallest conversation, which belongs to all nodes above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.sources.sinks import land

WIDTH = 8
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
ROOT = ""
BLOCKS = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("prior", pa.string()),
                    ("last", pa.bool_()), *[(t, pa.string()) for t in TURNS]])
ROWS_PER_BATCH = 4096


def node_key(prior: Column, turns: Column) -> Column:
    """The key of the node that ``turns`` (an array, nulls passed over) lead to from ``prior``."""
    return F.left(F.sha2(F.concat_ws(",", prior, turns), 256), F.lit(32))


def next_key(prior: str, turns: list[str]) -> str:
    return hashlib.sha256(",".join([prior, *turns]).encode()).hexdigest()[:32]


def turn_blocks(turns: DataFrame) -> DataFrame:
    """Rows of :data:`WIDTH` turns. Only names of turns are shuffled, in a stream by task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        named = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for conv_id, own in groupby(named, key=lambda row: row[0]):
            block, prior, held = 0, ROOT, []
            for _, name in own:
                if len(held) == WIDTH:
                    yield conv_id, block, prior, False, *held
                    block, prior, held = block + 1, next_key(prior, held), []
                held.append(name)
            yield conv_id, block, prior, True, *held, *[None] * (WIDTH - len(held))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in cut(batches):
            rows.append(row)
            if len(rows) == ROWS_PER_BATCH:
                yield as_batch(rows)
                rows = []
        if rows:
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), BLOCKS)], schema=BLOCKS)

    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    name = F.concat(F.left(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256),
                           F.lit(32)), F.lit(":"), F.octet_length(text))
    schema = "conv_id long, block long, prior string, last boolean, " + ", ".join(
        f"{t} string" for t in TURNS)
    return (turns.filter(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", name.alias("name"))
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "name")
            .select("conv_id", "name").mapInArrow(run, schema))


def by_prefix(blocks: DataFrame, *sums: Column) -> DataFrame:
    """One row per node: key, depth, ``sums``, and the columns ``prior``, ``names``, ``level``.

    The bits of grouping_id tell which turns a group leaves out. Groups in which a turn is
    missing are conversations that ended before, and a later row's group without turns
    repeats the node that its ``prior`` names.
    """
    names = F.slice(F.array(*TURNS), F.lit(1), F.greatest("level", F.lit(0)))
    grouped = (blocks.rollup("prior", *TURNS)
               .agg((F.lit(WIDTH) - F.bit_count(F.grouping_id())).alias("level"),
                    F.min("block").alias("block"), *sums)
               .withColumn("names", names))
    is_node = F.when(F.col("level") > 0, F.element_at("names", -1).isNotNull()).otherwise(
        (F.col("level") == 0) & (F.col("block") == 0))
    key = F.when(F.col("level") > 0, node_key(F.col("prior"), F.col("names"))).otherwise(ROOT)
    return (grouped.filter(is_node).withColumn("key", key)
            .withColumn("depth", F.col("block") * WIDTH + F.col("level")))


def prefix_nodes(blocks: DataFrame) -> DataFrame:
    """key, parent, depth, conv_id (the smallest member), n_convs and saved (the node's own)."""
    above = F.slice("names", F.lit(1), F.greatest(F.col("level") - 1, F.lit(0)))
    parent = (F.when(F.col("level") > 1, node_key(F.col("prior"), above))
              .when(F.col("level") == 1, F.col("prior")))
    size = F.when(F.col("level") > 0, F.substring_index(F.element_at("names", -1), ":", -1)
                  .cast("long")).otherwise(0)
    return (by_prefix(blocks, F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
            .select("key", parent.alias("parent"), "depth", "conv_id", "n_convs",
                    ((F.col("n_convs") - 1) * size).alias("saved")))


def subtree_sums(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """key, n_leaves and saved_tokens of each node's subtree.

    ``nodes`` has leaf and saved. A node counts for its smallest conversation, in the row
    and column of its last turn. The sum from a column to the conversation's end is what
    the conversation adds to its node there.
    """
    level = F.when(F.col("depth") == 0, 0).otherwise((F.col("depth") - 1) % WIDTH + 1)
    block = F.floor((F.greatest("depth", F.lit(1)) - 1) / WIDTH)
    own = (nodes.withColumn("level", level).withColumn("block", block).groupBy("conv_id", "block")
           .agg(*[F.sum(F.when(F.col("level") >= i, F.col(c))).alias(f"{c}{i}")
                  for c in ("leaf", "saved") for i in range(WIDTH + 1)]))
    later = (Window.partitionBy("conv_id").orderBy(F.col("block").desc())
             .rowsBetween(Window.unboundedPreceding, -1))

    def total(c: str, i: int) -> Column:
        return F.coalesce(f"{c}{i}", F.lit(0)) + F.coalesce(F.sum(f"{c}0").over(later), F.lit(0))

    credited = blocks.join(own, ["conv_id", "block"], "left").select(
        "block", "prior", *TURNS,
        *[total(c, i).alias(f"{c}{i}") for c in ("leaf", "saved") for i in range(WIDTH + 1)])
    sums = {c: F.array(*[F.sum(f"{c}{i}") for i in range(WIDTH + 1)]).alias(c)
            for c in ("leaf", "saved")}
    found = by_prefix(credited, *sums.values())
    return found.select("key", *[F.get(c, F.col("level")).alias(name) for c, name in
                                 (("leaf", "n_leaves"), ("saved", "saved_tokens"))])


def end_digests(blocks: DataFrame) -> DataFrame:
    """key and SHA-256 of the ids of the conversations that end there, ascending, with commas.

    Ids are joined by ranges first, so the task that reads a popular node's ids in order
    gets few rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for key, own in groupby(pieces, key=lambda row: row[0]):
            total, between = hashlib.sha256(), ""
            for _, ids in own:
                total.update((between + ids).encode())
                between = ","
            yield pa.record_batch({"key": [key], "ends_sha256": [total.hexdigest()]})

    names = F.array(*TURNS)
    key = F.when(F.col("t1").isNull(), F.col("prior")).otherwise(node_key(F.col("prior"), names))
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    return (blocks.filter("last").select(key.alias("key"), "conv_id")
            .groupBy("key", F.shiftright("conv_id", 12).alias("range"))
            .agg(F.array_join(ids, ",").alias("ids"))
            .repartition("key").sortWithinPartitions("key", "range").select("key", "ids")
            .mapInArrow(run, "key string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, folder: str, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the tree over ``turns`` (conv_id, turn, role, text).

    Turns follow in order of ``turn``, those without one first, and equal ones by their
    digests. A null role or text counts as empty. Turns without a conv_id are left out.
    ``conversations`` (conv_id) names conversations that take part even without turns. No
    conversations give no nodes. Rows and nodes are landed in the new folder ``folder``.
    """
    blocks = turn_blocks(turns)
    if conversations is not None:
        silent = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
                  .filter("conv_id is not null").join(turns.select("conv_id"), "conv_id", "left_anti"))
        blocks = blocks.unionByName(silent.select(
            "conv_id", F.lit(0).cast("long").alias("block"), F.lit(ROOT).alias("prior"),
            F.lit(True).alias("last")), allowMissingColumns=True)
    blocks = land(blocks, f"{folder}/blocks")
    nodes = prefix_nodes(blocks)
    children = (nodes.filter("parent is not null").groupBy(F.col("parent").alias("key"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = land(nodes.join(children, "key", "left").fillna(0, ["n_children"])
                 .withColumn("leaf", (F.col("n_children") == 0).cast("long")), f"{folder}/nodes")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(subtree_sums(blocks, nodes), "key")
            .join(end_digests(blocks), "key", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))
                    .alias("ends_sha256")))
