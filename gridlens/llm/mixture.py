"""Mixing sources to target weights by hierarchical budgeting.

A corpus is a tree: domains, their languages, and the sources of each. A token
budget flows down the tree by weight. A node that can't spend its share, even
with every text repeated ``max_epochs`` times, leaves the rest to its siblings,
and only what a whole subtree can't spend goes to the siblings of its parent.
Each leaf then spends its budget in epochs: whole passes over its texts, and
for the rest the first texts of one more pass in a seeded random order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.corpus import DOCUMENT_COLUMNS, default_tokenizer, documents
from gridlens.llm.encode import encoder
from gridlens.session import job_folder
from gridlens.sources.sinks import land

LEVELS = ("domain", "lang", "source")
SLICE_SHIFT = 54           # a leaf's random order is summed in 2**(64 - 54) slices
NO_VALUE = "(none)"


@dataclass(frozen=True)
class Mix:
    """``weights`` maps a path such as ("article", "en") to its weight among its siblings; other
    nodes weigh 1, and a weight of 0 leaves a subtree out. ``budget_share`` is the budget as a
    share of all tokens there are."""
    weights: dict[tuple[str, ...], float] = field(default_factory=lambda: {
        ("article",): 3.0, ("note",): 1.0, ("article", "en"): 2.0, ("note", "en"): 2.0})
    budget_share: float = 1.0
    max_epochs: int = 2
    seed: int = 17


def domain() -> Column:
    """Texts of 2,000 characters and more are articles, shorter ones notes."""
    return F.when(F.length("text") >= 2000, "article").otherwise("note")


def path_of(depth: int) -> Column:
    """The node of a document at ``depth``, as an array of names. A null name is a node too."""
    names = {"domain": domain(), "lang": F.col("lang"), "source": F.col("source")}
    return F.array(*[F.coalesce(names[c].cast("string"), F.lit(NO_VALUE)) for c in LEVELS[:depth]])


def token_count(tokenizer: str) -> Column:
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(tokenizer)
        return pd.Series([len(encode(t)) // encode.dtype.itemsize + 1 for t in texts],
                         dtype="int64")

    return F.pandas_udf(count, "long").asNondeterministic()("text")


def leaf_budgets(leaves: DataFrame, mix: Mix) -> DataFrame:
    """Spread the budget over ``leaves`` (path, tokens): adds ``budget``.

    Windows run over the children of one node, one narrow row each.
    """
    weight_of = F.create_map(*[x for path, w in mix.weights.items()
                               for x in (F.lit("\x1f".join(path)), F.lit(float(w)))]) \
        if mix.weights else F.lit(None).cast("map<string,double>")

    def weight(depth: int) -> Column:
        path = F.array_join(F.slice("path", 1, depth), "\x1f")
        return F.coalesce(F.try_element_at(weight_of, path), F.lit(1.0))

    every = F.lit(True)
    for depth in range(1, len(LEVELS) + 1):
        every = every & (weight(depth) > 0)
    able = leaves.withColumn("capacity", F.when(every, F.col("tokens") * mix.max_epochs)
                             .otherwise(0).cast("double"))
    budgets = able.agg(F.least(F.sum("capacity"), F.sum("tokens") * mix.budget_share)
                       .alias("budget")).select(F.array().cast("array<string>").alias("parent"),
                                                "budget")
    for depth in range(1, len(LEVELS) + 1):
        nodes = (able.filter("capacity > 0").groupBy(F.slice("path", 1, depth).alias("path"))
                 .agg(F.sum("capacity").alias("capacity"))
                 .select("path", F.slice("path", 1, depth - 1).alias("parent"), "capacity",
                         weight(depth).alias("weight")))
        budgets = share_out(nodes.join(budgets, "parent")).select(
            F.col("path").alias("parent"), "budget")
    return (leaves.join(budgets.withColumnRenamed("parent", "path"), "path", "left")
            .fillna(0.0, ["budget"]))


def share_out(children: DataFrame) -> DataFrame:
    """Replace each parent's ``budget`` by its children's shares.

    In order of capacity for its weight, a child is filled when its share of what
    the earlier ones left is at least its capacity. The others divide the rest.
    """
    family = Window.partitionBy("parent")
    earlier = family.orderBy(F.col("capacity") / F.col("weight"), "path").rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))
    weights = F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    marked = children.withColumn("full", F.col("capacity") * weights <= F.col("weight") * left)
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0)).over(family)
    others = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0)).over(family)
    return marked.withColumn("share", F.when(F.col("full"), F.col("capacity"))
                             .otherwise(rest * F.col("weight") / others)) \
        .select("path", F.col("share").alias("budget"))


def place(mix: Mix) -> Column:
    """A document's place in the seeded order of the pass after ``epochs`` whole ones."""
    return F.xxhash64(F.lit(mix.seed), F.col("epochs"), F.col("doc_id"))


def cutoffs(counted: DataFrame, folder: str, mix: Mix) -> DataFrame:
    """For each leaf the number of whole passes, and the last place in the pass that follows.

    The text that crosses the budget is used if at least half of it fits. The order
    is summed over slices first, and then only within the slice in which the leaf's
    budget ends, so that no task has to order a whole leaf.
    """
    leaves = land(counted.groupBy("path").agg(F.sum("tokens").alias("tokens")),
                  f"{folder}/leaf-tokens")
    plans = land(leaf_budgets(leaves, mix).select(
        "path", F.col("tokens").alias("leaf_tokens"), "budget",
        F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("epochs")),
        f"{folder}/leaf-budgets")
    rest = F.col("budget") - F.col("epochs") * F.col("leaf_tokens")
    placed = (counted.join(plans, "path").withColumn("place", place(mix))
              .withColumn("slice", F.shiftright("place", SLICE_SHIFT)))
    slices = placed.groupBy("path", "slice").agg(F.sum("tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("slice")) - F.col("n")
    ends = land(slices.withColumn("before", before).join(plans, "path").filter(F.col("before") <= rest)
                .groupBy("path").agg(F.max(F.struct("slice", "before")).alias("end"))
                .select("path", "end.slice", "end.before"), f"{folder}/end-slices")
    so_far = F.sum("tokens").over(Window.partitionBy("path").orderBy("place")
                                  .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    fits = (placed.join(ends, ["path", "slice"])
            .withColumn("spent", F.col("before") + so_far)
            .filter(F.col("spent") - F.col("tokens") / 2 <= rest)
            .groupBy("path").agg(F.max("place").alias("fit")))
    # where no text of the slice fits, the pass ends just before the slice
    slice_start = F.when(F.col("before") > 0, F.shiftleft("slice", SLICE_SHIFT) - 1)
    return (plans.join(ends, "path", "left").join(fits, "path", "left")
            .select(*plans.columns, F.coalesce("fit", slice_start).alias("last_place")))


def mix_documents(docs: DataFrame, folder: str, mix: Mix, tokenizer: str) -> DataFrame:
    """``docs`` in the mixture: one row for each time a document is used, ``epoch`` from 1.

    Repeated rows are drawn together. Rows without a doc_id take part, all at one
    place of the order. Tables of leaves are landed, so Spark knows their size when
    it chooses how to join them.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    counted = land(docs.select("doc_id", path_of(len(LEVELS)).alias("path"),
                               token_count(tokenizer).alias("tokens")), f"{folder}/counts")
    ends = land(cutoffs(counted, folder, mix), f"{folder}/leaf-ends")
    uses = F.col("epochs") + F.when(place(mix) <= F.col("last_place"), 1).otherwise(0)
    return (docs.withColumn("path", path_of(len(LEVELS))).join(ends, "path")
            .withColumn("uses", uses).filter("uses > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("uses")))))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents the default mixture uses, and how often, with their leaf's budget."""
    mixed = mix_documents(documents(spark, base_dir), job_folder(spark, "mixture"), Mix(),
                          default_tokenizer())
    return mixed.select("doc_id", "epoch", F.col("path")[0].alias("domain"), "lang", "source",
                        "leaf_tokens", F.col("budget").alias("leaf_budget"))
