"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.sources.sinks import land


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and the smallest node it is connected with, ``root``, for all linked nodes.

    ``links`` has the columns a and b. Every step hangs each node's neighbours on
    the smallest of them, first the larger and then the smaller ones, until the
    links form stars. Each step is landed in ``folder``, which cuts the lineage.
    Only a row count and a checksum reach the driver.
    """
    stars = land(_downward(links), f"{folder}/links-0")
    state, step = None, 0
    while state != (state := _checksum(stars)):
        step += 1
        stars = land(_small_star(_large_star(stars)), f"{folder}/links-{step}")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a != b").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _downward(both.filter("b > a").join(least, "a")
                     .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(moved.union(least.select("a", F.col("m").alias("b"))))


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
