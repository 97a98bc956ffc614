"""Sinks that land tables so that a replayed or retried batch writes nothing twice.

Every write goes to a new folder of its own and counts once the table's next version
names it (:mod:`gridlens.sources.snapshots`). A micro-batch replayed after a restart adds
nothing, and an interrupted attempt is never read. Write errors propagate, so a failed
sink fails the micro-batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.sources.snapshots import latest_version, publish

RECORD = ["part_no", "msg_offset"]
_UPSERTED: dict[str, list[str]] = {}        # parts that this process wrote and replaced, by table


def start_table(spark: SparkSession, table_path: str, stored: str) -> None:
    """Begin a table with the rows at ``stored``, which stay where they are.

    A table that exists already is left as it is.
    """
    before = latest_version(spark, table_path)
    if not before["version"]:
        publish(spark, table_path, before, [{"path": stored, "stored": True}])


def write_batch(df: DataFrame, table_path: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Add ``df`` to a table as the rows of one batch, unless they are there already."""
    spark = df.sparkSession
    before = latest_version(spark, table_path)
    if batch_id <= before["last_batch"]:
        return
    part = _write_part(df, table_path, batch_id, partition_by)
    publish(spark, table_path, before, [*before["parts"], part], batch_id)


def upsert_batch(df: DataFrame, table_path: str, batch_id: int, keys: list[str]) -> None:
    """Put the rows of one batch in the place of those with the same ``keys``.

    The table is rewritten, so its size follows its keys and not the batches. The part
    before the last is removed if this process wrote it; the last may still be read.
    """
    spark = df.sparkSession
    before = latest_version(spark, table_path)
    if batch_id <= before["last_batch"]:
        return
    if before["parts"]:
        old = read_landed(spark, table_path).drop("batch_id")
        df = df.unionByName(old.join(df.select(*keys), keys, "left_anti"))
    part = _write_part(df, table_path, batch_id)
    publish(spark, table_path, before, [part], batch_id)
    written = _UPSERTED.setdefault(table_path, [])
    written.append(part["path"])
    if len(written) > 2:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written.pop(0))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def replace_rows(df: DataFrame, table_path: str) -> None:
    """Make ``df``, which may come from the table itself, all that the table holds."""
    spark = df.sparkSession
    before = latest_version(spark, table_path)
    part = _write_part(df.drop("batch_id"), table_path, before["version"])
    publish(spark, table_path, before, [part])


def _write_part(df: DataFrame, table_path: str, batch_id: int,
                partition_by: list[str] | None = None) -> dict:
    path = f"{table_path.rstrip('/')}/batch_id={int(batch_id)}/attempt=a{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    part = {"path": path, "batch": int(batch_id)}
    if set(RECORD) <= set(df.columns):
        landed = df.sparkSession.read.schema("part_no int, msg_offset long").parquet(path)
        part["offsets"] = {str(r[0]): [r[1], r[2]] for r in landed.groupBy("part_no").agg(
            F.min("msg_offset"), F.max("msg_offset")).collect()}
    return part


def unseen(batch: DataFrame, batch_id: int, tables: list[str]) -> DataFrame:
    """The records of a micro-batch that no earlier batch has landed in ``tables``.

    Of the earlier parts, only those are read whose offsets overlap with the batch's. On a
    feed that grows in order these are few, however many batches came before.
    """
    spark = batch.sparkSession
    ranges = batch.groupBy("part_no").agg(F.min("msg_offset"), F.max("msg_offset")).collect()
    for table in tables:
        parts = [p["path"] for p in latest_version(spark, table)["parts"]
                 if p.get("batch", -1) < batch_id and any(_overlap(p, *r) for r in ranges)]
        if parts:
            landed = spark.read.schema("part_no int, msg_offset long").parquet(*parts)
            batch = batch.join(landed, RECORD, "left_anti")
    return batch


def _overlap(part: dict, part_no: int, low: int, high: int) -> bool:
    first, last = part.get("offsets", {}).get(str(part_no), (high + 1, high))
    return first <= high and last >= low


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table stored as several files."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def land(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (which must not exist) and return a reader of it.

    Jobs whose result is a stored table return the stored rows, so callers see
    exactly what the table holds and the plan is not computed twice.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_landed(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The newest version of a table written by this module, or an empty one if none exists.

    ``batch_id`` is null for rows that the table began with.
    """
    parts = latest_version(spark, path)["parts"]
    found = []
    if own := [p["path"] for p in parts if not p.get("stored")]:
        found.append(spark.read.option("basePath", path).parquet(*own).drop("attempt")
                     .withColumn("batch_id", F.col("batch_id").cast("long")))
    if stored := [p["path"] for p in parts if p.get("stored")]:
        found.append(spark.read.parquet(*stored).withColumn("batch_id", F.lit(None).cast("long")))
    if not found:
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])
