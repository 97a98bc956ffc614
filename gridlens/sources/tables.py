"""Readers of the stored tables.

Each table is Parquet at ``<base_dir>/<name>.parquet`` (a file or a folder of
files). Reading through these helpers keeps the scan lazy, so filters and
column pruning reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("readings", "feed_messages", "operator_log", "alert_log", "metric_points",
          "sensor_registry")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


def feed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_messages")


def operator_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "operator_log")


def alert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "alert_log")


def metric_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_points")


def sensor_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_registry")
