"""Global standardisation of the three features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.schemas import FEATURES

SCALED = ("v_scaled", "f_scaled", "c_scaled")


class NotEnoughTrainingRows(ValueError):
    """Raised when the training table is below the minimum row count."""


@dataclass
class Scaler:
    mean: dict[str, float]
    scale: dict[str, float]
    n: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, float(self.mean[f]), float(self.scale[f]), int(self.n)) for f in FEATURES]
        return spark.createDataFrame(rows, "feature string, mean double, scale double, n bigint")

    @classmethod
    def from_rows(cls, rows) -> "Scaler":
        rows = list(rows)
        return cls({r["feature"]: r["mean"] for r in rows},
                   {r["feature"]: r["scale"] for r in rows}, int(rows[0]["n"]))


def fit_scaler(good: DataFrame, min_rows: int = 1000) -> Scaler:
    """Mean and population standard deviation (0 replaced by 1) in one aggregation.

    Refuses fewer than ``min_rows`` rows before anything is written.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"{f}_mean"), F.stddev_pop(f).alias(f"{f}_std")]
    row = good.agg(*aggs).first()
    n = int(row["n"])
    if n < min_rows:
        raise NotEnoughTrainingRows(f"{n} training rows, at least {min_rows} needed")
    mean = {f: float(row[f"{f}_mean"]) for f in FEATURES}
    scale = {f: (float(row[f"{f}_std"]) or 1.0) for f in FEATURES}
    return Scaler(mean, scale, n)


def apply_scaler(df: DataFrame, scaler: Scaler, names=SCALED) -> DataFrame:
    """Add ``(x - mean) / scale`` per feature as literal arithmetic (no UDF)."""
    for f, name in zip(FEATURES, names):
        df = df.withColumn(name, (F.col(f) - F.lit(scaler.mean[f])) / F.lit(scaler.scale[f]))
    return df
