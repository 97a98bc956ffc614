"""The model bundle: scaler, forest, SVM and optional autoencoder as small tables.

Everything is written with Spark to a folder (shared storage on a cluster),
never pickled. ``load_bundle`` reads a folder once per process and keeps the
result, so scoring jobs and micro-batches reuse it; the detectors broadcast
their parameters to executors when they score.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import SparkSession

from gridlens.models.iforest import TREE_SCHEMA, Forest
from gridlens.models.lstm import Autoencoder, from_weights_rows, weights_frame
from gridlens.models.ocsvm import OneClassSVM
from gridlens.models.scaler import Scaler

_LOADED: dict[str, "Bundle"] = {}


@dataclass
class Bundle:
    scaler: Scaler
    forest: Forest
    svm: OneClassSVM
    lstm: Autoencoder | None = None
    lstm_history: list = field(default_factory=list)
    threshold: float = 0.75
    window: int = 10


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> str:
    path = path.rstrip("/")
    bundle.scaler.to_frame(spark).write.mode("errorifexists").parquet(f"{path}/scaler")
    f = bundle.forest
    spark.createDataFrame(f.to_rows(), TREE_SCHEMA).write.mode("errorifexists").parquet(f"{path}/forest")
    s = bundle.svm
    lm = [(float(a), float(b), float(c), float(w)) for (a, b, c), w in zip(s.landmarks, s.beta)]
    spark.createDataFrame(lm, "v double, f double, c double, beta double").coalesce(1) \
        .write.mode("errorifexists").parquet(f"{path}/svm_landmarks")
    if bundle.lstm is not None:
        weights_frame(spark, bundle.lstm).write.mode("errorifexists").parquet(f"{path}/lstm")
    manifest = {
        "forest": {"sample_size": f.sample_size, "max_depth": f.max_depth,
                   "threshold": f.threshold_score},
        "svm": {"rho": s.rho, "gamma": s.gamma, "nu": s.nu, "objective": s.objective,
                "iterations": s.iterations},
        "lstm": {"present": bundle.lstm is not None, "threshold": bundle.threshold,
                 "window": bundle.window, "history": bundle.lstm_history},
    }
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1) \
        .write.mode("errorifexists").parquet(f"{path}/manifest")
    _LOADED.pop(path, None)
    return path


def load_bundle(spark: SparkSession, path: str, refresh: bool = False) -> Bundle:
    """Read a bundle folder; the scaler, forest and SVM are required, the LSTM optional."""
    path = path.rstrip("/")
    if not refresh and path in _LOADED:
        return _LOADED[path]
    manifest = json.loads(spark.read.parquet(f"{path}/manifest").first()["manifest"])
    scaler = Scaler.from_rows(spark.read.parquet(f"{path}/scaler").collect())
    fm = manifest["forest"]
    forest = Forest.from_rows(spark.read.parquet(f"{path}/forest").collect(),
                              fm["sample_size"], fm["max_depth"], fm["threshold"])
    rows = spark.read.parquet(f"{path}/svm_landmarks").collect()
    sm = manifest["svm"]
    svm = OneClassSVM(np.array([[r["v"], r["f"], r["c"]] for r in rows]),
                      np.array([r["beta"] for r in rows]), sm["rho"], sm["gamma"], sm["nu"],
                      sm.get("objective", float("nan")), sm.get("iterations", 0))
    lm = manifest["lstm"]
    lstm = None
    if lm["present"]:
        lstm = from_weights_rows(spark.read.parquet(f"{path}/lstm").collect())
    bundle = Bundle(scaler, forest, svm, lstm, lm.get("history", []), lm["threshold"],
                    lm["window"])
    _LOADED[path] = bundle
    return bundle
