"""Training and scoring compositions: features, the three detectors, votes, notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.rules import classify_severity, count_votes
from gridlens.models import iforest, lstm, ocsvm
from gridlens.models.bundle import Bundle, save_bundle
from gridlens.models.scaler import SCALED, apply_scaler, fit_scaler
from gridlens.operators.cleaning import dedupe_readings, distinct_by_seq, good_readings, with_event_time
from gridlens.operators.correlate import latest_note_asof
from gridlens.operators.sequences import chunk_of, sliding_windows, split_windows
from gridlens.schemas import FEATURES
from gridlens.sources.sinks import land


def training_rows(readings: DataFrame) -> DataFrame:
    """Good readings, each seq once: the rows the scaler and detectors learn from."""
    return good_readings(distinct_by_seq(readings))


def training_features(readings: DataFrame) -> DataFrame:
    """``seq`` and the features of the training rows; nothing else is shuffled."""
    return distinct_by_seq(good_readings(readings).select("seq", *FEATURES))


def sequence_rows(readings: DataFrame, scaler, chunk_seconds: int) -> DataFrame:
    """Deduplicated good readings, scaled: the input of the sequence detector.

    They are dealt out by sensor and ``chunk`` of time.
    """
    dealt = (readings.select("seq", "sensor_id", "timestamp", *FEATURES)
             .withColumn("chunk", chunk_of("timestamp", chunk_seconds))
             .repartition("sensor_id", "chunk"))
    rows = good_readings(dedupe_readings(dealt, "chunk"))
    return apply_scaler(with_event_time(rows), scaler)


def windows(readings: DataFrame, scaler, size: int = 10, chunk_seconds: int = 7 * 86400) -> DataFrame:
    return sliding_windows(sequence_rows(readings, scaler, chunk_seconds), size, chunk_col="chunk")


def train_bundle(readings: DataFrame, workdir: str, min_rows: int = 1000, seed: int = 42,
                 with_lstm: bool = True, epochs: int = 10, rows_per_shard: int = 50000,
                 status_filter: str | None = None) -> Bundle:
    """Fit the scaler and the three detectors and save them under ``workdir/bundle``.

    The scaled training rows and the windows are landed under ``workdir`` so
    that the iterative fits reread stored data instead of recomputing the
    lineage, and a lost executor costs one partition of one pass. The autoencoder
    learns in 8 shards, or more where ``rows_per_shard`` asks for them; the cluster's
    size doesn't count, so the same table gives the same models everywhere.
    """
    spark = readings.sparkSession
    rows = training_rows(readings)
    if status_filter:
        rows = rows.filter(F.upper(F.trim(F.col("status"))) == status_filter.upper())
    scaler = fit_scaler(rows, min_rows)
    scaled = land(apply_scaler(rows, scaler).select("seq", *SCALED), f"{workdir}/scaled")
    forest = iforest.fit_isolation_forest(scaled, scaler.n, seed=seed)
    svm = ocsvm.fit_one_class_svm(scaled)
    model, history = None, []
    if with_lstm:
        split = split_windows(windows(readings, scaler))
        single = F.col("features").cast("array<array<float>>").alias("features")
        landed = land(split.select("end_seq", single, "split"), f"{workdir}/windows",
                      partition_by=["split"])
        train = landed.filter(F.col("split") == "train")
        val = landed.filter(F.col("split") == "validation")
        model, history = lstm.fit_lstm_autoencoder(
            train, val, epochs=epochs, seed=seed, shards=max(8, scaler.n // rows_per_shard))
    bundle = Bundle(scaler, forest, svm, model, history)
    save_bundle(spark, bundle, f"{workdir}/bundle")
    return bundle


def sequence_errors(readings: DataFrame, bundle: Bundle) -> DataFrame:
    """Reconstruction error per window (``sensor_id, end_seq, error``)."""
    w = windows(readings, bundle.scaler, bundle.window)
    return lstm.reconstruction_error(w, bundle.lstm)


def with_sequence_flag(rows: DataFrame, readings: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``anomaly_lstm`` to ``rows``, good rows of ``readings``, by their ``seq``."""
    if bundle.lstm is None:
        return rows.withColumn("anomaly_lstm", F.lit(False))
    flagged = (sequence_errors(readings, bundle)
               .filter(F.col("error") > F.lit(bundle.threshold))
               .select(F.col("end_seq").alias("seq"), F.lit(True).alias("_hit")))
    return (rows.join(flagged, "seq", "left")
            .withColumn("anomaly_lstm", F.coalesce("_hit", F.lit(False))).drop("_hit"))


def sequence_flags(readings: DataFrame, bundle: Bundle) -> DataFrame:
    """``seq, sensor_id, anomaly_lstm`` for every good reading (each seq once).

    True exactly when the reading ends a window whose error is strictly above
    the threshold; false for a sensor's first readings, for rows removed by
    the dedupe, and for every row when the bundle has no autoencoder.
    """
    rows = training_rows(readings).select("seq", "sensor_id")
    return with_sequence_flag(rows, readings, bundle).select("seq", "sensor_id", "anomaly_lstm")


def score_frame(rows: DataFrame, bundle: Bundle) -> DataFrame:
    """Scale and run the forest and the SVM on good rows (no sequence flag)."""
    scaled = apply_scaler(rows, bundle.scaler)
    scored = iforest.score_isolation_forest(scaled, bundle.forest)
    scored = ocsvm.score_one_class_svm(scored, bundle.svm)
    return scored.drop(*SCALED)


def grade(df: DataFrame) -> DataFrame:
    votes = count_votes("anomaly_iforest", "anomaly_svm", "anomaly_lstm")
    return (df.withColumn("alert_votes", votes)
            .withColumn("severity", classify_severity("alert_votes")))


def score_readings(readings: DataFrame, notes: DataFrame, bundle: Bundle,
                   tolerance_seconds: float = 300) -> DataFrame:
    """Batch scoring of good readings: three flags, votes, severity, note correlation."""
    rows = with_event_time(training_rows(readings))
    graded = grade(with_sequence_flag(score_frame(rows, bundle), readings, bundle))
    note_rows = with_event_time(notes)
    return latest_note_asof(graded, note_rows, tolerance_seconds)
