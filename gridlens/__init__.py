"""gridlens: substation telemetry analytics on Spark.

Sensor readings and operator notes are ingested in batch or as streams, three
anomaly detectors (isolation forest, one-class SVM, LSTM autoencoder) are
trained and applied as distributed Spark jobs, their votes are graded into
alerts, and dashboard and history questions are answered as DataFrame plans.

Layout:
    sources    table readers, broker-feed decoding, idempotent sinks
    functions  column expressions (time conversion, display, rule flags)
    operators  DataFrame -> DataFrame building blocks (cleaning, buckets,
               as-of correlation, per-sensor sequences, top-k)
    models     scaler and the three detectors, model bundle persistence
    streaming  Structured Streaming jobs (collect, score, live state)
    plans      named jobs taking (spark, base_dir) and returning a DataFrame
"""

__version__ = "0.1.0"
