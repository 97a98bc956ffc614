"""The scaler and the three anomaly detectors, trained and applied as Spark jobs.

Only model parameters ever reach the driver: a few hundred landmark rows, a
forest of 100 small trees, 13,027 network weights. Training data stays
distributed; each fit is a sequence of aggregations or per-partition passes.
"""
