"""Jobs over tables stored as folders, and what they land."""

from __future__ import annotations

from gridlens.operators.history import sensor_history
from gridlens.sources import tables


def test_history_keeps_points_without_measures(spark):
    # A made-up point that holds only a vote count.
    points = spark.sql("""select 'grid_metrics' measurement, 'S' sensor_id, 'NORMAL' severity,
        timestamp'2024-03-01 00:10:00' point_time, 'alert_votes' field, 0D value, 1L write_seq""")
    rows = sensor_history(points, "S", "2024-03-01T01:00:00Z").collect()
    assert [(r["voltage"], r["current"], r["frequency"]) for r in rows] == [(0.0, 0.0, 0.0)]
