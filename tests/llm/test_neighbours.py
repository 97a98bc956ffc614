"""Nearest neighbours against a scan of all pairs. The vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from gridlens.llm import neighbours
from gridlens.session import job_folder

SCHEMA = "vec_id long, vector array<double>, code string, dims int"


def test_error_bound_holds_for_nearly_all_estimates():
    rng = np.random.default_rng(3)
    vectors, query = rng.standard_normal((4000, 48)), rng.standard_normal(48)
    codes, fit = neighbours.encode(vectors)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    bits = signs.shape[1]
    query /= np.linalg.norm(query)
    estimate = signs @ (neighbours.rotation(48, bits) @ query) / np.sqrt(bits) / fit
    error = np.abs(estimate - vectors @ query / np.linalg.norm(vectors, axis=1))
    spread = np.sqrt((1 - fit ** 2) / (bits - 1)) / fit
    assert (error <= neighbours.DEVIATIONS * spread).mean() > 0.99
    assert (error <= spread).mean() < 0.9          # a bound that says something


def test_neighbours_equal_a_scan_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 300)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(4)
    x = rng.standard_normal((900, 40))
    x[100:400] = x[100]                            # a third are copies, so ranks are ties
    x[700:] = x[650] + 0.2 * rng.standard_normal((200, 40))
    rows = [(i, v.tolist(), "c", 1) for i, v in enumerate(x)]
    odd = [(1000, None), (1010, [0.0] * 40), (1020, [math.nan] * 40), (1030, [math.inf] + [1.0] * 39),
           (1040, [None] + [1.0] * 39), (None, [1.0] * 40), (1050, []), (1060, [1.0, 2.0]),
           (1061, [2.0, 1.0])]
    frame = spark.createDataFrame(rows + rows[:50] + [(i, v, None, None) for i, v in odd], SCHEMA)
    index = neighbours.build_index(frame, f"{job_folder(spark, 'neighbours')}/index")
    found = neighbours.nearest(index, F.col("vec_id") % 10 == 0, k=5).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], round(r["score"], 12)) for r in found}
    want = {(1060, 1): (1061, 0.8)}                # fewer candidates than asked for
    length = np.linalg.norm(x, axis=1)
    for q in range(0, 900, 10):
        score = (x * x[q]).sum(axis=1) / (length * length[q])
        score[q] = -2
        for rank, i in enumerate(np.lexsort((np.arange(900), -score))[:5], 1):
            want[q, rank] = (int(i), round(float(score[i]), 12))
    assert len(found) == len(got) and got == want


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    index = neighbours.build_index(none, f"{job_folder(spark, 'neighbours')}/index")
    assert neighbours.nearest(index, F.lit(True)).count() == 0
