"""Detector properties on inputs built here: scaler rules, forest and SVM behaviour,
autoencoder gradients and persistence."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gridlens.models import iforest, lstm, ocsvm
from gridlens.models.bundle import Bundle, load_bundle, save_bundle
from gridlens.models.scaler import NotEnoughTrainingRows, apply_scaler, fit_scaler


def _readings(spark, n, seed=0, constant_frequency=False, spikes=0):
    rng = np.random.default_rng(seed)
    v = rng.normal(230, 0.5, n)
    v[:spikes] += 80
    f = np.full(n, 50.0) if constant_frequency else rng.normal(50, 0.02, n)
    c = rng.normal(15, 0.2, n)
    pdf = pd.DataFrame({"seq": np.arange(n, dtype=np.int64), "voltage": v, "frequency": f,
                        "current": c})
    return spark.createDataFrame(pdf)


def test_scaler_refuses_small_tables_and_handles_constants(spark):
    with pytest.raises(NotEnoughTrainingRows):
        fit_scaler(_readings(spark, 999))
    df = _readings(spark, 1000, constant_frequency=True)
    s = fit_scaler(df)
    assert s.n == 1000 and s.scale["frequency"] == 1.0
    scaled = apply_scaler(df, s).toPandas()
    assert np.allclose(scaled["f_scaled"], 0.0)
    assert abs(scaled["v_scaled"].mean()) < 1e-9 and abs(scaled["v_scaled"].std(ddof=0) - 1) < 1e-9


def test_forest_flags_spikes_and_is_repeatable(spark):
    df = _readings(spark, 5000, spikes=40)
    s = fit_scaler(df)
    scaled = apply_scaler(df, s)
    f1 = iforest.fit_isolation_forest(scaled, s.n, seed=7)
    f2 = iforest.fit_isolation_forest(scaled, s.n, seed=7)
    out = iforest.score_isolation_forest(scaled, f1).toPandas().sort_values("seq")
    rate = out["anomaly_iforest"].mean()
    assert 0.005 <= rate <= 0.02
    assert out["anomaly_iforest"].iloc[:40].mean() >= 5 * out["anomaly_iforest"].iloc[40:].mean()
    assert np.array_equal(f1.threshold, f2.threshold) and f1.threshold_score == f2.threshold_score
    assert ((out["score"] > 0) & (out["score"] <= 1)).all()


def test_full_trees_score_rows_like_a_walk_from_node_to_node():
    rng = np.random.default_rng(9)
    x = rng.normal(size=(400, 3))
    trees = [dict(zip(("tree", "feature", "threshold", "left", "right", "leaf_path"),
                      (k, *iforest.grow_tree(x[k::4], rng, 7)))) for k in range(4)]
    forest = iforest.Forest.from_rows(trees, 100, 7)

    def path(tree, row):
        node = 0
        while tree["feature"][node] >= 0:
            side = "left" if row[tree["feature"][node]] < tree["threshold"][node] else "right"
            node = tree[side][node]
        return tree["leaf_path"][node]

    levels, paths = forest.levels()
    assert len(levels) == 7 and paths.shape == (4, 128)
    walked = np.array([np.mean([path(tree, row) for tree in trees]) for row in x])
    assert np.allclose(forest.score(x), 2 ** (-walked / iforest.average_path(100)), rtol=1e-12)


def test_average_path_length():
    assert iforest.average_path(1) == 0 and iforest.average_path(2) == 1
    assert abs(iforest.average_path(256) - 10.244770920657007) < 1e-6


def _exact_objective(x, nu=0.01, gamma=0.1, steps=4000):
    """Objective of the exact solution, by projected gradients on the dual of all rows."""
    n = len(x)
    k = ocsvm.rbf(x, x, gamma)
    cap = 1 / (nu * n)

    def nearest(v):
        lo, hi = v.min() - cap, v.max()
        for _ in range(60):
            mid = (lo + hi) / 2
            lo, hi = (mid, hi) if np.clip(v - mid, 0, cap).sum() > 1 else (lo, mid)
        return np.clip(v - lo, 0, cap)

    a = y = np.full(n, 1 / n)
    top, t = np.linalg.eigvalsh(k)[-1], 1.0
    for _ in range(steps):
        new = nearest(y - k @ y / top)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        a, y, t = new, new + (t - 1) / t_new * (new - a), t_new
    s = k @ a
    rho = np.quantile(s, nu)
    return 0.5 * a @ s - rho + np.mean(np.maximum(0, rho - s)) / nu


def test_svm_objective_within_one_percent_of_exact(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 3))
    x[:6] = 8 * np.vstack([np.eye(3), -np.eye(3)])
    pdf = pd.DataFrame(x, columns=["v_scaled", "f_scaled", "c_scaled"])
    model = ocsvm.fit_one_class_svm(spark.createDataFrame(pdf))
    exact = _exact_objective(x)
    assert abs(model.primal_objective(x) - exact) <= 0.01 * abs(exact)
    margins = model.decision(x)
    assert (margins[:6] <= np.quantile(margins, 0.02)).all()
    assert 0.005 <= (margins <= 0).mean() <= 0.02


def test_svm_scores_rows_in_small_blocks(monkeypatch):
    rng = np.random.default_rng(12)
    x, landmarks, beta = rng.normal(size=(1000, 3)), rng.normal(size=(40, 3)), rng.uniform(size=40)
    distance = ((x[:, None] - landmarks[None]) ** 2).sum(2)
    sizes, rbf = [], ocsvm.rbf
    monkeypatch.setattr(ocsvm, "rbf", lambda a, *rest: sizes.append(len(a)) or rbf(a, *rest))
    model = ocsvm.OneClassSVM(landmarks, beta, 0.5, 0.1, 0.01)
    assert np.allclose(model.decision(x), np.exp(-0.1 * distance) @ beta - 0.5)
    assert sum(sizes) == len(x) and max(sizes) <= 256


def test_grid_cells_hold_every_row_however_few_they_may_be(spark):
    x = np.random.default_rng(4).normal(size=(3000, 3)) * 5
    df = spark.createDataFrame(pd.DataFrame(x, columns=["v_scaled", "f_scaled", "c_scaled"]))
    points, share = ocsvm.weighted_cells(df, 0.25, 200)
    assert len(points) <= 200 and share.sum() == pytest.approx(1)
    assert np.allclose(share @ points, x.mean(0))


def test_lstm_has_13027_parameters_and_exact_gradients():
    assert lstm.SIZE == 13027
    w = lstm.init_params(3)
    x = np.random.default_rng(0).normal(size=(3, 10, 3))
    loss, grad = lstm.loss_and_grad(w, x)
    assert loss > 0
    idx = np.random.default_rng(1).choice(lstm.SIZE, 25, replace=False)
    for i in idx:
        e = np.zeros(lstm.SIZE)
        e[i] = 1e-6
        num = (lstm.loss_and_grad(w + e, x)[0] - lstm.loss_and_grad(w - e, x)[0]) / 2e-6
        assert abs(num - grad[i]) <= 1e-6 + 1e-3 * abs(num)


def test_lstm_training_reduces_loss(spark):
    rng = np.random.default_rng(2)
    base = np.sin(np.linspace(0, 60, 3000))[:, None] * np.array([1.0, 0.5, -0.7])
    wins = np.stack([base[i:i + 10] for i in range(0, 2900)])
    wins = wins + rng.normal(0, 0.05, wins.shape)
    pdf = pd.DataFrame({"end_seq": np.arange(len(wins)), "features": [w.tolist() for w in wins]})
    df = spark.createDataFrame(pdf, "end_seq long, features array<array<double>>").repartition(4)
    model, history = lstm.fit_lstm_autoencoder(df.limit(2600), df, epochs=3)
    assert all(np.isfinite(h[1]) and np.isfinite(h[2]) for h in history)
    assert history[-1][2] < history[0][2]


def test_lstm_does_not_depend_on_the_tables_partitions(spark):
    x = np.random.default_rng(5).normal(size=(400, 10, 3))
    pdf = pd.DataFrame({"end_seq": np.arange(len(x)), "features": [w.tolist() for w in x]})
    df = spark.createDataFrame(pdf, "end_seq long, features array<array<double>>")
    one, two = (lstm.fit_lstm_autoencoder(df.repartition(n), epochs=1, shards=3)[0] for n in (2, 5))
    assert np.allclose(one.weights, two.weights, rtol=0, atol=1e-12)


def test_shards_learn_side_by_side_what_each_learns_alone():
    x = np.random.default_rng(6).normal(size=(250, 10, 3)).astype(np.float32)
    shards = [x[:70], x[70:230], x[230:]]
    start, state = lstm.init_params(1), lstm.AdamState()
    together = lstm.train_shards(shards, start, state, 32)
    for k, shard in enumerate(shards):
        alone = lstm.train_shards([shard], start, state, 32)
        assert all(np.allclose(a[k], b[0], atol=1e-6) for a, b in zip(together, alone))
    assert together[4].tolist() == [3, 5, 1]


def test_an_epochs_mini_batches_share_the_networks_memory(monkeypatch):
    x = np.random.default_rng(8).normal(size=(2, 320, 10, 3)).astype(np.float32)
    made, network = [], lstm.Network
    monkeypatch.setattr(lstm, "Network", lambda *size: made.append(size) or network(*size))
    lstm.train_shards(list(x), lstm.init_params(1), lstm.AdamState(), 32)
    assert made == [(2, 32)]


def test_windows_are_scored_in_chunks_that_share_memory_but_no_state(monkeypatch):
    x = np.random.default_rng(10).normal(size=(70, 10, 3))
    model, made, network = lstm.Autoencoder(lstm.init_params(2)), [], lstm.Network
    alone = [model.errors(x[k:k + 1])[0] for k in range(len(x))]
    monkeypatch.setattr(lstm, "Network", lambda *size, **kw: made.append(size) or network(*size, **kw))
    assert np.allclose(model.errors(x, chunk=32), alone, rtol=1e-5)
    assert made == [(1, 32), (1, 6)]


def test_one_product_gives_a_layers_gradient_over_all_steps():
    x = np.random.default_rng(11).normal(size=(2, 5, 10, 3))
    weights = np.stack([lstm.init_params(k) for k in range(2)])
    network = lstm.Network(2, 5, np.float64)
    network.losses_and_grads(weights, x)
    layer = network.encoder
    steps = sum(layer.seen[t] @ layer.dz[t].reshape(2, 128, 5).swapaxes(1, 2) for t in range(10))
    whole = layer.before @ layer.dz_side.reshape(2, 128, 50).swapaxes(1, 2)
    assert np.allclose(whole, steps, atol=1e-15)


def test_each_gate_of_all_models_is_one_block_that_begins_at_a_cache_line():
    layer = lstm.Network(3, 32).decoder
    for gate in layer.gates[4]:
        assert gate.flags.c_contiguous and gate.ctypes.data % 64 == 0


def test_moments_without_a_gradient_become_zero_and_not_denormal():
    x = np.zeros((32 * 50, 10, 3), np.float32)     # so the input kernel has no gradient
    state = lstm.AdamState(m=np.full(lstm.SIZE, 1e-36))
    m = lstm.train_shards([x], lstm.init_params(1), state, 32)[1]
    assert not ((m != 0) & (np.abs(m) < np.finfo(np.float32).tiny)).any()


@pytest.mark.parametrize("shards, cores, turns", [(8, 8, 1), (85, 8, 2), (85, 12, 1), (850, 12, 9)])
def test_tasks_keep_all_cores_busy(shards, cores, turns):
    together = lstm.side_by_side(shards, cores)
    assert together <= lstm.SIDE_BY_SIDE
    assert (turns - 1) * cores < -(-shards // together) <= turns * cores


def test_windows_are_dealt_into_shards_once(spark, monkeypatch):
    x = np.random.default_rng(7).normal(size=(300, 10, 3))
    pdf = pd.DataFrame({"end_seq": np.arange(len(x)), "features": [w.tolist() for w in x]})
    df = spark.createDataFrame(pdf, "end_seq long, features array<array<double>>")
    stored = []
    partials = lstm._epoch_partials
    monkeypatch.setattr(lstm, "_epoch_partials", lambda dealt, *rest: (
        stored.append(dealt.storageLevel.useDisk), partials(dealt, *rest))[1])
    lstm.fit_lstm_autoencoder(df, epochs=2, shards=3)
    assert stored == [True, True]


def test_bundle_round_trip_without_autoencoder(spark, tmp_path):
    df = _readings(spark, 2000, spikes=10)
    s = fit_scaler(df)
    scaled = apply_scaler(df, s)
    forest = iforest.fit_isolation_forest(scaled, s.n)
    svm = ocsvm.fit_one_class_svm(scaled, landmarks=60)
    path = save_bundle(spark, Bundle(s, forest, svm, None), str(tmp_path / "bundle"))
    back = load_bundle(spark, path, refresh=True)
    assert back.lstm is None
    x = np.random.default_rng(0).normal(size=(50, 3))
    assert np.allclose(back.forest.score(x), forest.score(x))
    assert np.allclose(back.svm.decision(x), svm.decision(x))
