"""LSTM autoencoder for 10-step windows of the three scaled features.

Layers (Malhotra et al., 2016): an LSTM of 32 units with relu candidate and
output activations whose last state is repeated at every step, a second
32-unit relu LSTM returning all steps, and a dense layer to 3 values per step;
13,027 parameters. Loss is the mean absolute error over all 30 cells; Adam.

Training is data parallel (McMahan et al., 2017): the windows are dealt into shards
once and kept on the executors' disks. Every epoch broadcasts the weights and Adam
moments, each shard runs local Adam over its windows in mini-batches (shuffled by a
seeded generator), and the results are averaged weighted by row counts with a
distributed vector sum. A mini-batch is small, so a task trains several shards side by
side, in single precision: each array operation then serves all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.models.vectors import sum_partials
from gridlens.session import ship_package

STEPS = 10
INPUTS = 3
UNITS = 32
SHAPES = {
    "enc_kernel": (INPUTS, 4 * UNITS), "enc_recurrent": (UNITS, 4 * UNITS), "enc_bias": (4 * UNITS,),
    "dec_kernel": (UNITS, 4 * UNITS), "dec_recurrent": (UNITS, 4 * UNITS), "dec_bias": (4 * UNITS,),
    "out_kernel": (UNITS, INPUTS), "out_bias": (INPUTS,),
}
NAMES = list(SHAPES)
SIZE = sum(int(np.prod(s)) for s in SHAPES.values())  # 13,027

CACHE_LINE = 64    # bytes
TINY = 1e-30    # smaller moments count as 0
SHUFFLED = 10000    # windows that are shuffled together
SIDE_BY_SIDE = 8    # most shards trained in one task


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name in NAMES:
        n = int(np.prod(SHAPES[name]))
        out[name] = flat[at:at + n].reshape(SHAPES[name])
        at += n
    return out


def pack(params: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([params[n].ravel() for n in NAMES])


def init_params(seed: int = 42) -> np.ndarray:
    """Glorot-uniform kernels, orthogonal recurrent matrices, forget-gate bias 1."""
    rng = np.random.default_rng(seed)

    def glorot(shape):
        lim = np.sqrt(6.0 / (shape[0] + shape[1]))
        return rng.uniform(-lim, lim, shape)

    def orthogonal(shape):
        q, r = np.linalg.qr(rng.normal(size=(shape[1], shape[0])))
        return (q * np.sign(np.diag(r))).T[:shape[0], :shape[1]]

    def bias():
        b = np.zeros(4 * UNITS)
        b[UNITS:2 * UNITS] = 1.0
        return b

    return pack({"enc_kernel": glorot(SHAPES["enc_kernel"]),
                 "enc_recurrent": orthogonal(SHAPES["enc_recurrent"]), "enc_bias": bias(),
                 "dec_kernel": glorot(SHAPES["dec_kernel"]),
                 "dec_recurrent": orthogonal(SHAPES["dec_recurrent"]), "dec_bias": bias(),
                 "out_kernel": glorot(SHAPES["out_kernel"]), "out_bias": np.zeros(INPUTS)})


def _turned(a: np.ndarray) -> np.ndarray:
    return a.swapaxes(-1, -2)


def _matrices(flat: np.ndarray):
    """Views of the parameters as one matrix a layer and model; biases are the last rows.

    ``flat`` is [models, parameters]. A layer's weights and bias lie one after the other in it.
    """
    encoder = (INPUTS + UNITS + 1) * 4 * UNITS
    decoder = encoder + (2 * UNITS + 1) * 4 * UNITS
    return (flat[:, :encoder].reshape(len(flat), -1, 4 * UNITS),
            flat[:, encoder:decoder].reshape(len(flat), -1, 4 * UNITS),
            flat[:, decoder:].reshape(len(flat), -1, INPUTS))


def _by_gate(weights: np.ndarray) -> np.ndarray:
    """A layer's weights [models, rows, 4 * 32] as [4, models, 32, rows]."""
    return weights.reshape(len(weights), -1, 4, UNITS).transpose(2, 0, 3, 1)


def _array(shape: tuple[int, ...], dtype) -> np.ndarray:
    """Zeros that begin at a cache line, where operations run up to twice as fast."""
    size = int(np.prod(shape)) * np.dtype(dtype).itemsize
    memory = np.zeros(size + CACHE_LINE, np.uint8)
    start = -memory.ctypes.data % CACHE_LINE
    return memory[start:start + size].view(dtype).reshape(shape)


class _Layer:
    """An LSTM layer's values over a mini-batch of each of several models.

    ``seen`` holds what a step multiplies with the weights: its inputs, the outputs of the
    step before and a one for the bias. Its steps lie side by side in memory, so that one
    product can serve them all (``before``, ``after``). A step's gates are input, forget, candidate
    and output, as the weights are stored; each is one block of memory for all models, which
    is what array operations are fastest on. Without ``keep``, what earlier steps left is
    overwritten.
    """

    def __init__(self, models: int, batch: int, inputs: int, dtype, keep: bool):
        kept = STEPS if keep else 1
        rows = inputs + UNITS + 1
        side = _array((models, rows, STEPS + 1, batch), dtype)
        side[:, -1] = 1
        self.before = side[:, :, :-1].reshape(models, rows, -1)
        self.after = side[:, :, 1:].reshape(models, rows, -1)
        self.seen = side.transpose(2, 0, 1, 3)
        self.outputs = self.seen[:, :, inputs:-1]
        self.by_gate = _array((4, models, UNITS, rows), dtype)
        self.gates = _array((kept, 4, models, UNITS, batch), dtype)
        self.parts = _array((kept, 2, models, UNITS, batch), dtype)
        one_gate = models, UNITS, batch
        self.cell, self.zeros = _array(one_gate, dtype), _array(one_gate, dtype)
        self.steps = [(self.seen[t], z, z[:2], *z, self.parts[t % kept], *self.parts[t % kept],
                       self.outputs[t + 1]) for t, z in
                      ((t, self.gates[t % kept]) for t in range(STEPS))]
        if keep:
            self.dz = _array((STEPS, models, 4, UNITS, batch), dtype)
            self.slopes = _array((4, *one_gate), dtype)
            self.of_step = _array((models, rows, 4 * UNITS), dtype)
            self.dh, self.dc, self.spare = (_array(one_gate, dtype) for _ in range(3))

    @property
    def dz_side(self) -> np.ndarray:
        """``dz`` with its steps side by side, like ``before``: [models, 4, 32, 10, batch]."""
        return np.ascontiguousarray(self.dz.transpose(1, 2, 3, 0, 4))

    def run(self, weights: np.ndarray, driven: np.ndarray | None = None):
        """All steps; ``driven`` [4, models, 32, batch] is added to the gates' inputs at each.

        A sigmoid is taken as (1 + tanh(z / 2)) / 2. Cell states are never negative, so their
        relu is the state itself.
        """
        by_gate, cell, zeros = self.by_gate, self.cell, self.zeros
        by_gate[...] = _by_gate(weights)
        for halved in (by_gate, driven) if driven is not None else (by_gate,):
            halved[:2] *= 0.5
            halved[3] *= 0.5
        cell[...] = 0
        for seen, z, two, i, f, g, o, parts, new, old, outputs in self.steps:
            np.matmul(by_gate, seen, z)
            if driven is not None:
                np.add(z, driven, z)
            for sigmoid in (two, o):
                np.tanh(sigmoid, sigmoid)
                np.multiply(sigmoid, 0.5, sigmoid)
                np.add(sigmoid, 0.5, sigmoid)
            np.maximum(g, zeros, g)
            np.multiply(i, g, new)
            np.multiply(f, cell, old)
            np.add(new, old, cell)
            np.multiply(o, cell, outputs)

    def back(self, recurrent: np.ndarray, d_last: np.ndarray, grads: np.ndarray,
             d_outputs: np.ndarray | None = None):
        """Write the gradient of the weights that ``seen`` met to ``grads``.

        ``d_last`` is the gradient at the last outputs, ``d_outputs`` [models, 32, 10, batch]
        that at all of them, if the earlier ones count too. ``dz`` then holds the gradient at
        the gates' inputs. A sigmoid's slope is s * (1 - s), and ``parts`` and the outputs
        already hold s times what it was multiplied with. Each step adds its share of ``grads``
        while its values are still in the processor's cache.
        """
        slopes, dh, dc, spare = self.slopes, self.dh, self.dc, self.spare
        dh[...] = d_last
        dc[...] = 0
        grads[...] = 0
        for t in reversed(range(STEPS)):
            _, _, two, i, f, g, o, parts, _, _, outputs = self.steps[t]
            np.subtract(1, two, slopes[:2])
            np.multiply(slopes[:2], parts, slopes[:2])
            np.greater(g, 0, slopes[2])
            np.multiply(slopes[2], i, slopes[2])
            np.subtract(1, o, slopes[3])
            np.multiply(slopes[3], outputs, slopes[3])
            np.multiply(dh, o, spare)
            np.add(dc, spare, dc)
            np.multiply(slopes[:3], dc, slopes[:3])
            np.multiply(slopes[3], dh, slopes[3])
            self.dz[t] = slopes.swapaxes(0, 1)
            dz = self.dz[t].reshape(len(dh), 4 * UNITS, -1)
            np.matmul(self.seen[t], _turned(dz), self.of_step)
            np.add(grads, self.of_step, grads)
            if t:
                np.matmul(recurrent, dz, dh)
                if d_outputs is not None:
                    np.add(dh, d_outputs[:, :, t - 1], dh)
                np.multiply(dc, f, dc)


class Network:
    """Runs the same number of windows through each of several models side by side.

    Its arrays are made once and serve one mini-batch after another: they stay in the
    processor's cache, which new ones for every operation would not. So a result holds
    until the next call.
    """

    def __init__(self, models: int, batch: int, dtype=np.float32, keep: bool = True):
        self.shape = models, batch
        self.encoder = _Layer(models, batch, INPUTS, dtype, keep)
        self.decoder = _Layer(models, batch, 0, dtype, keep)
        self.grads = np.empty((models, SIZE), dtype)

    def reconstruct(self, flat: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Reconstruction [models, 3, 10 * batch] of ``x`` [models, batch, 10, 3]."""
        self.weights = encoder, decoder, output = _matrices(flat)
        self.encoder.seen[:-1, :, :INPUTS] = x.transpose(2, 0, 3, 1)
        self.encoder.run(encoder)
        code = self.encoder.outputs[-1]
        self.decoder.run(decoder[:, UNITS:], _by_gate(decoder[:, :UNITS]) @ code)
        return _turned(output) @ self.decoder.after

    def losses_and_grads(self, flat: np.ndarray, x: np.ndarray):
        """Mean absolute error over all cells and its gradient, for each model.

        ``flat`` is [models, parameters]; ``x`` is [models, batch, 10, 3], each model's own windows.
        """
        models, batch = self.shape
        diff = self.reconstruct(flat, x)
        diff -= self.encoder.before[:, :INPUTS]
        losses = np.abs(diff).mean((1, 2))
        dy = np.sign(diff)
        dy *= 1 / diff[0].size
        encoder, decoder, output = self.weights
        d_encoder, d_decoder, d_output = _matrices(self.grads)
        np.matmul(self.decoder.after, _turned(dy), d_output)
        d_outputs = (output[:, :-1] @ dy).reshape(models, UNITS, STEPS, batch)
        self.decoder.back(decoder[:, UNITS:-1], d_outputs[:, :, -1], d_decoder[:, UNITS:], d_outputs)
        driven = self.decoder.dz.sum(0).reshape(models, 4 * UNITS, batch)
        np.matmul(self.encoder.outputs[-1], _turned(driven), d_decoder[:, :UNITS])
        self.encoder.back(encoder[:, INPUTS:-1], decoder[:, :UNITS] @ driven, d_encoder)
        return losses, self.grads


def loss_and_grad(flat: np.ndarray, x: np.ndarray):
    """Mean absolute error of one model over all cells and its gradient (flat vector)."""
    losses, grads = Network(1, len(x), flat.dtype).losses_and_grads(flat[None], x[None])
    return float(losses[0]), grads[0]


@dataclass
class AdamState:
    m: np.ndarray = field(default_factory=lambda: np.zeros(SIZE))
    v: np.ndarray = field(default_factory=lambda: np.zeros(SIZE))
    t: int = 0


def adam_step(w, grad, m, v, t, lr=1e-3, b1=0.9, b2=0.999, eps=1e-7, clip=5.0):
    """Step ``t`` (from 1) of each model, a row of each array; all are changed in place."""
    size = np.empty_like(w[0])
    for w, grad, m, v in zip(w, grad, m, v):
        norm = np.sqrt(grad @ grad)
        if norm > clip:
            grad *= clip / norm
        m *= b1
        np.multiply(grad, 1 - b1, out=size)
        m += size
        v *= b2
        grad *= grad
        grad *= 1 - b2
        v += grad
        np.sqrt(v, out=size)
        size *= 1 / np.sqrt(1 - b2 ** t)
        size += eps
        np.divide(m, size, out=size)
        size *= lr / (1 - b1 ** t)
        w -= size


def windows_of(batch: pa.RecordBatch, column: str = "features") -> np.ndarray:
    """The [rows, 10, 3] array of a features column without per-row Python."""
    flat = batch.column(batch.schema.get_field_index(column)).flatten()
    if pa.types.is_list(flat.type):
        flat = flat.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(-1, STEPS, INPUTS)


@dataclass
class Autoencoder:
    weights: np.ndarray

    def errors(self, x: np.ndarray, chunk: int = 512) -> np.ndarray:
        """Mean absolute reconstruction error of each window of ``x`` [rows, 10, 3].

        The reconstruction is in single precision, as in training.
        """
        weights, network, out = self.weights[None].astype(np.float32), None, np.zeros(len(x))
        for at in range(0, len(x), chunk):
            part = x[at:at + chunk]
            if network is None or network.shape[1] != len(part):
                network = Network(1, len(part), keep=False)
            y = network.reconstruct(weights, part[None]).reshape(INPUTS * STEPS, -1)
            diff = y - part.transpose(2, 1, 0).reshape(y.shape)
            out[at:at + chunk] = np.abs(diff, out=diff).mean(0)
        return out


def _shuffle(keys: np.ndarray, seed: int, epoch: int) -> np.ndarray:
    """An order of a shard's windows: each run of ``SHUFFLED`` windows is shuffled."""
    parts = [at + np.random.default_rng([seed, epoch, int(keys[at]) & 0x7FFFFFFF])
             .permutation(min(SHUFFLED, len(keys) - at)) for at in range(0, len(keys), SHUFFLED)]
    return np.concatenate(parts)


def train_shards(shards: list[np.ndarray], weights, state: AdamState, batch_size: int):
    """One epoch of local Adam on each shard, all from the same start.

    Returns weights, first and second moments [shards, parameters], and each shard's summed
    loss and number of steps. The shards take their full batches side by side, those with
    more windows go on without the others, and each ends with its own rest.
    """
    order = sorted(range(len(shards)), key=lambda k: -len(shards[k]))
    shards = [shards[k] for k in order]
    w, m, v = (np.tile(a.astype(np.float32), (len(shards), 1)) for a in (weights, state.m, state.v))
    loss = np.zeros(len(shards))
    full = np.array([len(x) // batch_size for x in shards])
    network = None

    def step(some: slice, x: np.ndarray, number: int):
        nonlocal network
        if network is None or network.shape != x.shape[:2]:
            network = Network(*x.shape[:2])
        losses, grads = network.losses_and_grads(w[some], x)
        adam_step(w[some], grads, m[some], v[some], state.t + number)
        loss[some] += losses * x.shape[1]

    for j in range(full[0]):
        if j % 100 == 0:
            # Without a gradient, moments shrink to denormal numbers, which slow every operation.
            m[np.abs(m) < TINY] = 0
        active = int((full > j).sum())
        step(slice(active), np.stack([x[j * batch_size:(j + 1) * batch_size]
                                      for x in shards[:active]]), j + 1)
    for k, x in enumerate(shards):
        if len(x) % batch_size:
            step(slice(k, k + 1), x[None, full[k] * batch_size:], full[k] + 1)
    steps = np.array([-(-len(x) // batch_size) for x in shards])
    back = np.argsort(order)
    return w[back], m[back], v[back], loss[back], steps[back]


def _epoch_partials(dealt: DataFrame, weights, state: AdamState, epoch: int, seed: int,
                    batch_size: int):
    handle = dealt.sparkSession.sparkContext.broadcast((weights, state))

    def train(batches):
        start, moments = handle.value
        held = [(rb.column("shard").to_numpy(), rb.column("end_seq").to_numpy(), windows_of(rb))
                for rb in batches if rb.num_rows]
        if not held:
            return
        shard, keys, x = (np.concatenate(part) for part in zip(*held))
        del held
        rows = [np.flatnonzero(shard == k) for k in np.unique(shard)]
        x = [x[r[_shuffle(keys[r], seed, epoch)]] for r in rows]
        w, m, v, loss, steps = train_shards(x, start, moments, batch_size)
        n = np.array([len(r) for r in rows], dtype=np.float64)
        vec = np.concatenate([n @ w, n @ m, n @ v, [loss.sum(), n.sum(),
                              (moments.t + steps) @ n]])
        yield pa.RecordBatch.from_pydict({"pos": np.arange(len(vec), dtype=np.int64),
                                          "val": vec})

    return dealt.mapInArrow(train, "pos long, val double")


def mean_error(windows: DataFrame, weights) -> float:
    """Mean absolute reconstruction error over all windows (one distributed pass)."""
    if weights is None:
        return float("nan")
    ship_package(windows.sparkSession)
    handle = windows.sparkSession.sparkContext.broadcast(weights)

    def err(batches):
        model = Autoencoder(handle.value)
        total, count = 0.0, 0
        for rb in batches:
            x = windows_of(rb)
            if len(x):
                total += float(model.errors(x).sum())
                count += len(x)
        yield pa.RecordBatch.from_pydict({"s": [total], "n": [count]})

    row = windows.select("features").mapInArrow(err, "s double, n long").agg(
        F.sum("s"), F.sum("n")).first()
    return float(row[0]) / row[1] if row[1] else float("nan")


def side_by_side(shards: int, cores: int) -> int:
    """How many shards a task trains, so that the tasks keep all cores busy to the end."""
    turns = -(-shards // (SIDE_BY_SIDE * cores))
    return -(-shards // (turns * cores))


def fit_lstm_autoencoder(train: DataFrame, validation: DataFrame | None = None, epochs: int = 10,
                         batch_size: int = 32, seed: int = 42, shards: int = 8):
    """Train on ``train`` windows (columns ``end_seq``, ``features``).

    Returns the model and a list of (epoch, train_loss, validation_loss). The windows are
    dealt into ``shards`` by ``end_seq``, each in that order, so the model doesn't depend on
    how the table is stored or on the number of cores. A task holds the windows of up to
    ``SIDE_BY_SIDE`` shards, about 120 bytes each: more windows ask for more shards.
    """
    spark = train.sparkSession
    ship_package(spark)
    together = side_by_side(shards, spark.sparkContext.defaultParallelism)
    dealt = (train.select(F.pmod(F.hash("end_seq"), F.lit(shards)).alias("shard"), "end_seq",
                          F.flatten("features").cast("array<float>").alias("features"))
             .repartitionById(-(-shards // together), F.floor(F.col("shard") / together).cast("int"))
             .sortWithinPartitions("end_seq").persist(StorageLevel.DISK_ONLY))
    weights = init_params(seed)
    state = AdamState()
    history = []
    try:
        for epoch in range(1, epochs + 1):
            vec = sum_partials(_epoch_partials(dealt, weights, state, epoch, seed, batch_size),
                               3 * SIZE + 3)
            n = vec[3 * SIZE + 1]
            if n <= 0:
                raise ValueError("no training windows")
            weights = vec[:SIZE] / n
            state = AdamState(vec[SIZE:2 * SIZE] / n, vec[2 * SIZE:3 * SIZE] / n,
                              int(round(vec[3 * SIZE + 2] / n)))
            train_loss = vec[3 * SIZE] / n
            val_loss = mean_error(validation, weights) if validation is not None else float("nan")
            history.append((epoch, float(train_loss), float(val_loss)))
    finally:
        dealt.unpersist()
    return Autoencoder(weights), history


def reconstruction_error(windows: DataFrame, model: Autoencoder,
                         keys=("sensor_id", "end_seq")) -> DataFrame:
    """Add each window's mean absolute reconstruction error (vectorised per Arrow batch)."""
    ship_package(windows.sparkSession)
    handle = windows.sparkSession.sparkContext.broadcast(model.weights)
    key_cols = list(keys)
    key_fields = [windows.schema[k] for k in key_cols]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields) + ", error double"

    def score(batches):
        m = Autoencoder(handle.value)
        for rb in batches:
            x = windows_of(rb)
            cols = {k: rb.column(rb.schema.get_field_index(k)) for k in key_cols}
            cols["error"] = pa.array(m.errors(x) if len(x) else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_pydict(cols)

    return windows.select(*key_cols, "features").mapInArrow(score, schema)


def weights_frame(spark, model: Autoencoder) -> DataFrame:
    p = unpack(model.weights)
    rows = [(n, list(SHAPES[n]), p[n].ravel().tolist()) for n in NAMES]
    return spark.createDataFrame(rows, "name string, shape array<int>, values array<double>")


def from_weights_rows(rows) -> Autoencoder:
    by = {r["name"]: np.array(r["values"], dtype=np.float64) for r in rows}
    return Autoencoder(np.concatenate([by[n] for n in NAMES]))


__all__ = ["Autoencoder", "fit_lstm_autoencoder", "reconstruction_error", "loss_and_grad",
           "init_params", "SIZE", "pd"]
