"""Quality classifier: a byte-level convolutional network over the whole text.

Learned filters run over the bytes, their responses are averaged in chunks that
overlap by half, a second layer reads each chunk, and every one of its units
keeps its strongest chunk. One logistic unit combines these into the
probability that a text is good. All layers are NumPy arrays small enough to
travel with the scoring function.

Training uses a bounded sample: at most ``per_class`` labelled texts of either
class, none longer than ``max_chars``. Scoring covers every text, whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.corpus import documents, labels

TAPS, STRIDE, FILTERS, UNITS = 4, 2, 16, 24
HALF = 32                  # filter positions in half a chunk
HALF_BYTES = HALF * STRIDE
BLOCK_HALVES = 16_384      # halves held in memory at once, about 1 MB of text
GOOD = 0.7
LEAST_STEPS = 300          # a small sample is gone through more often


@dataclass
class Network:
    taps: np.ndarray       # (TAPS, 257, FILTERS): what each byte adds at each tap; row 0 is padding
    mix: np.ndarray        # (FILTERS, UNITS)
    shift: np.ndarray      # (UNITS,)
    out: np.ndarray        # (UNITS,)
    bias: np.ndarray       # (1,)

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Network:
        def draw(*shape, scale):
            return rng.normal(0, scale, shape).astype(np.float32)
        return cls(draw(TAPS, 257, FILTERS, scale=0.5), draw(FILTERS, UNITS, scale=0.5),
                   np.zeros(UNITS, np.float32), draw(UNITS, scale=0.2), np.zeros(1, np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [self.taps, self.mix, self.shift, self.out, self.bias]


def codes_of(text: str | None) -> np.ndarray:
    """Bytes plus one, padded with zeros to whole halves, two at least, and the last taps."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    halves = max(2, -(-len(data) // HALF_BYTES))
    codes = np.zeros(halves * HALF_BYTES + TAPS - STRIDE, np.int16)
    codes[:len(data)] = data
    codes[:len(data)] += 1
    return codes


def responses(net: Network, codes: np.ndarray) -> np.ndarray:
    """Filter responses at every position of ``codes``."""
    n = (len(codes) - TAPS) // STRIDE + 1
    total = net.taps[0].take(codes[:n * STRIDE:STRIDE], axis=0)
    for j in range(1, TAPS):
        total += net.taps[j].take(codes[j:j + n * STRIDE:STRIDE], axis=0)
    return np.maximum(total, 0, out=total)


def half_means(net: Network, codes: np.ndarray) -> np.ndarray:
    n = (len(codes) - TAPS + STRIDE) // HALF_BYTES
    parts = [responses(net, codes[i * HALF_BYTES:min(n, i + BLOCK_HALVES) * HALF_BYTES
                                  + TAPS - STRIDE]).reshape(-1, HALF, FILTERS).mean(1)
             for i in range(0, n, BLOCK_HALVES)]
    return np.concatenate(parts)


def chunk_units(net: Network, halves: np.ndarray) -> np.ndarray:
    return ((halves[:-1] + halves[1:]) / 2) @ net.mix + net.shift


def score_text(net: Network, text: str | None) -> float:
    """The probability that the text is good. A null text counts as an empty one."""
    best = chunk_units(net, half_means(net, codes_of(text))).max(0)
    return float(1 / (1 + np.exp(-(np.maximum(best, 0) @ net.out + net.bias[0]))))


def _sum_by_code(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.argsort(codes, kind="stable")
    found, first = np.unique(codes[order], return_index=True)
    total = np.zeros((257, values.shape[1]), np.float32)
    total[found] = np.add.reduceat(values[order], first)
    return total


def gradients(net: Network, batch: list[np.ndarray], good: np.ndarray,
              weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted logistic loss. Only each unit's strongest chunk has one."""
    grads = [np.zeros_like(a) for a in net.arrays()]
    picked: list[np.ndarray] = []
    picked_grads: list[np.ndarray] = []
    for codes, y, w in zip(batch, good, weight):
        halves = half_means(net, codes)
        units = chunk_units(net, halves)
        at = units.argmax(0)
        best = np.maximum(units[at, np.arange(UNITS)], 0)
        error = w * (1 / (1 + np.exp(-(best @ net.out + net.bias[0]))) - y) / len(batch)
        grads[3] += error * best
        grads[4] += error
        back = error * net.out * (best > 0)
        grads[2] += back
        grads[1] += ((halves[at] + halves[at + 1]) / 2).T * back
        to_halves = np.zeros_like(halves)
        each = (net.mix * back).T / 2
        np.add.at(to_halves, at, each)
        np.add.at(to_halves, at + 1, each)
        used = np.unique(np.concatenate([at, at + 1]))
        span = used[:, None] * HALF_BYTES + np.arange(HALF_BYTES + TAPS - STRIDE)
        picked.append(codes[span])
        picked_grads.append(to_halves[used] / HALF)
    codes, back = np.concatenate(picked), np.concatenate(picked_grads)
    taps = [codes[:, j:j + HALF_BYTES:STRIDE].ravel() for j in range(TAPS)]
    live = sum(net.taps[j].take(taps[j], axis=0) for j in range(TAPS)) > 0
    values = np.repeat(back, HALF, axis=0) * live
    for j in range(TAPS):
        grads[0][j] = _sum_by_code(taps[j], values)
    return grads


def fit(texts: list[str], good: list[int], epochs: int = 12, batch: int = 32,
        rate: float = 0.01, seed: int = 7) -> Network:
    """Train with Adam. Both classes weigh as in a corpus with equally many of each.

    Without texts the network stays undecided: it scores about one half.
    """
    rng = np.random.default_rng(seed)
    net = Network.fresh(rng)
    if not texts:
        net.out[:] = 0
        return net
    codes = [codes_of(t) for t in texts]
    y = np.asarray(good, np.float32)
    share = float(np.clip(y.mean(), 0.05, 0.95))
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    first, second, step = ([np.zeros_like(a) for a in net.arrays()],
                           [np.zeros_like(a) for a in net.arrays()], 0)
    batches = -(-len(codes) // batch)
    epochs = max(epochs, -(-LEAST_STEPS // batches))
    steps = epochs * batches
    for _ in range(epochs):
        order = rng.permutation(len(codes))
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            step += 1
            pace = rate * (1 - step / (steps + 1))
            grads = gradients(net, [codes[r] for r in rows], y[rows], weight[rows])
            for a, g, m, v in zip(net.arrays(), grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                a -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A quarter of the documents, by id, from which no label is learned."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 4 == 2


def training_sample(docs: DataFrame, marks: DataFrame, per_class: int = 1500,
                    max_chars: int = 16_384) -> tuple[list[str], list[int]]:
    """At most ``per_class`` texts with label 1 and as many with 0, in a fixed random order.

    Held-out documents, null labels and texts over ``max_chars`` are left out.
    The ids are drawn from the narrow label table, twice as many as needed, so
    that documents missing from ``docs`` leave the sample large.
    """
    drawn = [marks.filter((F.col("quality") == q) & ~held_out())
             .select("doc_id", F.col("quality").cast("int").alias("good"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * per_class) for q in (0, 1)]
    ids = F.broadcast(drawn[0].union(drawn[1]))
    rows = (docs.select("doc_id", "text").filter(F.length("text") <= max_chars)
            .join(ids, "doc_id")
            .select("text", "good", F.xxhash64("doc_id").alias("place")))
    kept = [r for q in (0, 1) for r in
            rows.filter(F.col("good") == q).orderBy("place", "text").limit(per_class).collect()]
    return [r["text"] for r in kept], [r["good"] for r in kept]


def quality_score(net: Network, text: Column) -> Column:
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(net, t) for t in texts], dtype="float64")

    return F.pandas_udf(score, "double").asNondeterministic()(text)


def keep_good(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a classifier trained on ``marks`` takes for good.

    Without labels there is nothing to go by, and all rows stay.
    """
    texts, good = training_sample(docs, marks)
    if not texts:
        return docs
    net = fit(texts, good)
    return docs.filter(quality_score(net, docs["text"]) >= GOOD)


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the labelled documents outside the held-out quarter, then score all of them."""
    docs = documents(spark, base_dir)
    net = fit(*training_sample(docs, labels(spark, base_dir)))
    scored = docs.select("doc_id", held_out().alias("held_out"),
                         quality_score(net, F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= GOOD, 1).otherwise(0))
