"""Cheapest repair of conversations whose turns are out of order, cut off or doubled.

A sound conversation has an optional system turn and then pairs of user and assistant
turns. Every turn is kept, given another role (1), or deleted (2); an empty turn can be
put in anywhere (5). Blank and repeated turns must go, and a cut-off one that stays costs
5 more. Of equally cheap repairs, the one whose edits spell the least string is taken.

A conversation becomes one letter a turn, for its role and fault. Equal letters in a row
are a run. A letter's edits form a 4 x 4 matrix of costs between the states of a sound
conversation; its min-plus powers of two are cached and carry the costs backwards over
runs of any length. Edits are then read off forwards, again by powers of two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.sources.sinks import land

START, SYSTEM, USER, ASSISTANT = range(4)           # what a sound conversation ended with so far
NEXT = (USER, USER, ASSISTANT, USER)                # the state after a put-in or renamed turn
ROLE = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
        (ASSISTANT, "u"): USER}
NAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5          # costs
NEVER = 1 << 40
# The letters of turns by role (system, user, assistant, other): sound, cut off, to be deleted.
SOUND, TRUNCATED, DELETED = "suao", "SUAO", "1234"
LEGAL = {"su", "ua", "au"}
CHUNK = 1024
SPACE = " \t\n\v\f\r"
COUNTS = ["conv_id", "gaps", "blank", "duplicate", "truncated"]
PLAN = ", ".join(f"{c} long" for c in [*COUNTS, "illegal", "cost"]) + \
    ", chunks array<struct<chunk:long,state:int,edits:string>>"
REPAIRED = "conv_id long, edit string, role string, text string"


def min_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.minimum((a[:, :, None] + b[None]).min(axis=1), NEVER)


def choices(letter: str, state: int) -> list[tuple[str, int, int]]:
    """The edits of a turn in the order of their initials: initial, cost, next state."""
    if letter in DELETED:
        return [("D", DELETE, state)]
    extra = CUT_OFF if letter in TRUNCATED else 0
    kept = KEPT.get((state, letter.lower()))
    return [("D", DELETE, state), *([("K", extra, kept)] if kept is not None else []),
            ("R", NAME + extra, NEXT[state])]


def inserts() -> np.ndarray:
    """Costs of putting in any number of turns."""
    once = np.full((4, 4), NEVER)
    np.fill_diagonal(once, 0)
    for state, after in enumerate(NEXT):
        once[state, after] = min(once[state, after], INSERT)
    return min_plus(once, min_plus(once, once))


@lru_cache(maxsize=None)
def power(letter: str, k: int) -> np.ndarray:
    """Costs between states over 2**k turns of one letter, with turns put in before each."""
    if k:
        return min_plus(power(letter, k - 1), power(letter, k - 1))
    step = np.full((4, 4), NEVER)
    for state in range(4):
        for _, cost, after in choices(letter, state):
            step[state, after] = min(step[state, after], cost)
    return min_plus(inserts(), step)


def before(letter: str, k: int, after: tuple) -> tuple:
    """Costs to the end of the conversation, 2**k turns earlier."""
    return tuple((power(letter, k) + np.array(after)).min(axis=1).tolist())


@lru_cache(maxsize=1 << 14)
def unroll(letter: str, k: int, state: int, after: tuple) -> tuple[str, int]:
    """The edits of 2**k equal turns from ``state`` on, and the state they lead to."""
    if k:
        first, state = unroll(letter, k - 1, state, relative(before(letter, k - 1, after)))
        second, state = unroll(letter, k - 1, state, after)
        return first + second, state
    costs, edits = before(letter, 0, after), ""
    while True:
        options = choices(letter, state)
        options.insert(1, ("I", INSERT, NEXT[state]))
        for edit, cost, to in options:
            if cost + (costs if edit == "I" else after)[to] == costs[state]:
                break
        edits, state = edits + edit, to
        if edit != "I":
            return edits, state


def relative(costs: tuple) -> tuple:
    """Costs less their least, so that equal situations share their cached edits."""
    least = min(costs)
    return tuple(c - least for c in costs)


def plan_edits(chunks: list[str]) -> tuple[int, list[tuple[int, str]]]:
    """The least cost for a conversation's letters, and each chunk's first state and edits."""
    costs = tuple(int(inserts()[s, [START, ASSISTANT]].min()) for s in range(4))
    pieces, total = [], 0
    for number in range(len(chunks) - 1, -1, -1):
        runs = [(letter, sum(1 for _ in run)) for letter, run in groupby(chunks[number])]
        for letter, length in reversed(runs):
            for k in range(length.bit_length()):
                if length >> k & 1:
                    pieces.append((number, letter, k, costs))
                    earlier = before(letter, k, costs)
                    total += min(earlier)
                    costs = relative(earlier)
    state, first, found = START, {}, [[] for _ in chunks]
    for number, letter, k, after in reversed(pieces):
        first.setdefault(number, state)
        edits, state = unroll(letter, k, state, after)
        found[number].append(edits)
    while state not in (START, ASSISTANT):
        found[-1].append("I")
        state = NEXT[state]
    return total + costs[START], [(first[n], "".join(e)) for n, e in enumerate(found)]


def illegal_pairs(letters: str) -> int:
    """Neighbours whose roles may not follow each other, faulty turns included."""
    roles = letters.lower().translate(str.maketrans(DELETED, SOUND))
    return sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))


def ordered(turns: DataFrame) -> DataFrame:
    """Turns with the columns that put them in order: turn, role and a digest of the text.

    A missing role or text counts as one space. Turns of no conversation are left out.
    """
    return (turns.filter(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long"),
                    *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
            .withColumn("digest", F.left(F.sha2("text", 256), F.lit(32)))
            .withColumn("chunk", F.floor(F.col("turn") / CHUNK)))


def marked(turns: DataFrame) -> DataFrame:
    """Each turn's fault and letter. Texts stay behind; only their digests are shuffled."""
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    last = F.right(F.translate("text", SPACE, ""), F.lit(1))
    rows = (ordered(turns).withColumn("last", last).drop("text")
            .withColumn("copy", F.row_number().over(seen)))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    role = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("role", F.lit(1))), F.lit(0)), F.lit(4))
    role = F.when(F.col("role") == "", 4).otherwise(role)
    letters = (F.when(F.col("fault") == "truncated", TRUNCATED)
               .when(F.col("fault").isNull(), SOUND).otherwise(DELETED))
    return (rows.withColumn("fault", fault)
            .withColumn("letter", F.substring(letters, role, F.lit(1))))


def fault_counts(turns: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its turn numbers, faults, and its letters by chunk."""
    item = F.struct("turn", "role", "digest", "copy", "letter")
    chunks = marked(turns).groupBy("conv_id", "chunk").agg(
        F.array_sort(F.collect_list(item)).alias("items"),
        *[F.count(F.when(F.col("fault") == f, 1)).alias(f)
          for f in ("blank", "duplicate", "truncated")],
        F.min("turn").alias("low"), F.max("turn").alias("high"))
    letters = F.array_join(F.transform("items", lambda i: i["letter"]), "")
    numbers = F.size(F.array_distinct(F.filter(F.col("items.turn"), lambda t: t.isNotNull())))
    return (chunks.withColumn("piece", F.struct("chunk", letters.alias("letters")))
            .withColumn("numbers", numbers).groupBy("conv_id").agg(
                F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0))
                .alias("gaps"),
                *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")],
                F.sort_array(F.collect_list("piece")).alias("pieces")))


def plan_repairs(counts: DataFrame) -> DataFrame:
    """Adds illegal neighbours, the least cost, and the edits of each chunk of turns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = pa.struct([("chunk", pa.int64()), ("state", pa.int32()), ("edits", pa.string())])
        for batch in batches:
            illegal, costs, chunks = [], [], []
            for pieces in batch.column("pieces").to_pylist():
                letters = [p["letters"] for p in pieces]
                cost, edits = plan_edits(letters)
                costs.append(cost)
                illegal.append(illegal_pairs("".join(letters)))
                chunks.append([{"chunk": p["chunk"], "state": state, "edits": e}
                               for p, (state, e) in zip(pieces, edits)])
            yield pa.record_batch({
                **{c: batch.column(c) for c in COUNTS}, "illegal": pa.array(illegal, pa.int64()),
                "cost": pa.array(costs, pa.int64()), "chunks": pa.array(chunks, pa.list_(piece))})

    return counts.mapInArrow(run, PLAN)


def repair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str, str]]:
    """Repaired turns (conv_id, edit, role, text), from chunks that begin with their plan."""
    conv_id, state, edits, at = None, START, "", 0

    def put_in():
        nonlocal state, at
        while edits[at:at + 1] == "I":
            state, at = NEXT[state], at + 1
            yield conv_id, "I", ROLE[state], ""

    for batch in batches:
        for own_id, first, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if first is not None:
                conv_id, state, edits, at = own_id, first, text, 0
                yield from put_in()
                continue
            edit, at = edits[at], at + 1
            if edit == "K":
                state = KEPT[state, role[0]]
                yield conv_id, edit, role, text
            elif edit == "R":
                state = NEXT[state]
                yield conv_id, edit, ROLE[state], text
            yield from put_in()


def planned_turns(turns: DataFrame, plans: DataFrame, whole: bool) -> DataFrame:
    """All turns in order, each chunk after its plan: conv_id, state, role, text.

    Chunks are dealt to tasks one by one, or with all others of their conversation if
    ``whole``. Either way a task reads them as a stream and holds none.
    """
    plan = plans.select("conv_id", F.inline("chunks")).withColumnRenamed("edits", "text")
    rows = ordered(turns).unionByName(plan, allowMissingColumns=True)
    key = ["conv_id"] if whole else ["conv_id", "chunk"]
    return (rows.repartition(*key)
            .sortWithinPartitions("conv_id", F.col("chunk").asc_nulls_first(),
                                  F.col("state").asc_nulls_last(), F.col("turn").asc_nulls_first(),
                                  "role", "digest")
            .select("conv_id", "state", "role", "text"))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations' turns: the edit each came from, its role and its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.string()) for c in
                                                       ("edit", "role", "text")]])
        for batch in batches_of(repair_rows(batches), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in
                                              zip(zip(*batch), schema)], schema=schema)

    return planned_turns(turns, plans, whole=False).mapInArrow(run, REPAIRED)


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as one line ``role:text`` a turn.

    A digest needs all of its conversation in order, so each is streamed through one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(digests(repair_rows(batches)), 1000):
            ids, hashes = zip(*batch)
            yield pa.record_batch({"conv_id": pa.array(ids, pa.int64()),
                                   "repaired_sha256": pa.array(hashes)})

    return planned_turns(turns, plans, whole=True).mapInArrow(
        run, "conv_id long, repaired_sha256 string")


def digests(rows: Iterator[tuple]) -> Iterator[tuple[int, str]]:
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        total, between = hashlib.sha256(), ""
        for _, _, role, text in turns:
            total.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield conv_id, total.hexdigest()


def repair_report(turns: DataFrame, folder: str) -> DataFrame:
    """Faults, cost, edits and the repaired text's digest of each conversation in ``turns``.

    ``turns`` has conv_id, turn, role and text. The plans are landed in the new folder
    ``folder``. An empty table gives no rows; a conversation of which nothing stays has
    the digest of an empty text.
    """
    plans = land(plan_repairs(fault_counts(turns)), folder)
    found = repaired_digests(turns, plans)
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256))
    return plans.join(found, "conv_id", "left").select(
        *COUNTS, "illegal", "cost", F.array_join("chunks.edits", "").alias("audit"),
        digest.alias("repaired_sha256"))


def batches_of(rows: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) == size:
            yield batch
            batch = []
    if batch:
        yield batch
