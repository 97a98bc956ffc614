"""Conversation repair and the prefix tree against brute-force versions.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import pytest

from gridlens.llm import prefix_trie, repair
from gridlens.session import job_folder

SCHEMA = "conv_id long, turn long, role string, text string, chunk string, key string"
NAMES = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}
KEEP = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
RENAME = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(turns: list[tuple[str, str]]) -> tuple:
    """Every edit in every state, turn by turn: faults, cost, edits and repaired text."""
    faults, seen = [], set()
    for role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else None if end in ".!?" else "truncated")
        seen.add((role, text))

    def put(found, state, *way):
        if state is not None and (state not in found or way[:2] < found[state][:2]):
            found[state] = way
            return True

    def put_in(found):
        while any([put(found, RENAME[s][0], cost + 5, edits + "I", (*out, RENAME[s] + ":"))
                   for s, (cost, edits, out) in list(found.items())]):
            pass
        return found

    found = {"": (0, "", ())}
    for (role, text), fault in zip(turns, faults):
        after = {}
        for s, (cost, edits, out) in put_in(found).items():
            put(after, s, cost + 2, edits + "D", out)
            if fault not in ("blank", "duplicate"):
                stays = cost + 5 * (fault == "truncated")
                put(after, KEEP.get((s, role[:1])), stays, edits + "K", (*out, f"{role}:{text}"))
                put(after, RENAME[s][0], stays + 1, edits + "R", (*out, f"{RENAME[s]}:{text}"))
        found = after
    cost, edits, out = min(way for s, way in put_in(found).items() if s in ("", "a"))
    return tuple(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, edits, out


def test_edits_over_runs_equal_a_search_turn_by_turn():
    rng = random.Random(1)
    for _ in range(1000):
        letters = "".join(rng.choice(repair.SOUND + repair.TRUNCATED + repair.DELETED)
                          * rng.choice([1, 1, 2, 3, 9]) for _ in range(rng.randint(1, 6)))
        roles = letters.lower().translate(str.maketrans(repair.DELETED, repair.SOUND))
        turns = [(NAMES[r], "" if x in repair.DELETED else f"{i}" + "." * x.islower())
                 for i, (r, x) in enumerate(zip(roles, letters))]
        cut = rng.randint(0, len(letters))
        cost, edits = repair.plan_edits([c for c in (letters[:cut], letters[cut:]) if c])
        assert (cost, "".join(e for _, e in edits)) == cheapest(turns)[1:3], letters


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(2)
    rows = []
    for conv in range(60):
        start = conv // 4
        for turn in range(rng.choice([1, 2, 4, 7, 8, 9, 17, 40])):
            shared = turn < 3 or (conv % 4 < 2 and turn < 12)
            role = ["user", "assistant", "system", "tool", "", None][
                turn % 2 if rng.random() < .8 else rng.randint(0, 5)] if not shared else \
                ["user", "assistant"][turn % 2]
            text = f"turn {turn} of {start}." if shared else rng.choice(
                [None, "", " \n", "Same again.", f"é {conv} {turn}", f"Fine {conv} {turn}!"])
            rows += [(conv, None if turn == 5 else turn * (1000 if conv == 9 else 1), role, text,
                      "x", "y")] * rng.choice([1] * 9 + [2])
    rows += [(70, 1, "user", "long " * 200_000 + "?", "x", "y"), (70, 2, "assistant", "Yes.", "x", "y"),
             (71, None, None, None, None, None), (None, 1, "user", "Whose?", "x", "y")]
    return rows


def by_conversation(rows, null, order):
    found = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            found.setdefault(conv, []).append(
                (turn, null if role is None else role, null if text is None else text))
    return {c: sorted(t, key=lambda x: (x[0] is not None, x[0] or 0, *order(*x[1:])))
            for c, t in found.items()}


def test_repaired_conversations(spark, turns):
    frame = spark.createDataFrame(turns, SCHEMA).repartition(4)
    folder = job_folder(spark, "repair-test")
    got = {r["conv_id"]: r for r in repair.repair_report(frame, f"{folder}/plans").collect()}
    want = by_conversation(turns, " ", lambda role, text: (
        role, hashlib.sha256(text.encode()).hexdigest()))
    assert got.keys() == want.keys()
    texts = {}
    for conv, rows in want.items():
        faults, cost, edits, out = cheapest([(r, t) for _, r, t in rows])
        numbers = [n for n, _, _ in rows if n is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        roles = [r[:1] for _, r, _ in rows]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        texts[conv] = sorted(out)
        assert tuple(got[conv])[1:] == (gaps, *faults, illegal, cost, edits, hashlib.sha256(
            "\n".join(out).encode()).hexdigest()), conv
    kept = {}
    plans = spark.read.parquet(f"{folder}/plans")
    for r in repair.repaired_turns(frame, plans).collect():
        kept.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert {c: sorted(t) for c, t in kept.items()} == {c: t for c, t in texts.items() if t}


def test_prefix_tree(spark, turns):
    frame = spark.createDataFrame(turns, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*range(72), 90, 91, None]], "conv_id long")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in prefix_trie.prefix_trie(
        frame, job_folder(spark, "trie-test"), ids).collect()}
    known = by_conversation(turns, "", lambda role, text: (hashlib.sha256(
        f"{len(role)}:{role}{text}".encode()).hexdigest(),))
    paths = {c: tuple(t[1:] for t in known.get(c, [])) for c in [*range(72), 90, 91]}
    members = {}
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    children, leaves, saved = ({node: 0 for node in members} for _ in range(3))
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    assert got == {
        (own[0], len(node)): (
            members[node[:-1]][0] if node else None, len(own), children[node], leaves[node],
            saved[node], hashlib.sha256(",".join(
                str(c) for c in own if len(paths[c]) == len(node)).encode()).hexdigest())
        for node, own in members.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair.repair_report(none, f"{job_folder(spark, 'none')}/plans").count() == 0
    assert prefix_trie.prefix_trie(none, job_folder(spark, "none")).count() == 0
