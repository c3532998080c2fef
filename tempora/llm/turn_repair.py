"""Repair of conversations whose turns are missing, repeated, cut off or given
to the wrong role, with the least possible change.

A repaired conversation is an optional system turn followed by pairs of a user
and an assistant turn. Turns may be kept (K), given the other role (R) or
deleted (D), and turns without text may be inserted (I). Of the cheapest ways
the one whose letters come first in the alphabet is taken; the letters are the
conversation's audit.

Turns are laid out in order and cut into blocks of rows, so a conversation of
any length is spread over tasks. In a block, costs to the end come from
min-plus products that double their reach. The arcs that keep to these costs
then lead from node to node, and audits are ranked by their first 1, 2, 4, ...
letters while pointers double their reach as well. Equal ranks mean equal
audits: each is spelled once, through the doubled pointers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.tables import written

#: Rows of a block, as a power of two.
BLOCK_BITS = 14
WHITE_SPACE = " \t\n\x0b\x0c\r"
RETELL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
GOOD, BLANK, DUPLICATE, TRUNCATED = range(4)

# States of a conversation: nothing yet, a system turn, a user turn, an assistant turn last.
START, OPENED, ASKED, ANSWERED = range(4)
#: The state after a user or assistant turn that is made to suit the state before it.
SUITED = np.array([ASKED, ASKED, ANSWERED, ASKED])
#: The state after keeping a turn, by the first letter of its role and the state before; -1 if it cannot stay.
KEPT = np.full((128, 4), -1)
KEPT[ord("s")] = [OPENED, -1, -1, -1]
KEPT[ord("u")] = [ASKED, ASKED, -1, ASKED]
KEPT[ord("a")] = [-1, -1, ANSWERED, -1]
FOLLOWS = {(ord("s"), ord("u")), (ord("u"), ord("a")), (ord("a"), ord("u"))}
NEVER = 1 << 40
FINISHED = np.array([0, NEVER, NEVER, 0])
#: Cost of reaching one state from another by insertions alone.
INSERTED = np.array([[0, NEVER, 2, 4], [NEVER, 0, 2, 4], [NEVER, NEVER, 0, 2], [NEVER, NEVER, 2, 0]]) // 2 * INSERT
#: A step's letter by kind (end, delete, insert, keep, change role) and state: small letters are insertions.
LETTERS = np.array([list(b"...."), list(b"DDDD"), list(b"uuau"), list(b"KKKK"), list(b"UUAU")], np.uint8)


class Repair(NamedTuple):
    turns: DataFrame
    audits: DataFrame


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Min-plus products of matrices."""
    return (a[..., :, :, None] + b[..., None, :, :]).min(-2)


def _costs_through(initial: np.ndarray, fault: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """For every row, the least cost from each state before it to each state
    after the last row of its conversation (row stop - 1)."""
    n = len(initial)
    step = np.full((n, 4, 4), NEVER)
    free = (fault != BLANK) & (fault != DUPLICATE)
    extra = CUT_OFF * (fault == TRUNCATED)[free]
    for state in range(4):
        step[:, state, state] = DELETE
        to = SUITED[state]
        step[free, state, to] = np.minimum(step[free, state, to], RETELL + extra)
        kept = KEPT[initial, state]
        stays = free & (kept >= 0)
        step[stays, state, kept[stays]] = CUT_OFF * (fault[stays] == TRUNCATED)
    cost, reach = _joined(INSERTED[None], step), np.arange(1, n + 1)
    while len(more := np.flatnonzero(reach < stop)):
        far = reach[more]
        cost[more], reach[more] = _joined(cost[more], cost[far]), reach[far]
    return cost


def _audits(initial: np.ndarray, fault: np.ndarray, starts: np.ndarray, ends: np.ndarray,
            entries: list[tuple[int, int]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """For (conversation, state before it) pairs: the letters of the first of the
    cheapest repairs, its cost, and the state that it ends in. Conversations
    begin at `starts`; `ends` holds what is still to pay after each, by state."""
    n, count = len(initial), np.diff(np.append(starts, len(initial)))
    talk = np.repeat(np.arange(len(starts)), count)
    stop = (starts + count)[talk]
    after = np.arange(1, n + 1)
    after[stop == after] = n + talk[stop == after]
    last = _joined(INSERTED[None], ends[:, :, None])[:, :, 0]
    left = np.concatenate([_joined(_costs_through(initial, fault, stop), last[talk][:, :, None])[:, :, 0], last])

    # The least arc of every node (place, state) that loses nothing, and the node it leads to.
    kind, head = np.zeros(left.shape, np.int64), np.zeros(left.shape, np.int64)
    free = (fault != BLANK) & (fault != DUPLICATE)
    extra = CUT_OFF * (fault == TRUNCATED)
    for state in range(4):
        here, to, kept = left[:, state], SUITED[state], KEPT[initial, state]
        arcs = [(4, free & (here[:n] == RETELL + extra + left[after, to]), after * 4 + to),
                (3, free & (kept >= 0) & (here[:n] == extra + left[after, kept]), after * 4 + kept),
                (2, here == INSERT + left[:, to], np.arange(len(left)) * 4 + to),
                (1, here[:n] == DELETE + left[after, state], after * 4 + state)]
        for number, good, target in arcs:
            at = np.flatnonzero(good)
            kind[at, state], head[at, state] = number, target[at]
        done = n + np.flatnonzero(ends[:, state] == here[n:])
        kind[done, state], head[done, state] = 0, done * 4 + state

    letter = LETTERS[kind, np.arange(4)].ravel()
    rank = np.unique(kind.ravel() * 256 + letter, return_inverse=True)[1]
    length, jumps = (kind.ravel() > 0).astype(np.int64), [head.ravel()]
    while (jumps[-1][jumps[-1]] != jumps[-1]).any():
        to = jumps[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[to], return_inverse=True)[1]
        length = length + length[to]
        jumps.append(to[to])

    nodes = np.array([starts[t] * 4 + state for t, state in entries])
    _, one, which = np.unique(rank[nodes], return_index=True, return_inverse=True)
    long = length[nodes[one]]
    cuts = np.concatenate([[0], np.cumsum(long)])
    step, node = np.arange(cuts[-1]) - np.repeat(cuts[:-1], long), np.repeat(nodes[one], long)
    for power, to in enumerate(jumps):
        node = np.where(step >> power & 1, to[node], node)
    text = letter[node].tobytes().decode()
    spelled = [text[a:b] for a, b in zip(cuts, cuts[1:])]
    return [spelled[i] for i in which], left.ravel()[nodes], jumps[-1][nodes] % 4


def _block(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The rows of a block in order, where its conversations start, first
    letters of roles, faults, and turns (with the least number for null)."""
    rows = rows.sort_by("place").combine_chunks()
    name = rows["conv_id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
    turn = rows["turn"].fill_null(-1 << 62).to_numpy()
    return rows, starts, rows["initial"].to_numpy(), rows["fault"].to_numpy(), turn


def _seams(initial: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Between neighbouring rows: whether the roles cannot follow each other,
    and how many turns are missing."""
    bad = np.array([pair not in FOLLOWS for pair in zip(initial[:-1].tolist(), initial[1:].tolist())], np.int64)
    known = turn[:-1] > -1 << 62
    return bad, np.where(known, np.maximum(turn[1:] - np.where(known, turn[:-1], 0) - 1, 0), 0)


def _edges(rows: pa.Table) -> pa.Table:
    """The first and the last conversation of a block, which may go on in others."""
    rows, starts, initial, fault, turn = _block(rows)
    bounds = np.append(starts, len(rows))
    out = []
    for i in sorted({0, len(starts) - 1}):
        a, b = bounds[i], bounds[i + 1]
        through = _costs_through(initial[a:b], fault[a:b], np.full(b - a, b - a))[0]
        out.append((a, through.ravel(), initial[[a, b - 1]], turn[[a, b - 1]]))
    return pa.table({"conv_id": rows["conv_id"].take(pa.array([a for a, *_ in out])),
                     "block": rows["block"].take(pa.array([a for a, *_ in out])),
                     **{name: pa.array([r[i + 1] for r in out], pa.list_(pa.int64()))
                        for i, name in enumerate(["through", "initials", "turns"])}})


def _crossings(parts: pa.Table) -> pa.Table:
    """What the blocks of one conversation must know of each other: the cost
    still to come after each, and faults where two meet."""
    parts = parts.sort_by("block").to_pylist()
    end, out = None, []
    for i in reversed(range(len(parts) if len(parts) > 1 else 0)):
        bad = missing = 0
        if i:
            bad, missing = (int(x[0]) for x in _seams(*(np.array([parts[i - 1][c][1], parts[i][c][0]])
                                                        for c in ("initials", "turns"))))
        out.append({"block": parts[i]["block"], "end": end, "entered": i > 0, "bad": bad, "missing": missing})
        rest = FINISHED if end is None else np.array(end)
        through = np.array(parts[i]["through"]).reshape(4, 4)
        end = _joined(through, _joined(INSERTED, rest[:, None]))[:, 0].tolist()
    return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("end", pa.list_(pa.int64())), ("entered", pa.bool_()),
                                                ("bad", pa.int64()), ("missing", pa.int64())]))


def _repaired(rows: pa.Table) -> pa.Table:
    """The audit and the faults of every conversation in a block. One that began
    in an earlier block has an audit for each state it may arrive in."""
    rows, starts, initial, fault, turn = _block(rows)
    known = rows.slice(0, 1).to_pylist()[0]
    ends = np.tile(FINISHED, (len(starts), 1))
    if known["end"] is not None:
        ends[-1] = known["end"]
    entered = bool(known["entered"])
    entries = [(t, state) for t in range(len(starts)) for state in range(4 if entered and t == 0 else 1)]
    scripts, cost, exits = _audits(initial, fault, starts, ends, entries)
    bad, missing = (np.append(0, x) for x in _seams(initial, turn))
    bad[starts] = missing[starts] = 0
    bad[0], missing[0] = known["bad"] or 0, known["missing"] or 0
    talk, state = np.array(entries).T
    sums = {name: np.add.reduceat(values, starts)[talk] for name, values in [
        ("gaps", missing), ("blank", fault == BLANK), ("duplicate", fault == DUPLICATE),
        ("truncated", fault == TRUNCATED), ("illegal", bad)]}
    first = pa.array(starts[talk])
    later = entered & (talk == 0)
    return pa.table({
        "conv_id": rows["conv_id"].take(first), "place": rows["place"].take(first), "entry": pa.array(state),
        "exit": pa.array(exits), "cut": pa.array(later | ((talk == len(starts) - 1) & (known["end"] is not None))),
        "cost": pa.array(np.where(later, 0, cost)), "script": pa.array(scripts, pa.string()),
        **{name: pa.array(values.astype(np.int64)) for name, values in sums.items()}})


def _followed(parts: pa.Table) -> pa.Table:
    """The state in which a conversation arrives in each of its blocks."""
    exits = {(r["place"], r["entry"]): r["exit"] for r in parts.to_pylist()}
    state, path = START, []
    for place in sorted({p for p, _ in exits}):
        path.append((place, state))
        state = exits[place, state]
    return pa.table({"place": pa.array([p for p, _ in path], pa.int64()), "entry": pa.array([s for _, s in path], pa.int64())})


def _fault(first: Column) -> Column:
    solid = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    return (F.when(solid == "", BLANK).when(~first, DUPLICATE)
            .when(~F.substring(solid, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(GOOD).cast("long"))


def repair(turns: DataFrame, block_bits: int = BLOCK_BITS) -> Repair:
    """Repair conversations given as rows of conv_id, turn, role and text.

    `turns`: the repaired turns (conv_id, place, part, role, text), in the order
    of place and part. `audits`: per conversation its audit and cost, and what was
    found: gaps in the turn numbers, blank, duplicate and truncated turns, and
    neighbours that cannot follow each other (illegal).

    Turns are taken by number, those without one first, then by role and text. A
    null role or text counts as one space; a null conv_id names one conversation.
    A turn is blank without a letter or sign, a duplicate if its role and text came
    before, and truncated if it does not end in a full stop, question or exclamation
    mark; only the first of these counts. An empty table gives empty tables."""
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))
    placed = written(rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
                     .sortWithinPartitions("conv_id", "turn", "role", "text")
                     .withColumn("place", F.monotonically_increasing_id()), "placed-turns")
    firsts = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    marked = (placed.join(firsts.select("place", F.lit(True).alias("first")), "place", "left")
              .select("conv_id", "place", F.shiftright("place", block_bits).alias("block"), "turn",
                      F.when(F.ascii("role") < 128, F.ascii("role")).otherwise(0).cast("long").alias("initial"),
                      _fault(F.coalesce("first", F.lit(False))).alias("fault")))
    marked = written(marked, "marked-turns")

    name = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    edges = marked.groupBy("block").applyInArrow(
        _edges, f"{name}, block long, through array<long>, initials array<long>, turns array<long>")
    crossings = edges.groupBy("conv_id").applyInArrow(
        _crossings, "block long, end array<long>, entered boolean, bad long, missing long").groupBy("block").agg(
        F.max("end").alias("end"), F.max("entered").alias("entered"), F.max("bad").alias("bad"), F.max("missing").alias("missing"))
    parts = written(marked.join(crossings, "block", "left").groupBy("block").applyInArrow(
        _repaired, f"{name}, place long, entry long, exit long, cut boolean, cost long, script string, gaps long, blank long, "
                   "duplicate long, truncated long, illegal long"), "repair-scripts")
    path = parts.where("cut").select("conv_id", "place", "entry", "exit").groupBy("conv_id").applyInArrow(
        _followed, "place long, entry long")
    parts = parts.where("not cut").unionByName(parts.where("cut").join(path, ["place", "entry"], "left_semi"))

    in_order = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "script"))), lambda p: p["script"]), "")
    audits = parts.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.translate(in_order, "UAua", "RRII").alias("audit"))
    # Each turn has one letter of its own; insertions stand before it, or behind the last.
    steps = parts.select("place", F.posexplode(F.regexp_extract_all(
        "script", F.lit(r"[ua]*[DKUA](?:[ua]+\z)?"), 0)).alias("at", "steps")).select((F.col("place") + F.col("at")).alias("place"), "steps")
    changed = placed.join(steps.where("steps != 'D'"), "place").select(
        "conv_id", "place", "role", "text", F.posexplode(F.split("steps", "")).alias("part", "step")).where("step not in ('D', '')")
    role = F.when(F.col("step") == "K", F.col("role")).when(F.lower("step") == "u", "user").otherwise("assistant")
    return Repair(changed.select("conv_id", "place", "part", role.alias("role"),
                                 F.when(F.col("step").isin("u", "a"), "").otherwise(F.col("text")).alias("text")), audits)


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) over the lines `role:text` of each conversation, in the
    order of place and part. Lines are hashed as they pass, so no conversation is
    ever held as a whole."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = digest = None
        for batch in batches:
            done = []
            for name, line in zip(batch.column("conv_id"), batch.column("line").to_pylist()):
                if digest is not None and name == current:
                    digest.update(b"\n" + line.encode())
                    continue
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = name, hashlib.sha256(line.encode())
            yield _hash_rows(done, batch.schema.field("conv_id").type)
        if digest is not None:
            yield _hash_rows([(current, digest.hexdigest())], current.type)

    lines = turns.select("conv_id", "place", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line")
            .mapInArrow(hashed, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string"))


def _hash_rows(done: list, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n.as_py() for n, _ in done], kind), pa.array([h for _, h in done], pa.string())],
                                      ["conv_id", "sha256"])
