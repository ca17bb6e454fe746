"""Repair conversations whose turns don't follow each other as a chat model needs them.

A sound conversation is empty, or one optional system turn and then pairs of a
user and an assistant turn. Each turn is kept (cost 0), given another role (R, 3)
or deleted (D, 4), and empty turns may be inserted (I, 3). Blank and repeated
turns have to go; a turn that breaks off adds 3 where it stays. The cheapest
edits win. Of several, the ones whose initials come first in the alphabet do.

Turns are sorted over the whole cluster and cut into slices of bounded size, so
that one very long conversation keeps many tasks busy. Within a slice:

1. going backwards, a table gets the least cost from every state before every
   turn to the end, and the cheapest edits become arcs between these nodes;
2. nodes are ranked by the next edit, then by the next 2, 4, 8 and so on. A rank
   of twice the length is the pair of a node's own rank and the rank of the node
   that its doubled pointer leads to;
3. the doubled pointers then list all nodes of the chosen path.

Where a slice cuts a conversation, the costs and ranks between each two states
are taken first. A pass over these few numbers settles in which state every part
begins and ends: by cost and, between equal costs, by rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.runtime import arrow_batches, stored

TURNS_PER_SLICE_BITS = 12
WHITE_SPACE = " \t\n\x0b\x0c\r"
FAULTS = ["blank", "duplicate", "truncated"]

# A state is the role of the turn before: none yet, system, user or assistant. The same numbers stand for a turn's own role.
NONE, SYSTEM, USER, ASSISTANT = range(4)
_STATES = range(4)
# Turns that are inserted or given another role become what has to come next.
_NEXT = [USER, USER, ASSISTANT, USER]
_FOLLOWS = {(NONE, SYSTEM), (NONE, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)}
_EDITS = " DIKR"
_D, _I, _K, _R = range(1, 5)
_NEVER = 1 << 40
_CLOSED = [0, _NEVER, _NEVER, 0]


def _row_edits(role: int, fault: str | None, state: int) -> list[tuple[int, int, int]]:
    """Cost, edit and following state of what can be done with a turn."""
    found = [(4, _D, state)]
    if fault not in ("blank", "duplicate"):
        extra = 3 * (fault == "truncated")
        found.append((3 + extra, _R, _NEXT[state]))
        if (state, role) in _FOLLOWS:
            found.append((extra, _K, role))
    return found


_ROW_EDITS = {(role, fault): [_row_edits(role, fault, state) for state in _STATES] for role in _STATES for fault in (None, *FAULTS)}


def cheapest_edits(turns: list[tuple[int, str | None]], end: list[int], closes: bool) -> tuple[list[int], list[int], list[int]]:
    """Least costs from each state on, and for node ``4 i + state`` before turn ``i`` its next edit and the node it leads to.

    ``end`` has the costs of ending in each state. Turns are inserted after the
    last one only where the conversation ``closes`` with it.
    """
    edits, targets, after = [0] * (4 * len(turns) + 4), list(range(4 * len(turns) + 4)), end
    for i in range(len(turns), -1, -1):
        if i < len(turns):
            found = [min([(cost + after[to], edit, to) for cost, edit, to in of_state]) for of_state in _ROW_EDITS[turns[i]]]
        else:
            found = [(end[state], 0, state) for state in _STATES]
        if i < len(turns) or closes:
            # Two inserted turns are enough to reach every state that any number of them reaches.
            once = [min(found[state][0], 3 + found[_NEXT[state]][0]) for state in _STATES]
            best = [min(found[state], (3 + once[_NEXT[state]], _I, _NEXT[state])) for state in _STATES]
        else:
            best = found
        for state, (_, edit, to) in enumerate(best):
            edits[4 * i + state] = edit
            targets[4 * i + state] = 4 * i + to + 4 * (edit not in (0, _I))
        after = [cost for cost, *_ in best]
    return after, edits, targets


def doubled(edits: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rank of each node by all edits from it on, and pointers to the nodes 1, 2, 4 ... edits later."""
    ranks, pointers = edits, [targets]
    while True:
        ranks = np.unique(ranks << 32 | ranks[pointers[-1]], return_inverse=True)[1]
        further = pointers[-1][pointers[-1]]
        if (further == pointers[-1]).all():
            return ranks, pointers
        pointers.append(further)


def _joined(graphs: list[tuple[list[int], list[int], list[int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edits and targets of several graphs as one, and where each graph begins."""
    sizes = [len(edits) for _, edits, _ in graphs]
    begins = np.cumsum([0, *sizes[:-1]])
    return np.concatenate([g[1] for g in graphs]), np.concatenate([np.array(g[2]) + b for g, b in zip(graphs, begins)]), begins


def _parts(turns: pa.Table) -> Iterator[tuple[int, int]]:
    """First and last row (exclusive) of each conversation in a slice."""
    ids = turns["conv_id"].to_pylist()
    cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
    return zip(cuts, cuts[1:])


def _turns(turns: pa.Table) -> pa.Table:
    return turns.sort_by("place")


def _between_states(turns: pa.Table) -> pa.Table:
    """For the first and last conversation of a slice: least cost and rank from every state to every other one."""
    turns = _turns(turns)
    known, places = list(zip(turns["role"].to_pylist(), turns["fault"].to_pylist())), turns["place"]
    rows = []
    parts = list(_parts(turns))
    for first, last in dict.fromkeys((parts[0], parts[-1])):
        graphs = [cheapest_edits(known[first:last], [0 if state == to else _NEVER for state in _STATES], closes=False) for to in _STATES]
        edits, targets, begins = _joined(graphs)
        ranks = doubled(edits, targets)[0]
        costs = [graphs[to][0][state] for state in _STATES for to in _STATES]
        rows.append((turns["slice"][0].as_py(), turns["conv_id"][first].as_py(), places[first].as_py(), known[last - 1][0], costs,
                     [int(ranks[begins[to] + state]) for state in _STATES for to in _STATES]))
    types = [pa.int64(), turns.schema.field("conv_id").type, pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["slice", "conv_id", "place", "last_role", "costs", "ranks"])


def _chosen_states(parts: pa.Table) -> pa.Table:
    """The states in which each part of one conversation begins and ends (-1: closes), and the role of the turn before it."""
    rows = parts.sort_by("place").to_pylist()
    onward = [[0, 6, 3, 0]]
    for row in reversed(rows[1:]):
        onward.append([min(row["costs"][4 * state + to] + onward[-1][to] for to in _STATES) for state in _STATES])
    state, role, found = NONE, None, []
    for row, after in zip(rows, reversed(onward)):
        begins = state
        state = min(_STATES, key=lambda to: (row["costs"][4 * begins + to] + after[to], row["ranks"][4 * begins + to]))
        found.append((row["slice"], row["place"], begins, -1 if row is rows[-1] else state, role))
        role = row["last_role"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*found), types)], ["slice", "place", "begins", "ends", "role_before"])


def _edited(turns: pa.Table, cuts: pa.Table) -> pa.Table:
    """The edits of a slice in their order; ``cuts`` has the states of conversations that it shares with others."""
    turns = _turns(turns)
    known, places = list(zip(turns["role"].to_pylist(), turns["fault"].to_pylist())), turns["place"].to_numpy()
    shared = {c["place"]: c for c in cuts.to_pylist()}
    whole = {"begins": NONE, "ends": -1, "role_before": None}
    graphs, starts, row_of, illegal = [], [], [], np.zeros(len(known), bool)
    for first, last in _parts(turns):
        cut = shared.get(int(places[first]), whole)
        end = _CLOSED if cut["ends"] < 0 else [0 if state == cut["ends"] else _NEVER for state in _STATES]
        graphs.append(cheapest_edits(known[first:last], end, closes=cut["ends"] < 0))
        starts.append(cut["begins"])
        # Turns inserted at the end go with the last one.
        row_of.append(np.repeat(np.minimum(np.arange(first, last + 1), last - 1), 4))
        roles = [cut["role_before"], *(role for role, _ in known[first:last])]
        illegal[first:last] = [a is not None and (a == NONE or (a, b) not in _FOLLOWS) for a, b in zip(roles, roles[1:])]
    edits, targets, begins = _joined(graphs)
    path = (begins + starts)[:, None]
    for pointer in doubled(edits, targets)[1]:
        path = np.concatenate([path, pointer[path]], axis=1)
    step = np.broadcast_to(np.arange(path.shape[1]), path.shape)[edits[path] > 0]
    nodes = path[edits[path] > 0]
    edit, row, state = edits[nodes], np.concatenate(row_of)[nodes], targets[nodes] % 4
    truncated = np.array([fault == "truncated" for _, fault in known])[row]
    cost = np.array([0, 4, 3, 0, 3])[edit] + 3 * (truncated & np.isin(edit, (_K, _R)))
    role = np.where(np.isin(edit, (_I, _R)), np.where(state == USER, "user", "assistant"), None)
    fault = np.where(edit == _I, None, np.array([fault for _, fault in known], object)[row])
    return pa.table({"place": places[row], "step": step, "edit": pa.array(np.array(list(_EDITS))[edit]), "new_role": pa.array(role, pa.string()),
                     "cost": cost, "fault": pa.array(fault, pa.string()), "illegal": illegal[row] & (edit != _I)})


def repair(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn of every conversation with its edit, and the inserted turns.

    Turns go by ``turn``, those without one first, then by role and text. Roles
    count by their first letter: s, u or a. Returns ``conv_id``, ``turn``,
    ``place`` and ``step`` (sort by both for the order of edits), ``fault`` (blank,
    duplicate of an earlier turn, truncated or null), ``edit`` (K, R, D or I),
    ``cost``, ``illegal`` (its role can't follow the one before) and the repaired
    ``role`` and ``text``. A null role or text is an empty one, and rows without
    a conversation form one of their own. Other columns are left out; an empty
    table gives no rows.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    # Spark keeps a sample of the range's keys in its driver, so long texts are cut there; their order stays.
    spread = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conv_id", "turn", "role", "text")
    ordered = stored(spread.withColumn("place", F.monotonically_increasing_id()), "turns")

    alike = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    first = ordered.groupBy("conv_id", alike.alias("alike")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    fault = F.when(said == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    known = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NONE)
    bare = ordered.join(first, "place", "left").select(
        F.shiftright("place", TURNS_PER_SLICE_BITS).alias("slice"), "place", "conv_id", known.alias("role"), fault.alias("fault"))
    bare = stored(bare, "turn-faults")

    id_type = bare.schema["conv_id"].dataType.simpleString()
    parts = bare.groupBy("slice").applyInArrow(_between_states, f"slice long, conv_id {id_type}, place long, last_role int, costs array<long>, ranks array<long>")
    cuts = parts.groupBy("conv_id").applyInArrow(_chosen_states, "slice long, place long, begins int, ends int, role_before int")
    edits = bare.groupBy("slice").cogroup(cuts.groupBy("slice")).applyInArrow(_edited, "place long, step long, edit string, new_role string, cost long, fault string, illegal boolean")
    found = stored(edits, "turn-edits").join(ordered, "place")
    inserted = F.col("edit") == "I"
    return found.select(
        "conv_id", F.when(~inserted, F.col("turn")).alias("turn"), "place", "step", "fault", "edit", "cost", "illegal",
        F.coalesce("new_role", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        conversation, audit, digest, begun = None, [], None, False
        for batch in chain(first, batches):
            for conv_id, edit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or conv_id != conversation:
                    if digest is not None:
                        yield conversation, "".join(audit), digest.hexdigest()
                    conversation, audit, digest, begun = conv_id, [], hashlib.sha256(), False
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{chr(10) * begun}{role}:{text}".encode())
                    begun = True
        yield conversation, "".join(audit), digest.hexdigest()

    first = [batch for batch in [next(batches, None)] if batch]
    if first:
        yield from arrow_batches(rows(), pa.schema([first[0].schema.field("conv_id"), ("audit", pa.string()), ("sha256", pa.string())]))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id``, ``audit`` (initials of its edits in order) and ``sha256`` of its repaired ``role:text`` lines.

    Texts run through the hash one by one and are never gathered.
    """
    found = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "edit", "role", "text")
    return found.mapInArrow(_digests, f"conv_id {found.schema['conv_id'].dataType.simpleString()}, audit string, sha256 string")
