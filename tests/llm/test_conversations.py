import hashlib
import random
from collections import defaultdict

import pytest

from barwise.llm import conversations
from barwise.llm.runtime import ready

SCHEMA = "conv_id long, turn long, role string, text string, place string"
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(rows):
    """Least (cost, audit, repaired lines) of one conversation's sorted rows, with whole audits as strings."""
    seen, turns = set(), []
    for _, role, text in rows:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        turns.append((role, text, "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None))
        seen.add((role, text))
    best = {"": (0, "", ())}

    def reach(found, state, option):
        if state not in found or option < found[state]:
            found[state] = option

    for role, text, fault in [*turns, (None, None, None)]:
        for _ in range(2):
            for state, (cost, audit, lines) in list(best.items()):
                new = "a" if state == "u" else "u"
                reach(best, new, (cost + 3, audit + "I", (*lines, ("user:" if new == "u" else "assistant:"))))
        if role is None:
            break
        found = {}
        for state, (cost, audit, lines) in best.items():
            reach(found, state, (cost + 4, audit + "D", lines))
            if fault in (None, "truncated"):
                extra = 3 * (fault == "truncated")
                if role[:1] and role[0] in FOLLOWING[state]:
                    reach(found, role[0], (cost + extra, audit + "K", (*lines, f"{role}:{text}")))
                new = "a" if state == "u" else "u"
                reach(found, new, (cost + 3 + extra, audit + "R", (*lines, ("user:" if new == "u" else "assistant:") + text)))
        best = found
    faults = [t[2] for t in turns]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return min(best[state] for state in ("", "a") if state in best), faults, illegal


def _rows():
    # Made-up turns with faults of every kind.
    rng = random.Random(11)
    rows = []
    for conv_id in range(120):
        turns = rng.choice([1, 2, 5, 9, 30])
        for turn in range(turns):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, "" ])
            rows.append((conv_id, turn if rng.random() < 0.9 else None, role, rng.choice(["Yes.", "No!", "Why", " \t", None, "Hm? ", f"I see {turn}.", f"And {turn}"]), "x"))
    return rows + rows[:40] + [(None, 1, "user", "No conversation.", "x")]


@pytest.mark.parametrize("bits", [12, 1])
def test_equals_the_cheapest_and_least_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "TURNS_PER_SLICE_BITS", bits)
    rows = _rows()
    repaired = conversations.stored(conversations.repair(ready(spark).createDataFrame(rows, SCHEMA)), "repaired")
    digests = {r.conv_id: (r.audit, r.sha256) for r in conversations.transcript_digests(repaired).collect()}
    found, by_conversation = defaultdict(list), defaultdict(list)
    for r in repaired.orderBy("place", "step").collect():
        found[r.conv_id].append(r)
    for conv_id, turn, role, text, _ in rows:
        by_conversation[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    assert set(found) == set(by_conversation) == set(digests)
    for conv_id, turns in by_conversation.items():
        (cost, audit, lines), faults, illegal = plain_repair(sorted(turns))
        got = found[conv_id]
        assert (sum(r.cost for r in got), "".join(r.edit for r in got)) == (cost, audit)
        assert [r.fault for r in got if r.edit != "I"] == faults and sum(r.illegal for r in got) == illegal
        assert [f"{r.role}:{r.text}" for r in got if r.edit != "D"] == list(lines)
        assert digests[conv_id] == (audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_empty_table(spark):
    repaired = conversations.repair(ready(spark).createDataFrame([], SCHEMA))
    assert repaired.count() == 0 and conversations.transcript_digests(repaired).count() == 0
