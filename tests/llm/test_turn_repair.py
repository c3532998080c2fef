"""Repairs of small made-up conversations, compared with trying every edit."""

import hashlib
import random
from functools import cache

import pytest

from tempora.llm.turn_repair import conversation_hashes, repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def expected(rows):
    """Faults, audit, cost and turns of one conversation, given (turn, role, text)."""
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        solid = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen
                      else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, before, inserted):
        """(cost, audit, turns) from row i on, behind a turn with the initial `before`."""
        options = [(0, "", ())] if i == len(rows) and before in ("", "a") else []
        suits = "assistant" if before == "u" else "user"

        def go(cost, letter, turn, *to):
            rest = best(*to)
            options.append((cost + rest[0], letter + rest[1], turn + rest[2]))

        if inserted < 2:
            go(2, "I", ((suits, ""),), i, suits[0], inserted + 1)
        if i < len(rows):
            _, role, text = rows[i]
            go(3, "D", (), i + 1, before, 0)
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                go(2 + extra, "R", ((suits, text),), i + 1, suits[0], 0)
                if role[0] in {"": "su", "s": "u", "u": "a", "a": "u"}[before]:
                    go(extra, "K", ((role, text),), i + 1, role[0], 0)
        return min(options, default=(10**9, "", ()))

    cost, audit, turns = best(0, "", 0)
    known = {t for t, *_ in rows if t is not None}
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0, "cost": cost, "audit": audit, "illegal": illegal,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")}}, "\n".join(f"{r}:{t}" for r, t in turns)


@pytest.mark.parametrize("block_bits", [1, 2, 14])
def test_repairs_equal_trying_every_edit(spark, block_bits):
    pick = random.Random(block_bits)
    talks = {}
    for name in [None, *range(60)]:
        talks[name] = [(pick.choice([None, *range(6), 9]), pick.choice(["user", "assistant", "system", "user", "assistant", "tool", None]),
                        pick.choice(["Yes.", "No!", "and then", " \n", "", None, "Why?\n", "é?"])) for _ in range(pick.randint(1, 7))]
    talks[60] = [(i, "user" if i % 2 else "assistant", f"Part {i}.") for i in range(9)]
    rows = [(name, *turn, "another column") for name, turns in talks.items() for turn in turns]
    pick.shuffle(rows)
    result = repair(spark.createDataFrame(rows, SCHEMA), block_bits)
    found = {r["conv_id"]: r.asDict() for r in result.audits.collect()}
    hashes = dict(map(tuple, conversation_hashes(result.turns).collect()))
    assert set(found) == set(talks)
    for name, turns in talks.items():
        summary, text = expected(turns)
        assert found[name] == {"conv_id": name, **summary}
        assert hashes.get(name) == (hashlib.sha256(text.encode()).hexdigest() if text else None)


def test_no_conversations(spark):
    result = repair(spark.createDataFrame([], SCHEMA))
    assert result.audits.count() == 0 and conversation_hashes(result.turns).count() == 0
