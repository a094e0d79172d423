"""Repair of conversations against a search over all edits.  All messages are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from trailwatch.llm.conversations import Costs, Message, audit_conversations, cheapest_edits, repair_conversations

PRICES = [Costs(), Costs(rerole=3, delete=4, insert=1, keep_truncated=2), Costs(rerole=2, delete=2, insert=2)]


def all_repairs(messages, costs):
    """(cost, letters, repaired roles) of every way to repair a few messages."""
    spots = [[(i, k, r) for i in ("", "I", "II") for k, r in (("K", m.role), ("R", "user"), ("R", "assistant"), ("D", None))]
             for m in messages] + [[(i, "", None) for i in ("", "I", "II")]]
    for chosen in product(*spots):
        cost, letters, roles, free = 0, "", [], 0
        for (inserted, kind, role), message in zip(chosen, [*messages, None], strict=True):
            cost += costs.insert * len(inserted)
            letters += inserted + kind
            roles += ["?"] * len(inserted)
            free += len(inserted)
            if kind == "D":
                cost += costs.delete
            elif kind:
                cost += costs.rerole * (kind == "R") + costs.keep_truncated * (message.fault == "truncated")
                if message.fault in ("blank", "duplicate"):
                    cost = float("inf")
                roles.append(role)
        if cost == float("inf"):
            continue
        for fill in product(("user", "assistant"), repeat=free):
            own = iter(fill)
            filled = [next(own) if r == "?" else r for r in roles]
            if re.fullmatch(r"(s?(ua)+)?", "".join(r[:1] or "-" for r in filled)):
                yield cost, letters, filled


@pytest.mark.parametrize("costs", PRICES)
def test_cheapest_edits_match_a_search_over_all(costs):
    rng = random.Random(5)
    for _ in range(60):
        messages = [Message(k, rng.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]),
                            rng.choice(["Yes.", "Yes.", "Well", " "]), rng.random() < 0.1) for k in range(rng.randrange(4))]
        edits = list(cheapest_edits(messages, costs))
        roles = [e.role or e.message.role for e in edits if e.kind != "D"]
        cost, letters, expected = min(all_repairs(messages, costs))
        assert ("".join(e.kind for e in edits), roles) == (letters, expected), (messages, cost)


def test_settled_edits_are_handed_on_before_the_end():
    read = []

    def messages():
        for k in range(10_000):
            read.append(k)
            yield Message(k, ("user", "assistant")[k % 2], "Yes.")

    edits = cheapest_edits(messages())
    assert [next(edits).kind for _ in range(5_000)] == ["K"] * 5_000
    assert len(read) < 5_010


def test_a_long_tie_is_settled_by_all_of_its_letters():
    # Only at the end does it show whether the first message goes or the last is given to the assistant.
    edits = "".join(e.kind for e in cheapest_edits(Message(k, "user", "Yes.") for k in range(3_001)))
    assert edits == "D" + "KR" * 1_500


def test_tables_with_odd_rows(spark):
    rows = [("a", 1, "user", "Hi.", 1), ("a", 1, "user", "Hi.", 2), ("a", None, "system", "Be kind.", 3), ("a", 5, "assistant", "Hm", 4),
            ("b", None, None, None, 5), (None, 3, "user", "Lost.", 6), (None, 4, "assistant", "Found!", 7)]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, position int").repartition(3)
    found = {r.conversation: r for r in audit_conversations(table).collect()}
    a, b, lost = found["a"], found["b"], found[None]
    assert (a.gaps, a.blank, a.duplicate, a.truncated, a.illegal) == (3, 0, 1, 1, 1)
    assert (a.audit, a.cost) == ("DDDD", 8) or a.cost < 8
    assert (b.gaps, b.blank, b.audit, b.repaired_sha256) == (0, 1, "D", hashlib.sha256(b"").hexdigest())
    assert (lost.audit, lost.cost) == ("KK", 0)
    assert lost.repaired_sha256 == hashlib.sha256(b"user:Lost.\nassistant:Found!").hexdigest()
    repaired = repair_conversations(table).where("conversation = 'a'").orderBy("position").collect()
    assert "".join(r.edit for r in repaired) == a.audit
    kept = "\n".join(f"{r.role}:{r.text}" for r in repaired if r.edit != "D")
    assert hashlib.sha256(kept.encode()).hexdigest() == a.repaired_sha256
    assert repair_conversations(table.limit(0)).count() == audit_conversations(table.limit(0)).count() == 0
