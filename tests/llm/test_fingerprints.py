"""Fingerprints and their links against plain Python versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from trailwatch.llm.fingerprints import fingerprint, fingerprint_classes, fingerprint_links, leaders
from trailwatch.llm.graph import components

TEXTS = [None, "", " \t\n", "one", "ONE", "one two three", "É é  É\x0bé é", "same words " * 3_000, "a b c d"]


def plain_fingerprint(text):
    own = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(own[i:i + 4]) for i in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def classes(values):
    """The smallest value that each one reaches over steps of at most four bits."""
    smallest = {v: v for v in values}
    links = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4]
    for _ in values:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != smallest[b]
            smallest[a] = smallest[b] = low
        if not changed:
            return smallest
    return smallest


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint(text):
    assert fingerprint((text or "").encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("compared", [1000, 3])
def test_links_reach_all_that_are_alike(spark, compared):
    rng = random.Random(8)
    values = {0, (1 << 64) - 1, 0b1111, 0b11111}
    for _ in range(6):  # families of fingerprints around one, some of them further away than others
        centre = rng.getrandbits(64)
        values |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))}) for _ in range(25)}
    values |= {rng.getrandbits(64) for _ in range(50)}
    signed = [int(v) for v in np.array(sorted(values), np.uint64).view(np.int64)]
    found = components(fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), compared)).collect()
    together = {}
    for r in found:
        together.setdefault(r.component, set()).add(r.node % (1 << 64))
    expected = {}
    for value, smallest in classes(values).items():
        expected.setdefault(smallest, set()).add(value)
    assert sorted(map(sorted, together.values())) == sorted(sorted(c) for c in expected.values() if len(c) > 1)


def test_each_fingerprint_of_a_list_gets_one_leader():
    values = np.array([0b11111, 1 << 40, 0, 0b1111, -1, -2], np.int64)
    assert leaders(values).tolist() == [0, 0, 0, 0, -2, -2]
    assert len(leaders(values[:0])) == 0


def test_a_family_of_fingerprints_needs_few_links(spark):
    family = spark.range(256).selectExpr("(id & 15) | ((id >> 4) << 32) as fingerprint")
    assert fingerprint_links(family).count() < 8 * 256


def test_classes_of_documents(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "a b c d", "x"), (None, "alone in the world", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    found = fingerprint_classes(table).collect()
    assert len(found) == len(rows)
    own = {r.doc_id: r for r in found if r.doc_id is not None}
    smallest = classes({plain_fingerprint(t) for t in TEXTS})
    for i, text in enumerate(TEXTS):
        assert own[i].fingerprint == f"{plain_fingerprint(text):016x}"
        group = [j for j, t in enumerate(TEXTS) if smallest[plain_fingerprint(t)] == smallest[plain_fingerprint(text)]]
        assert own[i].component_id == min(group)
    assert sorted(str(r.component_id) for r in found if r.doc_id is None) == ["8", "None"]
    assert fingerprint_classes(table.limit(0)).count() == 0
