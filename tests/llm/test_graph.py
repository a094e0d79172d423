"""Connected components against a plain search, and how few links a family needs."""

from __future__ import annotations

import random

from trailwatch.llm.graph import components, star_links


def plain(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        todo = [node] if node not in found else []
        while todo:
            if (at := todo.pop()) not in found:
                found[at] = node
                todo += near[at]
    return found


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(5, 400)] + [(1000, i) for i in range(1001, 1300)] + [(-3, 2), (2, -3), (2000, 2000)]
    links += [(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(180)]
    rng.shuffle(links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == plain(links)


def test_a_family_has_about_one_link_a_member(spark):
    rng = random.Random(4)
    near = [(i, sorted({0, *(rng.randrange(i) for _ in range(9))})) for i in range(1, 3000)]
    links = star_links(spark.createDataFrame(near, "node long, near array<long>"))
    assert links.count() < 3000
    assert set(plain((r.a, r.b) for r in links.collect()).values()) == {0}
