import random

import pytest

from tailcast.llm import components as module


def brute(links):
    group = {}
    for a, b in links:
        ga, gb = group.setdefault(a, {a}), group.setdefault(b, {b})
        if ga is not gb:
            ga |= gb
            for n in gb:
                group[n] = ga
    return {n: min(g) for n, g in group.items()}


@pytest.mark.parametrize("per_task", [1 << 20, 40])
def test_components_equal_union_find(spark, monkeypatch, per_task):
    monkeypatch.setattr(module, "LINKS_PER_TASK", per_task)
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, n) for n in range(501, 540)] + [(9, 9), (-4, 7), (7, -4)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    rng.shuffle(links)
    found = module.components(spark.createDataFrame(links, "a bigint, b bigint").repartition(5)).collect()
    assert {r.node: r.component for r in found} == brute(links)
    assert len(found) == len({r.node for r in found})


def test_no_links(spark):
    assert module.components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
