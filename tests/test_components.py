"""Connected components on made-up links."""

from __future__ import annotations

import random

from balancete.operators.components import connected_components


def components(spark, links):
    frame = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in connected_components(frame).collect()}


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    found = components(spark, list(zip(order, order[1:])))
    assert found == {n: 0 for n in range(300)}


def test_stars_loops_repeats_and_nulls(spark):
    links = [(9, n) for n in range(1, 9)] + [(20, 21), (21, 20), (20, 21), (30, 30), (None, 4), (21, 22)]
    found = components(spark, links)
    assert found == {**{n: 1 for n in range(1, 10)}, 20: 20, 21: 20, 22: 20}


def test_no_links(spark):
    assert components(spark, []) == {}
