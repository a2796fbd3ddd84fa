"""Black spots against a plain search through all pairs, on made-up coordinates."""

from __future__ import annotations

import math
import random

import pytest

from riderisk.operators.components import connected_components
from riderisk.plans import collisions

SCHEMA = "source_file string, line_no long, latitude double, longitude double, cyclist_injured int, cyclist_killed int"


def _metres(a, b) -> float:
    p, q = math.radians(a[2]), math.radians(b[2])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def _plain(rows, radius, least):
    rows = [r for r in rows if (r[2], r[3]) != (0, 0)]
    near = [[j for j, b in enumerate(rows) if _metres(a, b) <= radius] for a in rows]
    dense, seen, found = {i for i, n in enumerate(near) if len(n) >= least}, set(), {}
    for start in sorted(dense):
        if start in seen:
            continue
        spot, todo = set(), [start]
        while todo:
            i = todo.pop()
            if i not in spot:
                spot.add(i)
                todo += [j for j in near[i] if j in dense]
        seen |= spot
        every = {j for i in spot for j in near[i]}
        found[min(rows[i][:2] for i in spot)] = (len(spot), len(every), sum(rows[i][4] or 0 for i in every), sum(rows[i][5] or 0 for i in every),
                                                 sum(rows[i][2] for i in every) / len(every), sum(rows[i][3] for i in every) / len(every))
    return found


def test_spots_equal_a_plain_search(spark):
    pick = random.Random(8)
    places = [(40.7 + pick.uniform(-.01, .01), -74 + pick.uniform(-.01, .01)) for _ in range(700)]
    places += [(40.75 + i * 4e-4, -74.05) for i in range(60) for _ in range(3)]  # one long street
    places += [(40.72, -73.9)] * 40 + [(40.7208, -73.9)] * 2 + [(0.0, 0.0)] * 30 + [(10.0, 179.9999)] * 4 + [(10.0, -179.9999)] * 4
    rows = [(f"f{i % 3}", i, lat, lng, pick.choice([None, 0, 1]), pick.choice([None, 0, 1])) for i, (lat, lng) in enumerate(places)]
    for least in (5, 9):
        result = collisions.collision_black_spots(spark.createDataFrame(rows, SCHEMA), least=least).collect()
        want = _plain(rows, 100, least)
        assert len(result) == len(want) > 3
        for r in result:
            assert tuple(r)[2:6] == want[r["crash_file"], r["crash_line"]][:4]
            assert tuple(r)[6:] == pytest.approx(want[r["crash_file"], r["crash_line"]][4:])


def test_no_collisions_give_no_spots(spark):
    assert collisions.collision_black_spots(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collisions.collision_black_spots(spark.createDataFrame([("f", 1, 40.0, -74.0, 1, 1)] * 4, SCHEMA)).collect() == []


def test_components_of_chains_and_loners(spark):
    links = [(i, i + 1) for i in range(100, 200)] + [(5, 3), (3, 9), (9, 5)]
    nodes = spark.createDataFrame([(i,) for i in [*range(100, 201), 3, 5, 9, 7]], "node long")
    found = {r["node"]: r["component"] for r in connected_components(nodes, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 201)}, 3: 3, 5: 3, 9: 3, 7: 7}
