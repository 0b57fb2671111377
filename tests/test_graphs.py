"""Graph jobs against direct computations on a small made-up flow graph."""

import numpy as np

from tollgate.plans import graphs

EDGES = [(1, 2, 5), (2, 3, 3), (3, 1, 4), (3, 3, 2), (4, 1, 1), (1, 5, 2), (6, 7, 30), (8, 9, 1)]


def test_pagerank_matches_power_iteration(spark):
    edges = spark.createDataFrame(EDGES, "src int, dst int, w bigint")
    got = {r.location_id: r.rank for r in graphs.pagerank(spark, edges).collect()}
    ids = sorted({e[0] for e in EDGES} | {e[1] for e in EDGES})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for s, d, x in EDGES:
        w[ix[s], ix[d]] += x
    out = w.sum(1)
    r = np.ones(n) / n
    for _ in range(3000):
        dangling = r[out == 0].sum()
        c = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        r = 0.15 / n + 0.85 * (c + dangling / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in ids:
        assert abs(got[v] - r[ix[v]]) / r[ix[v]] < 1e-6


def test_components_link_heavy_pairs_only(spark):
    edges = spark.createDataFrame(EDGES, "src int, dst int, w bigint")
    got = {r.location_id: (r.component_id, r.component_size)
           for r in graphs.connected_components(spark, edges, min_weight=3).collect()}
    assert got[1] == got[2] == got[3] == (1, 3)
    assert got[6] == got[7] == (6, 2)
    assert got[4] == (4, 1) and got[5] == (5, 1) and got[8] == (8, 1)


def test_jobs_match_direct_computation_on_trip_data(spark, sf001):
    import collections

    from tollgate.plans import marts

    fact = marts.fact_from_dir(spark, sf001).select("pickup_location_id", "dropoff_location_id").toPandas()
    ends = fact.dropna().astype(int)
    ids = sorted(set(ends.pickup_location_id) | set(ends.dropoff_location_id))
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    pair = collections.Counter()
    for a, b in zip(ends.pickup_location_id, ends.dropoff_location_id):
        w[ix[a], ix[b]] += 1
        if a != b:
            pair[(min(a, b), max(a, b))] += 1
    out = w.sum(1)
    r = np.ones(n) / n
    for _ in range(3000):
        c = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        r = 0.15 / n + 0.85 * (c + r[out == 0].sum() / n)
    ranks = {row.location_id: row.rank for row in graphs.zone_flow_pagerank_job(spark, sf001).collect()}
    assert max(abs(ranks[v] - r[ix[v]]) / r[ix[v]] for v in ids) < 1e-6

    parent = {v: v for v in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, b), c in pair.items():
        if c >= 20:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    size = collections.Counter(find(v) for v in ids)
    got = {row.location_id: (row.component_id, row.component_size)
           for row in graphs.zone_connected_components_job(spark, sf001).collect()}
    assert got == {v: (find(v), size[find(v)]) for v in ids}
