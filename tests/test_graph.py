"""Co-star graph jobs against brute-force graph code on the same rows."""

from collections import defaultdict, deque

import numpy as np

from reelgrid.plans import costars, people
from reelgrid.sources.tables import load


def _graph(rows):
    films = defaultdict(set)
    nodes = set()
    for fid, name in rows:
        if fid is None or not name:
            continue
        films[fid].add(name)
        nodes.add(name)
    adj = {n: set() for n in nodes}
    for cast in films.values():
        for a in cast:
            adj[a] |= cast - {a}
    return adj


def _actor_rows(spark, root):
    return [(r.id, r.name) for r in load(spark, root, "actors").collect()]


def _small(spark):
    # Made-up cast lists: two components, an isolated performer, repeats and blank names.
    rows = [(1, "b"), (1, "a"), (1, "a"), (2, "a"), (2, "c"), (3, "d"), (3, "e"), (4, "f"), (5, ""),
            (None, "g"), (6, None), (7, "c"), (7, "h")]
    return spark.createDataFrame(rows, "id bigint, name string"), rows


def _check_components(df, rows):
    adj = _graph(rows)
    got = {r.name: (r.component, r.component_size) for r in costars.actor_components(df).collect()}
    seen, want = set(), {}
    for start in sorted(adj):
        if start in seen:
            continue
        comp, queue = {start}, deque([start])
        while queue:
            for nb in adj[queue.popleft()]:
                if nb not in comp:
                    comp.add(nb)
                    queue.append(nb)
        seen |= comp
        for n in comp:
            want[n] = (min(comp), len(comp))
    assert got == want


def _check_hops(df, rows, actors):
    adj = _graph(rows)
    source = costars.most_credited(actors)
    dist, queue = {source: 0}, deque([source])
    while queue:
        n = queue.popleft()
        for nb in adj[n]:
            if nb not in dist:
                dist[nb] = dist[n] + 1
                queue.append(nb)
    assert {r.name: r.hops for r in costars.actor_separation(df).collect()} == dist


def _check_pagerank(df, rows):
    adj = _graph(rows)
    names = sorted(adj)
    idx = {n: i for i, n in enumerate(names)}
    n, d = len(names), 0.85
    a = np.zeros((n, n))
    for v in names:
        for u in adj[v]:
            a[idx[v], idx[u]] = 1.0 / len(adj[u])
    iso = np.array([1.0 if not adj[v] else 0.0 for v in names])
    m = d * a + d * np.outer(np.ones(n), iso) / n
    exact = np.linalg.solve(np.eye(n) - m, np.full(n, (1 - d) / n))
    got = {r.name: r.score for r in costars.actor_pagerank(df).collect()}
    assert set(got) == set(names)
    for v in names:
        assert abs(got[v] - exact[idx[v]]) <= 1e-4 * exact[idx[v]]
    assert abs(sum(got.values()) - 1) < 1e-6


def test_graph_jobs_on_made_up_cast(spark):
    df, rows = _small(spark)
    _check_components(df, rows)
    _check_hops(df, rows, df)
    _check_pagerank(df, rows)


def test_graph_jobs_on_stored_cast(spark, sf001):
    df = load(spark, sf001, "actors")
    rows = _actor_rows(spark, sf001)
    _check_components(df, rows)
    _check_hops(df, rows, df)
    _check_pagerank(df, rows)


def test_salted_pairs_equal_plain_pairs(spark, sf001):
    from reelgrid.operators.pairs import pair_counts

    actors = people.credits(load(spark, sf001, "actors")).selectExpr("id AS grp", "name AS item")
    plain = {tuple(r) for r in pair_counts(actors, min_support=2).collect()}
    salted = {tuple(r) for r in pair_counts(actors, min_support=2, hot_group_rows=3).collect()}
    assert plain == salted and plain
