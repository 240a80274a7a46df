"""Route-network jobs against plain-Python graph algorithms on the same fact rows."""

import collections
import heapq

import pytest

from routelake.operators import graph
from routelake.plans import dashboard, network
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def routes(sf001):
    _, rows = duckdb_rows(
        dashboard.FACT_ROWS_SQL + "SELECT origin_iata, dest_iata, count(*), min(price) FROM fact GROUP BY 1, 2", sf001
    )
    adj = collections.defaultdict(list)
    nodes = set()
    for s, d, w, c in rows:
        adj[s].append((d, w, c))
        nodes |= {s, d}
    departures = collections.Counter()
    for s, _, w, _ in rows:
        departures[s] += w
    start = sorted(departures.items(), key=lambda x: (-x[1], x[0]))[0][0]
    return rows, adj, nodes, start


def test_fewest_legs(spark, sf001, routes):
    _, adj, _, start = routes
    got = {r.iata: r.legs for r in network.fewest_legs_from_airport(spark, sf001).collect()}
    dist = {start: 0}
    queue = collections.deque([start])
    while queue:
        u = queue.popleft()
        for v, _, _ in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    assert got == dist


def test_cheapest_fares(spark, sf001, routes):
    _, adj, _, start = routes
    got = {r.iata: (r.fare, r.legs) for r in network.cheapest_fares_from_airport(spark, sf001).collect()}
    best = {start: (0, 0)}
    heap = [(0, 0, start)]
    while heap:
        f, legs, u = heapq.heappop(heap)
        if best.get(u) != (f, legs):
            continue
        for v, _, c in adj[u]:
            if c is not None and (v not in best or (f + c, legs + 1) < best[v]):
                best[v] = (f + c, legs + 1)
                heapq.heappush(heap, (f + c, legs + 1, v))
    assert got == best


def test_components(spark, sf001, routes):
    rows, _, nodes, _ = routes
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _, _ in rows:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.iata: (r.group_id, r.group_size) for r in network.connected_airport_groups(spark, sf001).collect()}
    assert got == want


def test_rank(spark, sf001, routes):
    _, adj, nodes, _ = routes
    n = len(nodes)
    out_w = {s: sum(w for _, w, _ in adj[s]) for s in adj}
    rank = {v: 1 / n for v in nodes}
    for _ in range(500):
        nxt = {v: 0.0 for v in nodes}
        dangling = sum(rank[v] for v in nodes if v not in out_w)
        for s in adj:
            for d, w, _ in adj[s]:
                nxt[d] += 0.85 * rank[s] * w / out_w[s]
        rank = {v: x + (0.15 + 0.85 * dangling) / n for v, x in nxt.items()}
    got = {r.iata: r.rank for r in network.airport_rank(spark, sf001).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - rank[v]) for v in nodes) < 1e-9


def test_small_graph_with_islands_and_dangling(spark):
    # Invented routes: two islands, a dead end and a route without any price.
    edges = spark.createDataFrame(
        [("A", "B", 3, 10), ("B", "C", 1, 5), ("A", "C", 1, 20), ("C", "D", 2, None), ("X", "Y", 1, 1)],
        "src string, dst string, weight bigint, cost bigint",
    )
    legs = {r.iata: r.legs for r in graph.fewest_legs(edges, "A").collect()}
    assert legs == {"A": 0, "B": 1, "C": 1, "D": 2}
    fares = {r.iata: (r.fare, r.legs) for r in graph.cheapest_fares(edges, "A").collect()}
    assert fares == {"A": (0, 0), "B": (10, 1), "C": (15, 2)}
    groups = {r.iata: (r.group_id, r.group_size) for r in graph.connected_groups(edges).collect()}
    assert groups == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4), "X": ("X", 2), "Y": ("X", 2)}
    assert graph.fewest_legs(edges, "nowhere").count() == 0
    ranks = {r.iata: r.rank for r in graph.airport_rank(edges).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9 and ranks["D"] > ranks["A"]


def test_long_chain_of_airports(spark):
    """All airports of a chain are one group, and each is one leg further."""
    chain = spark.range(40).selectExpr(
        "format_string('A%03d', id) as src", "format_string('A%03d', id + 1) as dst", "1L as weight", "1L as cost"
    )
    groups = graph.connected_groups(chain).collect()
    assert {(r.group_id, r.group_size) for r in groups} == {("A000", 41)} and len(groups) == 41
    short = chain.where("src < 'A012'")
    assert {r.iata: r.legs for r in graph.fewest_legs(short, "A000").collect()} == {f"A{i:03d}": i for i in range(13)}
