"""The route network: components, fewest legs, cheapest fares and airport rank.

Nodes are airport codes of the fact rows and each fact row is a directed edge
origin -> destination. Every algorithm iterates DataFrame joins and
aggregates over the distinct routes; each round is checkpointed to the
session's checkpoint folder so lineage stays short and a lost executor only
recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, measure
from routelake.operators.lineage import cut_lineage


def route_edges(fact: DataFrame) -> DataFrame:
    """One row per directed route: src, dst, weight (fact rows) and cost (least non-null price)."""
    return fact.groupBy(F.col("origin_iata").alias("src"), F.col("dest_iata").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"), F.min("price").alias("cost")
    )


# Numbers and flags that a per-node state row holds besides the code.
STATE_BYTES = 64


class NodeSide:
    """Broadcasts per-node state when the measured codes prove it small, so route lists stay in place."""

    def __init__(self, nodes: DataFrame, budget_bytes: int = DEFAULT_BROADCAST_BYTES):
        size = measure(nodes.select("id"))
        self.rows = size.rows
        self.small = size.bytes + STATE_BYTES * size.rows <= budget_bytes

    def __call__(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small else df


def route_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def busiest_origin(edges: DataFrame) -> str | None:
    """The code with the most departures (ties: smallest code); a single value."""
    row = (
        edges.groupBy("src").agg(F.sum("weight").alias("w")).orderBy(F.desc("w"), F.asc("src")).select("src").first()
    )
    return None if row is None else row["src"]


def connected_groups(edges: DataFrame) -> DataFrame:
    """Undirected components: iata, group_id (smallest code), group_size.

    Every node points at a smaller or equal code of its group. Each round it
    takes the least code that its neighbours' pointers lead to, passes it on to
    the node it pointed at, and skips ahead along its own pointer, so the
    rounds grow with the logarithm of the longest path. It ends when nothing
    changes.
    """
    pairs = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    links = cut_lineage(pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = cut_lineage(route_nodes(edges).select("id", F.col("id").alias("label")))
    node_side = NodeSide(labels)
    moved = True
    while moved:
        ahead = labels.select(F.col("id").alias("_at"), F.col("label").alias("ahead"))
        state = cut_lineage(labels.join(node_side(ahead), F.col("label") == F.col("_at")).select("id", "label", "ahead"))
        near = state.select(F.col("id").alias("_near"), F.col("ahead").alias("near"))
        offers = links.join(node_side(near), F.col("dst") == F.col("_near")).groupBy("src").agg(F.min("near").alias("offer"))
        met = cut_lineage(state.join(node_side(offers), F.col("id") == F.col("src"), "left").select("id", "label", "ahead", "offer"))
        passed = met.where("offer is not null").groupBy(F.col("label").alias("_to")).agg(F.min("offer").alias("passed"))
        least = F.least("label", "ahead", "offer", "passed")
        state = cut_lineage(
            met.join(node_side(passed), F.col("id") == F.col("_to"), "left").select("id", least.alias("label"), (least < F.col("label")).alias("_moved"))
        )
        moved = not state.where("_moved").isEmpty()
        labels = state.select("id", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("iata"), F.col("label").alias("group_id"), "group_size")


def fewest_legs(edges: DataFrame, start: str) -> DataFrame:
    """Breadth-first levels from ``start`` along directed routes: iata, legs (0 for start).

    One checkpointed table holds every airport reached so far; the last level
    is a filter on it. It ends when a level adds no airport.
    """
    hops = edges.select("src", "dst")
    nodes = route_nodes(edges)
    node_side = NodeSide(nodes)
    reached = cut_lineage(nodes.where(F.col("id") == start).select("id", F.lit(0).alias("legs")))
    level = 0
    while not reached.where(F.col("legs") == level).isEmpty():
        last = reached.where(F.col("legs") == level).select(F.col("id").alias("_from"))
        level += 1
        found = hops.join(node_side(last), F.col("src") == F.col("_from")).select(F.col("dst").alias("id"), F.lit(level).alias("legs"))
        reached = cut_lineage(found.unionByName(reached).groupBy("id").agg(F.min("legs").alias("legs")))
    return reached.select(F.col("id").alias("iata"), F.col("legs").cast("int").alias("legs"))


def cheapest_fares(edges: DataFrame, start: str) -> DataFrame:
    """Least total fare from ``start`` (Bellman-Ford over (fare, legs) pairs): iata, fare, legs.

    An edge costs its least non-null price; edges without any price are not
    usable. Only nodes improved in the last round relax their out-edges. The
    number of rounds is bounded by the node count.
    """
    usable = cut_lineage(edges.where(F.col("cost").isNotNull()).select("src", "dst", "cost"))
    nodes = route_nodes(edges)
    best = cut_lineage(nodes.where(F.col("id") == start).select("id", F.lit(0).cast("bigint").alias("fare"), F.lit(0).alias("legs")))
    frontier = best
    node_side = NodeSide(nodes)
    for _ in range(max(node_side.rows, 1)):  # a cheapest path visits no airport twice
        offers = usable.join(node_side(frontier), frontier["id"] == usable["src"]).select(
            F.col("dst").alias("id"), (F.col("fare") + F.col("cost")).alias("fare"), (F.col("legs") + 1).alias("legs")
        )
        offer = offers.groupBy("id").agg(F.min(F.struct("fare", "legs")).alias("o"))
        joined = best.join(offer, "id", "full_outer")
        current = F.struct("fare", "legs")
        better = F.col("o").isNotNull() & (F.col("fare").isNull() | (F.col("o") < current))
        merged = cut_lineage(
            joined.select(
                "id",
                F.when(better, F.col("o.fare")).otherwise(F.col("fare")).alias("fare"),
                F.when(better, F.col("o.legs")).otherwise(F.col("legs")).alias("legs"),
                better.alias("_moved"),
            )
        )
        frontier = merged.where("_moved").select("id", "fare", "legs")
        best = merged.select("id", "fare", "legs")
        if frontier.isEmpty():
            break
    return best.select(F.col("id").alias("iata"), "fare", F.col("legs").cast("int").alias("legs"))


def airport_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Weighted PageRank: follow an out-edge in proportion to its weight with probability ``damping``,
    else jump uniformly; nodes without out-edges jump uniformly. Iterates until the L1 change, which
    shrinks by ``damping`` each time, is below ``tolerance``. Output: iata, rank (ranks sum to 1).
    """
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = cut_lineage(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")))
    ids = route_nodes(edges)
    nodes = ids.join(out_w, ids["id"] == out_w["src"], "left").select("id", F.col("out_w").isNotNull().alias("has_out"))
    node_side = NodeSide(nodes)
    n = node_side.rows
    if n == 0:
        return nodes.select(F.col("id").alias("iata"), F.lit(0.0).alias("rank"))
    state = cut_lineage(nodes.withColumn("rank", F.lit(1.0 / n)))
    flowing = state.where("has_out").agg(F.sum("rank")).first()[0] or 0.0
    while True:
        inflow = links.join(node_side(state), state["id"] == links["src"]).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        # Mass that does not follow an edge (teleport plus dangling nodes) is spread evenly.
        base = (1.0 - damping * flowing) / n
        new_state = cut_lineage(
            state.join(node_side(inflow), state["id"] == inflow["dst"], "left").select(
                "id", "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"),
                F.col("rank").alias("_old"),
            )
        )
        stats = new_state.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("flowing"),
        ).first()
        state = new_state.drop("_old")
        flowing = stats["flowing"] or 0.0
        if stats["delta"] < tolerance:
            break
    return state.select(F.col("id").alias("iata"), "rank")
