"""Graph algorithms over a bipartite membership graph (items that share groups).

The co-star graph links two performers who share a film. Components and shortest paths do
not need its edges: two names are linked exactly when they meet at a film, so both run on
the (name, film) membership rows, alternating name-to-film and film-to-name steps. Only
PageRank, whose update divides by each node's number of distinct neighbours, builds the
distinct edge list.

Iterative loops cut their lineage with ``checkpoint()`` into the session's checkpoint
folder, so a lost executor recomputes at most one round, and test convergence with a
scalar aggregate per round (the only values brought to the driver).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.operators.pairs import pair_counts
from reelgrid.session import shared_root


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(members: DataFrame) -> DataFrame:
    """Connected components of the items of ``members`` (columns ``item``, ``grp``).

    Min-label propagation with pointer jumping: every item starts with its own value as
    label; each round a group takes the smallest label of its items, each item the smallest
    label of its groups, and then the label of its label (labels are items of the same
    component, so this shortcut is safe and halves label chains). When no label changes,
    the label is the smallest item of the component. Returns ``item, component``.
    """
    edges = _checkpoint(members.select("item", "grp").distinct())
    labels = _checkpoint(edges.select("item").distinct().withColumn("label", F.col("item")))
    while True:
        grp_label = edges.join(labels, "item").groupBy("grp").agg(F.min("label").alias("glabel"))
        item_best = edges.join(grp_label, "grp").groupBy("item").agg(F.min("glabel").alias("best"))
        stepped = labels.join(item_best, "item", "left").select(
            "item", F.least(F.col("label"), F.coalesce(F.col("best"), F.col("label"))).alias("label"),
            F.col("label").alias("__old"),
        )
        hop = stepped.select(F.col("item").alias("__via"), F.col("label").alias("__via_label"))
        jumped = stepped.join(hop, stepped["label"] == hop["__via"], "left").select(
            "item", F.least(F.col("label"), F.coalesce(F.col("__via_label"), F.col("label"))).alias("label"),
            "__old",
        )
        new = _checkpoint(jumped.withColumn("__changed", F.col("label") < F.col("__old")).drop("__old"))
        changed = new.where(F.col("__changed")).limit(1).count()
        labels = new.drop("__changed")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def shortest_hops(members: DataFrame, source) -> DataFrame:
    """Breadth-first hops from ``source`` to every reachable item of ``members``.

    One hop moves from an item to any item sharing a group with it. Each round expands
    the frontier to its not-yet-seen groups and from them to not-yet-seen items.
    Returns ``item, hops`` (0 for the source).
    """
    spark = members.sparkSession
    edges = _checkpoint(members.select("item", "grp").distinct())
    seen = _checkpoint(spark.createDataFrame([(source, 0)], "item string, hops int"))
    frontier = seen.select("item")
    seen_groups = spark.createDataFrame([], "grp " + dict(edges.dtypes)["grp"])
    for hop in count(1):
        groups = (
            edges.join(frontier, "item", "left_semi").select("grp").distinct()
            .join(seen_groups, "grp", "left_anti")
        )
        groups = _checkpoint(groups)
        reached = (
            edges.join(groups, "grp", "left_semi").select("item").distinct()
            .join(seen.select("item"), "item", "left_anti")
        )
        reached = _checkpoint(reached)
        if reached.limit(1).count() == 0:
            return seen
        seen = _checkpoint(seen.unionByName(reached.withColumn("hops", F.lit(hop))))
        seen_groups = _checkpoint(seen_groups.unionByName(groups))
        frontier = reached


def distinct_neighbours(members: DataFrame) -> DataFrame:
    """Directed edge list ``src, dst`` of the item graph: both directions of every
    unordered pair of different items sharing a group, each once."""
    pairs = pair_counts(members.select("grp", "item")).select("item_a", "item_b")
    return pairs.select(F.col("item_a").alias("src"), F.col("item_b").alias("dst")).unionByName(
        pairs.select(F.col("item_b").alias("src"), F.col("item_a").alias("dst"))
    )


def pagerank(
    members: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of the item graph with uniform teleport; isolated items spread uniformly.

    Solves r(v) = (1-d)/N + d * (sum over neighbours u of r(u)/deg(u) + D/N), where D is
    the total score of isolated items. At the fixed point every isolated item has the
    same score c = ((1-d)/N) / (1 - d*n_iso/N), and the constant term of every item is
    exactly c, so the loop iterates r = c + d * A r only over items with edges and needs
    no global sum per round. Stops when the largest relative change of a round is below
    ``tol``; the remaining error is then about ``tol * d / (1 - d)`` relative (under
    1e-5 for the defaults). Returns ``item, score`` (scores sum to 1).
    """
    # Rounds send an edge's two ends each time, so items are numbered first.
    names = _checkpoint(members.select("item").distinct().withColumn("node", F.monotonically_increasing_id()))
    members = members.join(names, "item").select("grp", F.col("node").alias("item"))
    nodes = names.select(F.col("node").alias("item"))
    edges = _checkpoint(distinct_neighbours(members))
    degree = _checkpoint(edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg")))
    # Each edge carries the share 1/deg(src) of its source's score it passes on.
    weighted = _checkpoint(
        edges.join(degree, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"))
    )
    n = nodes.count()
    n_linked = degree.count()
    n_iso = n - n_linked
    c = ((1.0 - damping) / n) / (1.0 - damping * n_iso / n)
    total_deg = degree.agg(F.sum("deg")).first()[0] or 1
    linked_mass = 1.0 - n_iso * c
    # Start from the no-teleport solution (score proportional to degree) blended with c.
    ranks = _checkpoint(degree.select(
        F.col("src").alias("item"),
        (F.lit(c) + F.lit(linked_mass - n_linked * c) * F.col("deg") / F.lit(total_deg)).alias("r"),
    ))
    while True:
        prev = ranks
        for _ in range(check_every):
            # Every item with edges receives from its neighbours, so one join and one
            # aggregate give the next scores of all linked items.
            ranks = (
                weighted.join(ranks.withColumnRenamed("item", "src"), "src")
                .groupBy("dst").agg(F.sum(F.col("r") * F.col("w")).alias("s"))
                .select(F.col("dst").alias("item"), (F.lit(c) + F.lit(damping) * F.col("s")).alias("r"))
            )
        ranks = _checkpoint(ranks)
        delta = ranks.join(prev.select("item", F.col("r").alias("r0")), "item").agg(
            F.max(F.abs(F.col("r") - F.col("r0")) / F.col("r")).alias("d")
        ).first()["d"]
        if delta is None or delta < tol:
            break
    isolated = nodes.join(ranks.select("item"), "item", "left_anti").withColumn("score", F.lit(c))
    scores = ranks.select("item", F.col("r").alias("score")).unionByName(isolated).withColumnRenamed("item", "node")
    return names.join(scores, "node").select("item", "score")
