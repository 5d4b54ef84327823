"""The co-star graph: one node per performer name, an edge between names sharing a film.

Nodes are the person names of actors rows with a non-NULL film id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.operators.graph import connected_components, pagerank, shortest_hops
from reelgrid.plans.people import credits
from reelgrid.sources.tables import load


def membership(actors: DataFrame) -> DataFrame:
    """(item = performer name, grp = film id) rows of the co-star graph."""
    return credits(actors).select(F.col("name").alias("item"), F.col("id").alias("grp"))


def actor_components(actors: DataFrame) -> DataFrame:
    """Each performer with its component (smallest name in it) and the component's size."""
    comp = connected_components(membership(actors))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("item").alias("name"), "component", "component_size")


def actor_components_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_components(load(spark, root, "actors"))


def most_credited(actors: DataFrame) -> str | None:
    """The performer with the most actors rows (ties: smallest name)."""
    row = (
        actors.where(F.col("id").isNotNull() & F.col("name").isNotNull() & (F.col("name") != ""))
        .groupBy("name").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("name").asc()).limit(1).first()
    )
    return row["name"] if row else None


def actor_separation(actors: DataFrame) -> DataFrame:
    """Degrees of separation from the most credited performer to everyone reachable."""
    source = most_credited(actors)
    if source is None:
        return actors.sparkSession.createDataFrame([], "name string, hops int")
    hops = shortest_hops(membership(actors), source)
    return hops.select(F.col("item").alias("name"), F.col("hops").cast("int"))


def actor_separation_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_separation(load(spark, root, "actors"))


def actor_pagerank(actors: DataFrame) -> DataFrame:
    """PageRank influence score of each performer over the co-star graph."""
    return pagerank(membership(actors)).select(F.col("item").alias("name"), "score")


def actor_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_pagerank(load(spark, root, "actors"))
