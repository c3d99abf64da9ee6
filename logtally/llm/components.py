"""Connected components of a graph given by its links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import storage


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """Per node with links (columns a and b) its component: node, root, the least node reachable.

    Alternates two steps until links stand still: every node ties its larger
    neighbours, then its smaller ones, to the least it knows. Chains shorten by
    half each time, and no step gathers a component in one place.
    """
    links = storage.saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        seen = state
        both = links.union(links.select("b", "a"))
        larger = (
            both.join(_least_neighbour(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        smaller = larger.join(_least_neighbour(larger), "a")
        links = storage.saved(
            smaller.select("a", F.col("least").alias("b"))
            .union(smaller.where("b <> least").select("b", "least"))
            .distinct(),
            "links",
        )
