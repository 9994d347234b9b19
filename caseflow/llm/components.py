"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.scratch import saved


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of ``links`` (columns a and b, of one type).

    Each round points every node at the smallest node among itself and its neighbours,
    in an order that mixes the ids, and goes on with the links between the nodes pointed
    at. Their number falls by a constant factor a round, also on long chains. Two nodes
    have the same component exactly if links connect them; which node names the component
    carries no meaning. Rows with a null and links from a node to itself add nothing.
    """
    rounds = []
    links = saved(links.where("a != b").select("a", "b").distinct(), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("node"))
        parents = saved(
            both.groupBy(F.col("a").alias("node")).agg(F.least(F.min(order("b")), F.first(order("a")))["node"].alias("component")),
            "parents",
        )
        rounds.append(parents)
        links = saved(
            links.join(parents.toDF("a", "to_a"), "a")
            .join(parents.toDF("b", "to_b"), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(),
            "links",
        )
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        found = (
            rounds.pop()
            .withColumnRenamed("component", "step")
            .join(found.toDF("step", "component"), "step", "left")
            .select("node", F.coalesce("component", "step").alias("component"))
        )
    return found
