"""Connected components of an undirected graph given as an edge DataFrame.

Edges are rewritten until every node points straight at the least node of its component
(alternating "large-star" and "small-star" steps, Kiveris et al., SoCC 2014). That takes a
number of rounds that grows with the logarithm of the graph, not with its diameter, and no
round gathers a node's neighbours in one place: each is an aggregation, which is partial
before the exchange, and a join whose skewed keys adaptive execution splits. Edges are
checkpointed to ``spark.checkpoint.dir`` after every round, so a lost executor repeats one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_at_least(links: DataFrame) -> DataFrame:
    """Add to each link the least neighbour of its ``src``, or ``src`` itself if that is less."""
    least = links.groupBy("src").agg(F.min("dst").alias("least"))
    return links.join(least, "src").withColumn("least", F.least("src", "least"))


def least_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (src, dst) that is not itself a root.

    The root is the least node of the component. Rounds go on until no edge changes.
    """
    links = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = _point_at_least(both).filter(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
        small = _point_at_least(large)
        links = small.select("src", F.col("least").alias("dst")).unionByName(
            small.filter(F.col("dst") != F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        ).distinct().checkpoint()


def connected_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Least label per component.

    ``edges`` has columns ``src`` and ``dst`` (undirected); ``labels`` has ``node`` and
    ``label`` for every node (use a label that sorts last for nodes that must never name a
    component). Returns ``node`` and ``component`` (the least label reachable). Nodes
    without an edge keep their own label.
    """
    rooted = labels.join(least_reachable(edges), "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = rooted.groupBy("root").agg(F.min("label").alias("component"))
    return rooted.join(names, "root").select("node", "component")


def link_identities(records: DataFrame, id_col: str = "SalespersonId", name_col: str = "Salesperson") -> DataFrame:
    """Group id tokens linked through shared name tokens.

    Nodes are distinct id tokens and distinct name tokens; each record links
    its two. Returns one row per id token: ``component`` (the least id token
    in its component, binary order) and ``component_ids`` (id tokens in it).
    """
    pairs = records.filter(F.col(id_col).isNotNull() & F.col(name_col).isNotNull()).select(
        F.concat(F.lit("i:"), F.col(id_col)).alias("src"), F.concat(F.lit("n:"), F.col(name_col)).alias("dst")
    ).distinct()
    # Name nodes carry a label above every id token, so only ids name components.
    ids = pairs.select(F.col("src").alias("node")).distinct().withColumn("label", F.expr("substring(node, 3)"))
    names = pairs.select(F.col("dst").alias("node")).distinct().withColumn("label", F.lit("￿"))
    comp = connected_components(pairs, ids.unionByName(names))
    id_comp = comp.filter(F.col("node").startswith("i:")).select(
        F.expr("substring(node, 3)").alias(id_col), "component"
    )
    sizes = id_comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_ids"))
    return id_comp.join(sizes, "component").select(id_col, "component", "component_ids")
