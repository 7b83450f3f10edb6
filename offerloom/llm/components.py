"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.frames import materialize
from offerloom.operators.joins import salted_join


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "inline(array(struct(node as id, 1 as upward), struct(root as id, 0 as upward)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("upward").alias("upward"), F.count("*").alias("degree")
    )
    return degrees.filter("upward = 1 and degree > 1").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the smallest id in its component."""

    def find_parents(edges: DataFrame) -> DataFrame:
        return edges.groupBy("node").agg(F.min("root").alias("parent"))

    edges = materialize(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) as node", "least(a, b) as root")
        .distinct()
    )
    while not _is_star_forest(edges):
        grandparents = salted_join(
            edges,
            find_parents(edges).withColumnRenamed("node", "root"),
            ["root"],
            "left",
            "node",
        )
        edges = materialize(
            grandparents.selectExpr("node", "coalesce(parent, root) as root")
        )
        siblings = salted_join(
            edges, find_parents(edges), ["node"], "inner", "root"
        ).select("root", "parent")
        edges = materialize(
            find_parents(edges)
            .union(siblings)
            .toDF("node", "root")
            .filter("node != root")
            .distinct()
        )
    return edges
