"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.llm.documents import checkpoint_and_clean_shuffle
from dealhouse.operators.joins import join_lookup


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its component.

    ``input_edges`` has two columns of the same orderable type. The iteration count is logarithmic in the component
    diameter. Adjacency lists are never collected: each step is an aggregation and a join that Spark can parallelize.
    """
    endpoint_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    edges = checkpoint_and_clean_shuffle(
        _small_star(edges.filter(F.col("node") != F.col("root")))
    )
    while not _is_star_forest(edges):
        edges = checkpoint_and_clean_shuffle(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(F.col("node").alias("lower")).agg(
        F.min("root").alias("least")
    )
    joined_df = join_lookup(
        edges.withColumnRenamed("root", "lower"), min_neighbours, ["lower"]
    )
    return joined_df.select("node", F.coalesce("least", "lower").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined_df = join_lookup(
        edges,
        edges.groupBy("node").agg(F.min("root").alias("least")),
        ["node"],
        "inner",
    )
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("degree") > 1)).count() == 0
