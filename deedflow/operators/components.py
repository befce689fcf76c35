"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths converge in a
logarithmic number of iterations, the edge count never grows, and a node's neighbours are only
aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from deedflow.operators.joins import lookup
from deedflow.sources.scratch import Scratch


def with_components(
    df: DataFrame, node_col: str, edges_df: DataFrame, output_col: str
) -> DataFrame:
    """Label each row with the smallest node ID in its connected component.

    `edges_df` has two columns, the endpoints of undirected edges. Isolated nodes get their own ID.
    """
    scratch = Scratch(df.sparkSession)
    endpoint_cols = edges_df.columns
    graph_df = edges_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    graph_df = scratch.store(graph_df.filter("high > low").distinct())
    while not _is_star_forest(graph_df):
        previous_df = graph_df
        graph_df = scratch.store(_small_star(_large_star(graph_df)))
        scratch.free(previous_df)
    labelled_df = lookup(df, graph_df.toDF(node_col, "_root"), [node_col])
    return labelled_df.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees_df.filter("is_high = 1 AND edges > 1").isEmpty()


def _smallest_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup(
        edges_df, _smallest_neighbours(edges_df).toDF("low", "smallest"), ["low"]
    )
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = lookup(edges_df, _smallest_neighbours(edges_df), ["high"])
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
