"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and the number of iterations is logarithmic in the size of a component.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_aggregate
from tallyhouse.sources.scratch import materialize, materialized


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, which is the component's minimum node.

    ``edges_df`` must have two non-null columns of the same orderable type. Roots get no output row.
    """
    src, dst = edges_df.columns
    directed_df = edges_df.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    with ExitStack() as cleanup_stack:
        directed_df = cleanup_stack.enter_context(materialized(directed_df, "links"))
        # With no edges, Spark may optimise an observation away and never report it.
        needs_iteration = not directed_df.isEmpty()
        while needs_iteration:
            observation = Observation()
            updated_df = _large_star(_small_star(directed_df)).observe(
                observation, F.count_if("moved").alias("moves")
            )
            with cleanup_stack.pop_all():
                directed_df = cleanup_stack.enter_context(
                    materialized(updated_df.drop("moved"), "links")
                )
            needs_iteration = observation.get["moves"] > 0
        return materialize(directed_df, "components")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy(F.col("node").alias("hub")).agg(
        F.min("root").alias("least")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    is_moved = F.col("root") != F.col("least")
    return (
        join_aggregate(
            edges_df, _min_neighbours(edges_df), F.col("node") == F.col("hub")
        )
        .groupBy(
            F.when(is_moved, F.col("root")).otherwise(F.col("node")).alias("node"),
            F.col("least").alias("root"),
        )
        .agg(F.bool_or(is_moved).alias("moved"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_aggregate(
        edges_df, _min_neighbours(edges_df), F.col("root") == F.col("hub"), "left"
    )
    return joined_df.select(
        "node",
        F.coalesce("least", "root").alias("root"),
        (F.col("moved") | F.isnotnull("least")).alias("moved"),
    )
