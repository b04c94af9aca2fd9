"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration halves the
length of a chain, never adds edges, and needs only each node's minimum neighbor, so no component
or adjacency list is ever collected in one place.
"""

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake import storage
from laborlake.scaling.reuse import materialize
from laborlake.scaling.skew import HOT_KEY_MIN_ROWS, salted_join

JoinFunction = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame, join: JoinFunction) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return join(edges, grandparents, ["parent"], "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, join: JoinFunction) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that minimum."""
    joined = join(edges, _get_min_parents(edges), ["node"], "inner")
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _get_max_degrees(edges: DataFrame) -> tuple[int, int]:
    """Return the maximum degree among child nodes and among all nodes."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return tuple(
        degrees.agg(F.max(F.col("links") * F.col("is_child")), F.max("links"))
        .fillna(0)
        .first()
    )


def find_component_roots(edges: DataFrame, path: str | None = None) -> DataFrame:
    """Map each node to its component's minimum node, given edges from a ``node`` to a smaller ``parent``.

    Roots have no row of their own. Each iteration is materialized, so executor loss costs at most one iteration.
    Only the final result is retained, at ``path`` or in a new scratch folder.
    """
    with storage.temporary_folder(edges.sparkSession) as folder:
        for step in count():
            edges = materialize(edges, f"{folder}/step-{step}")
            max_child_degree, max_degree = _get_max_degrees(edges)
            if max_child_degree <= 1:
                return materialize(edges, path)
            join = (
                partial(salted_join, keys_like=edges)
                if max_degree >= HOT_KEY_MIN_ROWS
                else type(edges).join
            )
            edges = _small_star(_large_star(edges, join), join)
