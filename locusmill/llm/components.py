"""Connected components of a graph of any size, by hooking and pointer jumping (Liu and Tarjan 2019)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.runtime.joins import join_lookup
from locusmill.runtime.scratch import materialize_with_count, materialize_with_metrics


@dataclass(frozen=True)
class ConnectedComponents:
    """A star forest: ``stars`` maps each non-root ``node`` to its ``parent``, the smallest node in its component."""

    stars: DataFrame
    n_rows: int

    @classmethod
    def of(cls, edges: DataFrame) -> ConnectedComponents:
        """Compute the components from edges that each point from a ``node`` to a smaller ``parent``."""
        return _contract_edges(*materialize_with_count(edges))

    def joined_by(self, edges: DataFrame) -> ConnectedComponents:
        """Return the components after adding ``edges`` to the graph."""
        new_edges, n_new = materialize_with_count(edges)
        return (
            _contract_edges(self.stars.unionByName(new_edges), self.n_rows + n_new)
            if n_new
            else self
        )

    def label(self, df: DataFrame, spread: str | None = None) -> DataFrame:
        """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
        labelled = join_lookup(df, self.stars, "node", self.n_rows, spread, "left")
        return labelled.withColumn("component", F.coalesce("parent", "node")).drop(
            "parent"
        )


def _contract_edges(edges: DataFrame, n_edges: int) -> ConnectedComponents:
    """Rewrite the edges, preserving connectivity, until every component is a star.

    The edge from a node to its minimum parent is redirected to that parent's own minimum parent. Every other edge is
    replaced by one between the minimum parents of its endpoints. The edge count never grows, and a chain of n nodes
    converges in about log n iterations.
    """
    n_changed = n_edges
    while n_changed:
        min_parents = edges.groupBy("node").agg(F.min("parent"))
        joined = join_lookup(
            edges, min_parents.toDF("node", "lowest"), "node", n_edges, "parent"
        )
        joined = join_lookup(
            joined,
            min_parents.toDF("parent", "grandparent"),
            "parent",
            n_edges,
            "node",
            "left",
        )
        src = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
            F.col("lowest")
        )
        dst = F.coalesce("grandparent", "parent")
        is_changed = (src != F.col("node")) | (dst != F.col("parent"))
        grouped = joined.where(src != dst).groupBy(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
        )
        materialized, (n_edges, n_changed) = materialize_with_metrics(
            grouped.agg(F.max(is_changed).alias("moved")), "count(1)", "count_if(moved)"
        )
        edges = materialized.drop("moved")
    return ConnectedComponents(edges, n_edges)
