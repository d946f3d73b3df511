"""Distributed connected components for graphs of any size."""

from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.joins import stored
from orderloom.runtime import materialize


@stored
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list ``(one, other)`` with its component ``label``.

    Each iteration draws a new random ordering, relabels every node with the first node in its
    neighbourhood, and drops the resulting self-loops (Lacki, Mirrokni and Wlodarczyk, 2018).
    The graph contracts geometrically, so even a long chain converges in few iterations. Each
    iteration is materialized, and no step collects all edges of a node or a component.
    """
    edges = materialize(edges.select("one", "other").distinct())
    label_mappings = []
    for iteration in count():
        label_mappings.append(
            updates := materialize(_compute_label_updates(edges, iteration))
        )
        for endpoint in ("one", "other"):
            labeled_edges = edges.join(
                updates.withColumnRenamed("node", endpoint), endpoint
            )
            edges = labeled_edges.drop(endpoint).withColumnRenamed("label", endpoint)
        endpoints = F.least("one", "other").alias("one"), F.greatest(
            "one", "other"
        ).alias("other")
        edges = materialize(
            edges.filter(F.col("one") != F.col("other")).select(*endpoints).distinct()
        )
        if edges.isEmpty():
            return reduce(_compose_label_mappings, reversed(label_mappings))


def _compute_label_updates(edges: DataFrame, seed: int) -> DataFrame:
    one_ranks_first = F.xxhash64(F.lit(seed), "one") < F.xxhash64(F.lit(seed), "other")
    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"),
        F.when(one_ranks_first, F.col("one")).otherwise(F.col("other")).alias("label"),
    )
    min_hash_label = F.min_by("label", F.xxhash64(F.lit(seed), "label"))
    return candidates.groupBy("node").agg(min_hash_label.alias("label"))


def _compose_label_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    final_labels = later.select(
        F.col("node").alias("label"), F.col("label").alias("final")
    )
    joined = earlier.join(final_labels, "label", "left")
    return joined.select("node", F.coalesce("final", "label").alias("label"))


def find_local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node connected to each of ``0 .. num_nodes - 1`` within one task."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
