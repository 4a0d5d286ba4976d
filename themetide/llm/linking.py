"""Connected components of the links between documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, greatest, least, lit

from themetide.functions.graphs import label_components
from themetide.llm.batches import Columns, map_batches
from themetide.sources import frames
from themetide.sources.scratch import materialize_iteration


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Replace a partition's edges with a pointer from each node to the smallest node in its local component."""
    if edges := [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = nodes[label_components(len(nodes), *endpoints.reshape(2, -1))]
        yield {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for a two-column edge list.

    A component is identified by its smallest id, which has no row of its own. Each iteration contracts the edges within
    each partition and then applies pointer jumping, until every non-root node has a single pointer, to a root. Edges
    are partitioned by their larger endpoint, so the root of a huge component is not a hot key.
    """
    pointers = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("parent")
    )
    while True:
        pointers = materialize_iteration(
            map_batches(
                pointers.repartition("node"),
                _contract_edges,
                "node bigint, parent bigint",
            )
        )
        targets = pointers.select(
            col("parent").alias("node"), lit(1).alias("pointed_at")
        )
        unresolved = (
            pointers.unionByName(targets, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("parent").alias("onward"),
                count("parent").alias("n_out"),
                F.max("pointed_at").alias("n_in"),
            )
            .where("n_out + coalesce(n_in, 0) > 1")
            .select(col("node").alias("parent"), "onward")
        )
        if not (n_unresolved := unresolved.count()):
            return pointers.toDF("doc_id", "component_id")
        # Most pointers may share one parent. Spark splits a skewed join only if both sides are plain tables.
        grandparents = (
            broadcast(unresolved)
            if n_unresolved <= frames.BROADCAST_ROWS
            else materialize_iteration(unresolved)
        )
        joined = pointers.join(grandparents, "parent", "left")
        pointers = joined.select("node", coalesce("onward", "parent").alias("parent"))
