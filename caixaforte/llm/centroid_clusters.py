"""Clusters of vectors around centroids, with most distances left out.

Every vector keeps a lower bound of its distance to all centroids but its
own, and the round in which it was measured. The history of the centroids is
kept too: a bound of an earlier round is loosened by how far the centroids
have moved since in total, start to end, which is less than the sum of their
moves round by round. Only vectors whose own centroid is no longer surely the
nearest are compared with all centroids again.

Components are integers and all results are exact: bounds only decide what
is compared, with a margin for their rounding.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caixaforte.session import materialize

STATE = "vec_id long, vector array<long>, cluster int, previous int, distance long, bound double, measured int"
MARGIN = 1e-6  # relative, far above the rounding errors of the bounds
EXACT = 2.0 ** 53


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to each centroid. Floating-point products are exact while their sums stay below 2^53."""
    largest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    if 4.0 * float(largest) ** 2 * x.shape[1] < EXACT:
        a, b = x.astype(np.float64), centroids.astype(np.float64)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def assign(x: np.ndarray, cluster: np.ndarray, bound: np.ndarray, measured: np.ndarray, history: np.ndarray) -> tuple[np.ndarray, ...]:
    """(cluster, distance, bound, measured) of vectors after the last round of
    ``history`` (round, centroid, component). A vector that has not been measured yet has round -1."""
    now, centroids = len(history) - 1, history[-1]
    cluster, bound, measured = cluster.copy(), bound.copy(), measured.copy()
    distance = np.zeros(len(x), np.int64)
    known = measured >= 0
    own = x[known] - centroids[cluster[known]]
    distance[known] = (own * own).sum(axis=1)
    moved = np.sqrt(((history.astype(np.float64) - centroids) ** 2).sum(axis=2))  # from each round until now
    others = np.stack([np.delete(moved, c, axis=1).max(axis=1, initial=0) for c in range(len(centroids))], axis=1)
    surely = np.zeros(len(x), bool)
    surely[known] = np.sqrt(distance[known].astype(np.float64)) * (1 + MARGIN) < (bound[known] - others[measured[known], cluster[known]]) * (1 - MARGIN)
    again = np.flatnonzero(~surely)
    if len(again):
        d = squared_distances(x[again], centroids)
        rows = np.arange(len(again))
        cluster[again] = nearest = d.argmin(axis=1)  # the smaller number of equally near ones
        distance[again] = d[rows, nearest]
        second = d.astype(np.float64)
        second[rows, nearest] = np.inf
        bound[again], measured[again] = np.sqrt(second.min(axis=1)), now
    return cluster, distance, bound, measured


def assign_all(state: DataFrame, history: np.ndarray) -> DataFrame:
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            before = batch.column("cluster")
            found = assign(x, *(batch.column(c).to_numpy() for c in ("cluster", "bound", "measured")), history)
            cluster, distance, bound, measured = found
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array(cluster, pa.int32()), before, pa.array(distance),
                                              pa.array(bound), pa.array(measured, pa.int32())], names=batch.schema.names)

    return state.mapInArrow(run, STATE)


def changes(state: DataFrame, clusters: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How the vectors that changed clusters change each cluster's sum and count."""
    def run(batches):
        total, count = np.zeros((clusters, size), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            x = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, size)
            new, old = batch.column("cluster").to_numpy(), batch.column("previous").to_numpy()
            np.add.at(total, new, x)
            np.add.at(count, new, 1)
            np.subtract.at(total, old[old >= 0], x[old >= 0])
            np.subtract.at(count, old[old >= 0], 1)
        at = np.arange(clusters * (size + 1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.column_stack([total, count]).ravel())], names=["at", "change"])

    moved = state.where("cluster <> previous").select("vector", "cluster", "previous")
    sums = moved.mapInArrow(run, "at long, change long").groupBy("at").agg(F.sum("change").alias("change"))
    out = np.zeros(clusters * (size + 1), np.int64)
    for at, change in sums.collect():  # one number for each component of each centroid
        out[at] = change
    out = out.reshape(clusters, size + 1)
    return out[:, :-1], out[:, -1]


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of (vec_id, embedding).

    Components are taken as floor(scale * x). Vectors with another number of
    components than ``size``, or with one that is null or not finite, are left
    out. The first centroids are the vectors whose ids have the smallest
    hashes with the seed; fewer vectors make fewer clusters. Each round moves
    every centroid with vectors to the floor of their mean. Rows that share a
    vec_id count as separate vectors; those without one are clustered but start no cluster."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    kept = kept.where((F.size("embedding") == size) & finite)
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("long"))
    state = kept.select("vec_id", whole.alias("vector"), F.lit(-1).alias("cluster"), F.lit(-1).alias("previous"), F.lit(0).cast("long").alias("distance"),
                        F.lit(0.0).alias("bound"), F.lit(-1).alias("measured"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = state.where("vec_id is not null").select("vector", order.alias("hash")).orderBy("hash", "vector").limit(clusters).collect()
    if not first:
        return result(state, np.zeros((0, size), np.int64))
    centroids = np.array([r.vector for r in first], np.int64)
    history, total, count = [centroids], np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
    for _ in range(rounds):
        state = materialize(assign_all(state, np.stack(history)))
        more, members = changes(state, len(centroids), size)
        total, count = total + more, count + members
        history.append(np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], history[-1]))
    return result(materialize(assign_all(state, np.stack(history))), history[-1])


def result(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    spark = state.sparkSession
    sums = {r.cluster: r.inertia for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, sums.get(c, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, v.tolist())).encode()).hexdigest()) for c, v in enumerate(centroids)]
    of_cluster = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
