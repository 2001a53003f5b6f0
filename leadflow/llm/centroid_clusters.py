"""Centroid clustering whose nearest-centroid search is Orchard's.

Every centroid has a list of the others, nearest first. The search for a vector's
centroid walks along the list of the nearest one found so far. When it meets a nearer
one, it goes on with that one's list, never looks at a centroid twice, and stops where the
list is more than twice as far away as the vector: what follows can't be nearer. Vectors
at the same place of the search are handled together.

Only the centroids and their sums (a few rows for each task) leave the tasks.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.texts import read_table
from leadflow.llm.vectors import is_usable, whole_numbers
from leadflow.sources.workspace import new_run_dir, persist


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gaps = points - centre
    return np.einsum("ij,ij->i", gaps, gaps)


class NearestCentroid:
    """Finds the nearest of a few centroids; at equal distance, the one with the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = np.stack([squared_distances(centroids, c) for c in centroids])
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)

    def search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid and the squared distance, for each point."""
        best = np.zeros(len(points), np.int64)
        distance = squared_distances(points, self.centroids[0])
        seen = np.zeros((len(self.centroids), len(points)), bool)
        seen[0] = True
        waiting = {0: [np.arange(len(points))]}
        while waiting:
            here = max(waiting, key=lambda c: sum(map(len, waiting[c])))
            rows = np.concatenate(waiting.pop(here))
            for there, gap in zip(self.neighbours[here], self.gaps[here]):
                # Squares: beyond twice the distance is beyond four times its square.
                rows = rows[gap <= 4 * distance[rows]]
                if not len(rows):
                    break
                new = rows[~seen[there, rows]]
                seen[there, new] = True
                found = squared_distances(points[new], self.centroids[there])
                nearer = (found < distance[new]) | ((found == distance[new]) & (there < here))
                moved = new[nearer]
                if len(moved):
                    best[moved], distance[moved] = there, found[nearer]
                    waiting.setdefault(int(there), []).append(moved)
                    rows = rows[best[rows] == here]
        return best, distance.astype(np.int64)


def _cluster_sums(vectors: DataFrame, search: NearestCentroid, size: int) -> list:
    """For each non-empty cluster: its number, the sums of its components, its vectors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(search.centroids), size), np.int64)
        count = np.zeros(len(search.centroids), np.int64)
        for batch in batches:
            points = whole_numbers(batch.column("vector"), size)
            best, _ = search.search(points)
            members = best == np.arange(len(count))[:, None]
            total += (members @ points).astype(np.int64)
            count += members.sum(axis=1)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"cluster": used, "total": pa.array(list(total[used]), pa.list_(pa.int64())), "n": count[used]})

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, total array<long>, n long")
    total = F.array(*(F.sum(F.col("total")[i]) for i in range(size)))
    return parts.groupBy("cluster").agg(total.alias("total"), F.sum("n").alias("n")).collect()


def cluster_vectors(df: DataFrame, id: str, vector: str, *, size: int = 64, clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Divide vectors among centroids; one row for each usable vector.

    Components count as ``floor(256 * x)``, which makes all results exact. The first
    centroids are the ``clusters`` vectors with the smallest SHA-256 of ``<seed>:<id>``, or
    all if there are fewer. Each round moves every centroid to the mean of its vectors,
    rounded down; a centroid without vectors stays.

    Vectors that are null, have another number of components than ``size``, or have a null or
    non-finite one are left out. Repeated rows each count, rows without an id too (their
    hash is that of an empty id). Without usable vectors the result is empty.

    Columns: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all), ``centroid_sha256`` (of the
    centroid's components, joined by commas).
    """
    spark = df.sparkSession
    vectors = df.select(F.col(id).alias("vec_id"), F.col(vector).alias("vector")).where(is_usable(F.col("vector"), size))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.select(place.alias("place"), "vector").orderBy("place", "vector").limit(clusters).toArrow()
    if not first.num_rows:
        return spark.createDataFrame([], _RESULT.format(vectors.schema["vec_id"].dataType.simpleString()))
    centroids = whole_numbers(first.column("vector").combine_chunks(), size)
    for _ in range(rounds):
        for row in _cluster_sums(vectors, NearestCentroid(centroids), size):
            centroids[row["cluster"]] = [total // row["n"] for total in row["total"]]
    search = NearestCentroid(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = search.search(whole_numbers(batch.column("vector"), size))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(best, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    assigned = persist(vectors.mapInArrow(assign, schema), new_run_dir(spark, "clusters"))
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    known = [
        (number, total, sum(inertia.values()), hashlib.sha256(",".join(str(int(x)) for x in centroids[number]).encode()).hexdigest())
        for number, total in inertia.items()
    ]
    known = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


_RESULT = "vec_id {}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``embeddings`` in 40 clusters."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
