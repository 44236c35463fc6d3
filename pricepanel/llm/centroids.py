"""Clustering vectors around centroids, with distance bounds that spare most comparisons."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.storage import stored

#: Pairs of fixed pivots; every vector's distances to them are kept.
PIVOT_PAIRS = 4
#: Scaled components are held between -LARGEST and LARGEST, so squared distances fit into 64 bits.
LARGEST = 1 << 27
#: Vectors compared at a time, to bound a task's memory.
TOGETHER = 1024
#: Far above the relative error of a few operations on doubles.
ROUNDING = 1e-12


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of integers."""
    return ((a - b) ** 2).sum(axis=-1)


def far_pairs(points: np.ndarray) -> list[tuple[int, int]]:
    """Up to PIVOT_PAIRS pairs of different `points`, each point in one pair at most, farthest apart first."""
    apart = squared_distances(points[:, None], points[None]).astype(float)
    pairs: list[tuple[int, int]] = []
    while len(pairs) < PIVOT_PAIRS and apart.size and apart.max() > 0:
        pair = np.unravel_index(apart.argmax(), apart.shape)
        pairs.append((int(pair[0]), int(pair[1])))
        apart[list(pair)] = 0
        apart[:, list(pair)] = 0
    return pairs


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """What each vector's distance to each centroid is at least, from the vectors' distances `to_pivots`.

    `pivots` has the two points of each pair in a row. By Ptolemy's inequality, for a pair p, q:
    d(v, c) * d(p, q) >= |d(v, p) * d(c, q) - d(v, q) * d(c, p)|. Rounding only ever lowers a bound.
    """
    bounds = np.zeros((len(to_pivots), len(centroids)))
    from_pivots = np.sqrt(squared_distances(centroids[:, None], pivots[None]))
    for p in range(0, len(pivots), 2):
        one = np.multiply.outer(to_pivots[:, p], from_pivots[:, p + 1])
        other = np.multiply.outer(to_pivots[:, p + 1], from_pivots[:, p])
        apart = np.sqrt(squared_distances(pivots[p], pivots[p + 1]))
        np.maximum(bounds, (np.abs(one - other) - ROUNDING * (one + other)) / apart, out=bounds)
    return bounds


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) of each vector; ties go to the smaller number.

    The centroid with the lowest bound is measured first. Then only those remain whose bound isn't
    above that distance, and they are measured exactly.
    """
    bounds = lower_bounds(to_pivots, centroids, pivots)
    likely = squared_distances(vectors, centroids[bounds.argmin(axis=1)])
    row, number = np.nonzero(bounds <= np.sqrt(likely)[:, None] * (1 + ROUNDING))
    measured = np.full(bounds.shape, np.iinfo(np.int64).max)
    measured[row, number] = squared_distances(vectors[row], centroids[number])
    best = measured.argmin(axis=1)
    return best, measured[np.arange(len(best)), best]


def _matrix(part: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return part.column(column).flatten().to_numpy().reshape(part.num_rows, width)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, TOGETHER):
            yield batch.slice(begin, TOGETHER)


def cluster_vectors(
    embeddings: DataFrame, dimensions: int = 64, clusters: int = 40, rounds: int = 5, seed: int = 2, scale: int = 256
) -> DataFrame:
    """The cluster of every vector of `embeddings` (vec_id, embedding) with `dimensions` finite components.

    Components become floor(scale * x). The first centroids are the vectors with the smallest SHA-256
    of `<seed>:<vec_id>`. In each of `rounds` rounds, vectors go to the nearest centroid (ties: the smaller
    number), and every centroid that has vectors moves to the floor of their mean. All of it is exact,
    so results don't depend on how Spark deals the rows.

    Tasks send one sum for each cluster, so only the centroids pass through Spark's driver.

    Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia (distance summed over the
    cluster and over all; null beyond 64 bits), centroid. Vectors that are null, of other length or
    with a null or non-finite component take no part. Repeated rows count one by one. With fewer
    vectors than `clusters`, each starts a cluster. Rows without a vec_id start one last. Scaled
    components beyond LARGEST are held there. An empty table gives none.
    """
    spark = embeddings.sparkSession
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is larger than any number
    held = lambda x: F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    kept = embeddings.where((F.size("embedding") == dimensions) & F.forall("embedding", finite)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(held(x)).cast("long")).alias("components")
    )
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(place.asc_nulls_last(), "components").limit(clusters).collect()
    centroids = np.array([row["components"] for row in first], dtype=np.int64).reshape(-1, dimensions)
    pivots = centroids[[point for pair in far_pairs(centroids) for point in pair]]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            distances = np.sqrt(squared_distances(_matrix(part, "components", dimensions)[:, None], pivots[None]))
            yield part.append_column("to_pivots", pa.array(list(distances), pa.list_(pa.float64())))

    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    vectors = stored(kept.mapInArrow(measure, f"vec_id {id_type}, components array<long>, to_pivots array<double>"), "vectors")

    def assigned(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return nearest(_matrix(part, "components", dimensions), _matrix(part, "to_pivots", len(pivots)), centroids, pivots)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for part in _parts(batches):
            numbers, _ = assigned(part)
            np.add.at(sums, numbers, _matrix(part, "components", dimensions))
            counts += np.bincount(numbers, minlength=len(counts))
        used = np.flatnonzero(counts)
        sums = pa.array(list(sums[used]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "vectors": counts[used], "sums": sums})

    for _ in range(rounds if len(centroids) else 0):
        sums = (
            vectors.mapInArrow(add_up, "cluster int, vectors long, sums array<long>")
            .select("cluster", "vectors", F.posexplode("sums").alias("component", "value"))
            .groupBy("cluster", "component")
            .agg(F.sum("value").alias("value"), F.sum("vectors").alias("vectors"))
        )
        moved = centroids.copy()
        for row in sums.collect():  # one row for each component of each centroid
            moved[row["cluster"], row["component"]] = row["value"] // row["vectors"]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            numbers, distances = assigned(part)
            yield pa.RecordBatch.from_pydict(
                {"vec_id": part.column("vec_id"), "cluster": numbers.astype(np.int32), "distance": distances}
            )

    members = stored(vectors.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    sums = dict(members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    fits = lambda total: int(total) if total < 1 << 63 else None
    described = [(i, fits(sums.get(i, 0)), fits(sum(sums.values())), c.tolist()) for i, c in enumerate(centroids)]
    places = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return members.join(F.broadcast(places), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
