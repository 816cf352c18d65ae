"""Group vectors around centroids, in whole numbers, with built-in column expressions.

Vectors become arrays of integers once and are stored.  A round then is one
pass: the distances to the few centroids, which are literals in the plan,
choose each vector's cluster, and one aggregate sums the components of every
cluster.  Only those sums reach the driver, so its share of the work depends on
the number of clusters and components, not on the vectors.

Whole numbers make the result exact: it does not depend on the order in which
vectors are added up or on how they are spread over the cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.session import work_path
from laborstat.sources import read_table

COMPONENTS = 64
CENTROIDS = 8
ROUNDS = 10
SEED = 3
# Steps in a unit, and the largest number of them that counts, so that distances fit in 64 bits.
SCALE = 1024
LARGEST = 1 << 27


def whole_vectors(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id`` and ``vector`` (integers) of the rows with that many finite components."""
    steps = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(LARGEST)),
                                         F.lit(-LARGEST))).cast("bigint")
    complete = (F.size("embedding") == components) & F.forall(
        "embedding", lambda x: F.abs(x) < float("inf"))  # neither null nor NaN is less
    return embeddings.where(complete).select("vec_id", F.transform("embedding", steps).alias("vector"))


def _nearest(centroids: list[list[int]]) -> Column:
    """Squared distance and number of the nearest centroid, the smaller number at a tie."""
    distances = ", ".join(f"""struct(
        aggregate(zip_with(vector, array({', '.join(f'{x}L' for x in centroid)}), (a, b) -> (a - b) * (a - b)),
                  0L, (total, x) -> total + x) AS distance,
        {number} AS cluster)""" for number, centroid in enumerate(centroids))
    return F.expr(f"array_min(array({distances}))")


def _first_centroids(vectors: DataFrame, number: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest digests."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [row.vector for row in vectors.orderBy(digest, "vector").limit(number).collect()]


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    sums = [F.expr(f"sum(vector[{i}])") for i in range(len(centroids[0]))]
    found = (vectors.select("vector", _nearest(centroids)["cluster"].alias("cluster"))
             .groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect())
    moved = {cluster: [total // size for total in totals] for cluster, size, *totals in found}
    return [moved.get(number, centroid) for number, centroid in enumerate(centroids)]


def cluster_vectors(embeddings: DataFrame, number: int = CENTROIDS, rounds: int = ROUNDS,
                    seed: int = SEED, components: int = COMPONENTS) -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds, with its squared distance.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Rows whose vector is null, of another length, or has a null or non-finite
    component are left out.  Repeated and null ids are rows of their own.
    Components beyond 131,072 count as that.  Of fewer vectors than centroids,
    each is a centroid at first.  ``cluster_inertia`` and ``inertia`` sum the
    distances over the cluster and over all; they are null beyond 64 bits.
    ``centroid_sha256`` is the digest of the centroid's components, joined by
    commas.
    """
    spark, folder = embeddings.sparkSession, work_path(embeddings.sparkSession, "clusters")
    whole_vectors(embeddings, components).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    # An empty table has no clusters; the one centroid then only completes the plan.
    centroids = _first_centroids(vectors, number, seed) or [[0] * components]
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    vectors.select("vec_id", _nearest(centroids).alias("nearest")).select(
        "vec_id", "nearest.cluster", "nearest.distance").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole = assigned.agg(F.try_sum("distance").alias("inertia"))
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    digest = F.element_at(F.array(*map(F.lit, digests)), F.col("cluster") + 1)
    return (assigned.join(F.broadcast(inertia), "cluster").join(F.broadcast(whole))
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                    digest.alias("centroid_sha256")))


def run_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of all ``embeddings``."""
    return cluster_vectors(read_table(spark, source_dir, "embeddings"))
