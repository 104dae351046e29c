"""Grouping words by the shape of their trend, such as rising, fading or peaking."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    desc,
    element_at,
    sqrt,
    transform,
    when,
    zip_with,
)

from wordtide.functions.expressions import array_sum, let
from wordtide.operators.corpus import Corpus
from wordtide.operators.ranking import add_row_numbers
from wordtide.runtime import materialize
from wordtide.studies.timeline import Timeline

# Seeding samples each partition, so a layout that depends on the data alone makes it repeatable on
# any cluster.
_MIN_PARTITIONS = 8
_WORDS_PER_PARTITION = 5000
_SEED = 1
_MAX_ITERATIONS = 100
_SAME_SHAPE_DECIMALS = 9


def cluster_trend_shapes(
    corpus: Corpus, year: str, clusters: int = 8, min_uses: int = 20
) -> DataFrame:
    """Cluster the standardized yearly rates of common words by k-means.

    Returns ``(word, cluster_id, distance, peak_year)``, with the distance to the mean shape of the
    word's own cluster. No cluster is empty. Words whose rate never changes have no shape.
    """
    timeline = Timeline.of(corpus, year)
    rates = col("rates")
    peak_place = array_position(rates, array_max(rates)).cast("int")
    peak = element_at(timeline.period_array, peak_place)
    words = materialize(
        timeline.common_words(min_uses)
        .withColumn("rates", timeline.shares)
        .where(array_min(rates) < array_max(rates))
        .select("word", peak.alias("peak_year"), _standardize(rates).alias("shape"))
        .withColumn(
            "point", transform("shape", lambda z: F.round(z, _SAME_SHAPE_DECIMALS))
        )
    )
    points = words.groupBy("point").agg(
        count("*").alias("words"), F.min("word").alias("name")
    )
    partitions = max(_MIN_PARTITIONS, words.count() // _WORDS_PER_PARTITION)
    points = materialize(
        points.repartition(partitions, "name").sortWithinPartitions("name")
    )
    members = words.join(
        _assign_clusters(points, clusters).select("point", "cluster_id"), "point"
    )
    measured = _with_centroid_distance(
        materialize(members), "shape", len(timeline.periods)
    )
    return measured.select(
        "word", col("cluster_id").cast("int"), "distance", "peak_year"
    )


def _standardize(values: Column) -> Column:
    def mean(array: Column) -> Column:
        return array_sum(array) / F.size(array)

    def scaled(centred: Column) -> Column:
        deviation = sqrt(mean(transform(centred, lambda value: value * value)))
        return let(
            deviation, lambda unit: transform(centred, lambda value: value / unit)
        )

    centred = let(
        mean(values), lambda centre: transform(values, lambda value: value - centre)
    )
    return let(centred, scaled)


def _assign_clusters(points: DataFrame, clusters: int) -> DataFrame:
    """Add ``cluster_id``. A cluster that k-means leaves empty takes the worst-fitting point."""
    if points.count() <= clusters:
        return add_row_numbers(points, ["name"], "cluster_id")
    vectors = points.withColumn("features", array_to_vector("point"))
    model = KMeans(
        k=clusters, seed=_SEED, maxIter=_MAX_ITERATIONS, tol=1e-2, weightCol="words"
    )
    model = model.fit(vectors)
    cluster_id = (col("prediction") + 1).alias("cluster_id")
    assigned = model.transform(vectors).select("name", "point", cluster_id)

    used = {place + 1 for place, size in enumerate(model.summary.clusterSizes) if size}
    for empty in sorted(set(range(1, clusters + 1)) - used):
        measured = _with_centroid_distance(
            assigned, "point", len(model.clusterCenters()[0])
        )
        worst = measured.orderBy(desc("distance"), "name").first()["name"]
        moved = when(col("name") == worst, empty).otherwise(col("cluster_id"))
        assigned = assigned.withColumn("cluster_id", moved)
    return assigned


def _with_centroid_distance(members: DataFrame, vector: str, width: int) -> DataFrame:
    centre = F.array(*(avg(col(vector)[place]) for place in range(width)))
    centres = members.groupBy("cluster_id").agg(
        centre.cast("array<double>").alias("centre")
    )
    squares = zip_with(vector, "centre", lambda own, mean: (own - mean) ** 2)
    joined = members.join(broadcast(centres), "cluster_id")
    return joined.withColumn("distance", sqrt(array_sum(squares)))
