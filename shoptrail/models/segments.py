"""Behavioural segmentation: k-means clustering on each visitor's visits, views, purchases and revenue."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_purchase, is_view
from shoptrail.session import materialize, create_local_df
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.events import read_events

MODEL_TABLE = "segment_model"
MODEL_SCHEMA = (
    "segment INT, centre ARRAY<DOUBLE>, means ARRAY<DOUBLE>, scales ARRAY<DOUBLE>"
)

# Log-transform so that outliers such as shared terminals do not form their own segment. Revenue is in millionths.
_FEATURES = (
    "log1p(visits)",
    "log1p(views)",
    "log1p(purchases)",
    "log1p(greatest(revenue, 0) / 1000000)",
)


def aggregate_visitor_behaviour(events: DataFrame) -> DataFrame:
    """Aggregate visits, views, purchases and cart revenue per visitor."""
    return (
        events.filter("visitor_id IS NOT NULL")
        .groupBy(F.expr("visitor_id AS user_id"))
        .agg(
            F.expr("count(DISTINCT visit_id) AS visits"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_purchase()).alias("purchases"),
            F.coalesce(
                F.sum(F.when(is_purchase(), F.col("item_price"))), F.lit(0)
            ).alias("revenue"),
        )
    )


def train_segments(
    visitors: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Fit k-means and return one row per segment with its centroid and the feature scaling parameters.

    Segments are numbered from least to most active. Fewer than `num_segments` are returned only if
    there are fewer distinct feature vectors.
    """
    spark = visitors.sparkSession
    means, scales = visitors.selectExpr(
        f"array({', '.join(f'avg({feature})' for feature in _FEATURES)})",
        f"array({', '.join(f'IF(min({feature}) < max({feature}), 1 / stddev_pop({feature}), 0)' for feature in _FEATURES)})",
    ).first()
    if means[0] is None:
        return create_local_df(spark, [], MODEL_SCHEMA)
    points = visitors.select(_scale_features(means, scales).alias("point"))
    features = points.select(array_to_vector("point").alias("features"))
    # The default block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        features
    )
    centroids = [
        centroid.tolist()
        for centroid, size in zip(model.clusterCenters(), model.summary.clusterSizes)
        if size
    ]
    # Sampling can miss rare behaviours and leave a cluster empty; reseed it with the point farthest from any centroid.
    while len(centroids) < num_segments:
        distance, point = points.select(
            F.max(F.struct(F.array_min(_squared_distances(centroids)), "point"))
        ).first()[0]
        if distance < 1e-18:
            break
        centroids.append(point)
    rows = [
        (segment, centroid, means, scales)
        for segment, centroid in enumerate(sorted(centroids, key=sum))
    ]
    return create_local_df(spark, rows, MODEL_SCHEMA)


def assign_segments(visitors: DataFrame, model: DataFrame) -> DataFrame:
    """Add the nearest `segment` to the output of `aggregate_visitor_behaviour`, including for unseen visitors."""
    segments = sorted(model.collect())
    if not segments:
        return visitors.withColumn("segment", F.lit(None).cast("int"))
    return (
        visitors.withColumn(
            "point", _scale_features(segments[0].means, segments[0].scales)
        )
        .withColumn("distances", _squared_distances([row.centre for row in segments]))
        .selectExpr(
            *visitors.columns,
            "int(array_position(distances, array_min(distances)) - 1) AS segment",
        )
    )


def customer_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster the visitors into five segments, and write the model to the `segment_model` table."""
    columns = ["visitor_id", "visit_id", "event_action", "item_price"]
    visitors = materialize(
        aggregate_visitor_behaviour(
            read_events(spark, data_dir, columns, products_only=True)
        )
    )
    model = (warehouse or Warehouse.scratch(spark)).replace(
        MODEL_TABLE, train_segments(visitors)
    )
    return assign_segments(visitors, model)


def _scale_features(means: list[float], scales: list[float]) -> Column:
    scaled = (
        f"({feature} - {mean!r}D) * {scale!r}D"
        for feature, mean, scale in zip(_FEATURES, means, scales)
    )
    return F.expr(f"array({', '.join(scaled)})")


def _squared_distances(centroids: list[list[float]]) -> Column:
    """Return an array of squared Euclidean distances from the `point` column to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - ({coord!r}D), 2)"
            for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distance_exprs)})")
