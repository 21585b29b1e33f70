"""Product embeddings learned from view co-occurrence: products viewed in similar contexts get similar vectors."""

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_view
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.neighbours import find_nearest_neighbours
from shoptrail.operators.ranking import with_running_totals
from shoptrail.products.browsing import VIEWED_SKU_FIELDS, extract_transitions, viewed
from shoptrail.session import materialize
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.events import flatten
from shoptrail.sources.tables import read_sessions

VECTORS_TABLE = "product_vectors"

_PRODUCTS_PER_BLOCK = 20_000


def count_view_cooccurrences(sessions: DataFrame, window_size: int = 3) -> DataFrame:
    """Count how often each `source` SKU is viewed within `window_size` views of another, `target`, in either order."""
    view_sequences = materialize(
        sessions.select(viewed("productSKU").alias("trail")).filter("size(trail) > 1")
    )
    pairs = reduce(
        DataFrame.union,
        (
            extract_transitions(view_sequences, distance)
            for distance in range(1, window_size + 1)
        ),
    )
    symmetric_pairs = pairs.filter("source != target").selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    return symmetric_pairs.groupBy("source", "target").count()


def train_product_vectors(
    cooccurrences: DataFrame, dimensions: int = 24, seed: int = 0
) -> DataFrame:
    """Learn a `vector` per SKU by fitting implicit-feedback ALS to the output of `count_view_cooccurrences`.

    Unlike MLlib's word2vec, which broadcasts every vector to every task, ALS keeps the vectors
    partitioned, so the catalogue need not fit on one machine.
    """
    cooccurrences = materialize(cooccurrences)
    skus = cooccurrences.selectExpr("source AS item_sku", "1 AS skus").distinct()
    sku_ids = materialize(
        with_running_totals(skus, [], ["item_sku"], ["skus"]).selectExpr(
            "item_sku", "int(skus_before) AS id"
        )
    )
    sku_count = sku_ids.count()
    if sku_count == 0:
        return sku_ids.selectExpr("item_sku", "CAST(NULL AS ARRAY<FLOAT>) AS vector")
    ratings = cooccurrences.withColumn("rating", F.log1p("count"))
    for sku_col, id_col in (("source", "user"), ("target", "item")):
        ratings = skew_safe_join(ratings, sku_ids.toDF(sku_col, id_col), [sku_col])
    num_blocks = 4 + sku_count // _PRODUCTS_PER_BLOCK
    als = ALS(
        rank=dimensions,
        maxIter=6,
        regParam=1.0,
        alpha=3.0,
        implicitPrefs=True,
        seed=seed,
    )
    factors = als.setNumBlocks(num_blocks).fit(ratings).userFactors
    return factors.join(sku_ids, "id").selectExpr("item_sku", "features AS vector")


def similar_products_learned(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limit: int = 10,
    recall: float = 0.98,
) -> DataFrame:
    """Train and save an embedding for every co-viewed SKU, and return each SKU's nearest neighbours.

    Neighbours are unreliable for SKUs viewed in only a few sessions. A viewed SKU with no
    co-occurrences gets one row with a null rank, neighbour and similarity.
    """
    sessions = read_sessions(spark, data_dir, VIEWED_SKU_FIELDS)
    vectors = (warehouse or Warehouse.scratch(spark)).replace(
        VECTORS_TABLE, train_product_vectors(count_view_cooccurrences(sessions))
    )
    neighbours = find_nearest_neighbours(
        vectors.withColumnRenamed("item_sku", "item"), limit, recall
    )
    views = flatten(sessions, ["item_sku", "event_action"]).filter(is_view())
    viewed_skus = views.select("item_sku").filter("item_sku IS NOT NULL").distinct()
    return viewed_skus.join(
        neighbours.toDF("item_sku", "rank", "similar_sku", "similarity"),
        "item_sku",
        "left",
    )
