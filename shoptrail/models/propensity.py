"""Purchase propensity model: logistic regression on a visit's view count, traffic medium, device and country."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_view_hit, session_has_purchase
from shoptrail.functions.timestamps import from_epoch_seconds
from shoptrail.functions.values import all_not_null
from shoptrail.models import HOLDOUT_START
from shoptrail.session import materialize, create_local_df
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.tables import HIT_ACTION_FIELDS, read_sessions

logger = logging.getLogger(__name__)

EVALUATION_TABLE = "propensity_evaluation"

# Categorical context features, mapped to their source session fields.
_CONTEXT_FIELDS = {
    "medium": "trafficSource.medium",
    "device": "device.deviceCategory",
    "country": "geoNetwork.country",
}
_FEATURES = ["log_views", "single_view", *_CONTEXT_FIELDS]
VISIT_FIELDS = (
    "fullVisitorId",
    "visitStartTime",
    *_CONTEXT_FIELDS.values(),
    *HIT_ACTION_FIELDS,
)


def build_visit_features(sessions: DataFrame) -> DataFrame:
    """Build features and a purchase `label` for each visitor and visit start time with at least one view.

    To prevent target leakage, features are derived only from views and the session rows that contain them.
    """
    visits = (
        sessions.filter(all_not_null("fullVisitorId", "visitStartTime"))
        .withColumns(
            {
                "views": F.array_size(F.filter("hits", is_view_hit)),
                "purchased": session_has_purchase(),
            }
        )
        .groupBy(
            F.expr("fullVisitorId AS user_id"),
            from_epoch_seconds(F.col("visitStartTime")).alias("visit_start"),
        )
        .agg(
            F.expr("sum(views) AS views"),
            F.expr("double(any(purchased)) AS label"),
            *(
                F.expr(f"min(IF(views > 0, lower(trim({field})), NULL)) AS {name}")
                for name, field in _CONTEXT_FIELDS.items()
            ),
        )
    )
    return (
        visits.filter("views > 0")
        .selectExpr("*", "ln(views) AS log_views", "views = 1 AS single_view")
        .drop("views")
    )


def train_propensity_model(visits: DataFrame, warehouse: Warehouse) -> PipelineModel:
    """Fit and save the model. Feature hashing keeps its size fixed regardless of feature cardinality.

    Identical visits are pre-aggregated into weighted rows, so solver passes do not grow with traffic.
    One featureless row per class, weighted 0.5, acts as a prior that keeps the fit finite on small samples.
    """
    prior = create_local_df(
        visits.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label DOUBLE, count DOUBLE"
    )
    training_data = materialize(
        visits.groupBy("label", *_FEATURES)
        .count()
        .unionByName(prior, allowMissingColumns=True)
    )
    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=4096)
    model = Pipeline(
        stages=[hasher, LogisticRegression(weightCol="count", regParam=0.01, tol=1e-5)]
    ).fit(training_data)
    model.write().overwrite().save(warehouse.work_folder("models", "propensity"))
    # Reload because the fitted model's training summary references the session, which can break task serialization.
    return load_propensity_model(warehouse)


def score_visits(model: PipelineModel, visits: DataFrame) -> DataFrame:
    """Add the predicted purchase `probability` to each visit."""
    return model.transform(visits).select(
        *visits.columns, vector_to_array("probability")[1].alias("probability")
    )


def area_under_roc(predictions: DataFrame, score_col: str = "probability") -> float:
    """Compute ROC AUC: the probability that `score_col` ranks a visit with an order above one without."""
    score_counts = predictions.groupBy(
        "label", F.expr(f"double({score_col}) AS score")
    ).count()
    return BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count", numBins=0
    ).evaluate(score_counts)


def load_propensity_model(warehouse: Warehouse) -> PipelineModel:
    """Load the saved model for use with `score_visits`."""
    return PipelineModel.load(warehouse.work_folder("models", "propensity"))


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    holdout_start: str = HOLDOUT_START,
) -> DataFrame:
    """Train on the visits before `holdout_start`, save the model and score the holdout visits.

    The holdout ROC AUC is written to the `propensity_evaluation` table.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    visits = materialize(
        build_visit_features(read_sessions(spark, data_dir, VISIT_FIELDS))
    )
    is_training = F.col("visit_start") < F.lit(holdout_start).cast("timestamp_ntz")
    predictions = score_visits(
        train_propensity_model(visits.filter(is_training), warehouse),
        visits.filter(~is_training),
    )
    auc = area_under_roc(predictions)
    logger.info("Area under the ROC curve from %s on: %.3f", holdout_start, auc)
    report = create_local_df(
        spark, [(holdout_start, auc)], "holdout_start STRING, area_under_roc DOUBLE"
    )
    warehouse.replace(EVALUATION_TABLE, report)
    return predictions.select("user_id", "visit_start", "probability")
