"""Chargeback risk: learn from the fraud feature mart, score held-out events.

Events are split by payment so that no payment is on both sides: a payment is held
out when the md5 of its id starts with 0-3. The label ``has_chargeback`` is never a
feature. Missing values become explicit indicator features, so the model sees that
a feature is unknown instead of a made-up value. Training and scoring run on Spark
ML; the fitted pipeline is saved with its feature list and reloaded for scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.session import checkpoint_root

NUMERIC_FEATURES = ["card_events_1h", "card_events_24h", "card_usd_1h", "card_usd_24h", "seconds_since_prev",
                    "max_risk_score", "declines"]
FLAG_FEATURES = ["is_cross_border"]
CATEGORY_FEATURES = ["risk_band"]
LABEL = "has_chargeback"


def held_out(payment_id: str = "payment_id"):
    """True for test rows: the lower-case hex md5 of payment_id starts with 0, 1, 2 or 3."""
    return F.coalesce(F.substring(F.md5(F.col(payment_id)), 1, 1).isin("0", "1", "2", "3"), F.lit(False))


def prepare_features(features: DataFrame) -> DataFrame:
    """Numeric columns with NULLs replaced by 0 plus a NULL indicator for each."""
    columns = []
    for c in NUMERIC_FEATURES:
        columns.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}"))
        columns.append(F.col(c).isNull().cast("double").alias(f"f_{c}_missing"))
    for c in FLAG_FEATURES:
        columns.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}"))
        columns.append(F.col(c).isNull().cast("double").alias(f"f_{c}_missing"))
    for c in CATEGORY_FEATURES:
        columns.append(F.coalesce(F.col(c), F.lit("__missing__")).alias(f"c_{c}"))
    return features.select("*", *columns)


def feature_columns() -> list[str]:
    names = []
    for c in NUMERIC_FEATURES + FLAG_FEATURES:
        names += [f"f_{c}", f"f_{c}_missing"]
    return names + [f"i_{c}" for c in CATEGORY_FEATURES]


def build_pipeline(max_iter: int = 12, max_depth: int = 3, seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=f"c_{c}", outputCol=f"i_{c}", handleInvalid="keep")
                for c in CATEGORY_FEATURES]
    assembler = VectorAssembler(inputCols=feature_columns(), outputCol="features", handleInvalid="keep")
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[*indexers, assembler, model])


def train(features: DataFrame) -> PipelineModel:
    """Fit on the training split (held-out payments excluded)."""
    training = prepare_features(features.where(~held_out())).withColumn(
        "label", F.col(LABEL).cast("double"))
    return build_pipeline().fit(training)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(payment_event_id, score): probability of a chargeback, in [0, 1]."""
    scored = model.transform(prepare_features(features))
    return scored.select("payment_event_id", vector_to_array("probability")[1].alias("score"))


def save(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline; its stages carry the feature list."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def chargeback_risk_scores(features: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on the training split, optionally save, and score the held-out events.

    The feature mart is checkpointed once to the shared checkpoint folder: boosting
    makes many passes over its input, and each would otherwise recompute the mart.
    """
    checkpoint_root(features.sparkSession)
    features = features.checkpoint(eager=True)
    fitted = train(features)
    if model_path:
        save(fitted, model_path)
        fitted = load(model_path)
    return score(fitted, features.where(held_out()))
