"""Conversion propensity model based on the first seconds of a session."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.functions.aggregates import first_hit, purchase_time
from entrylens.functions.times import MICROS_PER_SECOND
from entrylens.operators.joins import repartition_evenly
from entrylens.operators.sessions import (
    SESSION_KEYS,
    UNIVERSE_COLUMNS,
    group_by_session,
)
from entrylens.runtime import materialise_with_metrics

FEATURES = [
    "device",
    "logged",
    "device_and_login",
    "universe",
    "page_type",
    "intent",
    "tracked",
    "progressed",
]

# Feature hashing needs no vocabulary, so the model has a fixed size and handles unseen values.
HASHED_FEATURES = 2**12


def build_early_session_features(
    hits: DataFrame, horizon: int = 10 * MICROS_PER_SECOND
) -> DataFrame:
    """Build features as of `horizon` after session start, plus the outcome, for sessions not yet converted by then.

    Each feature comes from the first matching hit and is masked if that hit is after the cutoff. A single
    aggregation therefore computes them all, without joining the session start time back to the hits.
    """
    cutoff = F.min("event_timestamp") + horizon

    def build_feature(condition: Column, *fields: str) -> Column:
        first_match = first_hit(condition, *fields)
        feature_value = F.concat_ws(
            "/", F.lit("seen"), *(first_match[field] for field in fields)
        )
        return F.when(
            first_match["event_timestamp"] <= cutoff, feature_value
        ).otherwise("unseen")

    return (
        group_by_session(hits)
        .agg(
            build_feature(F.col("device").isNotNull(), "device").alias("device"),
            build_feature(F.col("is_logged")).alias("logged"),
            build_feature(F.col("in_scope"), *UNIVERSE_COLUMNS).alias("universe"),
            build_feature(F.col("type_page").isNotNull(), "type_page").alias(
                "page_type"
            ),
            build_feature(F.col("states_intent"), "demande_intention").alias("intent"),
            build_feature(F.col("is_tracking")).alias("tracked"),
            build_feature(F.col("is_progress")).alias("progressed"),
            cutoff.alias("limit"),
            purchase_time(),
        )
        .filter(
            F.col("purchase_time").isNull() | (F.col("purchase_time") > F.col("limit"))
        )
        .withColumn("device_and_login", F.concat_ws("+", "device", "logged"))
        .select(
            *SESSION_KEYS,
            *FEATURES,
            F.col("purchase_time").isNotNull().alias("is_converted")
        )
    )


def train(sessions: DataFrame, model_path: str, penalty: float = 2.0) -> None:
    """Fit a logistic regression on the output of `build_early_session_features` and save it to a new directory.

    Identical examples are aggregated into one weighted row, so training iterations do not rescan the sessions.
    """
    weighted_examples = sessions.groupBy(*FEATURES, "is_converted").agg(
        F.count("*").alias("weight")
    )
    # One featureless example per class acts as a weak prior, keeping the fit finite if a class is missing.
    prior = sessions.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS is_converted", "1L AS weight"
    )
    examples = weighted_examples.unionByName(
        prior, allowMissingColumns=True
    ).withColumn("label", F.expr("double(is_converted)"))
    examples, (total_weight,) = materialise_with_metrics(
        repartition_evenly(examples), "examples", F.sum("weight")
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=penalty / total_weight,
        standardization=False,
        maxIter=40,
    )
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=HASHED_FEATURES
    )
    Pipeline(stages=[hasher, regression]).fit(examples).save(model_path)


def score(sessions: DataFrame, model_path: str) -> DataFrame:
    """Predict the conversion probability for each row from `build_early_session_features` using the saved model."""
    scored = PipelineModel.load(model_path).transform(sessions)
    return scored.select(
        *SESSION_KEYS,
        "is_converted",
        vector_to_array(F.col("probability"))[1].alias("score")
    )
