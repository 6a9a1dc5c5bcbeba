"""Named queries that train each model on a `Dataset` and apply the predictive ones to a later test period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.analysis.monitoring import tracked_page_days
from entrylens.analysis.pages import moves
from entrylens.dataset import Dataset, Source
from entrylens.functions.aggregates import first_value
from entrylens.functions.times import day_before
from entrylens.models import propensity
from entrylens.models.forecast import forecast_sessions
from entrylens.models.intent import IntentModel
from entrylens.models.next_page import NextPageModel, numbered
from entrylens.models.odds import compute_odds_ratios
from entrylens.models.segments import segments
from entrylens.models.shift import explain_shifts
from entrylens.models.shrinkage import shrunk_rates
from entrylens.operators.hits import dated_hits
from entrylens.operators.queries import tracked_session_facts
from entrylens.operators.sessions import SESSION_KEYS, all_sessions
from entrylens.operators.tracked_sessions import enriched_tracked_sessions
from entrylens.runtime import scratch_folder, materialise


def conversion_propensity(spark: SparkSession, source: Source) -> DataFrame:
    """Train and save a conversion model on earlier days, then score each later session from its first ten seconds."""
    train_hits, test_hits = _train_test_split_hits(Dataset(spark, source))
    model_path = scratch_folder(spark, "model")
    propensity.train(propensity.build_early_session_features(train_hits), model_path)
    return propensity.score(
        propensity.build_early_session_features(test_hits), model_path
    )


def conversion_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate conversion odds ratios for login, device, universe and stated intent."""
    dataset = Dataset(spark, source)
    return compute_odds_ratios(
        enriched_tracked_sessions(dataset.hits(), dataset.heavy_visitors())
    )


def intent_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Predict intent for unlabelled sessions and, for validation, for labelled sessions in the test period."""
    dataset = Dataset(spark, source)
    hits = dataset.hits().filter("is_tracked_event")
    sessions = materialise(
        enriched_tracked_sessions(hits, dataset.heavy_visitors()), "sessions"
    )
    is_train = F.col("states_intent") & (
        F.col("event_date") < dataset.settings.dates.first_scored_day
    )
    predictions = IntentModel.train(sessions.filter(is_train)).predict(
        sessions.filter(~is_train)
    )
    return predictions.select(*SESSION_KEYS, "demande_intention", "predicted_intent")


def session_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster sessions into five behavioural segments."""
    return segments(all_sessions(Dataset(spark, source).hits()))


def next_page_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the top three next pages for each test-period transition, using a model trained on earlier days."""
    dataset = Dataset(spark, source)
    (train_hits, test_hits), heavy_visitors = (
        _train_test_split_hits(dataset),
        dataset.heavy_visitors(),
    )
    return NextPageModel.train(moves(train_hits, heavy_visitors)).predict(
        numbered(moves(test_hits, heavy_visitors))
    )


def forecast_entry_page_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast a week of daily sessions per entry page from the stored report."""
    dataset = Dataset(spark, source)
    page_days = materialise(tracked_page_days(dataset.report()), "page-days")
    return forecast_sessions(page_days, dataset.settings.dates.first_forecast_day)


def shrunk_conversion_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the conversion rate for every entry page and tracking code, using shrinkage for small samples."""
    return shrunk_rates(tracked_session_facts(spark, source))


def explain_conversion_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three segments that best explain each day's change in conversion rate."""
    intent = first_value(F.col("states_intent"), "demande_intention").alias(
        "demande_intention"
    )
    return explain_shifts(all_sessions(Dataset(spark, source).hits(), intent))


def _train_test_split_hits(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    split_date = dataset.settings.dates.first_scored_day
    train_events = dataset.export.read_range(last=day_before(split_date))
    test_events = dataset.export.read_range(split_date)
    return dated_hits(train_events, dataset.settings), dated_hits(
        test_events, dataset.settings
    )
