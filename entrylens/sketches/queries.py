"""Named queries for approximate metrics. Each takes a SparkSession and a `Source`."""

from pyspark.sql import DataFrame, SparkSession

from entrylens.dataset import Dataset, Source
from entrylens.operators.hits import dated_hits
from entrylens.operators.sessions import all_sessions
from entrylens.runtime import scratch_folder
from entrylens.sketches import distributions, reach, sampling
from entrylens.sources.export import Export, write_shards


def approx_page_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct visitors and sessions per page."""
    return reach.page_reach(Dataset(spark, source).hits())


def approx_rolling_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative visitors per tracking code from stored daily sketches."""
    sketch_table = reach.audience_table(spark, scratch_folder(spark, "audiences"))
    reach.load_audiences(sketch_table, Dataset(spark, source).hits())
    return reach.rolling_reach(sketch_table)


def approx_tracking_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate pairwise visitor overlap between the top 20 tracking codes by hit count."""
    return reach.audience_overlap(Dataset(spark, source).hits())


def approx_session_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily session length quantiles, which are more robust to crawler outliers than means."""
    return distributions.session_quantiles(all_sessions(Dataset(spark, source).hits()))


def approx_frequent_urls(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the most frequently viewed full URLs."""
    return distributions.frequent_urls(Dataset(spark, source).hits())


def sampled_funnel_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate funnel totals from a materialized 10% sample of visitors."""
    dataset = Dataset(spark, source)
    sample_path = scratch_folder(spark, "sample")
    write_shards(sampling.sample_visitors(dataset.raw_hits()), sample_path)
    return sampling.estimate_totals(
        all_sessions(dated_hits(Export(spark, sample_path).read(), dataset.settings))
    )
