"""Tests for the physical plan properties that let jobs scale to large, skewed inputs."""

import re
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from entrylens import (
    Export,
    Settings,
    dated_hits,
    start_sessions,
    tracked_funnel,
    tracked_sessions,
)
from entrylens.analysis import conversion, data_quality, journeys, pages
from entrylens.functions.times import MICROS_PER_HOUR
from entrylens.operators.funnels import START, TRACKED
from entrylens.operators.heavy_visitors import heavy_visitors, with_is_heavy
from entrylens.operators.joins import semi_join, repartition_evenly
from tests.builders import DAY, RUN_DATE, create_df, hit, micros, tracking
from tests.checking import final_plan, rows_of

NUM_ROWS = 90_000
NO_THRESHOLD_SETTINGS = Settings(start_min_sessions=1, tracked_min_sessions=1)


def skewed_hits(spark, path, num_rows):
    """Generate twelve hours of skewed hits: a third from one session, a third duplicates of one hit, a third unskewed.

    Each group includes purchases and tracking hits, so both hot sessions are tracked and convert. One low-volume
    visitor is a bot.
    """
    row_id = F.col("number")
    group_id = F.col("number") % 3
    hit_id = F.when(group_id == 1, 0).otherwise(row_id)
    is_bot = (group_id == 2) & (row_id < 90)
    visitor_id = (
        F.when(group_id < 2, group_id)
        .when(is_bot, 2)
        .otherwise(F.floor(row_id / 30) + 2)
    )
    template_df = create_df(
        spark, [tracking(type_page="tunnel", url=None, transaction="T1")]
    )
    url_param = F.col("event_params")[1].withField("key", F.lit("page_location"))
    url_param = url_param.withField("value.string_value", F.md5(hit_id.cast("string")))
    template_df.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(num_rows)))
    ).withColumns(
        {
            "user_pseudo_id": visitor_id.cast("string"),
            "event_timestamp": micros()
            + hit_id.cast("bigint")
            * F.when(is_bot, 1).otherwise(12 * MICROS_PER_HOUR // num_rows),
            "event_name": F.coalesce(
                F.get(F.lit(["purchase", "debug"]), row_id % 1000), F.lit("page_view")
            ),
            "event_params": F.array_append("event_params", url_param),
        }
    ).repartition(
        4
    ).write.parquet(
        path
    )
    return dated_hits(Export(spark, path).read())


@pytest.fixture(scope="module")
def few_and_many_hits(spark, tmp_path_factory):
    return [
        skewed_hits(spark, str(tmp_path_factory.mktemp("skewed") / "hits"), num_rows)
        for num_rows in (NUM_ROWS // 4, NUM_ROWS)
    ]


def partition_sizes(plan):
    """Yield the partition sizes in bytes for each shuffle in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec":
        yield list(plan.mapStats().get().bytesByPartitionId())
    if node_type == "AdaptiveSparkPlanExec":
        yield from partition_sizes(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from partition_sizes(plan.plan())
    for index in range(plan.children().size()):
        yield from partition_sizes(plan.children().apply(index))


def get_shuffle_sizes(df):
    df.collect()
    return list(partition_sizes(df._jdf.queryExecution().executedPlan()))


def tracked_without_robots(hits):
    return tracked_funnel(
        tracked_sessions(data_quality.remove_bot_hits(hits)), NO_THRESHOLD_SETTINGS
    )


@pytest.mark.parametrize(
    "operator",
    [
        start_sessions,
        tracked_sessions,
        conversion.step_funnel,
        pages.engagement,
        journeys.journeys,
        journeys.converted_trails,
        tracked_without_robots,
        data_quality.robots,
        data_quality.late_arrivals,
    ],
)
def test_every_shuffle_is_balanced_or_skew_does_not_grow_with_input_size(
    few_and_many_hits, set_conf, operator
):
    set_conf("spark.sql.shuffle.partitions", "24")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    small_shuffles, large_shuffles = (
        get_shuffle_sizes(operator(hits)) for hits in few_and_many_hits
    )
    assert large_shuffles
    for small_sizes, large_sizes in zip(small_shuffles, large_shuffles, strict=True):
        is_balanced = max(large_sizes) < 3 * mean(large_sizes)
        assert is_balanced or max(large_sizes) - median(large_sizes) < 1.25 * (
            max(small_sizes) - median(small_sizes)
        )


@pytest.mark.parametrize(("funnel", "shuffles"), [(START, 2), (TRACKED, 4)])
def test_funnel_scans_once_with_pushdown_and_column_pruning_and_no_python_udfs(
    spark, shop, set_conf, monkeypatch, funnel, shuffles
):
    monkeypatch.setattr("entrylens.operators.heavy_visitors.MAX_ORDINARY_HITS", 100)
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    plan = final_plan(
        funnel.report(
            Export(spark, f"{shop.folder}/web_hits.parquet").read_days([DAY]),
            NO_THRESHOLD_SETTINGS,
        )
    )
    (scan,) = re.findall(r"FileScan .*event_params.*", plan)
    assert "EqualTo(event_date,20240407)" in scan
    read_schema = scan.partition("ReadSchema")[2]
    assert "string_value" in read_schema and not re.search(
        "float_value|purchase_revenue|device|received_at", read_schema
    )
    assert plan.count("- Exchange hashpartitioning") == shuffles
    assert not re.search("SortMergeJoin|Cartesian|Python|lambdafunction", plan)


def test_tracked_funnel_has_two_shuffles_without_heavy_visitors(spark, shop):
    hits = Export(spark, f"{shop.folder}/web_hits.parquet").read()
    assert len(get_shuffle_sizes(TRACKED.report(hits, NO_THRESHOLD_SETTINGS))) == 2


@pytest.mark.parametrize(
    "operator",
    [pages.engagement, journeys.converted_trails, data_quality.repaired_sessions],
)
def test_ordinary_and_heavy_keys_share_one_scan(few_and_many_hits, set_conf, operator):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    hits = few_and_many_hits[0].withColumn(
        "session_key", F.when(~F.col("is_tracking"), F.col("session_key"))
    )
    assert len(re.findall(r"FileScan .*event_params", final_plan(operator(hits)))) == 1


def test_visitors_are_flagged_heavy_only_on_days_above_hit_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr("entrylens.operators.heavy_visitors.MAX_ORDINARY_HITS", 1)
    raw_df = create_df(
        spark,
        [hit(visitor=name) for name in ("a", "a-", "b", "b", "c")]
        + [hit(visitor="b", day=RUN_DATE)],
    )
    for heavy_keys in (heavy_visitors(raw_df), None):
        flagged_rows = rows_of(
            with_is_heavy(dated_hits(raw_df), heavy_keys), "user_pseudo_id", "is_heavy"
        )
        assert flagged_rows == [
            ("a", True),
            ("a-", True),
            ("b", False),
            ("b", True),
            ("b", True),
            ("c", False),
        ]


def test_non_broadcast_join_splits_skewed_partition(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    set_conf("spark.sql.shuffle.partitions", "48")
    skewed_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    keys_df = spark.range(NUM_ROWS).selectExpr("id div 2 AS key").distinct()
    assert "skew=true" in final_plan(
        repartition_evenly(semi_join(skewed_df, keys_df, "key"))
        .groupBy("key", "value")
        .count()
    )
