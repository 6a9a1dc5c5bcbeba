from datetime import date

import pytest
from pyspark.sql import functions as F

from entrylens import Export
from entrylens.plans.audit import audit_export, hit_quarantine
from entrylens.plans.late_hits import import_hits
from entrylens.sources.export import write_shards
from entrylens.sources.schemas import SchemaMismatchError
from tests.builders import entry, create_df, hit, write
from tests.checking import rows_of

DAYS = [date(2024, 3, 30), date(2024, 3, 31), date(2024, 4, 2)]
HITS = [hit(day=day) for day in DAYS + DAYS[:1]] + [
    hit(columns={"event_date": "20240332"})
]
LAYOUTS = {
    "plain": lambda raw_df, path: raw_df.write.parquet(path),
    "partitioned": lambda raw_df, path: raw_df.write.partitionBy("event_date").parquet(
        path
    ),
    "shards": write_shards,
    "table": import_hits,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_each_layout_round_trips_hits_and_lists_days(spark, tmp_path, layout):
    raw_df = create_df(spark, HITS)
    path = str(tmp_path / "hits")
    LAYOUTS[layout](raw_df, path)
    export = Export(spark, path)
    export.check()
    assert sorted(map(str, export.read().select(*raw_df.columns).collect())) == sorted(
        map(str, raw_df.collect())
    )
    assert (export.days(), export.days(DAYS[1], DAYS[1])) == (DAYS, [DAYS[1]])
    assert rows_of(export.read_range(DAYS[1], DAYS[2]), "event_date") == [
        ("20240331",),
        ("20240402",),
    ]
    assert export.read_days([date(2024, 4, 1)]).count() == 0


def test_prunes_shards_outside_date_range(spark, tmp_path):
    write_shards(create_df(spark, HITS), str(tmp_path / "shards"))
    shard_dirs = sorted(path.name for path in (tmp_path / "shards").glob("events_*"))
    assert shard_dirs == [
        "events_20240330",
        "events_20240331",
        "events_20240402",
        "events_invalid",
    ]
    # Corrupted on purpose: reading or checking this shard would fail.
    (tmp_path / "shards" / "events_20240402" / "broken.parquet").write_text(
        "not parquet"
    )
    export = Export(spark, str(tmp_path / "shards"))
    export.check(DAYS[:2])
    assert export.read_range(DAYS[0], DAYS[1]).count() == 3


def test_write_shards_recovers_from_interrupted_renames(spark, tmp_path):
    raw_df = create_df(spark, HITS)
    target = tmp_path / "shards"
    write_shards(raw_df, str(target))
    (target / "events_20240402").rename(target / "shard=20240402")
    write_shards(raw_df, str(target))
    assert Export(spark, str(target)).read().count() == len(HITS)


def test_allows_extra_columns_and_missing_optional_columns(spark, tmp_path):
    raw_df = (
        create_df(spark, HITS)
        .drop("device", "user_id")
        .withColumn("country", F.lit("FR"))
    )
    raw_df.withColumn(
        "ecommerce", F.col("ecommerce").withField("tax", F.lit(0.2))
    ).write.parquet(str(tmp_path / "hits"))
    export = Export(spark, str(tmp_path / "hits"))
    export.check()
    assert rows_of(export.read_days(DAYS[2:]), "event_name", "device") == [
        ("page_view", None)
    ]


def test_audit_reports_all_missing_columns_and_type_mismatches(spark, tmp_path):
    raw_df = (
        create_df(spark, HITS)
        .withColumns({"event_timestamp": F.lit("noon"), "user_id": F.lit(7)})
        .drop("ecommerce")
    )
    raw_df.write.parquet(str(tmp_path / "hits"))
    with pytest.raises(
        SchemaMismatchError,
        match="event_timestamp is string.*transaction_id is missing; user_id is int",
    ):
        audit_export(spark, str(tmp_path / "hits"), str(tmp_path / "quarantine"))


def test_audit_idempotently_quarantines_blocking_hits_with_reason(spark, tmp_path):
    duplicate_key_cases = [
        {"event_params": [entry("ga_session_id", 1)] * 2},
        {"user_properties": [entry("user_logged", "")] * 2},
    ]
    source = write(
        tmp_path / "hits.parquet",
        HITS + [hit(columns=columns) for columns in duplicate_key_cases],
    )
    for _ in range(2):
        audit_export(spark, source, str(tmp_path / "quarantine"))
    reasons = rows_of(
        hit_quarantine(spark, str(tmp_path / "quarantine")).read(), "reason"
    )
    assert reasons == [("bad_date",), ("repeated_login",), ("repeated_session_id",)]
