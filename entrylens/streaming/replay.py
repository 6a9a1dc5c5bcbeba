"""Replay stored rows through a streaming job in their original arrival order."""

from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.functions.times import utc_micros
from entrylens.runtime import BULK_CODEC, scratch_folder, write_partitioned
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources.files import Location
from entrylens.sources.frames import ensure_parallelism
from entrylens.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)


def replay(
    job_cls: type[Job],
    df: DataFrame,
    num_deliveries: int = 3,
    settings: Settings = DEFAULT_SETTINGS,
) -> Job:
    """Feed the rows unchanged to a new job in `received_at` order, restarting the job before the last delivery."""
    spark = df.sparkSession
    work_dir = scratch_folder(spark, "replay")
    staging_dir = f"{work_dir}/waiting"
    landing_dir = f"{work_dir}/landing"
    _write_deliveries(df, num_deliveries, staging_dir)
    Location(spark, landing_dir).make_folder()
    delivery_ids = sorted(
        int(name.partition("=")[2]) for name in Location(spark, staging_dir).children()
    )
    for run_delivery_ids in (delivery_ids[:-1], delivery_ids[-1:]):
        job = job_cls(spark, f"{work_dir}/job", settings)
        query = job.start(landing_dir, interval="0 seconds")
        try:
            for delivery_id in run_delivery_ids:
                Location(spark, f"{staging_dir}/delivery={delivery_id}").move_to(
                    f"{landing_dir}/{delivery_id}"
                )
                query.processAllAvailable()
        finally:
            query.stop()
    return job


def _write_deliveries(df: DataFrame, num_deliveries: int, output_dir: str) -> None:
    arrival_time = utc_micros(F.col("received_at"))
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    boundaries = df.agg(F.percentile_approx(arrival_time, quantiles, 100)).first()[
        0
    ] or [0]
    delivery_id = sum((arrival_time > boundary).cast("int") for boundary in boundaries)
    write_partitioned(
        ensure_parallelism(df).withColumn("delivery", delivery_id),
        output_dir,
        "delivery",
        BULK_CODEC,
    )
