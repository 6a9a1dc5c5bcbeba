"""Ordered funnels: the time at which a session reaches each step in a sequence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrylens.functions.times import MICROS_PER_MINUTE, floor_to_multiple
from entrylens.operators.sessions import SESSION_KEYS, group_by_session


def step_times(hits: DataFrame, steps: Sequence[Column]) -> DataFrame:
    """Return a `times` array of step timestamps (null if not reached) for each session that reaches the first step.

    A step is reached at the first matching hit at or after the previous step. One hit may satisfy several steps.

    Each minute of a session is first reduced independently to a small transition table: given that step i is pending
    at the start of the minute, it holds the time step j is reached within it. The minutes are then chained, so no task
    has to process all of a session's hits, and the number of shuffles does not grow with the number of steps.
    """
    step_indices = range(len(steps))
    step_matches = group_by_session(
        hits.filter(F.array_contains(F.array(*steps), True)), "event_timestamp"
    ).agg(
        *(
            F.max(condition).alias(f"fits_{step}")
            for step, condition in enumerate(steps)
        )
    )
    timestamp = F.col("event_timestamp")
    minute = F.col("minute")
    step_matches = step_matches.withColumn(
        "minute", floor_to_multiple(timestamp, MICROS_PER_MINUTE)
    )
    minute_window = Window.partitionBy(*SESSION_KEYS, "minute")
    for step in step_indices:
        transition_times = {}
        for pending_step in range(step + 1):
            in_order = (
                timestamp >= F.col(_transition_column_name(pending_step, step - 1))
                if pending_step < step
                else F.lit(True)
            )
            transition_times[_transition_column_name(pending_step, step)] = F.min(
                F.when(F.col(f"fits_{step}") & in_order, timestamp)
            ).over(minute_window)
        step_matches = step_matches.withColumns(transition_times)

    transition_columns = [
        _transition_column_name(pending_step, step)
        for step in step_indices
        for pending_step in range(step + 1)
    ]
    minute_transitions = step_matches.groupBy(*SESSION_KEYS, "minute").agg(
        *(F.min(name).alias(name) for name in transition_columns)
    )
    for step in step_indices:
        # A minute's pending step is the one after the last step reached before that minute.
        step_time = F.col(_transition_column_name(0, step))
        for pending_step in range(1, step + 1):
            step_time = F.when(
                F.col(f"time_{pending_step - 1}") < minute,
                F.col(_transition_column_name(pending_step, step)),
            ).otherwise(step_time)
        minute_transitions = minute_transitions.withColumn(
            f"time_{step}", F.min(step_time).over(Window.partitionBy(*SESSION_KEYS))
        )

    times = F.array(*(F.min(f"time_{step}") for step in step_indices)).alias("times")
    return (
        minute_transitions.filter(F.col("time_0").isNotNull())
        .groupBy(*SESSION_KEYS)
        .agg(times)
    )


def _transition_column_name(pending_step: int, step: int) -> str:
    return f"from_{pending_step}_to_{step}"
