"""Sum daily measures over date intervals without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.operators.aggregates import union_all

# Sort order within a day: interval starts, amounts, interval ends. This makes both bounds inclusive.
OPENS, AMOUNT, CLOSES = -1, 0, 1


def sum_over_intervals(
    intervals: DataFrame,
    daily: DataFrame,
    keys: Sequence[str],
    *,
    first: str,
    last: str,
    day: str
) -> DataFrame:
    """For each distinct interval, sum the ``daily`` rows with matching keys from ``first`` to ``last``.

    Every column of ``daily`` except the keys and ``day`` is summed. An interval's total is the running
    sum at its end minus the running sum at its start, so the work is linear however many intervals
    overlap. Each window partition holds a key's distinct days and intervals, not source rows.
    """
    measures = [column for column in daily.columns if column not in (*keys, day)]
    boundaries = F.array(
        F.struct(F.col(first).alias(day), F.lit(OPENS).alias("_edge")),
        F.struct(F.col(last).alias(day), F.lit(CLOSES).alias("_edge")),
    )
    timeline = union_all(
        [
            intervals.select("*", F.inline(boundaries)),
            daily.withColumn("_edge", F.lit(AMOUNT)),
        ]
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(day, "_edge")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = timeline.withColumns(
        {measure: F.sum(measure).over(window) for measure in measures}
    )
    return (
        running_totals.filter(F.col("_edge") != AMOUNT)
        .groupBy(*intervals.columns)
        .agg(
            *[
                F.zeroifnull(F.sum(F.col(measure) * F.col("_edge"))).alias(measure)
                for measure in measures
            ]
        )
    )
