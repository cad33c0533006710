"""A revenue summary table by hotel and month, updated incrementally from batches of bill lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import CALENDAR, month_from_key, year_from_key
from lodgestar.functions.money import sum_money
from lodgestar.operators.merge import merge_into
from lodgestar.sources.store import TableStore
from lodgestar.sources.systems import Sources
from lodgestar.warehouse.star import SourceStarSchema

MONTHLY_SUMMARY = "monthly_revenue_summary"


def merge_batch(
    store: TableStore, sources: Sources, lines: DataFrame, delivery: str
) -> None:
    """Merge a batch of new bill lines into the summary, rewriting only the affected year partitions.

    The merge is idempotent: the batch name, ``delivery``, is committed with the data, so a batch
    that has already been merged is skipped.
    """
    with store.transaction() as txn:
        merged_batches = _get_merged_batch_names(txn)
        if delivery in merged_batches:
            return
        batch_number = F.lit(len(merged_batches) + 1)
        revenue = SourceStarSchema(sources.replacing(transaction_line=lines)).revenue(
            CALENDAR
        )
        batch_revenue = revenue.select(
            F.col("property_key").alias("property_id"),
            year_from_key().alias("year"),
            month_from_key().alias("month_num"),
            "line_count",
            "revenue",
            batch_number.alias("first_delivery"),
            batch_number.alias("last_delivery"),
        )
        merge_into(
            txn,
            MONTHLY_SUMMARY,
            _aggregate_by_month(batch_revenue),
            lambda existing, incoming: _aggregate_by_month(
                existing.unionByName(incoming)
            ),
            partition_by="year",
        )
        txn.annotate(MONTHLY_SUMMARY, deliveries=[*merged_batches, delivery])


def read_monthly_summary(store: TableStore) -> DataFrame:
    """Read the summary, adding ``last_action``: whether the latest merge inserted, updated or kept a row."""
    store = store.snapshot()
    latest_batch_number = len(_get_merged_batch_names(store))
    action = (
        F.when(F.col("first_delivery") == latest_batch_number, "inserted")
        .when(F.col("last_delivery") == latest_batch_number, "updated")
        .otherwise("kept")
    )
    summary = store.read(MONTHLY_SUMMARY).withColumn("last_action", action)
    return summary.drop("first_delivery", "last_delivery")


def _get_merged_batch_names(store: TableStore) -> list[str]:
    return store.notes(MONTHLY_SUMMARY).get("deliveries", [])


def _aggregate_by_month(df: DataFrame) -> DataFrame:
    return df.groupBy("property_id", "year", "month_num").agg(
        F.sum("line_count").alias("line_count"),
        sum_money("revenue").alias("revenue"),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )
