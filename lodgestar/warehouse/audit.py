"""Audit queries over the results of warehouse loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.money import TOTAL_TYPE, cents_to_dollars, sum_money
from lodgestar.operators.aggregates import union_all
from lodgestar.warehouse.schemas import FACT_SCHEMAS
from lodgestar.warehouse.tables import Warehouse


def calendar_with_billing(warehouse: Warehouse, bills_df: DataFrame) -> DataFrame:
    """Return ``dim_date`` with a ``has_bills`` flag for each date. Gaps may indicate missing extracts."""
    bill_dates_df = bills_df.selectExpr(
        "date(transaction_date) AS full_date", "true AS has_bills"
    ).distinct()
    dates_df = warehouse.read("dim_date").drop("load_run")
    return (
        dates_df.join(bill_dates_df, "full_date", "left")
        .select(*dates_df.columns, "has_bills")
        .fillna(False)
    )


def revenue_by_load(warehouse: Warehouse) -> DataFrame:
    """Aggregate loaded revenue by load run and date.

    ``late_lines`` counts lines in the latest load whose transaction date is at or before the maximum
    from earlier loads. A date watermark alone would have missed these late-arriving lines.
    """
    warehouse = warehouse.snapshot()
    revenue_df = warehouse.read("fact_revenue")
    is_latest_load = F.col("load_run") == warehouse.state("fact_revenue").load_count
    previous_watermark = (
        revenue_df.filter(~is_latest_load).agg(F.max("transaction_date")).scalar()
    )
    return (
        revenue_df.withColumn(
            "is_late",
            is_latest_load & (F.col("transaction_date") <= previous_watermark),
        )
        .groupBy("load_run", "date_key")
        .agg(
            F.count("*").alias("line_count"),
            sum_money("line_total").alias("revenue"),
            F.count_if("is_late").alias("late_lines"),
        )
    )


def facts_by_load(warehouse: Warehouse) -> DataFrame:
    """Return row count, distinct member count and total amount per dated fact table, load run and hotel."""
    warehouse = warehouse.snapshot()
    measures_by_table = {
        "fact_revenue": ("customer_key", F.sum("line_total")),
        "fact_checkin": ("customer_key", F.lit(None)),
        "fact_payroll": ("employee_key", cents_to_dollars(F.sum("gross_pay"))),
        "fact_gift_shop_sales": ("gift_product_key", F.sum("line_total")),
    }
    loads_df = union_all(
        warehouse.read(table)
        .groupBy(F.lit(table).alias("target_table"), "load_run", "property_key")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(member_key).alias("members"),
            amount.cast(TOTAL_TYPE).alias("amount"),
        )
        for table, (member_key, amount) in measures_by_table.items()
    )
    joined_df = loads_df.join(
        warehouse.read("dim_property").select("property_key", "property_id"),
        "property_key",
    )
    return joined_df.select(
        "target_table", "load_run", "property_id", "row_count", "members", "amount"
    )


def latest_run_outcome(warehouse: Warehouse) -> DataFrame:
    """Return one row with the latest run's logged results and the current total fact row count."""
    run_id = warehouse.log.latest_run_id()
    is_latest_run = F.col("run_id") == run_id
    rules_logged = (
        warehouse.log.validations().filter(is_latest_run).agg(F.count("*")).scalar()
    )
    fact_rows = warehouse.status(FACT_SCHEMAS).agg(F.sum("row_count")).scalar()
    return (
        warehouse.log.runs()
        .filter(is_latest_run)
        .select("run_id", "status", "records_processed", "records_rejected")
        .withColumns({"rules_logged": rules_logged, "fact_rows": fact_rows})
    )
