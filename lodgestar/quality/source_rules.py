"""Data quality checks on the source systems, run before a load's defaults and inner joins can mask issues."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import CALENDAR
from lodgestar.functions.money import (
    TOTAL_TYPE,
    cents_to_dollars,
    sum_counts,
    sum_money,
)
from lodgestar.governance.reports import rule_status
from lodgestar.operators.aggregates import drill_across, union_all
from lodgestar.operators.joins import salted_join
from lodgestar.operators.sizes import broadcast_catalog
from lodgestar.quality.checks import (
    ForeignKey,
    check_complete,
    check_conditions,
    check_unique,
    with_check_status,
)
from lodgestar.sources.schemas import BUSINESS_TABLES
from lodgestar.sources.systems import Sources
from lodgestar.warehouse.facts import DEDUCTIONS, aggregate_bill_totals
from lodgestar.warehouse.gifts import receipt_total

HOURS_PER_PAY_PERIOD = 14 * 24

FOREIGN_KEYS = (
    ForeignKey("hotel_event", "property_id", "hotel_property"),
    ForeignKey("hotel_event", "customer_id", "hotel_customer"),
    ForeignKey("transact", "hotel_id", "hotel_property"),
    ForeignKey("transact", "customer_id", "hotel_customer"),
    ForeignKey("transaction_line", "transaction_id", "transact"),
    ForeignKey("employee", "property_id", "hotel_property"),
    ForeignKey("payroll", "property_id", "hotel_property"),
    ForeignKey("payroll", "employee_id", "employee"),
    ForeignKey("gift_shops", "located_at", "hotel_property"),
    ForeignKey("gift_transactions", "store_id", "gift_shops"),
    ForeignKey("gift_transactions", "customer_id", "gift_customers"),
)

# Declared primary keys, followed by the keys that loads and reports implicitly assume are unique.
CANDIDATE_KEYS = (
    *((table, ("id",)) for table in BUSINESS_TABLES),
    ("hotel_property", ("name",)),
    ("gift_products", ("name",)),
    ("gift_transactions", ("doc_id",)),
    ("payroll", ("employee_id", "pay_period_start")),
    ("hotel_event", ("customer_id", "property_id", "event_code", "event_date")),
)


def check_key_uniqueness(sources: Sources) -> DataFrame:
    """Count nulls and duplicates for each candidate key."""
    return union_all(
        check_unique(sources[table], key).selectExpr(
            f"'{table}' AS table_name", f"'{','.join(key)}' AS key_columns", "*"
        )
        for table, key in CANDIDATE_KEYS
    )


def check_range_rules(sources: Sources) -> DataFrame:
    """Count the rows that violate each range or consistency rule."""
    hours = F.col("hours_regular") + F.col("hours_overtime")
    expected_net_pay = F.expr(" - ".join(["bigint(gross_pay)", *DEDUCTIONS]))
    gift_quantities = sources["gift_transactions"].select(
        F.explode("line_items.quantity").alias("quantity")
    )
    checks = [
        check_conditions(
            sources["transact"],
            {
                "bill_amount": F.col("amount") >= 0,
                "bill_date": CALENDAR.holds("transaction_date"),
            },
        ),
        check_conditions(
            sources["transaction_line"], {"line_quantity": F.col("quantity") >= 1}
        ),
        check_conditions(
            sources["hotel_event"], {"event_date": CALENDAR.holds("event_date")}
        ),
        check_conditions(
            sources["payroll"],
            {
                "pay_hours": hours.between(0, HOURS_PER_PAY_PERIOD),
                "net_pay": F.col("net_pay") == expected_net_pay,
            },
        ),
        check_conditions(
            sources["gift_transactions"], {"gift_date": CALENDAR.holds("sold_at")}
        ),
        check_conditions(gift_quantities, {"gift_quantity": F.col("quantity") >= 1}),
    ]
    return with_check_status(union_all(checks))


def count_revenue_orphans(sources: Sources, products_as_of: date) -> DataFrame:
    """Count the billed lines whose hotel, customer or product lookup would fail during a load.

    Known products are those billed before ``products_as_of``, which simulates a dimension last loaded
    on that date. Grouping by description identifies them and counts their lines in a single pass,
    avoiding a join on the heavily skewed description column.
    """
    hotels = sources["hotel_property"].selectExpr("id AS hotel_id", "true AS has_hotel")
    customers = sources["hotel_customer"].selectExpr(
        "id AS customer_id", "true AS has_customer"
    )
    bills = (
        salted_join(
            sources["transact"], customers, "customer_id", "left", spread_by="id"
        )
        .join(broadcast_catalog(hotels), "hotel_id", "left")
        .select(
            F.col("id").alias("transaction_id"),
            F.isnull("has_hotel").alias("no_hotel"),
            F.isnull("has_customer").alias("no_customer"),
            (F.col("transaction_date") < F.lit(products_as_of)).alias("is_early"),
        )
    )
    staged = salted_join(
        sources["transaction_line"], bills, "transaction_id", spread_by="id"
    )
    by_product = staged.groupBy("description").agg(
        F.count("*").alias("lines"),
        F.count_if("no_hotel").alias("without_hotel"),
        F.count_if("no_customer").alias("without_customer"),
        F.expr("count_if(no_hotel OR no_customer)").alias("without_either"),
        F.bool_or("is_early").alias("is_known"),
    )
    totals = by_product.agg(
        sum_counts("lines").alias("records_checked"),
        sum_counts("without_hotel").alias("orphan_property"),
        sum_counts("without_customer").alias("orphan_customer"),
        sum_counts(F.expr("if(is_known, 0, lines)")).alias("orphan_product"),
        sum_counts(F.expr("if(is_known, without_either, lines)")).alias("rows_failed"),
    )
    return totals.selectExpr(
        "* EXCEPT (rows_failed)",
        "orphan_property + orphan_customer + orphan_product AS records_failed",
        "records_checked - records_failed AS records_passed",
        "rows_failed",
    ).withColumn("status", rule_status())


def check_null_completeness(sources: Sources) -> DataFrame:
    """Count rows with a null critical field in both source systems, by subject and in total."""
    line_groups = sources["transaction_line"].groupBy(
        "transaction_id", F.when(F.isnotnull("amount_per"), True).alias("has_amount")
    )
    bill_dates = sources["transact"].selectExpr(
        "id AS transaction_id", "transaction_date"
    )
    revenue = line_groups.count().join(bill_dates, "transaction_id", "left")
    gift_items = sources["gift_transactions"].select(
        "sold_at", F.explode("line_items.amount_per").alias("amount_per")
    )
    checks = {
        "customers": check_complete(
            sources["hotel_customer"], ["first_name", "last_name"]
        ),
        "revenue": check_complete(
            revenue, ["has_amount", "transaction_date"], weight="count"
        ),
        "payroll": check_complete(
            sources["payroll"], ["pay_date", "gross_pay", "net_pay"]
        ),
        "gift_customers": check_complete(
            sources["gift_customers"], ["first_name", "last_name"]
        ),
        "gift_items": check_complete(gift_items, ["amount_per", "sold_at"]),
    }
    subject_counts = [
        counts.selectExpr(f"explode(array('{subject}', 'total')) AS subject", "*")
        for subject, counts in checks.items()
    ]
    return with_check_status(drill_across(["subject"], *subject_counts)).drop("status")


def count_duplicate_postings(sources: Sources) -> DataFrame:
    """Count duplicate bills, paychecks and receipts per table.

    ``repeats`` duplicate another row under a different key. Loads keep them, so ``overstated`` is the amount
    that reports overcount. ``redeliveries`` are exact duplicates, including the key, and total ``redelivered``.
    """
    tables = {
        "transact": ("id", F.col("amount")),
        "payroll": ("id", cents_to_dollars("gross_pay")),
        "gift_transactions": ("doc_id", receipt_total()),
    }
    repeats = F.col("keys") - 1
    redeliveries = F.col("rows") - F.col("keys")

    def summarize_duplicates(table: str, key_column: str, amount: Column) -> DataFrame:
        df = sources[table]
        postings = df.groupBy(*df.drop(key_column).columns).agg(
            F.count("*").alias("rows"), F.count_distinct(key_column).alias("keys")
        )
        return postings.agg(
            F.lit(table).alias("table_name"),
            sum_counts("rows").alias("row_count"),
            sum_counts(repeats).alias("repeats"),
            sum_money(F.when(repeats > 0, amount * repeats)).alias("overstated"),
            sum_counts(redeliveries).alias("redeliveries"),
            sum_money(F.when(redeliveries > 0, amount * redeliveries)).alias(
                "redelivered"
            ),
        )

    return union_all(
        summarize_duplicates(table, *columns) for table, columns in tables.items()
    )


def reconcile_bills(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """Find bills without lines, orphaned lines, and bills whose amount differs from the sum of their lines."""
    amounts = bills.selectExpr(
        "id AS transaction_id", "amount AS bill_amount", "true AS is_billed"
    )
    finding = F.expr("""CASE WHEN is_billed IS NULL THEN 'no_bill'
                WHEN line_count IS NULL THEN 'no_lines'
                WHEN bill_amount <> revenue THEN 'amount_differs' END""")
    reconciliation = amounts.join(
        aggregate_bill_totals(lines), "transaction_id", "full"
    ).select(
        "transaction_id",
        finding.alias("finding"),
        "bill_amount",
        F.zeroifnull("line_count").alias("line_count"),
        F.zeroifnull("revenue").cast(TOTAL_TYPE).alias("line_sum"),
        (F.zeroifnull("bill_amount") - F.zeroifnull("revenue"))
        .cast(TOTAL_TYPE)
        .alias("difference"),
    )
    return reconciliation.filter("finding IS NOT NULL")
