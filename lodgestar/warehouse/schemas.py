"""Schemas for the warehouse tables.

Dated facts end with the source event time, and gift sales also store their document id and item number.
Incremental loads use these columns to determine which rows are already loaded.
"""

from pyspark.sql.types import BooleanType, DecimalType, StructField, StructType

from lodgestar.sources.schemas import (
    BIGINT,
    DATE,
    DECIMAL,
    INT,
    LINE_ITEMS,
    PAYMENT,
    SCHEMAS,
    TEXT,
    TIME,
    record,
)

LINE_TOTAL_TYPE = DecimalType(21, 2)

DIMENSION_SCHEMAS = {
    "dim_date": record(
        date_key=INT,
        full_date=DATE,
        day_of_week=TEXT,
        day_of_month=INT,
        month_num=INT,
        month_name=TEXT,
        quarter=INT,
        year=INT,
        is_weekend=BooleanType(),
    ),
    "dim_property": record(
        property_key=BIGINT,
        property_id=BIGINT,
        name=TEXT,
        street_address=TEXT,
        city=TEXT,
        state=TEXT,
        zip=TEXT,
    ),
    "dim_customer": record(
        customer_key=BIGINT,
        customer_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        city=TEXT,
        state=TEXT,
        zip=TEXT,
    ),
    "dim_product": record(product_key=BIGINT, description=TEXT, category=TEXT),
    "dim_employee": record(
        employee_key=BIGINT,
        employee_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        job_title=TEXT,
        employment_type=TEXT,
        base_salary=BIGINT,
        property_id=BIGINT,
    ),
    "dim_amenity": record(
        amenity_key=BIGINT,
        amenity_id=BIGINT,
        amenity_name=TEXT,
        amenity_key_code=TEXT,
        group_key=TEXT,
        group_display_name=TEXT,
    ),
    "dim_shop": record(
        shop_key=BIGINT,
        shop_id=BIGINT,
        name=TEXT,
        city=TEXT,
        state=TEXT,
        zip=TEXT,
        located_at=BIGINT,
        date_opened=TIME,
    ),
    "dim_gift_product": record(
        gift_product_key=BIGINT,
        product_id=BIGINT,
        name=TEXT,
        price=DECIMAL,
        category=TEXT,
        till_name=TEXT,
    ),
}

DATED_FACT_SCHEMAS = {
    "fact_revenue": record(
        line_id=BIGINT,
        date_key=INT,
        property_key=BIGINT,
        customer_key=BIGINT,
        product_key=BIGINT,
        transaction_id=BIGINT,
        amount_per=DECIMAL,
        quantity=INT,
        line_total=LINE_TOTAL_TYPE,
        payment_method=TEXT,
        transaction_date=TIME,
    ),
    "fact_checkin": record(
        event_id=BIGINT,
        date_key=INT,
        property_key=BIGINT,
        customer_key=BIGINT,
        event_code=TEXT,
        event_date=DATE,
    ),
    "fact_gift_shop_sales": record(
        date_key=INT,
        property_key=BIGINT,
        shop_key=BIGINT,
        gift_product_key=BIGINT,
        transaction_id=BIGINT,
        sale_amount=DECIMAL,
        quantity=INT,
        line_total=LINE_TOTAL_TYPE,
        payment_method=TEXT,
        payment_status=TEXT,
        doc_id=BIGINT,
        item_no=INT,
        sold_at=TIME,
    ),
    "fact_payroll": record(
        payroll_id=BIGINT,
        date_key=INT,
        property_key=BIGINT,
        employee_key=BIGINT,
        pay_period_start=DATE,
        pay_period_end=DATE,
        hours_regular=DECIMAL,
        hours_overtime=DECIMAL,
        gross_pay=BIGINT,
        federal_tax=BIGINT,
        state_tax=BIGINT,
        social_security=BIGINT,
        medicare=BIGINT,
        net_pay=BIGINT,
        total_deductions=BIGINT,
        pay_date=DATE,
    ),
}

FACT_SCHEMAS = DATED_FACT_SCHEMAS | {
    "fact_property_amenity": record(property_key=BIGINT, amenity_key=BIGINT)
}
STAR_TABLE_SCHEMAS = DIMENSION_SCHEMAS | FACT_SCHEMAS

GIFT_REJECTS = "gift_rejects"
EMPTY_RECEIPTS = "gift_empty_receipts"
LOADED_TABLE_SCHEMAS = STAR_TABLE_SCHEMAS | {
    "fact_revenue_backlog": SCHEMAS["transaction_line"].toNullable(),
    "fact_checkin_backlog": SCHEMAS["hotel_event"].toNullable(),
    "fact_payroll_backlog": SCHEMAS["payroll"].toNullable(),
    EMPTY_RECEIPTS: record(doc_id=BIGINT),
    GIFT_REJECTS: record(
        doc_id=BIGINT,
        store_id=BIGINT,
        reason=TEXT,
        item_no=INT,
        description=TEXT,
        items_lost=INT,
        receipt=record(id=BIGINT, sold_at=TIME, payment=PAYMENT, line_items=LINE_ITEMS),
    ),
}

LOAD_STATE_SCHEMA = record(
    source_table=TEXT,
    target_table=TEXT,
    load_count=INT,
    last_load_date=TIME,
    last_load_rows=BIGINT,
    total_rows_loaded=BIGINT,
    last_load_max_id=BIGINT,
    last_load_max_date=TIME,
)


def get_stored_schema(table: str) -> StructType:
    """Return a table's schema plus the ``load_run`` number and, for dated facts, the ``month_key`` partition column."""
    audit_columns = (
        ("load_run", "month_key") if table in DATED_FACT_SCHEMAS else ("load_run",)
    )
    return StructType(
        [
            *LOADED_TABLE_SCHEMAS[table],
            *(StructField(name, INT) for name in audit_columns),
        ]
    )
