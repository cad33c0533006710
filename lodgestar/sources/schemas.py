"""Schema definitions for the hotel system tables, gift shop collections and ETL log."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
DECIMAL = DecimalType(10, 2)
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


HOTEL_TABLES = {
    "hotel_property": record(
        id=BIGINT,
        name=TEXT,
        street_address=TEXT,
        city=TEXT,
        state=TEXT,
        zip=TEXT,
        email=TEXT,
        website=TEXT,
        phone=TEXT,
        rooms=ArrayType(
            record(
                room_type_id=BIGINT,
                code=TEXT,
                description=TEXT,
                room_count=INT,
                price=DECIMAL,
                resort_fee=DECIMAL,
            )
        ),
        amenities=ArrayType(
            record(
                amenity_id=BIGINT,
                amenity_code=TEXT,
                display_name=TEXT,
                group_key=TEXT,
                group_display_name=TEXT,
            )
        ),
    ),
    "hotel_customer": record(
        id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        zip=TEXT,
    ),
    "hotel_event": record(
        id=BIGINT,
        customer_id=BIGINT,
        event_code=TEXT,
        property_id=BIGINT,
        event_date=DATE,
    ),
    "transact": record(
        id=BIGINT,
        transaction_date=TIME,
        customer_id=BIGINT,
        hotel_id=BIGINT,
        amount=DECIMAL,
        payment_method=TEXT,
        payment_card_stub=TEXT,
    ),
    "transaction_line": record(
        id=BIGINT,
        transaction_id=BIGINT,
        description=TEXT,
        amount_per=DECIMAL,
        quantity=INT,
    ),
    "employee": record(
        id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        zip=TEXT,
        email=TEXT,
        phone=TEXT,
        job_title=TEXT,
        base_salary=INT,
        ssn=TEXT,
        property_id=BIGINT,
        employment_type=TEXT,
    ),
    "payroll": record(
        id=BIGINT,
        employee_id=BIGINT,
        property_id=BIGINT,
        pay_period_start=DATE,
        pay_period_end=DATE,
        pay_date=DATE,
        hours_regular=DECIMAL,
        hours_overtime=DECIMAL,
        gross_pay=INT,
        federal_tax=INT,
        state_tax=INT,
        social_security=INT,
        medicare=INT,
        net_pay=INT,
    ),
}

PAYMENT = record(method=TEXT, status=TEXT)
LINE_ITEMS = ArrayType(record(description=TEXT, amount_per=DOUBLE, quantity=INT))

GIFT_COLLECTIONS = {
    "gift_shops": record(
        doc_id=BIGINT,
        id=BIGINT,
        name=TEXT,
        city=TEXT,
        state=TEXT,
        zip=TEXT,
        located_at=BIGINT,
        date_opened=TIME,
    ),
    "gift_products": record(
        doc_id=BIGINT, id=BIGINT, name=TEXT, price=DOUBLE, category=TEXT
    ),
    "gift_transactions": record(
        doc_id=BIGINT,
        id=BIGINT,
        store_id=BIGINT,
        customer_id=BIGINT,
        sold_at=TIME,
        total=DOUBLE,
        payment=PAYMENT,
        line_items=LINE_ITEMS,
    ),
    "gift_customers": record(
        doc_id=BIGINT,
        id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        state=TEXT,
    ),
}

ETL_LOG = record(
    entry_id=BIGINT,
    run_id=BIGINT,
    kind=TEXT,
    logged_at=TIME,
    job_name=TEXT,
    status=TEXT,
    records_processed=BIGINT,
    records_rejected=BIGINT,
    notes=TEXT,
    source_table=TEXT,
    target_table=TEXT,
    rows_loaded=BIGINT,
    max_id=BIGINT,
    max_date=TIME,
    rule_name=TEXT,
    records_checked=BIGINT,
    records_passed=BIGINT,
    records_failed=BIGINT,
)

BUSINESS_TABLES = HOTEL_TABLES | GIFT_COLLECTIONS
SCHEMAS = BUSINESS_TABLES | {"etl_log": ETL_LOG}
