import math
import re
from datetime import date, datetime, time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lodgestar.plans.refresh import RunOptions, refresh_warehouse
from lodgestar.quality import queries
from lodgestar.quality.checks import check_date_coverage
from lodgestar.quality.privacy import PII_KEYWORDS, PII_PATTERNS
from lodgestar.quality.warehouse_rules import validate_warehouse
from lodgestar.sources.schemas import BUSINESS_TABLES
from lodgestar.sources.store import TableStore
from lodgestar.warehouse.tables import Warehouse
from tests.support import (
    assert_same_rows,
    create_df,
    read_rows,
    collect_sorted_rows,
    write_sources,
)


def source_columns(source_dir):
    for table, schema in BUSINESS_TABLES.items():
        rows = read_rows(source_dir, table)
        for column in schema:
            yield table, column.name, column.dataType.typeName(), [
                row[column.name] for row in rows
            ]


def test_column_profile_matches_brute_force(spark, source_dir):
    def to_datetime(value):
        return value if isinstance(value, datetime) else datetime.combine(value, time())

    min_max_specs = {
        "string": (4, str),
        "date": (2, to_datetime),
        "timestamp_ntz": (2, to_datetime),
    }
    expected = []
    for table, column, data_type, values in source_columns(source_dir):
        if data_type in ("array", "struct"):
            continue
        offset, convert = min_max_specs.get(data_type, (0, float))
        non_null = [value for value in values if value is not None]
        non_null.sort(
            key=lambda value: (data_type == "double" and math.isnan(value), value)
        )
        min_max_values = [None] * 6
        if non_null:
            min_max_values[offset : offset + 2] = convert(non_null[0]), convert(
                non_null[-1]
            )
        counts = (len(values), values.count(None), len(set(map(repr, non_null))))
        expected.append((table, column, *counts, *min_max_values))
    assert_same_rows(
        collect_sorted_rows(queries.column_profile(spark, source_dir)), expected
    )


def test_pii_scan_matches_brute_force(spark, source_dir, tmp_path):
    expected = []
    for table, column, data_type, values in source_columns(source_dir):
        keywords = ",".join(keyword for keyword in PII_KEYWORDS if keyword in column)
        texts = [value for value in values if data_type == "string" and value]
        counts = [
            sum(bool(re.search(pattern, text)) for text in texts)
            for pattern in PII_PATTERNS.values()
        ]
        expected.append(
            (table, column, keywords, *counts, bool(keywords) or any(counts))
        )
    assert_same_rows(
        collect_sorted_rows(queries.pii_column_scan(spark, source_dir, str(tmp_path))),
        expected,
    )

    pii_tables = {row[0] for row in expected if row[-1]}
    verdicts_df = (
        TableStore(spark, str(tmp_path))
        .read("pii_verdicts")
        .select("table_name", "verdict")
    )
    assert dict(verdicts_df.collect()) == {
        name: "FAIL" if name in pii_tables else "PASS" for name in BUSINESS_TABLES
    }


def test_explore_sources_reports_column_names_and_types(spark, awkward_dir, tmp_path):
    queries.explore_sources(spark, awkward_dir, str(tmp_path))
    columns = collect_sorted_rows(
        TableStore(spark, str(tmp_path)).read("source_columns")
    )
    assert ("transact", "amount", 5, "decimal(10,2)") in columns
    assert len(columns) == sum(map(len, BUSINESS_TABLES.values()))


def test_date_coverage_continues_after_unreadable_fact_table(spark, tmp_path, caplog):
    # Simulate a corrupt Parquet file.
    (tmp_path / "damaged.parquet").write_text("not a Parquet file")
    schema = "date_key int, row_count int"
    fact_readers = {
        "gone": lambda: spark.read.parquet(str(tmp_path / "nowhere")),
        "damaged": lambda: spark.read.schema(schema).parquet(str(tmp_path)),
        "sound": lambda: create_df(
            spark, schema, [(20240101, 5), (20150101, 2), (20150101, 1), (None, 4)]
        ),
    }
    coverage_df = check_date_coverage(
        fact_readers, create_df(spark, "date_key int", [(20240101,)])
    )
    assert collect_sorted_rows(coverage_df.drop("error")) == [
        ("damaged", None, None, None, None, None),
        ("gone", None, None, None, None, None),
        ("sound", 2, 2, 7, date(2015, 1, 1), date(2015, 1, 1)),
    ]
    assert (
        "could not read gone" in caplog.text and "could not read damaged" in caplog.text
    )


def test_date_coverage_propagates_non_read_errors(spark):
    failing_df = spark.range(1).selectExpr(
        "int(raise_error('out of luck')) AS date_key", "1 AS row_count"
    )
    with pytest.raises(Exception, match="out of luck"):
        check_date_coverage(
            {"failing": lambda: failing_df},
            create_df(spark, "date_key int", [(20240101,)]),
        )


def test_validation_log_reports_unreadable_fact_table(spark, awkward, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    refresh_warehouse(warehouse, awkward, RunOptions(validate=False))
    # Simulate a corrupt Parquet file.
    Path(warehouse.paths("fact_checkin")[0], "damaged.parquet").write_text(
        "not a Parquet file"
    )
    with warehouse.log.run("validation") as run:
        validate_warehouse(warehouse, awkward, run)
    [(rule, notes)] = (
        warehouse.log.validations().select("rule_name", "notes").dropna().collect()
    )
    assert rule == "date_range_coverage" and re.match(
        "fact_checkin is unreadable: .*damaged.parquet", notes
    )


def test_double_posting_requires_distinct_keys(spark, tmp_path):
    receipts = [
        {"doc_id": key, "total": total}
        for key, total in ((1, 5), (1, 5), (1, 5), (2, 5), (3, 70), (3, 70))
    ]
    result_df = queries.double_posting_check(
        spark, write_sources(tmp_path, {"gift_transactions": receipts})
    )
    assert collect_sorted_rows(result_df.filter("row_count > 0")) == [
        ("gift_transactions", 6, 1, 5, 3, 80)
    ]


def test_validation_flags_invalid_records_without_failing_run(spark, awkward):
    warehouse = Warehouse(spark)
    refresh_warehouse(warehouse, awkward, RunOptions(validate=False))
    first_id, second_id = [
        row.line_id for row in warehouse.read("fact_revenue").head(2)
    ]
    corruption_exprs = {
        "property_key": f"if(line_id IN ({first_id}, {second_id}), -1, property_key)",
        "customer_key": f"if(line_id = {first_id}, NULL, customer_key)",
        "product_key": f"if(line_id = {first_id}, -1, product_key)",
        "amount_per": f"if(line_id = {first_id}, NULL, amount_per)",
    }
    corrupted_columns = {
        column: F.expr(expr) for column, expr in corruption_exprs.items()
    }
    warehouse.rewrite(
        "fact_revenue", warehouse.read("fact_revenue").withColumns(corrupted_columns)
    )
    with warehouse.log.run("validation") as run:
        validate_warehouse(warehouse, awkward, run)

    results = {row.rule_name: row for row in warehouse.log.validations().collect()}
    assert results["fk_integrity_revenue"].records_failed == 4
    assert results["null_completeness_check"].records_failed == 1
    assert all(
        row.run_id == 2 and row.rule_description and row.status == "WARN"
        for row in results.values()
    )
    assert {row.status for row in warehouse.log.runs().collect()} == {"Success"}
