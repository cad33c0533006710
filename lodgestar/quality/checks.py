"""Generic data-quality checks. Files enforce no constraints, so these checks count violations instead."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import date_from_key
from lodgestar.functions.money import sum_counts
from lodgestar.governance.reports import rule_status
from lodgestar.operators.aggregates import union_all
from lodgestar.session import run_concurrently, materialize
from lodgestar.sources.literals import create_literal_df
from lodgestar.sources.store import MissingTableError

logger = logging.getLogger(__name__)

COVERAGE_SCHEMA = (
    "fact_table string, days_checked bigint, days_missing bigint, rows_affected bigint, "
    "first_missing date, last_missing date, error string"
)
# Spark error conditions for missing or corrupt files.
READ_ERROR_PATTERN = re.compile(
    r"\[(PATH_NOT_FOUND|FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER)[^\n]*"
)


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str = "id"


def with_check_status(counts: DataFrame) -> DataFrame:
    """Add ``records_passed`` and ``status``, derived from ``records_checked`` and ``records_failed``."""
    label_columns = [
        column
        for column in counts.columns
        if column not in ("records_checked", "records_failed")
    ]
    records_passed = F.expr("records_checked - records_failed").alias("records_passed")
    return counts.select(
        *label_columns,
        "records_checked",
        records_passed,
        "records_failed",
        rule_status().alias("status"),
    )


def check_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count null and orphaned child rows for each foreign key.

    Child values and parent ids of all keys are unioned and aggregated together, avoiding a join per key.
    Values are counted map-side, so skewed child values and duplicate parent ids are harmless.
    """

    def select_key_values(
        fk_index: int, table: str, column: str, is_parent: bool
    ) -> DataFrame:
        return tables[table].selectExpr(
            f"{fk_index} AS key_no", f"`{column}` AS value", f"{is_parent} AS is_parent"
        )

    key_value_dfs = [
        df
        for fk_index, fk in enumerate(foreign_keys)
        for df in (
            select_key_values(fk_index, fk.child_table, fk.child_column, False),
            select_key_values(fk_index, fk.parent_table, fk.parent_column, True),
        )
    ]
    value_counts = (
        union_all(key_value_dfs)
        .groupBy("key_no", "value")
        .agg(
            F.expr("count_if(NOT is_parent) AS children"),
            F.bool_or("is_parent").alias("has_parent"),
        )
    )
    is_orphan = F.expr("value IS NOT NULL AND NOT has_parent")
    counts = value_counts.groupBy("key_no").agg(
        F.sum("children").alias("row_count"),
        F.sum(F.when(F.isnull("value"), F.col("children"))).alias("null_rows"),
        F.sum(F.when(is_orphan, F.col("children"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
    )
    foreign_keys_df = create_literal_df(
        counts.sparkSession,
        [
            {"key_no": fk_index, **asdict(fk)}
            for fk_index, fk in enumerate(foreign_keys)
        ],
        "key_no int, child_table string, child_column string, parent_table string",
    )
    return foreign_keys_df.join(counts, "key_no", "left").drop("key_no").fillna(0)


def check_unique(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row on whether ``key_columns`` form a unique key. Null keys are counted separately from duplicates."""
    is_complete = ~_any_null(key_columns)
    rows_per_key = F.col("count")
    counts = (
        df.groupBy(*key_columns)
        .count()
        .agg(
            sum_counts(rows_per_key).alias("row_count"),
            sum_counts(F.when(~is_complete, rows_per_key)).alias("null_rows"),
            F.count_if(is_complete & (rows_per_key > 1)).alias("repeated_keys"),
            sum_counts(F.when(is_complete, rows_per_key - 1)).alias("extra_rows"),
        )
    )
    return counts.selectExpr("*", "null_rows = 0 AND repeated_keys = 0 AS is_key")


def check_complete(
    df: DataFrame, required_columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row of checked and failed counts. A record fails if any required column is null.

    For pre-aggregated input, ``weight`` names the column that holds each group's row count.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    return df.agg(
        sum_counts(row_weight).alias("records_checked"),
        sum_counts(F.when(_any_null(required_columns), row_weight)).alias(
            "records_failed"
        ),
    )


def check_conditions(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count checked and failed rows per named condition in one pass, skipping rows where it evaluates to null."""
    rule_results = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count(condition).alias("records_checked"),
            F.count_if(~condition).alias("records_failed"),
        )
        for name, condition in conditions.items()
    ]
    return df.agg(F.array(*rule_results).alias("outcomes")).select(F.inline("outcomes"))


def check_date_coverage(
    fact_readers: Mapping[str, Callable[[], DataFrame]], calendar: DataFrame
) -> DataFrame:
    """For each fact, count the dates missing from ``calendar`` and the rows an inner join with it would drop.

    ``fact_readers`` maps names to functions that read the fact as ``date_key`` and ``row_count``. A fact
    that cannot be read gets null metrics and the reason in ``error``, and the others are still checked.
    Any other exception propagates.
    """
    calendar_keys = calendar.selectExpr("date_key", "true AS covered")

    def compute_coverage(name: str) -> DataFrame:
        try:
            daily_counts = (
                fact_readers[name]()
                .groupBy("date_key")
                .agg(F.sum("row_count").alias("row_count"))
            )
            missing_date = F.when(F.isnull("covered"), date_from_key())
            summary = daily_counts.join(calendar_keys, "date_key", "left").agg(
                F.lit(name).alias("fact_table"),
                F.count("date_key").alias("days_checked"),
                F.count_if(F.isnull("covered")).alias("days_missing"),
                sum_counts(F.when(F.isnull("covered"), F.col("row_count"))).alias(
                    "rows_affected"
                ),
                F.min(missing_date).alias("first_missing"),
                F.max(missing_date).alias("last_missing"),
                F.lit(None).cast("string").alias("error"),
            )
            return materialize(summary)
        except (MissingTableError, PySparkException, Py4JJavaError) as error:
            read_error = READ_ERROR_PATTERN.search(str(error))
            if not read_error and not isinstance(error, MissingTableError):
                raise
            failure = {
                "fact_table": name,
                "error": read_error[0] if read_error else str(error),
            }
            logger.error(
                "date coverage could not read %(fact_table)s: %(error)s", failure
            )
            return create_literal_df(calendar.sparkSession, [failure], COVERAGE_SCHEMA)

    return union_all(
        run_concurrently(calendar.sparkSession, compute_coverage, fact_readers)
    )


def _any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"`{column}` IS NULL" for column in columns))
