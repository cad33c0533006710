"""Detect columns that may contain PII. Reports contain only counts, never matched values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lodgestar.operators.aggregates import union_all
from lodgestar.sources.literals import create_literal_df, create_empty_df

# A column is flagged as PII if its name contains any of these keywords.
PII_KEYWORDS = (
    "customer",
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "ssn",
    "social",
    "card_number",
    "card_stub",
)

# Regexes for PII values, keyed by the report column that counts their matches.
PII_PATTERNS = {
    "email_rows": r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2}",
    "phone_rows": r"[0-9]{3}\)?[-. ][0-9]{3}[-.][0-9]{4}",
    "ssn_rows": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "card_rows": r"([0-9]{4}[- ]?){3}[0-9]{4}",
}
# Every pattern above requires an @ or four consecutive digits, so one cheap prefilter rules out most values.
PII_PREFILTER_PATTERN = r"@|[0-9]{4}"


class PrivacyError(RuntimeError):
    """A table that was about to be published may contain PII."""


def find_pii_keywords(column_name: str) -> list[str]:
    return [keyword for keyword in PII_KEYWORDS if keyword in column_name.lower()]


def validate_no_pii_names(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``PrivacyError`` if any column name contains a PII keyword."""
    flagged_columns = [
        f"{table}.{column}"
        for table, df in tables.items()
        for column in df.columns
        if find_pii_keywords(column)
    ]
    if flagged_columns:
        raise PrivacyError(f"these columns look personal: {', '.join(flagged_columns)}")


def validate_no_pii_values(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``PrivacyError`` if any table fails a PII scan of its column names and string values."""
    failed_tables = (
        summarize_pii_scan(scan_columns(tables)).filter("verdict = 'FAIL'").collect()
    )
    if failed_tables:
        flagged_columns = [
            f"{row.table_name}.{column}"
            for row in failed_tables
            for column in row.suspect_columns
        ]
        raise PrivacyError(
            f"these columns hold values that look personal: {', '.join(sorted(flagged_columns))}"
        )


def scan_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For every column, report the PII keywords in its name and the number of rows matching each PII pattern."""
    column_metadata = [
        {
            "table_name": table,
            "column_name": column,
            "keywords": ",".join(find_pii_keywords(column)),
        }
        for table, df in tables.items()
        for column in df.columns
    ]
    matches = union_all(_matches(table, df) for table, df in tables.items())
    counts = matches.groupBy("table_name", "column_name").agg(
        *[F.count_if(name).alias(name) for name in PII_PATTERNS]
    )
    metadata_df = create_literal_df(
        counts.sparkSession,
        column_metadata,
        "table_name string, column_name string, keywords string",
    )
    report = metadata_df.join(counts, ["table_name", "column_name"], "left").fillna(0)
    return report.withColumn(
        "suspect", (F.col("keywords") != "") | (F.greatest(*PII_PATTERNS) > 0)
    )


def summarize_pii_scan(scan_results: DataFrame) -> DataFrame:
    """Return ``PASS`` or ``FAIL`` for each scanned table, along with its flagged columns."""
    flagged_columns = F.sort_array(
        F.collect_list(F.when(F.col("suspect"), F.col("column_name")))
    )
    return scan_results.groupBy("table_name").agg(
        F.expr("if(bool_or(suspect), 'FAIL', 'PASS')").alias("verdict"),
        flagged_columns.alias("suspect_columns"),
    )


def _matches(table: str, df: DataFrame) -> DataFrame:
    """Return one row per string value that matches the prefilter, with a match flag for each PII pattern."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    if string_columns:
        unpivoted = df.unpivot([], string_columns, "column_name", "text")
    else:
        unpivoted = create_empty_df(df.sparkSession, "column_name string, text string")
    text = F.col("text")
    match_flags = [
        text.rlike(pattern).alias(name) for name, pattern in PII_PATTERNS.items()
    ]
    candidates = unpivoted.filter(text.rlike(PII_PREFILTER_PATTERN))
    return candidates.select(
        F.lit(table).alias("table_name"), "column_name", *match_flags
    )
