"""Reports over log entries. Entries may arrive out of order, and runs may lack a start or end entry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.functions.money import sum_counts, percent, ratio
from lodgestar.functions.text import or_default
from lodgestar.operators.aggregates import union_all
from lodgestar.operators.joins import salted_join

RESULT_COUNTS = ("records_checked", "records_passed", "records_failed")


def log_position() -> Column:
    """Return a sort key that orders entries by timestamp, breaking ties by entry ID."""
    return F.struct("logged_at", "entry_id")


def rule_status() -> Column:
    """Return ``PASS`` if no record failed, otherwise ``WARN``. A warning never stops a run."""
    return F.expr("if(records_failed = 0, 'PASS', 'WARN')")


def summarize_runs(entries: DataFrame) -> DataFrame:
    """Return one row per started run, using its earliest start entry and latest end entry."""
    is_start = F.col("kind") == "start"
    is_end = F.col("kind") == "end"
    start = F.struct("logged_at", "entry_id", "job_name")
    end = F.struct(
        "logged_at", "entry_id", "status", "records_processed", "records_rejected"
    )
    note = F.when(F.col("notes") != "", F.struct("logged_at", "entry_id", "notes"))
    runs = (
        entries.filter(is_start | is_end)
        .groupBy("run_id")
        .agg(
            F.min(F.when(is_start, start)).alias("started"),
            F.max(F.when(is_end, end)).alias("ended"),
            F.sort_array(F.collect_list(note)).alias("noted"),
        )
    )
    processed = F.zeroifnull("ended.records_processed")
    rejected = F.zeroifnull("ended.records_rejected")
    duration = (F.col("ended.logged_at") - F.col("started.logged_at")).cast(
        "decimal(20,6)"
    )
    return runs.filter("started IS NOT NULL").select(
        "run_id",
        "started.job_name",
        F.col("started.logged_at").alias("start_time"),
        F.col("ended.logged_at").alias("end_time"),
        duration.cast("double").alias("duration_seconds"),
        or_default("ended.status", "Running").alias("status"),
        processed.alias("records_processed"),
        rejected.alias("records_rejected"),
        percent(rejected, processed + rejected).alias("reject_pct"),
        F.nullif(F.array_join("noted.notes", "\n"), F.lit("")).alias("notes"),
    )


def get_validation_results(entries: DataFrame) -> DataFrame:
    """Return the validation entries, with null counts filled with 0 and the outcome in ``status``."""
    return (
        entries.filter("kind = 'validation'")
        .fillna(0, RESULT_COUNTS)
        .withColumn("status", rule_status())
    )


def build_rule_scorecard(entries: DataFrame) -> DataFrame:
    """Summarize each rule across runs: warning count, overall pass rate, and latest and worst results."""
    results = get_validation_results(entries).filter("rule_name IS NOT NULL")
    pass_pct = percent("records_passed", "records_checked")
    worst_result_key = F.struct(
        -pass_pct, "logged_at", "entry_id", "run_id", pass_pct.alias("pass_pct")
    )
    rule_stats = results.groupBy("rule_name").agg(
        F.count("*").alias("results"),
        F.count_if(F.col("status") == "WARN").alias("warnings"),
        percent(F.sum("records_passed"), F.sum("records_checked")).alias(
            "overall_pass_pct"
        ),
        F.max_by(F.struct("run_id", "status"), log_position()).alias("latest"),
        F.max(F.when(pass_pct.isNotNull(), worst_result_key)).alias("worst"),
    )
    return rule_stats.selectExpr(
        "rule_name",
        "results",
        "warnings",
        "overall_pass_pct",
        "latest.run_id AS latest_run_id",
        "latest.status AS latest_status",
        "worst.run_id AS worst_run_id",
        "worst.pass_pct AS worst_pass_pct",
    )


def build_run_evidence(entries: DataFrame) -> DataFrame:
    """Join runs to their validation results. A run with no results gets one row with null result columns."""
    runs = summarize_runs(entries).selectExpr(
        "run_id", "job_name", "status AS run_status"
    )
    results = get_validation_results(entries).selectExpr(
        "run_id",
        "entry_id AS result_id",
        "logged_at AS executed_at",
        "rule_name",
        *RESULT_COUNTS,
        "status AS result_status",
    )
    # Use a salted join plus an anti join: an outer join from runs could not split a skewed run's results.
    validated = salted_join(results, runs, "run_id", spread_by="result_id")
    unvalidated = runs.join(results.select("run_id").distinct(), "run_id", "left_anti")
    return union_all([unvalidated, validated]).orderBy("run_id", "result_id")


def compute_stage_throughput(entries: DataFrame) -> DataFrame:
    """Compute monthly load duration, rows per second and month-over-month throughput ratio per target table.

    A load's duration is the time since the previous entry of any kind in the same run.
    """
    stages = _with_previous_time(entries).filter(
        "kind = 'load' AND target_table IS NOT NULL AND previous IS NOT NULL"
    )
    duration = (F.col("logged_at") - F.col("previous")).cast("decimal(20,6)")
    monthly_stats = stages.groupBy(
        "target_table",
        F.year("logged_at").alias("year"),
        F.month("logged_at").alias("month_num"),
    ).agg(
        F.count("*").alias("loads"),
        sum_counts("rows_loaded").alias("rows_loaded"),
        F.sum(duration).cast("double").alias("seconds"),
        F.median(duration).alias("median_seconds"),
    )
    throughput = ratio("rows_loaded", "seconds")
    prev_month_window = (
        Window.partitionBy("target_table")
        .orderBy(F.expr("year * 12 + month_num"))
        .rangeBetween(-1, -1)
    )
    throughput_ratio = ratio(throughput, F.max(throughput).over(prev_month_window))
    return monthly_stats.withColumns(
        {"rows_per_second": throughput, "vs_previous_month": throughput_ratio}
    )


def _with_previous_time(entries: DataFrame) -> DataFrame:
    """Add the ``previous`` entry's timestamp within each run, partitioning by run and minute to avoid skew."""
    minute = F.expr(
        "timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', logged_at) AS minute"
    )
    bucketed = entries.select("*", minute)
    bucket_ends = bucketed.groupBy("run_id", "minute").agg(
        F.max("logged_at").alias("last")
    )
    prev_bucket_end = (
        F.lag("last")
        .over(Window.partitionBy("run_id").orderBy("minute"))
        .alias("earlier")
    )
    prev_in_bucket = F.lag("logged_at").over(
        Window.partitionBy("run_id", "minute").orderBy("logged_at", "entry_id")
    )
    joined = bucketed.join(
        bucket_ends.select("run_id", "minute", prev_bucket_end), ["run_id", "minute"]
    )
    return joined.withColumn("previous", F.coalesce(prev_in_bucket, "earlier"))
