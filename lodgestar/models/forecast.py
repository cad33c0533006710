"""A seasonal forecast of each hotel's monthly check-ins.

Monthly demand is the product of four factors: the hotel's level, chain-wide seasonality, chain-wide
yearly growth, and a hotel-specific seasonal adjustment. Small hotels have too few check-ins to estimate
their own seasonality, so the seasonal and growth factors are shrunk toward 1 when data is sparse.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import DateRange, month_from_key, year_from_key
from lodgestar.operators.aggregates import with_totals
from lodgestar.reports.filters import Filters, checkins_by
from lodgestar.session import materialize
from lodgestar.warehouse.star import StarSchema

TRAINING_PERIOD = DateRange(date(2023, 1, 1), date(2025, 9, 30))
HOLDOUT_PERIOD = DateRange(date(2025, 10, 1), date(2025, 12, 31))

# Prior strength: a chain-wide factor based on this many check-ins is shrunk halfway toward 1.
SEASON_PRIOR_CHECKINS = 20
GROWTH_PRIOR_CHECKINS = 200
# Recent months get more weight in a hotel's level, so that it tracks openings and closures.
LEVEL_HALF_LIFE_MONTHS = 18


def month_numbers(period: DateRange) -> range:
    """Return the months that overlap a period, indexed from January of year 0."""
    first, last = (12 * day.year + day.month - 1 for day in (period.first, period.last))
    return range(first, last + 1)


def monthly_checkins(star: StarSchema, period: DateRange) -> DataFrame:
    """Return ``checkins`` per ``property_id`` and ``month`` of a period, filling missing months with zero."""
    months = month_numbers(period)
    hotel_months_df = star.hotels().selectExpr(
        "property_key",
        "property_id",
        f"explode(sequence({months[0]}, {months[-1]})) AS month",
    )
    month = (12 * year_from_key() + month_from_key() - 1).alias("month")
    counts_df = checkins_by(star, Filters(period), "property_key", month)
    history_df = hotel_months_df.join(
        counts_df, ["property_key", "month"], "left"
    ).fillna(0, "checkins")
    return materialize(
        history_df.selectExpr(
            "property_id", "month", "month % 12 + 1 AS month_num", "checkins"
        )
    )


def fit_demand(
    history_df: DataFrame, training_period: DateRange = TRAINING_PERIOD
) -> DataFrame:
    """Fit the model on the training period only, returning one row of factors per hotel and calendar month."""
    months = month_numbers(training_period)
    history_df = history_df.filter(F.col("month").between(months[0], months[-1]))
    chain_checkins = dict.fromkeys(months, 0) | dict(
        history_df.groupBy("month").sum("checkins").collect()
    )
    growth, seasonal_factors = _fit_chain_factors(chain_checkins)

    chain_season = F.element_at(F.lit(seasonal_factors), F.col("month_num"))
    chain_factor = chain_season * _growth_factor(F.lit(growth), F.lit(months[-1]))
    recency_weight = F.pow(0.5, (months[-1] - F.col("month")) / LEVEL_HALF_LIFE_MONTHS)
    levels_df = history_df.groupBy("property_id").agg(
        (
            F.sum(F.col("checkins") * recency_weight)
            / F.sum(chain_factor * recency_weight)
        ).alias("level")
    )
    observed_df = history_df.groupBy("property_id", "month_num").agg(
        F.sum("checkins").alias("observed"), F.sum(chain_factor).alias("exposure")
    )
    hotel_months_df = (
        levels_df.selectExpr("*", "explode(sequence(1, 12)) AS month_num")
        .join(observed_df, ["property_id", "month_num"], "left")
        .fillna(0)
        .selectExpr("*", "level * exposure AS expected")
    )
    # Variance in hotel seasonality beyond what Poisson noise explains.
    overdispersion = (
        "try_divide(sum(pow(observed - expected, 2) - expected), sum(pow(expected, 2)))"
    )
    return with_totals(
        hotel_months_df, spread=F.expr(f"greatest({overdispersion}, 0)")
    ).select(
        "property_id",
        "month_num",
        F.round("level", 9).alias("level"),
        chain_season.alias("chain_season"),
        F.expr(
            "round((1 + spread * observed) / (1 + spread * expected), 9) AS hotel_season"
        ),
        F.lit(growth).alias("yearly_growth"),
        F.lit(months[-1]).alias("last_month"),
    )


def forecast(model_df: DataFrame, period: DateRange) -> DataFrame:
    """Return the ``predicted`` check-ins for each hotel and ``month`` of a period."""
    months = month_numbers(period)
    forecast_months_sql = f"filter(sequence({months[0]}, {months[-1]}), month -> month % 12 + 1 = month_num)"
    growth = _growth_factor(F.col("yearly_growth"), F.col("last_month"))
    demand = F.expr("level * chain_season * hotel_season") * growth
    return model_df.selectExpr("*", f"explode({forecast_months_sql}) AS month").select(
        "property_id", "month", demand.alias("predicted")
    )


def backtest(
    model_df: DataFrame,
    history_df: DataFrame,
    training_period: DateRange = TRAINING_PERIOD,
    holdout_period: DateRange = HOLDOUT_PERIOD,
) -> DataFrame:
    """Compare ``actual`` holdout check-ins with the forecast and a baseline of each hotel's training mean."""
    months = month_numbers(training_period)
    baselines_df = (
        history_df.filter(F.col("month").between(months[0], months[-1]))
        .groupBy("property_id")
        .agg((F.sum("checkins") / len(months)).alias("baseline"))
    )
    return (
        history_df.join(forecast(model_df, holdout_period), ["property_id", "month"])
        .join(baselines_df, "property_id")
        .selectExpr(
            "property_id", "month_num", "checkins AS actual", "baseline", "predicted"
        )
    )


def sum_absolute_errors(backtest_df: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the model and the baseline."""
    return backtest_df.selectExpr(
        "coalesce(sum(abs(predicted - actual)), 0) AS model_error",
        "coalesce(sum(abs(baseline - actual)), 0) AS baseline_error",
    )


def _growth_factor(yearly_growth: Column, last_month: Column) -> Column:
    return F.pow(yearly_growth, (F.col("month") - last_month) / 12)


def _fit_chain_factors(checkins: Mapping[int, int]) -> tuple[float, list[float]]:
    """Estimate year-over-year growth and the twelve detrended seasonal factors."""
    comparable_months = [
        month for month in checkins if checkins[month] and checkins.get(month - 12)
    ]
    current_total, prior_year_total = (
        sum(checkins[month - lag] for month in comparable_months) for lag in (0, 12)
    )
    growth = (current_total + GROWTH_PRIOR_CHECKINS) / (
        prior_year_total + GROWTH_PRIOR_CHECKINS
    )

    trend = {month: growth ** ((month - max(checkins)) / 12) for month in checkins}
    level = sum(checkins.values()) / sum(trend.values())
    seasonal_factors = []
    for month_of_year in range(12):
        matching_months = [month for month in checkins if month % 12 == month_of_year]
        observed = sum(checkins[month] for month in matching_months)
        expected = level * sum(trend[month] for month in matching_months)
        seasonal_factors.append(
            (observed + SEASON_PRIOR_CHECKINS) / (expected + SEASON_PRIOR_CHECKINS)
        )
    return growth, seasonal_factors
