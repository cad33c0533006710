"""Run the models on a source directory. Artifacts are saved to ``output_dir`` or a new directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lodgestar.functions.dates import DateRange
from lodgestar.models import amenities, categories, forecast, fraud, segments
from lodgestar.reports.rooms import inventory_with_revenue
from lodgestar.sources.store import TableStore
from lodgestar.sources.systems import Sources
from lodgestar.warehouse.dimensions import PRODUCT, load_dimension
from lodgestar.warehouse.star import SourceStarSchema
from lodgestar.warehouse.tables import Warehouse

logger = logging.getLogger(__name__)


def customer_value_segments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build five customer segments for loyalty programmes and VIP marketing, numbered by ascending spend."""
    sources = Sources(spark, source_dir)
    store = TableStore(spark, output_dir)
    activity = segments.customer_activity(
        sources["transact"], sources["hotel_customer"]
    )
    segmentation = segments.segment_customers(activity)
    store.save_all(
        {
            "customer_segments": segmentation.customers,
            "segment_scaling": segmentation.scaling,
            "segment_centres": segmentation.centres,
        }
    )
    return store.read("customer_segments")


def checkin_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    training_period: DateRange = forecast.TRAINING_PERIOD,
    holdout_period: DateRange = forecast.HOLDOUT_PERIOD,
) -> DataFrame:
    """Return forecast, baseline (mean) and actual check-ins per hotel for the holdout months."""
    store = TableStore(spark, output_dir)
    star = SourceStarSchema(Sources(spark, source_dir))
    history = forecast.monthly_checkins(
        star, DateRange(training_period.first, holdout_period.last)
    )
    with store.transaction() as txn:
        model = txn.save("demand_model", forecast.fit_demand(history, training_period))
        backtest = txn.save(
            "demand_backtest",
            forecast.backtest(model, history, training_period, holdout_period),
        )
        errors = txn.save("demand_errors", forecast.sum_absolute_errors(backtest))
    logger.info(
        "absolute error on the held-out months: model %.1f, baseline %.1f",
        *errors.first()
    )
    return backtest


def amenity_revenue_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each amenity's effect on revenue per room, to guide investment."""
    sources = Sources(spark, source_dir)
    return amenities.fit_amenity_effects(
        inventory_with_revenue(SourceStarSchema(sources), sources["hotel_property"])
    )


def assign_product_categories(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the product dimension and populate each product's category."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_dimension(warehouse, Sources(spark, source_dir), PRODUCT)
    return categories.fill_product_categories(warehouse)


def payment_fraud_screening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the risk score and contributing signals for every bill."""
    sources = Sources(spark, source_dir)
    return fraud.screen_bills(sources["transact"], sources["transaction_line"])
