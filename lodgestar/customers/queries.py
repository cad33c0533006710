"""Customer matching queries over a source folder. Results are saved to ``output_dir``, or a new folder if omitted."""

from pyspark.sql import DataFrame, SparkSession

from lodgestar.customers.identity import build_identity_groups
from lodgestar.customers.link_model import link_customers
from lodgestar.customers.matching import match_customers
from lodgestar.sources.store import TableStore
from lodgestar.sources.systems import Sources


def customer_fuzzy_match(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link each gift shop customer to a hotel customer by email or fuzzy name match."""
    links = match_customers(*_read_customers(spark, source_dir))
    return TableStore(spark, output_dir).save("customer_xref", links)


def customer_identity_groups(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customer records from both systems that are transitively linked by email or name."""
    groups = build_identity_groups(*_read_customers(spark, source_dir))
    return TableStore(spark, output_dir).save("customer_groups", groups)


def customer_link_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate match probabilities, accounting for nicknames, typos, address changes and common names."""
    links, model = link_customers(*_read_customers(spark, source_dir))
    store = TableStore(spark, output_dir)
    store.save_all(
        {"customer_links": links, "customer_link_model": model.to_frame(spark)}
    )
    return store.read("customer_links")


def _read_customers(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    sources = Sources(spark, source_dir)
    return sources["hotel_customer"], sources["gift_customers"]
