"""Schema and data card published alongside the open dataset's tables for external users."""

import json
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from lodgestar.quality.checks import ForeignKey

DATASET_FOREIGN_KEYS = (
    ForeignKey("transactions", "property_id", "properties", "property_id"),
    ForeignKey("transactions", "product_id", "products", "product_id"),
)
DATA_CARD_TEMPLATE = """# Gift shop sales

One row per item sold in the gift shops of a hotel chain. Each subfolder is a table of Parquet files;
`schema.json` lists their columns, types, keys and references.

| Table | Rows | Content |
|---|---|---|
| properties | {properties} | The hotels that have a gift shop |
| products | {products} | The product catalogue with list prices, in dollars |
| transactions | {transactions} | The items sold; revenue is `sale_amount` times `quantity` |

## Time period

{period}

## Privacy safeguards

- There is no customer, employee, card or time of day in the data.
- `transaction_id` numbers the rows in an order that follows from their published values alone. It tells
  nothing about the tills' own ids, nor which items shared a receipt.
- {checked} checked for personal data before publication.

## Limitations

- Returned and refused payments are included; see `payment_status`. Receipts that a till sent twice count twice.
- Items without a known time, shop, hotel or product are missing. So are {outside_calendar} items with
  implausible dates, and {skipped} whose hotel or product is not published.
- Tills record product names. Where products share a name, all sales go to the one with the highest id.
- Missing prices appear as 0, missing quantities as 1, and missing payment details as `Unknown`.
"""


def render_schema_json(tables: Mapping[str, DataFrame]) -> str:
    """Render each table's columns, types, primary key (the first column) and foreign keys as JSON."""
    table_schemas = {
        name: {
            "columns": dict(df.dtypes),
            "key": df.columns[0],
            "references": {
                fk.child_column: f"{fk.parent_table}.{fk.parent_column}"
                for fk in DATASET_FOREIGN_KEYS
                if fk.child_table == name
            },
        }
        for name, df in tables.items()
    }
    return json.dumps(table_schemas, indent=2)


def render_data_card(
    counts: Mapping[str, int],
    start_date: date | None,
    end_date: date | None,
    values_scanned: bool,
) -> str:
    """Render the dataset's data card as Markdown."""
    period = (
        f"{start_date} to {end_date}" if start_date else "No sales are published yet."
    )
    scan_scope = (
        "Column names and text values were" if values_scanned else "Column names were"
    )
    return DATA_CARD_TEMPLATE.format(**counts, period=period, checked=scan_scope)
