"""Identity resolution: cluster the customer records of both systems into one group per person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.customers.names import NAME_KEY, normalize_match_fields, has_full_name
from lodgestar.operators.components import connected_components
from lodgestar.operators.joins import salted_join
from lodgestar.session import spool

# Offset gift node ids beyond the 64-bit range so that hotel records sort first within a group.
GIFT_OFFSET = 10**20
NODE_TYPE = "decimal(21,0)"


def build_identity_groups(
    hotel_customers: DataFrame, gift_customers: DataFrame
) -> DataFrame:
    """Return one row per record, with its group's representative (lowest node id) and size.

    Records are linked if they share an email, or a name and state, and each group is a connected
    component. Records that share a match key are represented by their lowest node id, so the graph
    only needs an edge where a record connects an email representative to a name representative.
    """
    hotel = normalize_match_fields(
        hotel_customers.withColumn("node", F.col("id").cast(NODE_TYPE)), "node"
    )
    gift_node = F.expr(f"cast(doc_id + {GIFT_OFFSET} AS {NODE_TYPE})")
    gift = normalize_match_fields(gift_customers.withColumn("node", gift_node), "node")
    records = _with_min_linked_nodes(spool(hotel.unionByName(gift)))

    components = connected_components(records.select("by_email", "by_name")).toDF(
        "anchor", "component"
    )
    members = salted_join(
        records, components, "anchor", "left", spread_by="node"
    ).selectExpr("node", "coalesce(component, anchor) AS head")
    members = spool(members)
    group_sizes = members.groupBy("head").count().filter("count > 1")
    return salted_join(
        members, group_sizes, "head", "left", spread_by="node"
    ).selectExpr(
        *_decode_node_exprs("node", "source", "record_id"),
        *_decode_node_exprs("head", "group_source", "group_record_id"),
        "coalesce(count, 1) AS group_size",
    )


def _with_min_linked_nodes(records: DataFrame) -> DataFrame:
    """Return each node, the lowest node ids sharing its email and name, and the least of the three as ``anchor``."""
    linked = records
    for output_column, keys, has_key in (
        ("by_email", ["email"], F.isnotnull("email")),
        ("by_name", NAME_KEY, has_full_name()),
    ):
        key_stats = (
            records.filter(has_key)
            .groupBy(*keys)
            .agg(F.min("node").alias(output_column), F.count("*").alias("n"))
        )
        shared_keys = key_stats.filter("n > 1").drop("n")
        linked = salted_join(
            linked, shared_keys, keys, "left", spread_by="node", keys_from=records
        )
    return spool(
        linked.selectExpr(
            "node", "by_email", "by_name", "least(node, by_email, by_name) AS anchor"
        )
    )


def _decode_node_exprs(node_column: str, source_alias: str, id_alias: str) -> list[str]:
    is_gift = f"{node_column} > {GIFT_OFFSET // 2}"
    return [
        f"if({is_gift}, 'gift', 'hotel') AS {source_alias}",
        f"bigint({node_column} - if({is_gift}, {GIFT_OFFSET}, 0)) AS {id_alias}",
    ]
