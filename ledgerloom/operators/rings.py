"""Connected groups of customers linked by shared contact details.

The link graph is bipartite: customers on one side, contact keys (phone
digits, normalized email) on the other.  Only keys held by at least two
customers are kept, so the graph contains only real links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import digits_only
from ledgerloom.operators.components import connected_components


def contact_edges(customers: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """Distinct (customer_id, contact key) pairs of shareable contact details."""
    phone = digits_only("phone")
    email = F.lower(F.trim(F.col("email")))
    phone_key = F.when(F.length(phone) >= min_phone_digits, F.concat(F.lit("p:"), phone))
    email_key = F.when(F.col("email").contains("@"), F.concat(F.lit("e:"), email))
    edges = customers.select(
        "customer_id", F.explode(F.array(phone_key, email_key)).alias("contact")
    ).where(F.col("contact").isNotNull()).distinct()
    shared = edges.groupBy("contact").agg(F.count(F.lit(1)).alias("_holders")).where("_holders > 1")
    return edges.join(shared.select("contact"), "contact", "left_semi")


def connected_rings(edges: DataFrame) -> DataFrame:
    """(customer_id, ring_id, ring_size) for components of two or more customers.

    ``ring_id`` is the smallest customer_id of the component.  Every holder of
    a contact is linked with the smallest one, which connects the same
    customers as links between all of them.
    """
    lowest = edges.groupBy("contact").agg(F.min("customer_id").alias("lowest"))
    links = edges.join(lowest, "contact").select("customer_id", "lowest")
    labels = connected_components(links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("ring_id"), "ring_size")
