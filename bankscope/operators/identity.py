"""Customer contact keys and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankscope.functions.components import connected_components
from bankscope.functions.contacts import normalized_email

# Turkish letters folded to ASCII in contact addresses, in order:
# dotless i, s-cedilla, g-breve, c-cedilla, o-umlaut, u-umlaut; then the
# combining dot above (U+0307), which lower-casing the dotted capital I leaves behind, is deleted.
TURKISH_FOLD_FROM = "ışğçöü̇"
TURKISH_FOLD_TO = "isgcou"


def derive_customer_emails(customers: DataFrame, domain: str = "example.com") -> DataFrame:
    """Each customer's standard address: lower-case ``first.last<id>@domain`` with Turkish letters folded."""
    raw = F.concat(F.col("first_name"), F.lit("."), F.col("last_name"),
                   F.col("customer_id").cast("string"), F.lit("@" + domain))
    return customers.select("customer_id", F.translate(F.lower(raw), TURKISH_FOLD_FROM,
                                                       TURKISH_FOLD_TO).alias("derived_email"))


DERIVE_CUSTOMER_EMAILS_SQL = """
SELECT customer_id,
       replace(translate(lower(first_name || '.' || last_name || CAST(customer_id AS VARCHAR) || '@example.com'),
                         'ışğçöü', 'isgcou'), chr(775), '') AS derived_email
FROM customers
"""


def _contact_edges(customers: DataFrame) -> DataFrame:
    """Edges (customer_id, hub) linking each holder of a shared contact key to the key's smallest id.

    A star per key instead of all pairs keeps the edge count linear even
    when one address or number is shared by very many customers.
    """
    email = normalized_email(F.col("email"))
    keys = (customers.where(F.col("email").isNotNull() & (email != F.lit("")))
            .select("customer_id", F.concat(F.lit("e:"), email).alias("_key"))
            .unionByName(customers.where(F.col("phone").isNotNull() & (F.col("phone") != F.lit("")))
                         .select("customer_id", F.concat(F.lit("p:"), F.col("phone")).alias("_key"))))
    hubs = keys.groupBy("_key").agg(F.min("customer_id").alias("hub"))
    return (keys.join(hubs, "_key", "inner").where(F.col("customer_id") != F.col("hub"))
            .select("customer_id", "hub").distinct())


def shared_contact_groups(customers: DataFrame) -> DataFrame:
    """Connected components of customers sharing an e-mail (case and outer white space ignored) or a phone.

    Chains of any length are followed to their end. Returns members of groups
    of two or more, with the group's smallest id.
    """
    labels = connected_components(_contact_edges(customers), "customer_id", "hub").select(
        F.col("id").alias("customer_id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label", "inner").where(F.col("group_size") >= 2)
            .select("customer_id", F.col("label").alias("group_id"), "group_size"))
