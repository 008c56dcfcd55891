"""Customer reconciliation between the two source systems, and identity resolution of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import exprs
from siltworks.functions.text import normalize_text
from siltworks.operators.graphs import connected_components
from siltworks.operators.joins import lookup_join
from siltworks.retail import CUSTOMER, CUSTOMER_FEED
from siltworks.sources.extracts import Extracts


def normalize_contacts(customers: DataFrame) -> DataFrame:
    """Return one normalized ``contact`` row for each valid customer email and phone number.

    Phone numbers that are too short or end in seven zeros are dropped as placeholders. Emails
    contain an ``@`` and phone numbers never do, so the two types cannot collide.
    """
    normalized = customers.selectExpr(
        "customer_id",
        f"{normalize_text('email_address')} AS email",
        "regexp_replace(phone, '[^0-9]+', '') AS digits",
    )
    email_sql = "IF(contains(email, '@'), email, NULL)"
    phone_sql = (
        "IF(length(digits) >= 7 AND NOT endswith(digits, '0000000'), digits, NULL)"
    )
    contacts = normalized.selectExpr(
        "customer_id", f"explode(array({email_sql}, {phone_sql})) AS contact"
    )
    return contacts.filter("contact IS NOT NULL")


def build_identity_clusters(customer_ids: DataFrame, contacts: DataFrame) -> DataFrame:
    """Cluster customers by shared contacts, labelling each with its cluster's minimum ID and size.

    Each customer is linked only to the lowest customer ID sharing a contact, which gives the same
    connected components as linking all pairs.
    """
    contact_stats = contacts.groupBy("contact").agg(
        *exprs("min(customer_id) AS holder", "count(*) AS uses")
    )
    edges = lookup_join(contacts, contact_stats.filter("uses > 1"), "contact", "inner")
    non_root_nodes = connected_components(edges.select("customer_id", "holder"))
    cluster_sizes = non_root_nodes.groupBy(*exprs("component AS cluster_id")).agg(
        *exprs("count(*) + 1 AS size")
    )
    members = lookup_join(
        customer_ids, non_root_nodes, {"customer_id": "node"}
    ).selectExpr("customer_id", "coalesce(component, customer_id) AS cluster_id")
    return lookup_join(members, cluster_sizes, "cluster_id").selectExpr(
        "customer_id", "cluster_id", "coalesce(size, 1) AS cluster_size"
    )


def compare_emails(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per customer in either source, with both emails and the comparison outcome."""
    latest_feed = (
        feed.filter(r"trim(customer_id) RLIKE r'\A[0-9]{1,18}\z'")
        .groupBy(*exprs("CAST(trim(customer_id) AS bigint) AS customer_id"))
        .agg(
            *exprs(
                "max_by(email_address, struct(batch_ts, record_id)) AS email_address"
            )
        )
    )

    def select_emails(df: DataFrame, system: str) -> DataFrame:
        email_sql = f"{normalize_text('email_address')} AS {system}_email"
        return df.selectExpr("customer_id", email_sql, f"true AS in_{system}")

    joined = select_emails(customers, "database").join(
        select_emails(latest_feed, "feed"), "customer_id", "full"
    )
    return joined.selectExpr(
        "customer_id",
        "database_email",
        "feed_email",
        """CASE WHEN in_feed IS NULL THEN 'database_only'
                WHEN in_database IS NULL THEN 'feed_only'
                WHEN database_email IS NULL OR feed_email IS NULL THEN 'email_missing'
                WHEN database_email = feed_email THEN 'same'
                ELSE 'different' END AS outcome""",
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by shared emails or phone numbers."""
    extracts = Extracts(spark, data_dir)
    customer_ids = extracts.batches(CUSTOMER).select("customer_id").distinct()
    return build_identity_clusters(
        customer_ids, normalize_contacts(extracts.current(CUSTOMER))
    )


def feed_customer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the database to find missing customers and mismatched emails."""
    extracts = Extracts(spark, data_dir)
    return compare_emails(extracts.current(CUSTOMER), extracts.batches(CUSTOMER_FEED))
