"""Entity resolution for duplicate customer accounts whose IDs are not marked as duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import extract_digits
from quayside.operators.components import connected_components
from quayside.operators.joins import join_aggregate
from quayside.storage.scratch import materialize

MIN_PHONE_DIGITS = 10


def build_account_edges(accounts: DataFrame) -> DataFrame:
    """Build edges that connect accounts with the same email or phone.

    Each account links to the smallest ID with that contact rather than to every other account, so
    a placeholder shared by millions of accounts produces only one edge per account.
    """
    email = F.lower(F.trim("email"))
    phone = extract_digits("phone")
    valid_contacts = F.array(
        F.when(F.contains(email, F.lit("@")), email),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    contacts = accounts.select(
        "customerid", F.explode(valid_contacts).alias("contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customerid").alias("anchor"), F.max("customerid").alias("last"))
        .filter(F.col("anchor") != F.col("last"))
    )
    edges = join_aggregate(contacts, shared_contacts, "contact").select(
        "customerid", "anchor"
    )
    return edges.filter(F.col("customerid") != F.col("anchor"))


def duplicate_customer_clusters(raw_customers: DataFrame) -> DataFrame:
    """Return each account with the smallest customer ID and size of its connected component."""
    accounts = raw_customers.dropna(subset="customerid")
    nodes = materialize(
        connected_components(build_account_edges(accounts)), "components"
    )
    clusters = nodes.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    members = join_aggregate(nodes, clusters, "component").withColumnRenamed(
        "node", "customerid"
    )
    return (
        accounts.select("customerid")
        .distinct()
        .join(members, "customerid", "left")
        .select(
            "customerid",
            F.coalesce("cluster_id", "customerid").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )
