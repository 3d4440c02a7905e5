"""Identity resolution for customer accounts that likely belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import ascii_digits, ascii_lower, full_name
from starload.operators.components import connected_components
from starload.operators.joins import lookup
from starload.operators.matching import find_near_duplicates
from starload.sources.extracts import Extracts
from starload.sources.folders import resolve_output_folder
from starload.sources.stored import publish


def customer_name_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts in the same city whose ASCII-lowercased names are within edit distance 1."""
    required_cols = ["first_name", "last_name", "city", "country"]
    customers = Extracts(spark, source_dir).customers(*required_cols)
    valid_customers = customers.filter(
        F.least(*[F.zeroifnull(F.length(name)) for name in required_cols]) > 0
    )
    normalised = valid_customers.withColumn("name", ascii_lower(full_name()))
    matches = find_near_duplicates(
        normalised, "customer_id", "name", block=["country", "city"]
    )
    return matches.toDF("customer_a", "customer_b", "distance")


def customer_identity_clusters(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Assign and publish one master id per cluster of accounts transitively linked by email or phone number.

    Emails are trimmed and ASCII-lowercased before matching; phone numbers are matched on their digits only.
    """
    source = Extracts(spark, source_dir)
    contact = F.posexplode(
        F.array(ascii_lower(F.trim("email")), ascii_digits("phone"))
    ).alias("kind", "value")
    contacts = (
        source.read("customer_extracts")
        .select("customer_id", contact)
        .filter(F.col("value") != "")
        .distinct()
    )
    # Link all customers sharing a contact to the smallest id among them, so each needs only one edge.
    contact_stats = contacts.groupBy("kind", "value").agg(
        F.min("customer_id").alias("first"), F.count("*").alias("holders")
    )
    edges = lookup(
        contacts, contact_stats.filter(F.col("holders") > 1), ["kind", "value"]
    ).select("customer_id", "first")

    clusters = connected_components(edges).withColumnRenamed("node", "customer_id")
    customer_masters = (
        source.customers()
        .join(clusters, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("component", "customer_id").alias("master_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )
    return publish(
        customer_masters, resolve_output_folder(spark, target_dir), "customer_masters"
    )
