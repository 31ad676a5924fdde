"""Identity resolution for customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup


def identity_groups(changes: DataFrame) -> DataFrame:
    """Group the customers in the silver records into connected components linked by shared email addresses.

    Any address containing an @ links all customers who have ever used it. Each is linked only to the smallest
    customer id, so an address shared by n accounts produces n edges instead of n squared. `group_id` is the smallest
    customer id in the group; an unlinked customer forms a singleton group.
    """
    customer_emails = (
        changes.filter(col("email").contains("@"))
        .select("email", "customer_id")
        .distinct()
    )
    email_stats = customer_emails.groupBy("email").agg(
        F.min("customer_id").alias("first"), count("*").alias("holders")
    )
    edges = lookup(
        customer_emails, email_stats.filter(col("holders") > 1), ["email"], "inner"
    ).select("customer_id", "first")

    non_root_members = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = lookup(non_root_members, group_sizes, ["group_id"]).unionByName(
        group_sizes.withColumn("customer_id", col("group_id"))
    )
    return (
        changes.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
