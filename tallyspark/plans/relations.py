"""Who belongs together, and which dimension version was valid when: models that relink the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.components import connected_components
from tallyspark.plans.warehouse import Warehouse, warehouse


def customer_contact_groups(wh: Warehouse) -> DataFrame:
    """Group current customers who share an email or phone number, directly or through others.

    Each customer is linked to the first one with the same contact, never to all of them, so a number
    shared by very many customers costs one link each.
    """
    people = wh.customer_history.where("is_current").select("customer_id", "email", "phone")
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = people.select("customer_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.when(F.length(digits) >= 7, digits).alias("value")))).alias("contact")
    ).where("contact.value is not null")
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("b"))
    links = contacts.join(first, "contact").where("customer_id != b").select(F.col("customer_id").alias("a"), "b")
    labels = connected_components(links).withColumnRenamed("id", "customer_id")
    groups = people.join(labels, "customer_id", "left").select(
        "customer_id", F.coalesce("label", "customer_id").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def _versions(history: DataFrame, key: str, *attributes: str) -> DataFrame:
    """One row per key with all its versions, oldest first (at most one per batch)."""
    return history.groupBy(F.col(key).alias(f"sold_{key}")).agg(F.array_sort(F.collect_list(
        F.struct("effective_date", "version", *attributes))).alias(f"{key}_versions"))


def _valid_at(versions: str, time: str) -> Column:
    """The last version that began by ``time``, or the first one for an earlier time."""
    begun = F.filter(versions, lambda v: v["effective_date"] <= F.col(time))
    return F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at(F.col(versions), F.lit(1)))


def point_in_time_fact(wh: Warehouse) -> DataFrame:
    """Every loaded sale with the customer and product versions valid when it was sold.

    Sales that came before their customer or product are linked too; ``relinked`` marks each change
    against the fact. The histories join as one row per key, so no sale is paired with several versions.
    """
    fact = (
        wh.fact_sales.join(_versions(wh.customer_history, "customer_id"), "sold_customer_id", "left")
        .join(_versions(wh.product_history, "product_id", "cost_price"), "sold_product_id", "left")
        .withColumns({"_c": _valid_at("customer_id_versions", "sale_date"),
                      "_p": _valid_at("product_id_versions", "sale_date")})
    )
    links = {
        "customer_id": F.when(F.col("_c").isNotNull(), F.col("sold_customer_id")), "customer_version": F.col("_c.version"),
        "product_id": F.when(F.col("_p").isNotNull(), F.col("sold_product_id")), "product_version": F.col("_p.version"),
    }
    same = F.lit(True)
    for name, link in links.items():
        same = same & link.eqNullSafe(F.col(name))
    profit = F.col("net_amount") - F.col("quantity") * F.col("_p.cost_price")
    return fact.select("sale_id", *[link.alias(name) for name, link in links.items()],
                       profit.cast("decimal(20,2)").alias("gross_profit"), (~same).alias("relinked"))


def customer_contact_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_contact_groups(warehouse(spark, root))


def point_in_time_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return point_in_time_fact(warehouse(spark, root))
