"""Checks for customer names and ids that do not map one-to-one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import calendar_day, fold_name, null_tokens
from orderloom.operators.components import connected_components
from orderloom.operators.dedup import dedup_by_priority
from orderloom.operators.similarity import find_match_candidates
from orderloom.operators.skew import lookup
from orderloom.reports.views import customer_sort_order, count_orders_by
from orderloom.workspace import materialize


def find_shared_company_names(orders: DataFrame) -> DataFrame:
    """Find names under which reports merge multiple customer ids, with each id's share of the name's orders."""
    counts = materialize(
        count_orders_by(
            orders.dropna(subset=["company_name", "customer_id"]),
            "company_name",
            "customer_id",
        )
    )
    totals = counts.groupBy("company_name").agg(
        F.count("*").alias("id_count"), F.sum("volume").alias("name_volume")
    )
    shared = lookup(
        counts, totals.where(F.col("id_count") > 1), ["company_name"], "inner"
    )
    return shared.select(
        *counts.columns,
        "id_count",
        (F.col("volume") / F.col("name_volume")).alias("share")
    )


def build_company_name_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per customer id. The current version has a null `valid_to`.

    Each day uses its most frequent name, so a minority spelling that day does not start a new version.
    """
    valid_orders = orders.dropna(subset=["customer_id", "company_name", "order_date"])
    counts = count_orders_by(
        valid_orders,
        "customer_id",
        calendar_day("order_date").alias("valid_from"),
        "company_name",
    )
    daily_names = dedup_by_priority(
        counts, ["customer_id", "valid_from"], customer_sort_order()
    )
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    lagged = daily_names.withColumn("before", F.lag("company_name").over(window))
    return lagged.where(~F.col("company_name").eqNullSafe(F.col("before"))).select(
        "customer_id",
        F.row_number().over(window).alias("version_no"),
        "company_name",
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
    )


def customer_identity_groups(orders: DataFrame) -> DataFrame:
    """Group customer ids into connected components, linking ids that share a name."""
    counts = materialize(
        count_orders_by(
            orders.where(F.col("customer_id").isNotNull()),
            "customer_id",
            "company_name",
        )
    )
    named = counts.where(F.col("company_name") != "")
    # Linking each id to the minimum id for its name yields the same components as linking all pairs.
    min_ids = named.groupBy("company_name").agg(F.min("customer_id").alias("hub"))
    edges = lookup(named, min_ids, ["company_name"], "inner").where(
        F.col("customer_id") != F.col("hub")
    )
    components = connected_components(
        edges.select("customer_id", "hub")
    ).withColumnRenamed("node", "customer_id")

    members = (
        counts.groupBy("customer_id")
        .agg(F.sum("volume").alias("volume"))
        .join(components, "customer_id", "left")
        .withColumn("component", F.coalesce("component", "customer_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("volume").alias("group_rows"),
    )
    return lookup(members, groups, ["component"], "inner").drop("component", "volume")


def match_ship_names(
    sheet: DataFrame, customers: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy match each ship name to the nearest customer within `max_distance` edits, ignoring case and padding.

    `nearest_count` is the number of customers tied at that distance. Ties resolve to the smallest id.
    """
    distinct_names = (
        sheet.select(null_tokens("ship_name").alias("ship_name")).dropna().distinct()
    )
    ship_names = materialize(distinct_names.withColumn("text", fold_name("ship_name")))
    ids_by_name = materialize(
        customers.groupBy(fold_name("company_name").alias("name"))
        .agg(F.count("*").alias("customers"), F.min("customer_id").alias("customer_id"))
        .where(F.col("name").isNotNull())
    )
    candidates = find_match_candidates(
        ship_names.select("text").dropna().distinct(),
        ids_by_name.select("name"),
        max_distance,
    )
    by_distance = (
        candidates.join(ids_by_name, "name")
        .groupBy("text", "distance")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.sum("customers").alias("nearest_count"),
        )
    )
    matched = ship_names.join(
        dedup_by_priority(by_distance, ["text"], ["distance"]), "text", "left"
    )
    return matched.select(
        "ship_name", "customer_id", "distance", "nearest_count"
    ).fillna({"nearest_count": 0})
