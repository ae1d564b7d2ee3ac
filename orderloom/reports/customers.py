"""Customer reports: campaign acquisition, customer value, cohort retention and household resolution."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import date_literal, month_index, month_start
from orderloom.functions.money import rounded_total, sum_ticks
from orderloom.operators.components import connected_components
from orderloom.operators.quantiles import exact_quantiles
from orderloom.operators.skew import lookup_join
from orderloom.workspace import checkpoint_reliably

# Contact fields used as match keys when grouping accounts into households.
HOUSEHOLD_KEYS = ("email", "phone")


def filter_customer_orders(orders: DataFrame) -> DataFrame:
    """Return order rows with a non-null customer ID and order date."""
    return orders.filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )


def with_recency(customers: DataFrame) -> DataFrame:
    """Add ``recency_days``, the days from each customer's ``last_order`` to the latest order date overall."""
    max_order_date = customers.agg(F.max("last_order")).first()[0]
    return customers.withColumn(
        "recency_days", F.datediff(date_literal(max_order_date), "last_order")
    )


def compute_campaign_performance(orders: DataFrame) -> DataFrame:
    """Compute order row count, revenue, distinct customers and new customers per campaign.

    New customers are attributed to the campaign of their earliest order. Ties are broken by the
    smallest order ID, then campaign ID.
    """
    customer_totals = orders.groupBy("campaign_id", "customer_id").agg(
        F.count("*").alias("order_rows"), sum_ticks(F.col("total_price")).alias("ticks")
    )
    nulls_last_key = F.struct(
        "order_date",
        F.isnull("order_id"),
        "order_id",
        F.isnull("campaign_id"),
        "campaign_id",
    )
    acquisitions = (
        filter_customer_orders(orders)
        .groupBy("customer_id")
        .agg(F.min(nulls_last_key).alias("first_order"))
        .select("first_order.campaign_id", F.lit(True).alias("won"))
    )
    return (
        customer_totals.unionByName(acquisitions, allowMissingColumns=True)
        .groupBy("campaign_id")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            rounded_total(F.sum("ticks")).alias("revenue"),
            F.count("customer_id").alias("customers"),
            F.count("won").alias("new_customers"),
        )
    )


def compute_customer_value(orders: DataFrame) -> DataFrame:
    """Compute order row count, spend, recency, longest gap between orders and spend quintile per customer.

    Customers with equal spend share a quintile. Using four exact boundaries avoids a global ranking.
    """
    # Pre-aggregate to one row per customer and day to bound window partition size, even for resellers.
    daily_totals = (
        filter_customer_orders(orders)
        .groupBy("customer_id", "order_date")
        .agg(
            F.count("*").alias("order_rows"),
            sum_ticks(F.col("total_price")).alias("ticks"),
        )
    )
    prev_order_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    customers = checkpoint_reliably(
        daily_totals.withColumn("gap", F.datediff("order_date", prev_order_date))
        .groupBy("customer_id")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            rounded_total(F.sum("ticks")).alias("spend"),
            F.max("order_date").alias("last_order"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    boundaries = exact_quantiles(
        customers, [], "spend", {f"cut_{k}": Fraction(k, 5) for k in range(1, 5)}
    ).first()
    quintile = sum(
        ((F.col("spend") > F.lit(boundary)).cast("int") for boundary in boundaries),
        F.lit(1),
    )
    return with_recency(customers).select(
        "customer_id",
        "order_rows",
        "spend",
        "recency_days",
        "longest_gap_days",
        quintile.alias("spend_fifth"),
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute retention for each monthly cohort by calendar months since the first order."""
    # collect_set is safe here: it holds at most one entry per month and is partially aggregated map-side.
    order_months = F.collect_set(month_start("order_date")).alias("months")
    customer_months = (
        filter_customer_orders(orders).groupBy("customer_id").agg(order_months)
    )
    cohort_counts = (
        customer_months.withColumn("cohort_month", F.array_min("months"))
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    cohorts = cohort_counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts.withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def resolve_households(
    profiles: DataFrame, match_keys: Sequence[str] = HOUSEHOLD_KEYS
) -> DataFrame:
    """Group profiles into households using connected components over shared contact details.

    The household ID is the smallest customer ID in the component. Contact values are trimmed and
    lowercased before matching. Profiles sharing a value link only to the smallest ID among them, so
    the edge count stays linear rather than quadratic for common values such as an office phone.
    """
    contact_structs = (
        F.struct(
            F.lit(key).alias("kind"),
            F.lower(F.trim(F.try_element_at("contact", F.lit(key)))).alias("detail"),
        )
        for key in match_keys
    )
    contacts = profiles.select(
        "customer_id", F.inline(F.array(*contact_structs))
    ).filter(F.col("detail") != "")
    shared_contacts = (
        contacts.groupBy("kind", "detail")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup_join(contacts, shared_contacts, ["kind", "detail"]).select(
        "customer_id", "first_holder"
    )

    components = connected_components(edges)
    sizes = components.groupBy("root").agg((F.count("*") + 1).alias("size"))
    members = lookup_join(components, sizes, ["root"]).unionByName(
        sizes.withColumn("node", F.col("root"))
    )
    return profiles.join(
        members.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("root", "customer_id").alias("household_id"),
        F.coalesce("size", F.lit(1)).alias("household_size"),
    )
