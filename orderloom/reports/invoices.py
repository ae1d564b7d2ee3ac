"""Build, aggregate and audit nested billing records.

Each record has an ``invoice`` struct and a ``product`` struct with its own copy of the invoice.
Reports read the top-level ``invoice``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import billing
from orderloom.functions.dates import month_start
from orderloom.functions.fields import parse_day_first
from orderloom.functions.money import rounded_total, to_ticks
from orderloom.functions.pricing import TAX_RATE
from orderloom.operators.skew import skew_join, find_skewed_keys, lookup_join


def build_records(
    lines: DataFrame, orders: DataFrame, profiles: DataFrame, tax_rate: float = TAX_RATE
) -> DataFrame:
    """Build one nested record per line and matching order row. The client name is null if no profile matches."""
    orders = orders.filter(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", "order_date", "total_price"
    )
    lines = lines.filter(F.col("order_id").isNotNull()).select(
        "order_id", "product_id", "num_units", "unit_price"
    )
    enriched_orders = lookup_join(
        orders, profiles.select("customer_id", "full_name"), ["customer_id"], "left"
    )
    stated_taxes = billing.taxes(F.col("total_price"), tax_rate)
    invoice = billing.invoice(
        F.col("order_id"), F.col("order_date"), F.col("full_name"), stated_taxes
    )
    invoices = enriched_orders.select("order_id", invoice.alias("invoice"))

    invoice_lines = skew_join(
        lines,
        invoices,
        ["order_id"],
        heavy=find_skewed_keys(["order_id"], lines, orders),
    )
    product = billing.detail(
        F.col("invoice"), F.col("product_id"), F.col("num_units"), F.col("unit_price")
    )
    return invoice_lines.select("invoice", product.alias("product"))


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten the nested invoice and product fields into top-level columns."""
    return records.select(
        "invoice.*", "product.product_id", "product.quantity", "product.unit_price"
    )


def compute_revenue_and_taxes(
    records: DataFrame, tax_rate: float = TAX_RATE
) -> DataFrame:
    """Compute revenue and taxes for each record, ignoring the taxes stated on the invoice."""
    return records.select(
        "record_id",
        "invoice.invoice_id",
        "invoice.client_name",
        "product.product_id",
        _record_revenue().alias("revenue"),
    ).withColumn("taxes", billing.taxes(F.col("revenue"), tax_rate))


def compute_revenue_by_product(records: DataFrame) -> DataFrame:
    """Sum units and revenue per billed product, net of credit notes."""
    units = F.coalesce(F.sum("product.quantity"), F.lit(0))
    return records.groupBy("product.product_id").agg(
        units.alias("units"), _sum_revenue()
    )


def compute_taxes_by_month(records: DataFrame, tax_rate: float = TAX_RATE) -> DataFrame:
    """Sum positive (``charged``) and negative (``credited``) taxes per invoice month."""
    taxes = billing.taxes(_record_revenue(), tax_rate)
    zero = F.lit(0.0)
    return records.groupBy(_invoice_month()).agg(
        F.sum(F.greatest(taxes, zero)).alias("charged"),
        F.sum(F.least(taxes, zero)).alias("credited"),
    )


def audit_taxes(
    records: DataFrame, tax_rate: float = TAX_RATE, tolerance: float = 1.0
) -> DataFrame:
    """Reconcile each invoice's stated taxes with the taxes computed from its revenue.

    ``status`` is 'unstated' if no record states taxes, 'conflict' if records state different amounts,
    'differs' if stated and computed taxes differ by more than ``tolerance``, and 'ok' otherwise.
    """
    stated = F.col("stated_taxes")
    computed = F.col("computed_taxes")
    invoices = (
        records.filter(F.col("invoice.invoice_id").isNotNull())
        .groupBy("invoice.invoice_id")
        .agg(
            F.count("*").alias("records"),
            _sum_revenue(),
            F.max("invoice.taxes").alias("stated_taxes"),
            F.min("invoice.taxes").alias("least_stated"),
        )
        .withColumn("computed_taxes", billing.taxes(F.col("revenue"), tax_rate))
    )
    status = (
        F.when(stated.isNull(), "unstated")
        .when(F.col("least_stated") != stated, "conflict")
        .when(F.abs(stated - computed) > tolerance, "differs")
        .otherwise("ok")
    )
    return invoices.select(
        "invoice_id", "records", "revenue", computed, stated, status.alias("status")
    )


def build_client_statements(
    records: DataFrame, tax_rate: float = TAX_RATE
) -> DataFrame:
    """Aggregate record count, invoice count, revenue and taxes per client and month.

    Records with an unparsable invoice date are grouped under a null month.
    """
    return records.groupBy("invoice.client_name", _invoice_month()).agg(
        F.count("*").alias("records"),
        F.count_distinct("invoice.invoice_id").alias("invoices"),
        _sum_revenue(),
        F.coalesce(F.sum(billing.taxes(_record_revenue(), tax_rate)), F.lit(0.0)).alias(
            "taxes"
        ),
    )


def _invoice_month() -> Column:
    return month_start(parse_day_first(F.col("invoice.invoice_date"))).alias(
        "invoice_month"
    )


def _record_revenue() -> Column:
    return billing.revenue(F.col("product.quantity"), F.col("product.unit_price"))


def _sum_revenue() -> Column:
    revenue_ticks = billing.revenue(
        F.col("product.quantity"), to_ticks(F.col("product.unit_price"))
    )
    return rounded_total(F.coalesce(F.sum(revenue_ticks), F.lit(0.0))).alias("revenue")
