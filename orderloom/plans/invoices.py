"""Billing jobs over nested invoice records."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.pricing import TAX_RATE
from orderloom.plans import definitions as sql
from orderloom.reports import invoices
from orderloom.sources.files import write_table
from orderloom.sources.tables import read_lines, read_orders, read_table

_INVOICE_MONTH = sql.month(
    r"""if(regexp_full_match(invoice.invoice_date, '\d\d/\d\d/\d\d\d\d') AND invoice.invoice_date NOT LIKE '%0000',
           try_strptime(invoice.invoice_date, '%d/%m/%Y'), NULL)"""
)


def _taxes_sql(amount: str) -> str:
    unrounded_tax = f"(0.175::DOUBLE * ({amount}))"
    return f"(floor({unrounded_tax}) + CAST({unrounded_tax} - floor({unrounded_tax}) >= 0.5 AS INT))"


def billing_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write nested invoice records built from the flat orders and lines, and return them flattened."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    records = invoices.build_records(
        read_lines(spark, data_dir), read_orders(spark, data_dir), profiles
    )
    return invoices.flatten_records(
        write_table(records, "billing-records", output_dir, overwrite)
    )


BILLING_RECORDS_SQL = f"""
SELECT CAST(order_id AS VARCHAR) AS invoice_id, strftime(order_date, '%d/%m/%Y') AS invoice_date,
       full_name AS client_name, {_taxes_sql("o.total_price")} AS taxes,
       CAST(product_id AS VARCHAR) AS product_id, l.num_units AS quantity, unit_price
FROM {sql.ORDER_LINES_JOIN} LEFT JOIN customer_profiles USING (customer_id)
"""


def billing_revenue_and_taxes(
    spark: SparkSession, data_dir: str, tax_rate: float = TAX_RATE
) -> DataFrame:
    """Compute revenue and taxes for each billing record."""
    return invoices.compute_revenue_and_taxes(
        read_table(spark, data_dir, "billing_orders"), tax_rate
    )


BILLING_REVENUE_AND_TAXES_SQL = f"""
SELECT record_id, invoice.invoice_id, invoice.client_name, product.product_id,
       product.quantity * product.unit_price AS revenue, {_taxes_sql("revenue")} AS taxes
FROM billing_orders
"""


def billed_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed units and revenue by product."""
    return invoices.compute_revenue_by_product(
        read_table(spark, data_dir, "billing_orders")
    )


BILLED_REVENUE_BY_PRODUCT_SQL = f"""
SELECT product.product_id, CAST(coalesce(sum(product.quantity), 0) AS BIGINT) AS units,
       {sql.revenue("product.quantity * product.unit_price")} AS revenue
FROM billing_orders GROUP BY 1
"""


def billed_taxes_by_month(
    spark: SparkSession, data_dir: str, tax_rate: float = TAX_RATE
) -> DataFrame:
    """Sum charged and credited taxes by invoice month, for tax filing."""
    return invoices.compute_taxes_by_month(
        read_table(spark, data_dir, "billing_orders"), tax_rate
    )


BILLED_TAXES_BY_MONTH_SQL = f"""
SELECT {_INVOICE_MONTH} AS invoice_month, sum(greatest(taxes, 0)) AS charged, sum(least(taxes, 0)) AS credited
FROM (SELECT invoice, {_taxes_sql("product.quantity * product.unit_price")} AS taxes FROM billing_orders) GROUP BY 1
"""


def invoice_tax_audit(
    spark: SparkSession, data_dir: str, tax_rate: float = TAX_RATE
) -> DataFrame:
    """Aggregate billing records by invoice, and reconcile stated taxes against computed taxes."""
    return invoices.audit_taxes(read_table(spark, data_dir, "billing_orders"), tax_rate)


INVOICE_TAX_AUDIT_SQL = f"""
SELECT invoice.invoice_id, count(*) AS records, {sql.revenue("product.quantity * product.unit_price")} AS revenue,
       {_taxes_sql("revenue")} AS computed_taxes, max(invoice.taxes) AS stated_taxes,
       CASE WHEN stated_taxes IS NULL THEN 'unstated' WHEN count(DISTINCT invoice.taxes) > 1 THEN 'conflict'
            WHEN abs(stated_taxes - computed_taxes) > 1 THEN 'differs' ELSE 'ok' END AS status
FROM billing_orders WHERE invoice.invoice_id IS NOT NULL GROUP BY 1
"""


def client_statements(
    spark: SparkSession, data_dir: str, tax_rate: float = TAX_RATE
) -> DataFrame:
    """Build monthly statements per client from invoices with ``dd/MM/yyyy`` date strings."""
    return invoices.build_client_statements(
        read_table(spark, data_dir, "billing_orders"), tax_rate
    )


CLIENT_STATEMENTS_SQL = f"""
SELECT invoice.client_name, {_INVOICE_MONTH} AS invoice_month, count(*) AS records,
       count(DISTINCT invoice.invoice_id) AS invoices, {sql.revenue("amount")} AS revenue,
       sum({_taxes_sql("amount")}) AS taxes
FROM (SELECT invoice, coalesce(product.quantity * product.unit_price, 0) AS amount FROM billing_orders) GROUP BY 1, 2
"""
