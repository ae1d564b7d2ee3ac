"""Nested invoice structs and their revenue and tax calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.money import round_half_ceiling
from orderloom.functions.pricing import TAX_RATE


def invoice(
    invoice_id: Column, invoice_date: Column, client_name: Column, stated_taxes: Column
) -> Column:
    """Build an invoice struct, with the id cast to string and the date formatted as ``dd/MM/yyyy``."""
    return F.struct(
        invoice_id.cast("string").alias("invoice_id"),
        F.date_format(invoice_date, "dd/MM/yyyy").alias("invoice_date"),
        client_name.alias("client_name"),
        stated_taxes.alias("taxes"),
    )


def detail(
    parent_invoice: Column, product_id: Column, quantity: Column, unit_price: Column
) -> Column:
    """Build a line item struct that embeds a copy of its parent invoice."""
    return F.struct(
        parent_invoice.alias("billing_schema"),
        product_id.cast("string").alias("product_id"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
    )


def revenue(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times unit price, unrounded."""
    return quantity * unit_price


def taxes(amount: Column, rate: float = TAX_RATE) -> Column:
    """Return ``amount * rate`` rounded to whole units. Ties round toward positive infinity, even on credit notes."""
    return round_half_ceiling(amount * rate)
