"""Pricing jobs: the price sheet, its intermediate calculations and its aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import round_half_away, round_to_cents
from orderloom.functions.pricing import CURRENT_TARIFF, TAX_RATE, Tariff
from orderloom.operators.skew import skew_join
from orderloom.plans import definitions as sql
from orderloom.reports import pricing
from orderloom.schemas import ORDER_HEADERS, ORDER_LINES
from orderloom.sources.delivered import read_delivered
from orderloom.sources.tables import read_lines


def priced_delivered_lines(
    spark: SparkSession, path: str, tax_rate: float = TAX_RATE
) -> DataFrame:
    """Build the price sheet from delivered order line files."""
    return pricing.price_sheet(
        read_delivered(spark, path, ORDER_LINES), Tariff(tax_rate=tax_rate)
    )


def selected_price_sheet(
    spark: SparkSession,
    lines_path: str,
    orders_path: str,
    unit_limit: int = pricing.UNIT_LIMIT,
    ship_days: Sequence[int] = pricing.SHIP_DAYS,
) -> DataFrame:
    """Build the price sheet for the delivered lines included in filtered city revenue, with each order's ``City``."""
    lines = read_delivered(spark, lines_path, ORDER_LINES)
    sheet = pricing.price_sheet(
        lines.filter(pricing.is_bulk(unit_limit) & pricing.ships_on(ship_days))
    )
    cities = (
        read_delivered(spark, orders_path, ORDER_HEADERS)
        .select("order_id", "city")
        .toDF("OrderId", "City")
    )
    return skew_join(sheet, cities, ["OrderId"])


def priced_lines(
    spark: SparkSession, data_dir: str, tax_rate: float = TAX_RATE
) -> DataFrame:
    """Build the price sheet: every order line with its discount and total bill."""
    return pricing.price_sheet(read_lines(spark, data_dir), Tariff(tax_rate=tax_rate))


PRICED_LINES_SQL = f"""
SELECT order_id AS OrderId, unit_price AS "Unit price", num_units AS NumUnits,
       {sql.cents(sql.to_decimal("total_price"))} AS TotalPrice,
       CAST(order_line AS VARCHAR) AS OrderLine, CAST(day(ship_date) AS INT) AS ShipDayOfMonth,
       {sql.promo_rate("total_price")} AS Promo,
       {sql.promo_rate("total_price")} * total_price AS PromoAmount,
       {sql.bill("total_price")} AS TotalBill
FROM order_lines
"""


def line_discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount band and rate for each order line."""
    price = F.col("total_price")
    return read_lines(spark, data_dir).select(
        "order_line",
        price,
        CURRENT_TARIFF.band_name(price).alias("band"),
        CURRENT_TARIFF.promo_rate(price).alias("promo"),
    )


_DISCOUNT_BAND_SQL = """CASE WHEN total_price < 20 THEN 'under_20' WHEN total_price <= 200 THEN '20_to_200'
            WHEN total_price < 600 THEN '200_to_600' WHEN total_price >= 600 THEN 'from_600' ELSE 'unpriced' END"""

LINE_DISCOUNT_BANDS_SQL = f"""
SELECT order_line, total_price, {_DISCOUNT_BAND_SQL} AS band, {sql.promo_rate("total_price")} AS promo FROM order_lines
"""


def line_charges(
    spark: SparkSession, data_dir: str, tax_rate: float = TAX_RATE
) -> DataFrame:
    """Return each line's total bill with its unrounded discount and tax."""
    price = F.col("total_price")
    tariff = Tariff(tax_rate=tax_rate)
    return read_lines(spark, data_dir).select(
        "order_line",
        price,
        tariff.promo_amount(price).alias("promo_amount"),
        tariff.tax(price).alias("tax"),
        tariff.bill(price).alias("total_bill"),
    )


LINE_CHARGES_SQL = f"""
SELECT order_line, total_price, {sql.promo_rate("total_price")} * total_price AS promo_amount,
       total_price * 0.175::DOUBLE AS tax, {sql.bill("total_price")} AS total_bill
FROM order_lines
"""


def rounded_line_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each line's price to cents and to whole currency units, rounding half away from zero."""
    price = F.col("total_price")
    return read_lines(spark, data_dir).select(
        "order_line",
        price,
        round_to_cents(price).alias("in_cents"),
        round_half_away(price).alias("in_units"),
    )


ROUNDED_LINE_PRICES_SQL = f"""
SELECT order_line, total_price, {sql.cents(sql.to_decimal("total_price"))} AS in_cents, round(total_price) AS in_units
FROM order_lines
"""


def billing_by_month_and_band(
    spark: SparkSession, data_dir: str, tax_rate: float = TAX_RATE
) -> DataFrame:
    """Aggregate revenue, discounts, tax and billed amounts by billing month and discount band."""
    return pricing.summarize_by_month_and_band(
        read_lines(spark, data_dir), Tariff(tax_rate=tax_rate)
    )


BILLING_BY_MONTH_AND_BAND_SQL = f"""
SELECT {sql.month("bill_date")} AS bill_month, {_DISCOUNT_BAND_SQL} AS band, count(*) AS line_count,
       {sql.cents(f"sum({sql.to_decimal('total_price')})")} AS revenue,
       sum({sql.promo_rate("total_price")} * total_price) AS promo_amount,
       sum(total_price * 0.175::DOUBLE) AS tax,
       sum({sql.bill("total_price")}) AS total_bill
FROM order_lines GROUP BY 1, 2
"""


def pricing_what_if(
    spark: SparkSession,
    data_dir: str,
    scenarios: Sequence[Tariff] = pricing.WHAT_IF_TARIFFS,
) -> DataFrame:
    """Reprice all lines under alternative discount schemes and tax rates to estimate the cost of a change."""
    return pricing.compare_tariff_scenarios(read_lines(spark, data_dir), scenarios)


PRICING_WHAT_IF_SQL = f"""
WITH rated AS (
    SELECT scheme, tax_per_mille, total_price AS p,
           CASE WHEN scheme = 'current' THEN {sql.promo_rate("p")}
                WHEN p < 20 THEN 0 WHEN p < 600 THEN 0.05 ELSE 0.07 END AS rate,
           round(p - rate * p + p * (tax_per_mille / 1000)) AS bill
    FROM (VALUES ('current', 175), ('current', 200), ('rising', 175), ('rising', 200)) s(scheme, tax_per_mille)
    LEFT JOIN order_lines ON total_price IS NOT NULL
)
SELECT scheme, tax_per_mille, sum(bill) AS total_bill, sum(rate * p) AS promo_amount,
       count(*) FILTER (bill <> {sql.bill("p")}) AS changed_lines
FROM rated GROUP BY 1, 2
"""
