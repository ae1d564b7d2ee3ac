"""Forecasting daily order counts per state."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderloom.functions.dates import date_literal
from orderloom.workspace import checkpoint_reliably

# Lookback window (a whole number of weeks) before the forecast start, used to estimate the current level.
_WARMUP_DAYS = 56

# Prior strength: at this many orders, a state's own ratio and the company-wide ratio have equal weight.
_PRIOR_ORDERS = 5_000


def forecast_orders(orders: DataFrame, start: date, days: int) -> DataFrame:
    """Return ``forecast_orders`` and ``actual_orders`` per state and day, for ``days`` days from ``start``.

    The forecast is level * seasonal factor * weekday factor. The level comes from the last eight weeks, and the
    seasonal factor compares the same period in earlier years with its own lookback window. Each factor is shrunk
    towards the company-wide value, which stabilises small states. The forecast uses only data before ``start``.
    """
    if not 0 < days <= 365 - _WARMUP_DAYS:
        raise ValueError(f"days must lie between 1 and {365 - _WARMUP_DAYS}.")
    orders_in_range = orders.filter(F.col("order_date") < start + timedelta(days))
    daily = checkpoint_reliably(
        orders_in_range.groupBy("state", F.col("order_date").alias("day")).agg(
            F.count("*").alias("orders")
        )
    )
    history = daily.filter(F.col("day") < start)

    first_day = history.agg(F.min("day")).first()[0] or start - timedelta(1)
    period_aggs = _evidence(first_day, start, days)
    company_totals = history.agg(*period_aggs).first()
    observed_days = min(_WARMUP_DAYS, (start - first_day).days)
    level = (
        F.col("year")
        * _smoothed_ratio("lead_in", "year", company_totals, default=0)
        / observed_days
    )
    seasonal_factor = (
        _smoothed_ratio(
            "past_period", "past_lead_in", company_totals, default=days / _WARMUP_DAYS
        )
        * _WARMUP_DAYS
        / days
    )
    weekday_shares = F.array(
        *(
            _smoothed_ratio(f"weekday_{weekday}", "ever", company_totals, default=1 / 7)
            for weekday in range(7)
        )
    )
    forecast = (
        history.groupBy("state")
        .agg(*period_aggs)
        .withColumn(
            "day",
            F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(days - 1)))),
        )
        .withColumn(
            "forecast_orders",
            level * seasonal_factor * 7 * F.get(weekday_shares, F.weekday("day")),
        )
    )
    actual = daily.filter(F.col("day") >= start).toDF(
        "actual_state", "actual_day", "actual_orders"
    )
    join_condition = F.col("state").eqNullSafe(F.col("actual_state")) & (
        F.col("day") == F.col("actual_day")
    )
    return forecast.join(actual, join_condition, "left").select(
        "state",
        "day",
        F.coalesce("actual_orders", F.lit(0)).alias("actual_orders"),
        "forecast_orders",
    )


def _evidence(first_day: date, start: date, days: int) -> list[Column]:
    """Build aggregate expressions that sum the orders in each historical period used by the forecast."""
    day = F.col("day")
    # Find the anniversary of ``start`` whose lookback window or forecast period could contain this day.
    years_back = F.floor((F.datediff(F.lit(start), day) + days) / 365.25)
    anniversary = F.date_sub(F.lit(start), F.round(years_back * 365.25).cast("int"))
    is_comparable = (years_back > 0) & (
        F.date_sub(anniversary, _WARMUP_DAYS) >= date_literal(first_day)
    )
    offset = F.datediff(day, anniversary)
    period_filters = {
        "ever": F.lit(True),
        "year": day >= start - timedelta(364),
        "lead_in": day >= start - timedelta(_WARMUP_DAYS),
        "past_lead_in": is_comparable & offset.between(-_WARMUP_DAYS, -1),
        "past_period": is_comparable & offset.between(0, days - 1),
        **{f"weekday_{weekday}": F.weekday(day) == weekday for weekday in range(7)},
    }
    return [
        F.sum(F.when(condition, F.col("orders")).otherwise(0)).alias(name)
        for name, condition in period_filters.items()
    ]


def _smoothed_ratio(
    numerator: str, denominator: str, company_totals: Row, default: float
) -> Column:
    """Shrink a state's ratio of two period totals towards the company-wide ratio, or ``default`` if that is undefined."""
    prior = (
        company_totals[numerator] / company_totals[denominator]
        if company_totals[denominator]
        else default
    )
    return (F.col(numerator) + _PRIOR_ORDERS * prior) / (
        F.col(denominator) + _PRIOR_ORDERS
    )
