"""SQL fragments shared by the jobs' reference queries."""

ORDER_LINES_JOIN = "order_lines l JOIN order_headers o USING (order_id)"


def to_decimal(amount: str) -> str:
    """Return SQL that casts an amount to decimal so that sums are exact."""
    return f"CAST({amount} AS DECIMAL(30, 6))"


def cents(total: str) -> str:
    """Return SQL that rounds a decimal total to cents."""
    return f"CAST(round({total}, 2) AS DOUBLE)"


def revenue(amount: str) -> str:
    """Return a SQL aggregate that sums amounts exactly, treating nulls as 0, and rounds to cents."""
    return cents(f"coalesce(sum({to_decimal(amount)}), 0)")


def month(date_expr: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def promo_rate(price: str) -> str:
    """Return SQL for the discount rate on a price under the current pricing rules."""
    return f"CAST(CASE WHEN {price} < 20 THEN 0 WHEN {price} > 200 AND {price} < 600 THEN 0.05 ELSE 0.07 END AS DOUBLE)"


def bill(price: str) -> str:
    """Return SQL for the rounded billed amount, after discount and tax, under the current pricing rules."""
    return f"round({price} - {promo_rate(price)} * {price} + {price} * 0.175::DOUBLE)"


def parse_field(field_expr: str, dtype: str) -> str:
    """Return SQL that parses a raw field as ``dtype``, yielding null if it is empty or invalid."""
    if dtype == "string":
        return f"nullif({field_expr}, '')"
    patterns = {
        "double": r"[+-]?(\d+\.?\d*|\.\d+)",
        "date": r"([1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d",
    }
    pattern = patterns.get(dtype, r"[+-]?\d+")
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN TRY_CAST({field_expr} AS {dtype}) END"
