"""Explicit schemas for the business tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def project_schema(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named columns."""
    return StructType([schema[name] for name in names])


# One product on one order. Field order matches the delivered order line files.
ORDER_LINES = record(
    order_line=LongType(),
    order_id=LongType(),
    product_id=LongType(),
    ship_date=DateType(),
    bill_date=DateType(),
    unit_price=DoubleType(),
    num_units=IntegerType(),
    total_price=DoubleType(),
)

# One order with its header-level totals. Field order matches the delivered order files.
ORDER_HEADERS = record(
    order_id=LongType(),
    customer_id=LongType(),
    campaign_id=LongType(),
    order_date=DateType(),
    city=StringType(),
    state=StringType(),
    zip_code=StringType(),
    payment_type=StringType(),
    total_price=DoubleType(),
    num_order_lines=IntegerType(),
    num_units=IntegerType(),
)

# One CDC event (upsert or delete) from the order system, followed by the order's full after-image.
ORDER_CHANGES = record(
    change_id=LongType(),
    order_id=LongType(),
    change_type=StringType(),
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    **{
        field.name: field.dataType
        for field in ORDER_HEADERS
        if field.name != "order_id"
    },
)

INVOICE = record(
    invoice_id=StringType(),
    invoice_date=StringType(),
    client_name=StringType(),
    taxes=DoubleType(),
)

BILLING_DETAIL = record(
    billing_schema=INVOICE,
    product_id=StringType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
)

BILLING_ORDERS = record(record_id=LongType(), invoice=INVOICE, product=BILLING_DETAIL)

CUSTOMER_PROFILES = record(
    customer_id=LongType(),
    full_name=StringType(),
    age=IntegerType(),
    is_active=BooleanType(),
    account_kind=StringType(),
    tags=ArrayType(StringType()),
    pack_sizes=ArrayType(IntegerType()),
    contact=MapType(StringType(), StringType()),
    places=MapType(StringType(), ArrayType(StringType())),
)

# One raw line of a delivered file, with its 1-based line number.
DELIVERED_LINES = record(
    file_name=StringType(), line_no=LongType(), raw_line=StringType()
)

NOTE_LINES = record(file_name=StringType(), line_no=LongType(), line_text=StringType())

# Running totals per city, persisted between updates. Revenue is stored unrounded, in ticks.
CITY_TOTALS = record(city=StringType(), line_count=LongType(), ticks=DoubleType())

TABLES = {
    "order_lines": ORDER_LINES,
    "order_headers": ORDER_HEADERS,
    "order_line_files": DELIVERED_LINES,
    "order_files": DELIVERED_LINES,
    "order_changes": ORDER_CHANGES,
    "billing_orders": BILLING_ORDERS,
    "customer_profiles": CUSTOMER_PROFILES,
    "note_lines": NOTE_LINES,
}
