"""A sales star schema in the warehouse: one fact row per order line, with customer and place dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderloom.operators.running import add_window_columns
from orderloom.operators.skew import find_skewed_keys, lookup_join
from orderloom.schemas import ORDER_HEADERS, project_schema, record
from orderloom.sources.batch_table import BatchTable
from orderloom.sources.catalog import (
    register_existing_tables,
    create_table,
    get_default_location,
    overwrite_table,
)
from orderloom.workspace import checkpoint_reliably, materialize_to_parquet

# Surrogate key of the unknown (all-null) dimension member, used for guests and for lines without an order.
UNKNOWN_KEY = 0

_LINE = ("order_line", "order_id", "product_id", "total_price")
_CUSTOMER_NATURAL_KEY = ("customer_id",)
_PLACE_NATURAL_KEY = ("state", "city", "zip_code")


class SalesMart:
    """Manages the ``<name>_facts``, ``<name>_customers`` and ``<name>_places`` tables.

    Surrogate keys are written to separate append-only mapping tables before anything references them.
    Keys are therefore stable across rebuilds, even interrupted ones, and are never reassigned to another member.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._name = name

    def rebuild(self, lines: DataFrame, orders: DataFrame, profiles: DataFrame) -> None:
        """Overwrite the fact table, updating the dimensions first to preserve referential integrity.

        Orders are deduplicated by keeping the greatest row by date, customer, state, city and zip code.
        """
        latest = orders.dropna(subset="order_id").groupBy("order_id")
        latest = latest.agg(
            F.max(
                F.struct("order_date", *_CUSTOMER_NATURAL_KEY, *_PLACE_NATURAL_KEY)
            ).alias("row")
        ).select("order_id", "row.*")
        natural_keys = F.struct(*_CUSTOMER_NATURAL_KEY).alias("customer"), F.struct(
            *_PLACE_NATURAL_KEY
        ).alias("place")
        staged = materialize_to_parquet(
            latest.select("order_id", "order_date", *natural_keys), "described-orders"
        )

        customers = self._keys(staged, "customer", _CUSTOMER_NATURAL_KEY)
        places = self._keys(staged, "place", _PLACE_NATURAL_KEY)
        accounts = profiles.select("customer_id", "account_kind")
        self._replace(
            "customers",
            customers.select("customer_key", "customer.*").join(
                accounts, "customer_id", "left"
            ),
        )
        self._replace("places", places.select("place_key", "place.*"))

        keyed_orders = _star_join(staged, customer=customers, place=places).drop(
            "customer", "place"
        )
        facts = lookup_join(lines.select(*_LINE), keyed_orders, ["order_id"], "left")
        self._replace("facts", facts.fillna(UNKNOWN_KEY, ["customer_key", "place_key"]))

    def read(self) -> DataFrame:
        """Return the facts joined to their dimensions, even if the tables were built in an earlier session."""
        register_existing_tables(self._spark)
        suffixes = ("facts", "customers", "places")
        facts, customers, places = (
            self._spark.table(f"{self._name}_{suffix}") for suffix in suffixes
        )
        return _star_join(facts, customer_key=customers, place_key=places).select(
            *_LINE,
            "order_date",
            "customer_key",
            *_CUSTOMER_NATURAL_KEY,
            "account_kind",
            "place_key",
            *_PLACE_NATURAL_KEY,
        )

    def _keys(
        self, orders: DataFrame, dim: str, natural_key_cols: Sequence[str]
    ) -> DataFrame:
        """Assign the next surrogate keys to new dimension members and return the full key mapping.

        Natural keys are stored as structs, which makes joins on them null-safe.
        """
        key_col = f"{dim}_key"
        schema = record(
            **{
                dim: project_schema(ORDER_HEADERS, *natural_key_cols),
                key_col: LongType(),
            }
        )
        key_map = BatchTable(
            self._spark,
            f"{get_default_location(self._spark, f'{self._name}_keys')}/{dim}",
            schema,
        )
        unknown = F.struct(
            *(F.lit(None).alias(name) for name in natural_key_cols)
        ).cast(schema[dim].dataType)
        key_map.add(
            0,
            self._spark.range(1, numPartitions=1).select(
                unknown.alias(dim), F.lit(UNKNOWN_KEY).alias(key_col)
            ),
        )

        existing = key_map.read()
        new_members = checkpoint_reliably(
            orders.select(dim)
            .distinct()
            .join(existing, dim, "anti")
            .withColumn("one", F.lit(1))
        )
        if not new_members.isEmpty():
            numbered = add_window_columns(new_members, [], [dim], sums=["one"])
            max_key = existing.agg(F.max(key_col)).first()[0]
            key_map.add(
                key_map.last_batch() + 1,
                numbered.withColumn(key_col, F.col("running_one") + max_key),
            )
        return key_map.read()

    def _replace(self, suffix: str, df: DataFrame) -> None:
        create_table(self._spark, f"{self._name}_{suffix}", df.schema.toNullable())
        overwrite_table(df, f"{self._name}_{suffix}")


def _star_join(df: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Join each dimension using its keyword as the join key. Skewed keys are detected on ``df`` before any join."""
    joined = df
    for join_key, dimension in dimensions.items():
        joined = lookup_join(
            joined, dimension, [join_key], heavy=find_skewed_keys([join_key], df)[0]
        )
    return joined
