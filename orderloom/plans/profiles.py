"""Jobs over the name, array and map columns of the customer profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import nested
from orderloom.functions.text import prefix_with_label, suffix
from orderloom.sources.tables import read_table


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_profiles")


def name_suffixes(
    spark: SparkSession, data_dir: str, starts: Sequence[int] = (3, 4)
) -> DataFrame:
    """Return each name without its first n characters, as one ``from_<n>`` column per n in ``starts``."""
    suffix_cols = (
        suffix(F.col("full_name"), start).alias(f"from_{start}") for start in starts
    )
    return _read_profiles(spark, data_dir).select("customer_id", *suffix_cols)


NAME_SUFFIXES_SQL = """
SELECT customer_id, substring(full_name, 4) AS from_3, substring(full_name, 5) AS from_4 FROM customer_profiles
"""


def tags_at(
    spark: SparkSession, data_dir: str, positions: Sequence[int] = (0, 5)
) -> DataFrame:
    """Return the tags at the given zero-based positions, or null where a position is out of bounds."""
    tag_cols = (
        F.get("tags", position).alias(f"tag_{position}") for position in positions
    )
    return _read_profiles(spark, data_dir).select("customer_id", *tag_cols)


TAGS_AT_SQL = (
    "SELECT customer_id, tags[1] AS tag_0, tags[6] AS tag_5 FROM customer_profiles"
)


def transformed_lists(
    spark: SparkSession, data_dir: str, ending: str = " mapped"
) -> DataFrame:
    """Return one row per array element, with ``ending`` appended to tags and pack sizes doubled."""
    profiles = _read_profiles(spark, data_dir)
    exploded_cols = {
        "tags": F.posexplode(nested.append_suffix(F.col("tags"), ending)).alias(
            "position", "text_value"
        ),
        "pack_sizes": F.posexplode(F.transform("pack_sizes", nested.doubled)).alias(
            "position", "number_value"
        ),
    }
    tags, pack_sizes = (
        profiles.select("customer_id", F.lit(name).alias("list_name"), elements)
        for name, elements in exploded_cols.items()
    )
    return tags.unionByName(pack_sizes, allowMissingColumns=True)


TRANSFORMED_LISTS_SQL = """
SELECT customer_id, 'tags' AS list_name, CAST(unnest(range(len(tags))) AS INT) AS position,
       unnest(tags) || ' mapped' AS text_value, CAST(NULL AS BIGINT) AS number_value
FROM customer_profiles
UNION ALL
SELECT customer_id, 'pack_sizes', CAST(unnest(range(len(pack_sizes))) AS INT), NULL,
       2 * CAST(unnest(pack_sizes) AS BIGINT)
FROM customer_profiles
"""


def matching_tags(spark: SparkSession, data_dir: str, tag: str = "gift") -> DataFrame:
    """Return each profile's tags that equal ``tag`` as a pipe-delimited string."""
    matched_tags = F.array_join(nested.filter_equal(F.col("tags"), tag), "|")
    return _read_profiles(spark, data_dir).select(
        "customer_id", matched_tags.alias("kept")
    )


MATCHING_TAGS_SQL = """
SELECT customer_id,
       if(tags IS NULL, NULL, coalesce(array_to_string([t FOR t IN tags IF t = 'gift'], '|'), '')) AS kept
FROM customer_profiles
"""


def tag_counts(spark: SparkSession, data_dir: str, tag: str = "gift") -> DataFrame:
    """Return each profile's total tag count and the number of tags equal to ``tag``."""
    match_count = nested.count_where(F.col("tags"), lambda item: item == tag)
    return _read_profiles(spark, data_dir).select(
        "customer_id",
        F.array_size("tags").alias("all_tags"),
        match_count.alias(f"{tag}_tags"),
    )


TAG_COUNTS_SQL = """
SELECT customer_id, CAST(len(tags) AS INT) AS all_tags, CAST(len([t FOR t IN tags IF t = 'gift']) AS INT) AS gift_tags
FROM customer_profiles
"""


def tag_entries(spark: SparkSession, data_dir: str, label: str = "Entry") -> DataFrame:
    """Return one row per tag, prefixed with ``label``, along with its zero-based position."""
    tags = _read_profiles(spark, data_dir).select(
        "customer_id", F.posexplode("tags").alias("position", "entry")
    )
    return tags.withColumn("entry", prefix_with_label(label, F.col("entry")))


TAG_ENTRIES_SQL = """
SELECT customer_id, CAST(unnest(range(len(tags))) AS INT) AS position, 'Entry ' || unnest(tags) AS entry
FROM customer_profiles
"""


def profile_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack name, age, active flag and account kind into a struct, and return its fields and string representation."""
    fields = [F.col(name) for name in ("full_name", "age", "is_active", "account_kind")]
    records = _read_profiles(spark, data_dir).withColumn(
        "record", nested.as_tuple(fields)
    )
    return records.select(
        "customer_id",
        "record.*",
        nested.format_tuple(F.col("record"), len(fields)).alias("printed"),
    )


PROFILE_TUPLES_SQL = """
SELECT customer_id, full_name AS item_1, age AS item_2, is_active AS item_3, account_kind AS item_4,
       '(' || coalesce(full_name, 'null') || ',' || coalesce(CAST(age AS VARCHAR), 'null') || ','
           || coalesce(CAST(is_active AS VARCHAR), 'null') || ',' || coalesce(account_kind, 'null') || ')' AS printed
FROM customer_profiles
"""


def contact_lookup(spark: SparkSession, data_dir: str, key: str = "email") -> DataFrame:
    """Look up ``key`` in each profile's contact map and flag whether the key exists."""
    return _read_profiles(spark, data_dir).select(
        "customer_id",
        F.try_element_at("contact", F.lit(key)).alias(key),
        nested.has_key(F.col("contact"), key).alias("has_key"),
    )


CONTACT_LOOKUP_SQL = """
SELECT customer_id, contact['email'] AS email, coalesce(map_contains(contact, 'email'), false) AS has_key
FROM customer_profiles
"""


def contact_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each profile's contact map into one row per key-value pair."""
    return _read_profiles(spark, data_dir).select(
        "customer_id", F.explode("contact").alias("entry_key", "entry_value")
    )


CONTACT_ENTRIES_SQL = """
SELECT customer_id, unnest(map_keys(contact)) AS entry_key, unnest(map_values(contact)) AS entry_value
FROM customer_profiles
"""


def customer_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each profile's ``places`` map into one row per place, with its zero-based position in stored order."""
    places = F.posexplode(nested.flatten_map_values(F.col("places"))).alias(
        "position", "place"
    )
    return _read_profiles(spark, data_dir).select("customer_id", places)


CUSTOMER_PLACES_SQL = """
SELECT customer_id, CAST(unnest(range(len(listed))) AS INT) AS position, unnest(listed) AS place
FROM (SELECT customer_id, flatten(map_values(places)) AS listed FROM customer_profiles)
"""
