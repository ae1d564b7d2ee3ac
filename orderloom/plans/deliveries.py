"""Jobs that validate delivered files, read either directly or from raw lines archived in a data directory."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans import definitions as sql
from orderloom.reports.deliveries import audit_files, enforce_schema
from orderloom.schemas import TABLES
from orderloom.sources.delivered import read_numbered_lines
from orderloom.sources.files import write_columnar
from orderloom.sources.tables import read_table
from orderloom.workspace import new_scratch_path

# Maps each delivery source to its target table.
SOURCES = {"order_line_files": "order_lines", "order_files": "order_headers"}


def file_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the header and row structure of each archived file."""
    return _audit_deliveries(_read_archived_deliveries(spark, data_dir))


def audit_delivered_files(
    spark: SparkSession, lines_path: str, orders_path: str
) -> DataFrame:
    """Audit the header and row structure of each delivered file before loading."""
    return _audit_deliveries(_read_delivered_files(spark, lines_path, orders_path))


FILE_DELIVERY_AUDIT_SQL = "UNION ALL".join(rf"""
    SELECT '{source}' AS source, file_name,
           bool_or(line_no = 1 AND string_split(lower(raw_line), chr(9)) = {TABLES[table].names}) AS header_ok,
           count(data) AS data_lines,
           count(*) FILTER (line_no <> 1 AND data IS NULL) AS blank_lines,
           count(*) FILTER (len(string_split(data, chr(9))) < {len(TABLES[table])}) AS short_lines,
           count(*) FILTER (len(string_split(data, chr(9))) > {len(TABLES[table])}) AS long_lines,
           count(data) - count(DISTINCT data) AS repeated_lines
    FROM (SELECT *, if(line_no <> 1 AND regexp_matches(raw_line, '\S'), raw_line, NULL) AS data FROM {source})
    GROUP BY file_name
    """ for source, table in SOURCES.items())


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write archived rows that pass schema validation to typed tables, and quarantine the rest with a reason."""
    return _quarantine_deliveries(
        _read_archived_deliveries(spark, data_dir),
        output_dir or new_scratch_path(spark, "quarantine"),
    )


def quarantine_delivered_files(
    spark: SparkSession, lines_path: str, orders_path: str, output_dir: str
) -> DataFrame:
    """Write delivered rows that pass schema validation to typed tables, and quarantine the rest with a reason."""
    return _quarantine_deliveries(
        _read_delivered_files(spark, lines_path, orders_path), output_dir
    )


def _first_unparsable_field_sql(table: str) -> str:
    when_clauses = (
        f"WHEN {sql.parse_field(f'fields[{index}]', field.dataType.simpleString())} IS NULL THEN '{field.name}'"
        for index, field in enumerate(TABLES[table], start=1)
    )
    return f"CASE {' '.join(when_clauses)} END"


QUARANTINE_BAD_ROWS_SQL = "UNION ALL".join(rf"""
    SELECT '{source}' AS source, file_name, line_no, raw_line,
           CASE WHEN miscounted THEN 'field_count' WHEN missing NOTNULL THEN 'missing' ELSE 'unparsable' END AS reason,
           if(miscounted, NULL, coalesce(missing, unparsable)) AS column_name
    FROM (
        SELECT *, string_split(raw_line, chr(9)) AS fields, len(fields) <> {len(TABLES[table])} AS miscounted,
               {TABLES[table].names}[list_position(fields, '')] AS missing, {_first_unparsable_field_sql(table)} AS unparsable
        FROM {source} WHERE line_no <> 1 AND regexp_matches(raw_line, '\S')
    )
    WHERE miscounted OR coalesce(missing, unparsable) NOTNULL
    """ for source, table in SOURCES.items())


def _read_archived_deliveries(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {source: read_table(spark, data_dir, source) for source in SOURCES}


def _read_delivered_files(
    spark: SparkSession, lines_path: str, orders_path: str
) -> dict[str, DataFrame]:
    return {
        source: read_numbered_lines(spark, path)
        for source, path in zip(SOURCES, (lines_path, orders_path))
    }


def _audit_deliveries(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    return _union_by_source(
        {
            source: audit_files(lines, TABLES[SOURCES[source]])
            for source, lines in deliveries.items()
        }
    )


def _quarantine_deliveries(
    deliveries: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Overwrite both typed tables and the quarantine table, and return the quarantined rows.

    ``output_dir`` can then be used as a data directory.
    """
    rejected = {}
    for source, lines in deliveries.items():
        accepted, rejected[source] = enforce_schema(lines, TABLES[SOURCES[source]])
        write_columnar(accepted, f"{output_dir}/{SOURCES[source]}.parquet", "parquet")
    return write_columnar(
        _union_by_source(rejected), f"{output_dir}/quarantine.parquet", "parquet"
    )


def _union_by_source(results: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(source).alias("source"), "*") for source, df in results.items()
    )
    return reduce(DataFrame.union, tagged_dfs)
