"""ELT in SQL alone: name raw CSV files as a table and report mean price per color.

Spark's CSV source maps fields by position with one header for all files,
which misplaces fields in a folder whose files order or quote their
headers differently.  So the files are declared as a table of lines, and a
view over it places each line by its own file's header and gives the ten
text columns; nothing is copied.

* The header of a file is the first line of its first split. Later lines
  with the same text are headers too.
* Fields split at commas outside double quotes and lose their quotes. The
  split comes out of ``LATERAL VIEW inline``, so the filters above it cannot
  copy the split expression into themselves.
* The view holds the lines with as many fields as their header. The report
  takes those whose numeric fields are missing (``NA``, empty or ``NaN``)
  or numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.sources import csv_lines
from lakeshift.sources.lake import quote_literal, quote_name

NUMERIC_FIELDS = ("carat", "depth", "table", "price", "x", "y", "z")


def _field(name: str) -> str:
    pos = f"array_position(names, {quote_literal(name)})"
    return f"CASE WHEN {pos} > 0 THEN replace(try_element_at(fields, CAST({pos} AS INT)), '\"', '') END"


def _missing(expr: str) -> str:
    return f"({expr} IS NULL OR {expr} IN ('NA', ''))"


def _numeric_ok(expr: str) -> str:
    number = f"{expr} RLIKE r'{csv_lines.NUMBER_PATTERN}'"
    return f"({_missing(expr)} OR {expr} = 'NaN' OR {number})"


def declare_statements(table: str, root: str) -> list[str]:
    """Name the CSV files under ``root`` as view ``table`` of text columns, over a table ``<table>_lines``."""
    lines = quote_name(f"{table}_lines")
    picks = ", ".join(f"{_field(c)} AS {quote_name(c)}" for c in csv_lines.GEM_LAYOUT.order)
    return [
        f"DROP TABLE IF EXISTS {lines}",
        f"CREATE TABLE {lines} (value STRING) USING text OPTIONS ("
        f"path {quote_literal(root)}, lineSep '\\n', recursiveFileLookup 'true', pathGlobFilter '*.csv')",
        f"""
CREATE OR REPLACE TEMPORARY VIEW {quote_name(table)} AS
WITH firsts AS (
    SELECT file_path, min_by(line, rid) AS header
    FROM (
        SELECT _metadata.file_path AS file_path, _metadata.file_block_start AS block_start,
               monotonically_increasing_id() AS rid, value AS line
        FROM {lines}
    )
    WHERE block_start = 0
    GROUP BY file_path
),
headers AS (
    SELECT file_path, header, {csv_lines.SPLIT_FIELDS_SQL.format(line="header")} AS names FROM firsts
),
split_lines AS (
    SELECT h.names, t.fields
    FROM (SELECT _metadata.file_path AS file_path, value AS line FROM {lines}) r
    JOIN headers h ON r.file_path = h.file_path
    LATERAL VIEW inline(array(struct({csv_lines.RAW_FIELDS_SQL.format(line="line")} AS fields))) t
    WHERE r.line <> h.header AND r.line <> ''
)
SELECT {picks}
FROM split_lines
WHERE size(fields) = size(names)
""",
    ]


def report_sql(table: str) -> str:
    """Mean of the numeric price texts per color over accepted lines, ordered by color."""
    checks = " AND ".join(_numeric_ok(quote_name(c)) for c in NUMERIC_FIELDS)
    return f"""
SELECT CASE WHEN NOT {_missing('color')} THEN color END AS color,
       avg(CASE WHEN price RLIKE r'{csv_lines.NUMBER_PATTERN}' THEN CAST(trim(price) AS DOUBLE) END) AS price
FROM {quote_name(table)}
WHERE {checks}
GROUP BY 1
ORDER BY color ASC NULLS FIRST
"""


def elt_sql_only(spark: SparkSession, csv_root: str, table: str = "gem_csv") -> DataFrame:
    """Declare the CSV files under ``csv_root`` as view ``table`` and report mean price per color."""
    for statement in declare_statements(table, csv_root):
        spark.sql(statement)
    return spark.sql(report_sql(table))


def csv_text_table(spark: SparkSession, csv_root: str, table: str = "gem_text") -> DataFrame:
    """Name the CSV files under ``csv_root`` as table ``table`` of ten text columns and scan it by that name.

    Nothing is copied: the name reads the files. It holds the lines whose numeric fields are numbers or missing, each
    field as the text read; a missing field is null, ``NaN`` stays. A name in use is bound anew.
    """
    fields = f"{table}_fields"
    checks = " AND ".join(_numeric_ok(quote_name(c)) for c in NUMERIC_FIELDS)
    kept = ", ".join(f"CASE WHEN NOT {_missing(quote_name(c))} THEN {quote_name(c)} END AS {quote_name(c)}" for c in csv_lines.GEM_LAYOUT.order)
    for statement in [*declare_statements(fields, csv_root), f"DROP VIEW IF EXISTS {quote_name(table)}",
                      f"CREATE OR REPLACE TEMPORARY VIEW {quote_name(table)} AS SELECT {kept} FROM {quote_name(fields)} WHERE {checks}"]:
        spark.sql(statement)
    return spark.table(table)
