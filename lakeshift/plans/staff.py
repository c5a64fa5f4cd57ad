"""Jobs over the keyed staff table (``staff_roster``) and its typed intake (``staff_intake``).

The staff table is keyed by ``id`` and stores ids and departments as
text, while the intake carries them as numbers, so every load converts
columns by name to the table's types first.  Intake rows with a null id,
and all rows of an id that occurs with differing values, are quarantined
rather than guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import generate, keyed, reports
from lakeshift.runtime import read_table, run_folder, unique_name
from lakeshift.sources import lake

ROSTER = "staff_roster"
INTAKE = "staff_intake"
# Departments and ages the staff generator draws from.
DEPARTMENTS = (0, 2)
AGES = (20, 59)


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ROSTER)


def intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INTAKE)


def staff_age_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count and mean age per stored department text."""
    return reports.mean_and_count(roster(spark, data_dir), "dep_id", "age", "avg_age")


def conform_staff_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake rows converted by column name to the staff table's types."""
    return keyed.conform(intake(spark, data_dir), roster(spark, data_dir).schema)


def resolve_by_key(rows: DataFrame, key: str = "id"):
    """Split rows by key into one accepted row per consistent key and the conflicting keys.

    A key is consistent when all its rows carry the same values (nulls
    equal); exact repeats therefore collapse into one row.  One aggregate
    with map-side combining finds both, so a key with many rows is never
    gathered whole.  Rows with a null key are in neither result.
    """
    values = [c for c in rows.columns if c != key]
    v = F.struct(*values)
    per_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(v).alias("_lo"), F.max(v).alias("_hi")
    )
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    accepted = per_key.where(same).select(key, *[F.col(f"_lo.{c}").alias(c) for c in values])
    conflicting = per_key.where(~same).select(key)
    return accepted, conflicting


def intake_checks(rows: DataFrame) -> DataFrame:
    """Intake rows with ``reason``: the first failed check, or null when all pass.

    Checks in order: null_id, conflicting_id, bad_dep_id (null or outside
    0..2), bad_age (null or outside 20..59).
    """
    _, conflicting = resolve_by_key(rows, "id")
    flagged = rows.join(conflicting.select("id", F.lit(True).alias("_conflict")), "id", "left")
    dep_ok = F.col("dep_id").between(*DEPARTMENTS)
    age_ok = F.col("age").between(*AGES)
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("_conflict"), F.lit("conflicting_id"))
        .when(~F.coalesce(dep_ok, F.lit(False)), F.lit("bad_dep_id"))
        .when(~F.coalesce(age_ok, F.lit(False)), F.lit("bad_age"))
    )
    return flagged.select(*rows.columns, reason.alias("reason"))


def staff_intake_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake rows that must not be loaded, with the first failed check, as a quarantine table."""
    failing = intake_checks(intake(spark, data_dir)).where(F.col("reason").isNotNull())
    path = lake.write_new(failing, run_folder(spark, "intake-quarantine"))
    return spark.read.parquet(path)


def _staff_table(spark: SparkSession, data_dir: str) -> str:
    """The keyed staff table, declared with the roster's definition and holding its rows."""
    stored = roster(spark, data_dir)
    name = unique_name("staff")
    keyed.declare(spark, name, stored.schema, ["id"])
    keyed.load(spark, name, stored)
    return name


def _accepted_intake(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Intake rows in the table's types, one per consistent id; the rest go to quarantine."""
    typed = keyed.conform(intake(spark, data_dir), spark.table(name).schema)
    accepted, conflicting = resolve_by_key(typed, "id")
    rejected = typed.where(F.col("id").isNull()).unionByName(
        typed.join(conflicting, "id", "left_semi")
    )
    lake.write_new(rejected, run_folder(spark, "staff-rejects"))
    return accepted


def keyed_overwrite_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all staff rows with the accepted intake rows, keeping the table's definition."""
    name = _staff_table(spark, data_dir)
    return keyed.overwrite(spark, name, _accepted_intake(spark, data_dir, name), keys_checked=True)


def keyed_upsert_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accepted intake rows into the staff table: an intake row replaces its id's row."""
    name = _staff_table(spark, data_dir)
    return keyed.upsert(spark, name, _accepted_intake(spark, data_dir, name), keys_checked=True)


def synthetic_keyed_load(spark: SparkSession, data_dir: str, n: int | None = None,
                         seed: int = 0) -> DataFrame:
    """Overwrite the staff table with ``n`` generated rows (as many as it holds by default).

    Ids are 0..n-1; department and age are independent uniform whole
    numbers, converted to the table's types on the way in.
    """
    name = _staff_table(spark, data_dir)
    count = n if n is not None else spark.table(name).count()
    rows = generate.synthetic(spark, count, {"dep_id": DEPARTMENTS, "age": AGES}, seed)
    return keyed.overwrite(spark, name, rows, keys_checked=True)


# Reference SQL (DuckDB dialect) over views ``staff_roster`` and
# ``staff_intake``; the tests compare each job with its statement.
STAFF_AGE_BY_DEPARTMENT_SQL = """
SELECT dep_id, count(*) AS n, avg(age) AS avg_age FROM staff_roster GROUP BY dep_id
"""

CONFORMED_INTAKE_SQL = """
SELECT CAST(id AS VARCHAR) AS id, CAST(dep_id AS VARCHAR) AS dep_id, age FROM staff_intake
"""

_CONFLICTING_IDS = """
SELECT id FROM staff_intake WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT coalesce(CAST(dep_id AS VARCHAR), '-') || '|' || coalesce(CAST(age AS VARCHAR), '-')) > 1
"""

INTAKE_FAILURES_SQL = f"""
SELECT * FROM (
  SELECT i.id, i.dep_id, i.age,
         CASE WHEN i.id IS NULL THEN 'null_id'
              WHEN i.id IN ({_CONFLICTING_IDS}) THEN 'conflicting_id'
              WHEN i.dep_id IS NULL OR i.dep_id NOT BETWEEN 0 AND 2 THEN 'bad_dep_id'
              WHEN i.age IS NULL OR i.age NOT BETWEEN 20 AND 59 THEN 'bad_age' END AS reason
  FROM staff_intake i) WHERE reason IS NOT NULL
"""

ACCEPTED_INTAKE_SQL = f"""
SELECT DISTINCT CAST(id AS VARCHAR) AS id, CAST(dep_id AS VARCHAR) AS dep_id, age
FROM staff_intake WHERE id IS NOT NULL AND id NOT IN ({_CONFLICTING_IDS})
"""

STAFF_AFTER_UPSERT_SQL = f"""
WITH accepted AS ({ACCEPTED_INTAKE_SQL})
SELECT * FROM staff_roster WHERE id NOT IN (SELECT id FROM accepted)
UNION ALL SELECT * FROM accepted
"""
