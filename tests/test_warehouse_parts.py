"""The parts of the warehouse exchange that run without a database.

Widths are measured in characters, declared through column metadata,
turned into ``createTableColumnTypes`` and checked before a load; staging
and extracts copy rows to files that later changes of the source cannot
reach.
"""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lakeshift.plans import exchange
from lakeshift.sources import warehouse as wh
from tests.compare import assert_same

# Made-up rows for the test: accented and non-Latin text, an empty
# string, nulls and a column that is null throughout.
ROWS = [
    (1, "Ideal", "café", None),
    (2, "Very Good", "", None),
    (3, None, "日本語テキスト", None),
]
DDL = "id int, cut string, note string, empty string"


def _frame(spark):
    return spark.createDataFrame(ROWS, DDL)


def test_measure_widths_counts_characters(spark):
    assert wh.measure_widths(_frame(spark)) == {"cut": 9, "note": 7, "empty": 1}
    assert wh.measure_widths(_frame(spark), ["cut"]) == {"cut": 9}
    assert wh.measure_widths(spark.createDataFrame([(1,)], "id int")) == {}


def test_declared_widths_and_column_types(spark):
    df = wh.with_widths(_frame(spark), {"cut": 9, "note": 7})
    assert wh.declared_widths(df) == {"cut": 9, "note": 7, "empty": 256}
    assert wh.declared_widths(df, default=32)["empty"] == 32
    assert wh.column_types(df) == "`cut` VARCHAR(9), `note` VARCHAR(7), `empty` VARCHAR(256)"
    assert df.collect() == _frame(spark).collect()


def test_check_widths_fails_before_a_load(spark):
    fitted = wh.with_widths(_frame(spark), wh.measure_widths(_frame(spark)))
    wh.check_widths(fitted)
    with pytest.raises(ValueError, match="note"):
        wh.check_widths(wh.with_widths(_frame(spark), {"note": 6}))
    with pytest.raises(ValueError, match="cut"):
        wh.check_widths(_frame(spark), default=5)


def test_word_table_needs_wider_columns_than_the_default(spark, sf001):
    words = spark.read.parquet(f"{sf001}/word_counts.parquet")
    widths = wh.measure_widths(words)
    longest = max(len(w) for w in pq.read_table(f"{sf001}/word_counts.parquet", columns=["word"])
                  .column("word").to_pylist() if w is not None)
    assert widths["word"] == longest
    sized = wh.with_widths(words, widths)
    wh.check_widths(sized)
    if longest > wh.DEFAULT_TEXT_WIDTH:
        with pytest.raises(ValueError):
            wh.check_widths(words)


def test_stage_keeps_rows_and_widths_after_the_source_changes(spark, tmp_path):
    src = str(tmp_path / "src")
    _frame(spark).write.parquet(src)
    source = wh.with_widths(spark.read.parquet(src), {"cut": 9})
    staged = wh.stage(spark, source)
    spark.createDataFrame([(9, "x", "y", None)], DDL).write.mode("overwrite").parquet(src)
    assert sorted(staged.collect()) == sorted(_frame(spark).collect())
    assert wh.declared_widths(staged)["cut"] == 9


def test_extract_answers_from_its_copy(spark, sf001, odd, tmp_path):
    for data_dir in (sf001, odd):
        assert_same(exchange.extract_to_parquet(spark, data_dir), data_dir, exchange.CUT_COUNTS_SQL)
    src = str(tmp_path / "stones")
    spark.read.parquet(f"{sf001}/diamond_stock.parquet").write.parquet(src)
    report = exchange.extract_to_parquet(spark, sf001, spark.read.parquet(src))
    before = sorted(report.collect(), key=lambda r: (r.cut is None, r.cut or ""))
    spark.read.parquet(src).limit(1).write.mode("overwrite").parquet(str(tmp_path / "one"))
    spark.read.parquet(str(tmp_path / "one")).write.mode("overwrite").parquet(src)
    after = sorted(report.collect(), key=lambda r: (r.cut is None, r.cut or ""))
    assert after == before
