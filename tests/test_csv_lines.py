"""CSV line parsing against a plain Python reading of the same rules.

The Python side reads each file line by line: header names, fields split
at commas preceded by an even number of double quotes, quotes removed,
NA or empty missing, NaN missing for numbers.
"""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeshift.plans import landing
from lakeshift.runtime import run_folder
from lakeshift.sources import  lake
NUMERIC = ("carat", "depth", "table", "price", "x", "y", "z")


def split(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def missing(v):
    return v is None or v in ("NA", "")


# Made-up landed files for the test: quoted headers, a blank first header
# cell, price first, NA and empty fields, NaN, a short line, a junk line
# with an unclosed quote, a repeated line and a blank line.
SMALL = [
    ("a.csv", 1, "carat,cut,color,clarity,depth,table,price,x,y,z"),
    ("a.csv", 2, "0.5,Ideal,E,VS1,61.0,55.0,1000,5.1,5.1,3.1"),
    ("a.csv", 3, "0.5,Ideal,E,VS1,61.0,55.0,1000,5.1,5.1,3.1"),
    ("a.csv", 4, "0.7, Ideal ,NA,SI1,,57,NaN,5.7,5.7,3.5"),
    ("a.csv", 5, ""),
    ("a.csv", 6, "0.9,Good"),
    ("a.csv", 7, 'x"y,1,2,3,4,5,6,7,8,9'),
    ("a.csv", 8, "abc,Good,F,SI2,60,55,900,5,5,3"),
    ("b.csv", 1, '"","price","carat","cut","color","clarity","depth","table","x","y","z"'),
    ("b.csv", 2, '"1",2500,1.0,"Fair","J","I1",65.1,60.0,6.2,6.1,4.0'),
    ("b.csv", 3, '"2",,1.0,"Fa,ir","J","I1",65.1,60.0,6.2,6.1,4.0'),
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.mark.parametrize("runs", [[["a.csv"], ["a.csv", "b.csv"], ["b.csv"]], [["a.csv", "b.csv"]] * 2])
def test_incremental_append_loads_each_file_once(spark, runs):
    folder = run_folder(spark, "gems-inc-test")
    for files in runs:
        table = landing.append_new_files(spark, _frame(spark, [r for r in SMALL if r[0] in files]), folder)
    _check_incremental(spark, table, folder)


def _check_incremental(spark, table, folder):
    per_file = {r.file_name: r.n for r in table.groupBy("file_name").agg(F.count("*").alias("n")).collect()}
    assert per_file == {"a.csv": 3, "b.csv": 2}
    assert sorted(r.file_name for r in landing.loaded_files(spark, folder).collect()) == ["a.csv", "b.csv"]


@pytest.mark.parametrize("step", [1, 2, 3])
def test_incremental_append_after_a_stop_at_each_step(spark, monkeypatch, step):
    folder = run_folder(spark, "gems-stop-test")
    landing.append_new_files(spark, _frame(spark, [r for r in SMALL if r[0] == "a.csv"]), folder)
    steps = iter(range(1, 4))

    def stopping(action):
        def run(*args, **kwargs):
            if next(steps) == step:
                raise InterruptedError
            return action(*args, **kwargs)
        return run

    with monkeypatch.context() as patch:
        patch.setattr(lake, "write_new", stopping(lake.write_new))
        patch.setattr(lake, "move_path", stopping(lake.move_path))
        with pytest.raises(InterruptedError):
            landing.append_new_files(spark, _frame(spark, SMALL), folder)
    assert landing.loaded_rows(spark, folder).count() == 3
    _check_incremental(spark, landing.append_new_files(spark, _frame(spark, SMALL), folder), folder)
