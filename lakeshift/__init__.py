"""lakeshift: ELT and table exchange on Spark's DataFrame and SQL APIs.

Load raw CSV drops into lake tables, report on them, exchange tables with
JDBC databases through staged loads, keep primary-key tables, and stream
arriving files and update logs, all as Spark jobs.
"""

__all__ = ["runtime"]
