"""Each exact report against its reference SQL in DuckDB, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from lakeshift.plans import staff, stone, words
from tests.compare import assert_same

CASES = [
    (stone.grade_price_summary, stone.GRADE_PRICE_SUMMARY_SQL),
    (stone.price_per_carat_by_clarity, stone.PRICE_PER_CARAT_BY_CLARITY_SQL),
    (stone.clarity_color_pivot, stone.CLARITY_COLOR_PIVOT_SQL),
    (stone.carat_band_counts, stone.CARAT_BAND_COUNTS_SQL),
    (stone.duplicate_stock_rows, stone.DUPLICATE_STOCK_ROWS_SQL),
    (stone.string_width_profile, stone.STRING_WIDTH_PROFILE_SQL),
    (stone.dimension_quarantine, stone.DIMENSION_QUARANTINE_SQL),
    (stone.lake_overwrite_from_self, stone.PRICED_STONES_SQL),
    (staff.staff_age_by_department, staff.STAFF_AGE_BY_DEPARTMENT_SQL),
    (staff.conform_staff_types, staff.CONFORMED_INTAKE_SQL),
    (staff.staff_intake_validation, staff.INTAKE_FAILURES_SQL),
    (staff.keyed_overwrite_staff, staff.ACCEPTED_INTAKE_SQL),
    (staff.keyed_upsert_staff, staff.STAFF_AFTER_UPSERT_SQL),
    (words.keyed_read_words, words.STORED_WORDS_SQL),
    (words.keyed_declare_table, words.STORED_WORDS_SQL),
    (words.keyed_upsert_words, words.WORDS_AFTER_UPSERT_SQL),
    (words.word_totals_by_user, words.WORD_TOTALS_BY_USER_SQL),
    (words.word_totals_overall, words.WORD_TOTALS_OVERALL_SQL),
    (words.top_words_per_user, words.TOP_WORDS_PER_USER_SQL),
    (words.width_violations, words.WIDTH_VIOLATIONS_SQL),
    (words.keyed_integrity_check, words.KEYED_INTEGRITY_SQL),
    (words.update_dedup, words.DISTINCT_UPDATES_SQL),
    (words.upsert_change_log, words.UPSERT_CHANGE_LOG_SQL),
    (words.upsert_change_summary, words.UPSERT_CHANGE_SUMMARY_SQL),
    (words.update_rejects, words.UPDATE_REJECTS_SQL),
    (words.late_update_report, words.LATE_UPDATE_REPORT_SQL),
    (words.update_log_lake_append, words.UPDATES_BY_ARRIVAL_DAY_SQL),
]
ORDERED = [
    (words.user_words_lookup, words.USER_WORDS_LOOKUP_SQL),
    (words.busiest_users, words.BUSIEST_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, job, sql, folder, sf001, odd):
    data_dir = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_matches_reference(spark, job, sql, sf001):
    assert_same(job(spark, sf001), sf001, sql, ordered=True)
