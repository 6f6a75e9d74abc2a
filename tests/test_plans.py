"""Physical-plan checks: the queries stay JVM-side, never pair rows blindly, and push
their date filters into the Parquet scan."""

from __future__ import annotations

import pytest

from rankmart.plans import estimates, history, publishers, quality, reports, streaks
from rankmart.sources import tables

QUERIES = [
    reports.longest_top3_streak, reports.most_top3_appearances, reports.least_diverse_lists,
    reports.quarterly_publisher_ranking, reports.first_to_rank_team,
    streaks.top3_appearance_gaps, streaks.top3_runs, streaks.top3_appearance_ranking,
    streaks.top3_streaks_by_year, streaks.list_rank1_streaks, streaks.author_top3_appearances,
    streaks.frequent_top3_books, history.weekly_list_turnover, history.rank_changes,
    history.rank_last_week_mismatches, history.weeks_on_list_regressions,
    history.debut_at_number_one, history.lists_as_of_date, history.list_entry_counts,
    history.list_longest_running_books, history.list_distinct_book_ranking,
    history.book_weekly_best_rank, history.book_chart_summary,
    publishers.publisher_quarter_points, publishers.publisher_quarter_share,
    publishers.publisher_name_variants, quality.orphan_placement_keys,
    quality.duplicate_placement_keys, quality.catalog_key_audit,
    estimates.approx_weeks_on_list_quantiles,
]
# The scan-facing steps that every date-filtered query goes through (the
# queries themselves may materialise these steps before ranking them).
DATE_FILTERED = {
    "top_rows": lambda p: reports.top_rows(p, "2022-01-01", "2022-12-31"),
    "top_runs": lambda p: reports.top_runs(p, "2022-01-01", "2022-12-31"),
    "publisher_points": lambda p: reports.publisher_points(p),
    "first_rank_dates": lambda p: reports.first_rank_dates(p),
    "year_runs": lambda p: streaks.year_runs(p),
    "as_of": lambda p: history.as_of(p),
}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF"]


def plan_text(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_or_pairing_operators(spark, sf0001, query):
    text = plan_text(spark, query(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text, op


@pytest.mark.parametrize("name", sorted(DATE_FILTERED))
def test_date_filter_reaches_the_scan(spark, sf0001, name):
    text = plan_text(spark, DATE_FILTERED[name](tables.placements(spark, sf0001)))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("published_date" in line for line in pushed), pushed


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(spark, reports.quarterly_publisher_ranking(spark, sf0001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("book_sk" not in s and "weeks_on_list" not in s for s in schemas)


def test_entry_counts_deal_rows_before_grouping(spark, sf0001):
    """Few placements repeat, so grouping them where they are read would hold whole files in memory."""
    plan = history.list_entry_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    reading = plan[plan.rindex("Exchange "):]
    assert "FileScan" in reading and "Aggregate" not in reading


def test_entry_counts_of_faulty_publications(spark):
    """Made-up publications: whole, a hole, a shared rank, a book with two ranks, no rank, no book, a stored copy."""
    charts = {1: [(1, 1), (2, 2)], 2: [(1, 1), (2, 3)], 3: [(1, 1), (2, 1)], 4: [(1, 1), (1, 2), (2, 2)],
              5: [(1, 1), (2, None)], 6: [(1, 1), (None, 2)], 7: [(1, 1), (1, 1)], 8: [(1, 1), (1, None)]}
    rows = [(i, "2024-01-07", book, rank) for i, chart in charts.items() for book, rank in chart]
    found = history.entry_counts(spark.createDataFrame(rows, "list_id long, published_date string, book_sk long, rank int"))
    assert sorted((r.list_id, r.entries, r.max_rank, r.complete) for r in found.collect()) == [
        (1, 2, 2, True), (2, 2, 3, False), (3, 2, 1, False), (4, 2, 2, False), (5, 2, 1, False), (6, 1, 2, False),
        (7, 1, 1, True), (8, 1, 1, False)]
