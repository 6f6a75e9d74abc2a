"""Every query over the stored tables against its DuckDB statement, on two data sets."""

from __future__ import annotations

import pytest

from oracle import assert_same
from rankmart.plans import history, publishers, quality, reports, streaks

CASES = [
    (reports.longest_top3_streak, reports.LONGEST_TOP3_STREAK_SQL),
    (reports.most_top3_appearances, reports.MOST_TOP3_APPEARANCES_SQL),
    (reports.least_diverse_lists, reports.LEAST_DIVERSE_LISTS_SQL),
    (reports.quarterly_publisher_ranking, reports.QUARTERLY_PUBLISHER_RANKING_SQL),
    (streaks.top3_publication_numbers, streaks.TOP3_PUBLICATION_NUMBERS_SQL),
    (streaks.top3_book_dates, streaks.TOP3_BOOK_DATES_SQL),
    (streaks.top3_appearance_gaps, streaks.TOP3_APPEARANCE_GAPS_SQL),
    (streaks.top3_runs, streaks.TOP3_RUNS_SQL),
    (streaks.top3_appearance_ranking, streaks.TOP3_APPEARANCE_RANKING_SQL),
    (streaks.top3_streaks_by_year, streaks.TOP3_STREAKS_BY_YEAR_SQL),
    (streaks.list_rank1_streaks, streaks.LIST_RANK1_STREAKS_SQL),
    (streaks.author_top3_appearances, streaks.AUTHOR_TOP3_APPEARANCES_SQL),
    (streaks.frequent_top3_books, streaks.FREQUENT_TOP3_BOOKS_SQL),
    (history.weekly_list_turnover, history.WEEKLY_LIST_TURNOVER_SQL),
    (history.rank_changes, history.RANK_CHANGES_SQL),
    (history.rank_last_week_mismatches, history.RANK_LAST_WEEK_MISMATCHES_SQL),
    (history.weeks_on_list_regressions, history.WEEKS_ON_LIST_REGRESSIONS_SQL),
    (history.debut_at_number_one, history.DEBUT_AT_NUMBER_ONE_SQL),
    (history.books_on_multiple_lists, history.BOOKS_ON_MULTIPLE_LISTS_SQL),
    (history.lists_as_of_date, history.LISTS_AS_OF_DATE_SQL),
    (history.list_entry_counts, history.LIST_ENTRY_COUNTS_SQL),
    (history.list_longest_running_books, history.LIST_LONGEST_RUNNING_BOOKS_SQL),
    (history.list_distinct_book_ranking, history.LIST_DISTINCT_BOOK_RANKING_SQL),
    (history.book_weekly_best_rank, history.BOOK_WEEKLY_BEST_RANK_SQL),
    (history.book_chart_summary, history.BOOK_CHART_SUMMARY_SQL),
    (history.book_first_rank_dates, history.BOOK_FIRST_RANK_DATES_SQL),
    (history.book_list_tenure, history.BOOK_LIST_TENURE_SQL),
    (history.list_debut_ranks, history.LIST_DEBUT_RANKS_SQL),
    (publishers.publisher_quarter_points, publishers.PUBLISHER_QUARTER_POINTS_SQL),
    (publishers.publisher_yearly_ranking, publishers.PUBLISHER_YEARLY_RANKING_SQL),
    (publishers.publisher_quarter_share, publishers.PUBLISHER_QUARTER_SHARE_SQL),
    (publishers.publisher_yearly_books, publishers.PUBLISHER_YEARLY_BOOKS_SQL),
    (publishers.publisher_name_variants, publishers.PUBLISHER_NAME_VARIANTS_SQL),
    (quality.orphan_placement_keys, quality.ORPHAN_PLACEMENT_KEYS_SQL),
    (quality.duplicate_placement_keys, quality.DUPLICATE_PLACEMENT_KEYS_SQL),
    (quality.deduplicated_placements, quality.DEDUPLICATED_PLACEMENTS_SQL),
    (quality.catalog_text_profile, quality.CATALOG_TEXT_PROFILE_SQL),
    (quality.catalog_key_audit, quality.CATALOG_KEY_AUDIT_SQL),
    (quality.same_title_editions, quality.SAME_TITLE_EDITIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_query_matches_sql(spark, request, data, query, sql):
    tables_dir = request.getfixturevalue(data)
    assert_same(query(spark, tables_dir), tables_dir, sql)


def test_first_to_rank_team_order(spark, odd, sf001):
    for tables_dir in (odd, sf001):
        assert_same(reports.first_to_rank_team(spark, tables_dir), tables_dir,
                    reports.FIRST_TO_RANK_TEAM_SQL, ordered=True)


def test_ranked_reports_are_ordered(spark, odd):
    rows = reports.quarterly_publisher_ranking(spark, odd).collect()
    keys = [(r.published_year, r.published_quarter, r.ranking) for r in rows]
    assert keys == sorted(keys)
    counts = [r.unique_books for r in reports.least_diverse_lists(spark, odd).collect()]
    assert counts == sorted(counts)
