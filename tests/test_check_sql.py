"""Every query that has check SQL returns exactly the rows of that DuckDB SQL on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.conftest import rows
from wicker.plans import calls as cl
from wicker.plans import friends as fr
from wicker.plans import keyed_tables as kt
from wicker.plans import baskets, call_lookups, call_patterns, keywords, orders, quality, traffic, usage, words

CASES = [
    ("word_count", words.word_count_query, words.WORD_COUNT_SQL),
    ("word_count_to_table", words.word_count_to_table_query, words.WORD_COUNT_TO_TABLE_SQL),
    ("top_words", words.top_words_query, words.TOP_WORDS_SQL),
    ("word_document_frequency", words.word_document_frequency_query, words.WORD_DOCUMENT_FREQUENCY_SQL),
    ("inverted_index", words.inverted_index_query, words.INVERTED_INDEX_SQL),
    ("word_count_by_file", words.word_count_by_file_query, words.WORD_COUNT_BY_FILE_SQL),
    ("traffic_totals", traffic.traffic_totals_query, traffic.TRAFFIC_TOTALS_SQL),
    ("traffic_top_subscribers", traffic.traffic_top_subscribers_query, traffic.TRAFFIC_TOP_SUBSCRIBERS_SQL),
    ("order_max", orders.order_max_query, orders.ORDER_MAX_SQL),
    ("order_top_item", orders.order_top_item_query, orders.ORDER_TOP_ITEM_SQL),
    ("order_items_secondary_sort", orders.order_items_secondary_sort_query, orders.ORDER_ITEMS_SECONDARY_SORT_SQL),
    ("order_summary", orders.order_summary_query, orders.ORDER_SUMMARY_SQL),
    ("top_orders_by_max", orders.top_orders_by_max_query, orders.TOP_ORDERS_BY_MAX_SQL),
    ("product_order_stats", orders.product_order_stats_query, orders.PRODUCT_ORDER_STATS_SQL),
    ("cells_to_rows", kt.cells_to_rows_query, kt.CELLS_TO_ROWS_SQL),
    ("keyed_row_lookup", kt.keyed_row_lookup_query, kt.KEYED_ROW_LOOKUP_SQL),
    ("keyed_filtered_scan", kt.keyed_filtered_scan_query, kt.KEYED_FILTERED_SCAN_SQL),
    ("filter_equals_required", kt.filter_equals_required_query, kt.FILTER_EQUALS_REQUIRED_SQL),
    ("keyed_filter_any_scan", kt.keyed_filter_any_scan_query, kt.KEYED_FILTER_ANY_SCAN_SQL),
    ("key_range_scan", kt.key_range_scan_query, kt.KEY_RANGE_SCAN_SQL),
    ("key_prefix_scan", kt.key_prefix_scan_query, kt.KEY_PREFIX_SCAN_SQL),
    ("select_columns", kt.select_columns_query, kt.SELECT_COLUMNS_SQL),
    ("select_family", kt.select_family_query, kt.SELECT_FAMILY_SQL),
    ("keyed_table_sorted_scan", kt.keyed_table_sorted_scan_query, kt.KEYED_TABLE_SORTED_SCAN_SQL),
    ("average_age", kt.average_age_query, kt.AVERAGE_AGE_SQL),
    ("people_table_load", kt.people_table_load_query, kt.PEOPLE_TABLE_LOAD_SQL),
    ("family_copy", kt.family_copy_query, kt.FAMILY_COPY_SQL),
    ("cell_puts_apply", kt.cell_puts_apply_query, kt.CELL_PUTS_APPLY_SQL),
    ("cell_columns_delete", kt.cell_columns_delete_query, kt.CELL_COLUMNS_DELETE_SQL),
    ("cell_rows_delete", kt.cell_rows_delete_query, kt.CELL_ROWS_DELETE_SQL),
    ("cell_change_log_apply", kt.cell_change_log_apply_query, kt.CELL_CHANGE_LOG_APPLY_SQL),
    ("keyed_table_diff", kt.keyed_table_diff_query, kt.KEYED_TABLE_DIFF_SQL),
    ("people_by_place", kt.people_by_place_query, kt.PEOPLE_BY_PLACE_SQL),
    ("call_records_index", cl.call_records_index_query, cl.CALL_RECORDS_INDEX_SQL),
    ("call_key_lookup", cl.call_key_lookup_query, cl.CALL_KEY_LOOKUP_SQL),
    ("calls_scan_from_key", cl.calls_scan_from_key_query, cl.CALLS_SCAN_FROM_KEY_SQL),
    ("subscriber_calls_in_period", cl.subscriber_calls_in_period_query, cl.SUBSCRIBER_CALLS_IN_PERIOD_SQL),
    ("outgoing_calls_all", cl.outgoing_calls_all_query, cl.OUTGOING_CALLS_ALL_SQL),
    ("subscriber_outgoing_calls", cl.subscriber_outgoing_calls_query, cl.SUBSCRIBER_OUTGOING_CALLS_SQL),
    ("call_key_collisions", cl.call_key_collisions_query, cl.CALL_KEY_COLLISIONS_SQL),
    ("rows_to_cells", cl.rows_to_cells_query, cl.ROWS_TO_CELLS_SQL),
    ("call_report_export", cl.call_report_export_query, cl.CALL_REPORT_EXPORT_SQL),
    ("subscriber_call_summary", cl.subscriber_call_summary_query, cl.SUBSCRIBER_CALL_SUMMARY_SQL),
    ("subscriber_monthly_calls", cl.subscriber_monthly_calls_query, cl.SUBSCRIBER_MONTHLY_CALLS_SQL),
    ("subscriber_top_contacts", cl.subscriber_top_contacts_query, cl.SUBSCRIBER_TOP_CONTACTS_SQL),
    ("mutual_callers", cl.mutual_callers_query, cl.MUTUAL_CALLERS_SQL),
    ("hourly_call_volume", cl.hourly_call_volume_query, cl.HOURLY_CALL_VOLUME_SQL),
    ("call_records_validation", cl.call_records_validation_query, cl.CALL_RECORDS_VALIDATION_SQL),
    ("shared_friend_pairs", fr.shared_friend_pairs_query, fr.SHARED_FRIEND_PAIRS_SQL),
    ("common_friends", fr.common_friends_query, fr.COMMON_FRIENDS_SQL),
    ("friend_recommendations", fr.friend_recommendations_query, fr.FRIEND_RECOMMENDATIONS_SQL),
    ("reciprocal_friendships", fr.reciprocal_friendships_query, fr.RECIPROCAL_FRIENDSHIPS_SQL),
    ("friend_degree_stats", fr.friend_degree_stats_query, fr.FRIEND_DEGREE_STATS_SQL),
    ("adjacency_lists", fr.adjacency_lists_query, fr.ADJACENCY_LISTS_SQL),
    ("friend_triangle_count", fr.friend_triangle_count_query, fr.FRIEND_TRIANGLE_COUNT_SQL),
    ("friend_connected_components", fr.friend_connected_components_query, fr.FRIEND_CONNECTED_COMPONENTS_SQL),
    ("malformed_line_report", quality.malformed_line_report_query, quality.MALFORMED_LINE_REPORT_SQL),
    ("subscriber_usage_profile", usage.subscriber_usage_profile_query, usage.SUBSCRIBER_USAGE_PROFILE_SQL),
    ("file_keywords", keywords.file_keywords_query, keywords.FILE_KEYWORDS_SQL),
    ("keyed_batch_lookup", kt.keyed_batch_lookup_query, kt.KEYED_BATCH_LOOKUP_SQL),
    ("keyed_table_history", kt.keyed_table_history_query, kt.KEYED_TABLE_HISTORY_SQL),
    ("order_amount_histogram", orders.order_amount_histogram_query, orders.ORDER_AMOUNT_HISTOGRAM_SQL),
    ("products_bought_together", baskets.products_bought_together_query, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("peak_concurrent_calls", call_patterns.peak_concurrent_calls_query, call_patterns.PEAK_CONCURRENT_CALLS_SQL),
    ("overlapping_calls", call_patterns.overlapping_calls_query, call_patterns.OVERLAPPING_CALLS_SQL),
    ("calls_by_contact", call_lookups.calls_by_contact_query, call_lookups.CALLS_BY_CONTACT_SQL),
    ("call_area_scan", call_lookups.call_area_scan_query, call_lookups.CALL_AREA_SCAN_SQL),
    ("return_calls", call_patterns.return_calls_query, call_patterns.RETURN_CALLS_SQL),
    ("latest_call_lookup", call_patterns.latest_call_lookup_query, call_patterns.LATEST_CALL_LOOKUP_SQL),
]


# Queries over days, months and hours, which are those of UTC in any session.
TIMED = ["subscriber_calls_in_period", "subscriber_monthly_calls", "hourly_call_volume", "return_calls", "call_area_scan"]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _normalise(table):
    return sorted((tuple(_norm(v) for v in row) for row in table), key=repr)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, duck, sf001, name, query, sql):
    got = _normalise(rows(query(spark, sf001)))
    want = _normalise(duck.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name,query,sql", [c for c in CASES if c[0] in TIMED], ids=lambda x: x if isinstance(x, str) and len(x) < 40 else "")
def test_time_zone_of_the_session_does_not_matter(spark, duck, sf001, name, query, sql):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        got = _normalise(rows(query(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == _normalise(duck.execute(sql).fetchall())
