"""Every query with an expected-result SQL statement returns the same rows as DuckDB running it."""

import os

import pytest

from conftest import assert_same_rows, duck_for
from keyflow.plans import (affinity, balances, colors, enrichment, erasure, identity, repairs, sends, strict_runs,
                           words)
from keyflow.streaming import overdrafts
from keyflow.streaming import words as word_streams

CASES = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.line_tokens_table, words.LINE_TOKENS_SQL),
    (words.word_count_changelog, words.WORD_COUNT_CHANGELOG_SQL),
    (words.word_count_encode, words.WORD_COUNT_ENCODE_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.word_count_daily, words.WORD_COUNT_DAILY_SQL),
    (colors.vote_parse, colors.VOTE_PARSE_SQL),
    (colors.vote_rejects, colors.VOTE_REJECTS_SQL),
    (colors.user_color_table, colors.USER_COLOR_TABLE_SQL),
    (colors.favourite_color, colors.FAVOURITE_COLOR_SQL),
    (colors.favourite_color_encode, colors.FAVOURITE_COLOR_ENCODE_SQL),
    (colors.favourite_color_as_of, colors.FAVOURITE_COLOR_AS_OF_SQL),
    (colors.favourite_color_changelog, colors.FAVOURITE_COLOR_CHANGELOG_SQL),
    (colors.color_switch_matrix, colors.COLOR_SWITCH_MATRIX_SQL),
    (colors.vote_volume_daily, colors.VOTE_VOLUME_DAILY_SQL),
    (colors.favourite_color_daily, colors.FAVOURITE_COLOR_DAILY_SQL),
    (balances.account_balance, balances.ACCOUNT_BALANCE_SQL),
    (balances.account_balance_encode, balances.ACCOUNT_BALANCE_ENCODE_SQL),
    (balances.account_balance_as_of, balances.ACCOUNT_BALANCE_AS_OF_SQL),
    (balances.account_balance_changelog, balances.ACCOUNT_BALANCE_CHANGELOG_SQL),
    (balances.account_balance_daily, balances.ACCOUNT_BALANCE_DAILY_SQL),
    (balances.latest_transaction_per_account, balances.LATEST_TRANSACTION_PER_ACCOUNT_SQL),
    (balances.overdrawn_accounts, balances.OVERDRAWN_ACCOUNTS_SQL),
    (balances.late_transactions, balances.LATE_TRANSACTIONS_SQL),
    (balances.transaction_decode, balances.TRANSACTION_DECODE_SQL),
    (balances.transaction_rejects, balances.TRANSACTION_REJECTS_SQL),
    (balances.transaction_resend_dedup, balances.TRANSACTION_RESEND_DEDUP_SQL),
    (balances.log_copy_dedup, balances.LOG_COPY_DEDUP_SQL),
    (balances.top_accounts_by_balance, balances.TOP_ACCOUNTS_BY_BALANCE_SQL),
    (balances.account_daily_totals, balances.ACCOUNT_DAILY_TOTALS_SQL),
    (balances.resend_report, balances.RESEND_REPORT_SQL),
    (balances.transaction_increment_read, balances.TRANSACTION_INCREMENT_READ_SQL),
    (balances.log_partition_summary, balances.LOG_PARTITION_SUMMARY_SQL),
    (balances.account_balance_custom_fold, balances.ACCOUNT_BALANCE_CUSTOM_FOLD_SQL),
    (enrichment.user_profile_table, enrichment.USER_PROFILE_TABLE_SQL),
    (enrichment.purchase_enrichment_left, enrichment.PURCHASE_ENRICHMENT_LEFT_SQL),
    (enrichment.purchase_enrichment_inner, enrichment.PURCHASE_ENRICHMENT_INNER_SQL),
    (enrichment.purchase_enrichment_as_of, enrichment.PURCHASE_ENRICHMENT_AS_OF_SQL),
    (enrichment.purchase_enrichment_as_of_inner, enrichment.PURCHASE_ENRICHMENT_AS_OF_INNER_SQL),
    (enrichment.unmatched_purchases, enrichment.UNMATCHED_PURCHASES_SQL),
    (enrichment.enrichment_divergence, enrichment.ENRICHMENT_DIVERGENCE_SQL),
    (enrichment.profile_log_compact, enrichment.PROFILE_LOG_COMPACT_SQL),
    (enrichment.profile_versions, enrichment.PROFILE_VERSIONS_SQL),
    (enrichment.purchase_count_by_user, enrichment.PURCHASE_COUNT_BY_USER_SQL),
    (enrichment.user_profile_as_of, enrichment.USER_PROFILE_AS_OF_SQL),
    (enrichment.deleted_users, enrichment.DELETED_USERS_SQL),
    (words.word_count_upsert, words.WORD_COUNT_UPSERT_SQL),
    (colors.favourite_color_upsert, colors.FAVOURITE_COLOR_UPSERT_SQL),
    (balances.account_balance_upsert, balances.ACCOUNT_BALANCE_UPSERT_SQL),
    (enrichment.user_profile_upsert, enrichment.USER_PROFILE_UPSERT_SQL),
    (erasure.enriched_purchase_erasure, erasure.ENRICHED_PURCHASE_ERASURE_SQL),
    (strict_runs.strict_run_stops, strict_runs.STRICT_RUN_STOPS_SQL),
    (affinity.product_affinity, affinity.PRODUCT_AFFINITY_SQL),
    (sends.lost_sends, sends.LOST_SENDS_SQL),
    (repairs.transaction_reject_repair, repairs.TRANSACTION_REJECT_REPAIR_SQL),
    (identity.user_identity_groups, identity.USER_IDENTITY_GROUPS_SQL),
    (balances.account_average_balance, balances.ACCOUNT_AVERAGE_BALANCE_SQL),
    (words.daily_keywords, words.DAILY_KEYWORDS_SQL),
    (overdrafts.overdraft_episodes_stream, balances.OVERDRAFT_EPISODES_SQL),
    (word_streams.word_count_stream_restart_audit, word_streams.WORD_COUNT_STREAM_RESTART_AUDIT_SQL),
    (word_streams.word_count_updates_compact, word_streams.WORD_COUNT_UPDATES_COMPACT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_expected_sql(spark, data_root, folder, query, sql):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = query(spark, path).toPandas()
    expected = duck_for(path).execute(sql).df()
    assert_same_rows(got, expected)
