"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import history, investigations, load, reports
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark

CASES = {
    "landed_file_discovery": (load.landed_file_discovery, load.LANDED_FILE_DISCOVERY_SQL),
    "feed_typed_read": (load.feed_typed_read, load.FEED_TYPED_READ_SQL),
    "late_feed_rows": (load.late_feed_rows, load.LATE_FEED_ROWS_SQL),
    "stage_terminals": (load.stage_terminals, load.STAGE_TERMINALS_SQL),
    "stage_cards": (load.stage_cards, load.STAGE_CARDS_SQL),
    "stage_accounts": (load.stage_accounts, load.STAGE_ACCOUNTS_SQL),
    "stage_clients": (load.stage_clients, load.STAGE_CLIENTS_SQL),
    "fact_month": (load.fact_month, load.FACT_MONTH_SQL),
    "load_audit_per_file": (load.load_audit_per_file, load.LOAD_AUDIT_PER_FILE_SQL),
    "redelivered_files": (load.redelivered_files, load.REDELIVERED_FILES_SQL),
    "current_terminals": (history.current_terminals, history.CURRENT_TERMINALS_SQL),
    "current_clients": (history.current_clients, history.CURRENT_CLIENTS_SQL),
    "changes_terminals": (history.changes_terminals, history.CHANGES_TERMINALS_SQL),
    "changes_cards": (history.changes_cards, history.CHANGES_CARDS_SQL),
    "changes_accounts": (history.changes_accounts, history.CHANGES_ACCOUNTS_SQL),
    "changes_clients": (history.changes_clients, history.CHANGES_CLIENTS_SQL),
    "scd2_close_versions": (history.close_versions, history.SCD2_CLOSE_VERSIONS_SQL),
    "scd2_merge_terminals": (history.scd2_merge_terminals, history.SCD2_MERGE_TERMINALS_SQL),
    "scd2_merge_clients": (history.scd2_merge_clients, history.SCD2_MERGE_CLIENTS_SQL),
    "history_rebuild_terminals": (history.history_rebuild_terminals, history.HISTORY_REBUILD_TERMINALS_SQL),
    "history_rebuild_cards": (history.history_rebuild_cards, history.HISTORY_REBUILD_CARDS_SQL),
    "history_rebuild_accounts": (history.history_rebuild_accounts, history.HISTORY_REBUILD_ACCOUNTS_SQL),
    "history_rebuild_clients": (history.history_rebuild_clients, history.HISTORY_REBUILD_CLIENTS_SQL),
    "terminal_relocations": (history.terminal_relocations, history.TERMINAL_RELOCATIONS_SQL),
    "card_relinks": (history.card_relinks, history.CARD_RELINKS_SQL),
    "scd2_interval_integrity": (history.interval_integrity, history.INTERVAL_INTEGRITY_SQL),
    "scd2_conflict_check": (history.conflict_check, history.SCD2_CONFLICT_CHECK_SQL),
    "feed_null_violations": (load.feed_null_violations, load.FEED_NULL_VIOLATIONS_SQL),
    "card_owner_current": (reports.card_owner_current, reports.CARD_OWNER_CURRENT_SQL),
    "transaction_enrichment": (reports.transaction_enrichment, reports.TRANSACTION_ENRICHMENT_SQL),
    "next_transaction_per_account": (reports.next_transaction_per_account, reports.NEXT_TRANSACTION_PER_ACCOUNT_SQL),
    "card_previous_operations": (reports.card_previous_operations, reports.CARD_PREVIOUS_OPERATIONS_SQL),
    "card_operation_counts": (reports.card_operation_counts, reports.CARD_OPERATION_COUNTS_SQL),
    "conflicting_transaction_ids": (reports.conflicting_transaction_ids, reports.CONFLICTING_TRANSACTION_IDS_SQL),
    "orphan_fact_rows": (reports.orphan_fact_rows, reports.ORPHAN_FACT_ROWS_SQL),
    "declined_share_by_terminal": (reports.declined_share_by_terminal, reports.DECLINED_SHARE_BY_TERMINAL_SQL),
    "fraud_expired_passport": (reports.fraud_expired_passport, reports.FRAUD_EXPIRED_PASSPORT_SQL),
    "fraud_expired_passport_grace": (reports.fraud_expired_passport_grace, reports.FRAUD_EXPIRED_PASSPORT_GRACE_SQL),
    "fraud_expired_account": (reports.fraud_expired_account, reports.FRAUD_EXPIRED_ACCOUNT_SQL),
    "fraud_city_hop": (reports.fraud_city_hop, reports.FRAUD_CITY_HOP_SQL),
    "fraud_city_hop_clipped": (reports.fraud_city_hop_clipped, reports.FRAUD_CITY_HOP_CLIPPED_SQL),
    "fraud_amount_probing": (reports.fraud_amount_probing, reports.FRAUD_AMOUNT_PROBING_SQL),
    "fraud_amount_probing_clipped": (reports.fraud_amount_probing_clipped, reports.FRAUD_AMOUNT_PROBING_CLIPPED_SQL),
    "fraud_report_range": (reports.fraud_report_range, reports.FRAUD_REPORT_RANGE_SQL),
    "compromised_terminals": (investigations.compromised_terminals, investigations.COMPROMISED_TERMINALS_SQL),
    "rule_threshold_backtest": (investigations.rule_threshold_backtest, investigations.RULE_THRESHOLD_BACKTEST_SQL),
    "owner_as_of_transaction": (reports.owner_as_of_transaction_rows, reports.OWNER_AS_OF_TRANSACTION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    df = job(spark, root)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(root), sql, df.columns)
    assert len(got) == len(want)
    assert got == want
