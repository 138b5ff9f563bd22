"""Batch jobs that read input directories and write to an output directory.

Each job publishes its tables atomically and never modifies its input. Jobs are idempotent: a rerun
with the same arguments completes an interrupted run or returns the published result. The output of
a job that updates the state is itself a state directory and can be passed to the next job.
"""

from tallyhouse.jobs.chat import (
    export_chat_documents,
    refresh_chat_statistics,
    refresh_participant_statistics,
    store_chat_timeline,
)
from tallyhouse.jobs.economy import (
    advance_ready_games,
    archive_ledger_history,
    audit_round,
    award_achievements,
    build_infrastructure,
    compact_state,
    expel_defaulters,
    open_round,
    post_player_moves,
    process_request_log,
    publish_state_snapshot,
    purge_eliminated_countries,
    purge_finished_games,
    run_turn_cycle,
    settle_barters,
    settle_round,
    upsert_stock,
)
from tallyhouse.jobs.loads import (
    cascade_delete,
    delete_roots,
    ingest_chat_export,
    ingest_message_export,
    load_economy_dump,
    load_ledger_export,
    merge_message_export,
    restore_archived_games,
)
from tallyhouse.jobs.players import erase_players, player_profiles

__all__ = [
    "advance_ready_games",
    "archive_ledger_history",
    "audit_round",
    "award_achievements",
    "build_infrastructure",
    "cascade_delete",
    "compact_state",
    "delete_roots",
    "erase_players",
    "expel_defaulters",
    "export_chat_documents",
    "ingest_chat_export",
    "ingest_message_export",
    "load_economy_dump",
    "load_ledger_export",
    "merge_message_export",
    "open_round",
    "player_profiles",
    "post_player_moves",
    "process_request_log",
    "publish_state_snapshot",
    "purge_eliminated_countries",
    "purge_finished_games",
    "refresh_chat_statistics",
    "refresh_participant_statistics",
    "restore_archived_games",
    "run_turn_cycle",
    "settle_barters",
    "settle_round",
    "store_chat_timeline",
    "upsert_stock",
]
