"""Structured Streaming jobs that update tables incrementally as files arrive.

Each `start_` function takes an input and an output directory and returns the running query. When
restarted on the same directories, it resumes from its checkpoint. Results do not depend on
micro-batch boundaries or arrival order.
"""

from tallyhouse.streaming.alerts import start_report_alerts
from tallyhouse.streaming.barters import start_barter_settlement
from tallyhouse.streaming.counters import start_chat_counters, start_quota_monitor
from tallyhouse.streaming.ingest import start_message_ingest
from tallyhouse.streaming.replies import start_proposal_replies
from tallyhouse.streaming.sessions import start_chat_sessions

__all__ = [
    "start_barter_settlement",
    "start_chat_counters",
    "start_chat_sessions",
    "start_message_ingest",
    "start_proposal_replies",
    "start_quota_monitor",
    "start_report_alerts",
]
