"""Spark jobs that load, settle and analyse turn-based economy games and their chats."""

from tallyhouse.rules import STANDARD, Rules
from tallyhouse.session import build_session
from tallyhouse.sources.snapshots import Changes, Snapshot

__all__ = ["STANDARD", "Changes", "Rules", "Snapshot", "build_session"]
