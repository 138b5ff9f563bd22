"""Game chat operators: ingestion, message histories, counters, content and moderation."""
