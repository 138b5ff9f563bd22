"""Readers and writers for stored tables, raw dumps and exported chat documents."""
