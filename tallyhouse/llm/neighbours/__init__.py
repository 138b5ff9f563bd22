"""Approximate nearest neighbour search on sharded graphs with robust pruning."""

from tallyhouse.llm.neighbours.index import build_index, search_index

__all__ = ["build_index", "search_index"]
