"""Text scoring with count-based language models trained on the whole corpus."""

from tallyhouse.llm.scoring.texts import score_texts

__all__ = ["score_texts"]
