"""Query patterns that stay exact and well distributed when keys are heavily skewed."""
