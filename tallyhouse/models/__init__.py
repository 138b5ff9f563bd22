"""Models trained on historical data. `train` saves to a new directory and `score` loads from it."""
