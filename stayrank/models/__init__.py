"""Models fitted on the logs: click and preference models, graph scores and predictors."""
