"""Rating prediction models: training, tuning, persistence and scoring."""
