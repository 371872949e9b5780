"""Statistical models for budget planning."""
