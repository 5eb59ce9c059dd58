"""Training, storing, comparing and tuning purchase models with MLlib."""
