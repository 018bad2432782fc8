"""Training, tuning, persistence and inference for classification and clustering models."""
