"""Training, persistence and inference for the demand model."""
