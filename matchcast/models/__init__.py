"""Training and inference for the score prediction models."""
