"""Fraud models: encoding, training, storage, scoring and Shapley values."""
