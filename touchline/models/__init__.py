"""Outcome models: sample preparation, training, scoring and evaluation."""
