"""Scalar expressions and helpers for scores, dates, URLs, outcomes, HTML and JSON."""
