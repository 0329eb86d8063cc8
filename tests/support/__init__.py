"""Shared test helpers: row builders, comparison utilities and pure-Python reference implementations."""
