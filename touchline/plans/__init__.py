"""Batch jobs that read from paths, apply operators and write the results."""
