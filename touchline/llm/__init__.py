"""Prepare crawled text for LLM training: extraction, filtering, near-duplicate detection, tokenization and packing.

Nothing else in the library depends on this subpackage.
"""
