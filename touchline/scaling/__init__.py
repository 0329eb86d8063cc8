"""Utilities that limit task size when the data is skewed toward one team, season or class."""
