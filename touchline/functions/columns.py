"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are taken literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def translate(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in a small, non-empty mapping. Return null if no key matches."""
    return F.coalesce(
        *(F.when(value == key, result) for key, result in mapping.items())
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build an array, map or struct from a single literal, avoiding the per-element JVM calls of ``lit``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
