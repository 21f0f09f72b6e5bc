"""Helpers that embed small constants and lookup tables in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, try_element_at


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested value to a single literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type)


def map_lookup(key: Column, mapping: Mapping, value_type: str = "string") -> Column:
    """Look up ``key`` in ``mapping`` and return its value as SQL type ``value_type``, or null if it is missing."""
    return try_element_at(
        typed_literal(mapping, f"map<string,{value_type}>"), key.cast("string")
    )
