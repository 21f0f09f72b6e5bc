"""Expressions that map free-text labels to canonical values. Matching ignores case and surrounding spaces."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trim, upper, when

from musterbook.functions.literals import map_lookup

Synonyms = Mapping[str, Iterable[str]]


def normalize_label(column: Column | str) -> Column:
    """Trim and uppercase a label for comparison."""
    return upper(trim(column))


def build_synonym_lookup(synonyms: Synonyms) -> dict[str, str]:
    """Map each known spelling, uppercased to match :func:`normalize_label`, to its canonical label."""
    return {
        spelling.upper(): label
        for label, variants in synonyms.items()
        for spelling in (label, *variants)
    }


def map_synonyms(
    column: Column | str, synonyms: Synonyms, fallback: Column | None = None
) -> Column:
    """Map known spellings to canonical labels, and other values to ``fallback`` (default: the trimmed input)."""
    canonical_label = map_lookup(
        normalize_label(column), build_synonym_lookup(synonyms)
    )
    return coalesce(canonical_label, trim(column) if fallback is None else fallback)


def map_prefixes(
    column: Column | str, labels: Iterable[str], fallback: Column | None = None
) -> Column:
    """Return the first label that is a prefix of the value, or else ``fallback`` (default: the trimmed input)."""
    matches = (
        when(normalize_label(column).startswith(label.upper()), label)
        for label in labels
    )
    return coalesce(*matches, trim(column) if fallback is None else fallback)


def is_any_of(column: Column | str, labels: Iterable[str]) -> Column:
    return normalize_label(column).isin([label.upper() for label in labels])


def ordinal_encode(
    column: Column | str, ordered_labels: Iterable[str], default: int
) -> Column:
    """Return the label's 1-based position in ``ordered_labels``, or ``default`` for unknown labels and nulls."""
    positions = {
        label.upper(): position
        for position, label in enumerate(ordered_labels, start=1)
    }
    return coalesce(map_lookup(normalize_label(column), positions, "int"), lit(default))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)
