"""Entity resolution jobs that match names and people across different spellings and keys."""

from musterbook.matching.duplicates import (
    linked_cadet_clusters,
    near_duplicate_registrations,
    orphan_key_repairs,
    placeholder_identifiers,
)
from musterbook.matching.golden import cadet_golden_records
from musterbook.matching.spellings import canonical_college_names, spelling_suggestions

__all__ = [
    "cadet_golden_records",
    "canonical_college_names",
    "linked_cadet_clusters",
    "near_duplicate_registrations",
    "orphan_key_repairs",
    "placeholder_identifiers",
    "spelling_suggestions",
]
