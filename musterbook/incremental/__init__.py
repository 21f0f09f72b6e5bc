"""Incremental jobs that merge late-arriving data into existing tables instead of rebuilding them."""

from musterbook.incremental.postings import unit_history, unit_roster_upsert

__all__ = [
    "unit_history",
    "unit_roster_upsert",
]
