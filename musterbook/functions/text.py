"""String expressions for free text, phone numbers and keys."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    right,
    translate,
)


def collation_key(column: Column | str) -> Column:
    """Return a case- and accent-insensitive sort key, so that ``absent`` sorts before ``Present``."""
    return collate(column, "UNICODE_CI_AI")


def extract_digits(column: Column | str) -> Column:
    """Remove all characters except the digits 0-9. Input without digits returns an empty string."""
    return regexp_replace(column, "[^0-9]+", "")


def standardize_phone(column: Column | str, length: int) -> Column:
    """Keep the last ``length`` digits, dropping separators and dialling prefixes. Shorter numbers are not padded."""
    return right(extract_digits(column), lit(length))


def blank_to_null(column: Column | str) -> Column:
    return nullif(column, lit(""))


def shape(column: Column | str) -> Column:
    """Return a string's format mask, replacing each ASCII digit with ``9`` and each ASCII letter with ``A``."""
    mask_chars = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return translate(column, string.digits + string.ascii_letters, mask_chars)


def _build_accent_map() -> dict[str, str]:
    """Map each accented lowercase Latin letter to its ASCII base letter."""
    letters = (
        chr(code_point) for code_point in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))
    )
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    return {
        letter: base
        for letter, base in base_letters.items()
        if base in string.ascii_lowercase
    }


def tokenize_name(column: Column | str) -> Column:
    """Split a name into lowercase tokens with Latin accents removed. Periods and apostrophes are not delimiters."""
    accent_map = _build_accent_map()
    unaccented = translate(
        lower(column), "".join(accent_map), "".join(accent_map.values())
    )
    normalized = regexp_replace(unaccented, r"[.'’\u0300-\u036f]", "")
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
