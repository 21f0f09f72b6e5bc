"""Format-preserving pseudonymization of personal identifiers, dates and email addresses, using only Spark SQL functions.

A value that passes format validation is converted to digits, encrypted with a keyed permutation, and written back in
its original format with a recomputed checksum. A pseudonym is therefore valid wherever the original was, equal values
get equal pseudonyms across documents and formats, and distinct values never collide. No mapping table or shuffle is needed.

This is pseudonymization, not anonymization: anyone with the key can reverse it. A digest of the key appears in the
query plan, so protect plans and event logs as you would the key.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    left,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from musterbook.llm.days import FIRST_DAY, LAST_DAY, permute_day
from musterbook.llm.feistel import FeistelCipher
from musterbook.llm.frames import expand_struct, let, text_column

# Dates are parsed with the first format that yields a valid date.
_DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy")

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _extract_digit_array(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>")


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(
            segments,
            replacements.cast("array<string>"),
            lambda a, b: concat_ws("", a, b),
        ),
        "",
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    return _interleave(split(value, r"\d"), digits)


def _permute_decimal(permute: FeistelCipher, digits: Column, tweak: Column) -> Column:
    return permute(digits, array_repeat(lit(10), size(digits)), tweak)


def _pseudonymize_card(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving the two-digit network prefix and recomputing the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = transform(
            reverse(payload), lambda d, i: when(i % 2 == 0, doubled[d]).otherwise(d)
        )
        return array_append(
            payload,
            pmod(aggregate(terms, lit(0), lambda acc, term: acc - term), lit(10)),
        )

    def pseudonymize_digits(digits: Column) -> Column:
        network = F.slice(digits, 1, 2)
        account = F.slice(digits, 3, size(digits) - 3)
        tweak = concat(lit("card"), network.cast("string"))
        permuted = concat(network, _permute_decimal(permute, account, tweak))
        is_valid = append_check_digit(concat(network, account)) == digits
        return when(is_valid, _replace_digits(value, let(permuted, append_check_digit)))

    return let(_extract_digit_array(value), pseudonymize_digits)


def _pseudonymize_iban(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code and any letters and recomputing the two check digits."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def build_iban(bban: Column) -> Column:
        def update_mod97(remainder: Column, char: Column) -> Column:
            number = conv(char, 36, 10).cast("int")
            return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

        chars = regexp_extract_all(concat(bban, country, lit("00")), lit(r"\w"), 0)
        return concat(
            country,
            lpad((98 - aggregate(chars, lit(0), update_mod97)).cast("string"), 2, "0"),
            bban,
        )

    permuted = _replace_digits(
        account,
        _permute_decimal(
            permute, _extract_digit_array(account), concat(lit("iban"), country)
        ),
    )
    return when(build_iban(account) == value, let(permuted, build_iban))


def _iban_pattern() -> str:
    """Build the IBAN regex, limiting space-separated IBANs to their country's length.

    Matching trailing text would make validation fail and leave the IBAN exposed.
    """

    def build_grouped_pattern(length: int, countries: str) -> str:
        groups, remainder = divmod(length - 4, 4)
        tail = rf" [A-Z\d]{{{remainder}}}" if remainder else ""
        return (
            rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z\d]{{4}}){{{groups}}}{tail}"
        )

    country_pattern = "|".join(
        build_grouped_pattern(*entry) for entry in _IBAN_COUNTRIES.items()
    )
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
    )
    return rf"(?=[A-Z][A-Z]\d)(?:{country_pattern}|{fallback_pattern})"


def _pseudonymize_north_american_phone(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize a North American phone number, mapping it the same way with or without its country code.

    Area codes and exchanges start with 2-9. After "+1", one that starts with 0 or 1 is treated as a typo, and its
    replacement also starts with 0 or 1.
    """

    def pseudonymize_digits(digits: Column) -> Column:
        national = F.slice(digits, -10, 10)
        offsets = transform(
            national, lambda digit, i: when(i.isin(0, 3) & (digit > 1), 2).otherwise(0)
        )
        radices = transform(
            offsets,
            lambda offset, i: when(i.isin(0, 3) & (offset == 0), 2).otherwise(
                10 - offset
            ),
        )
        permuted = permute(
            zip_with(national, offsets, lambda digit, offset: digit - offset),
            radices,
            "phone",
        )
        new_digits = zip_with(permuted, offsets, lambda rank, offset: rank + offset)
        return _replace_digits(
            value, concat(F.slice(digits, 1, size(digits) - 10), new_digits)
        )

    return let(_extract_digit_array(value), pseudonymize_digits)


def _pseudonymize_international_phone(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize an international phone number, preserving the first three digits, which contain the country code."""

    def pseudonymize_digits(digits: Column) -> Column:
        prefix = F.slice(digits, 1, 3)
        permuted = _permute_decimal(
            permute, F.slice(digits, 4, 12), concat(lit("phone"), prefix.cast("string"))
        )
        return _replace_digits(value, concat(prefix, permuted))

    return let(_extract_digit_array(value), pseudonymize_digits)


def _pseudonymize_ssn(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize an SSN within the valid range: area 001-899 except 666, with a nonzero group and serial."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(permute(ranks, lit([898, 99, 9999]), "ssn"), format_ssn))


def _pseudonymize_ip_address(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    range_starts = lit([0, 10, 100])
    range_sizes = lit([10, 90, 156])

    def pseudonymize_octets(octets: Column) -> Column:
        ranks = transform(
            octets, lambda octet: octet.cast("int") - range_starts[F.length(octet) - 1]
        )
        radices = transform(octets, lambda octet: range_sizes[F.length(octet) - 1])
        is_valid = array_min(
            zip_with(ranks, radices, lambda rank, radix: (rank >= 0) & (rank < radix))
        )
        new_octets = zip_with(
            permute(ranks, radices, "ip"),
            octets,
            lambda rank, octet: rank + range_starts[F.length(octet) - 1],
        )
        return when(is_valid, array_join(new_octets.cast("array<string>"), "."))

    return let(split(value, r"\."), pseudonymize_octets)


def _pseudonymize_date(value: Column, permute: FeistelCipher) -> Column:
    """Map a valid date in 1900-2099 to another date, using the same mapping for every date format."""

    def parse_date(date_format: str) -> Column:
        parts = [
            substring(value, date_format.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        ]
        date = concat_ws("-", *parts).try_cast("date")
        matches_format = translate(value, "0123456789", "_" * 10) == translate(
            lit(date_format), "yMd", "___"
        )
        is_valid = matches_format & date.between(FIRST_DAY, LAST_DAY)
        return when(
            is_valid, struct(lit(date_format).alias("layout"), date.alias("day"))
        )

    def pseudonymize_parsed_date(parsed: Column) -> Column:
        def format_date(iso_date: Column) -> Column:
            formatted = parsed["layout"]
            for part, start in (("yyyy", 1), ("MM", 6), ("dd", 9)):
                formatted = replace(
                    formatted, lit(part), substring(iso_date, start, len(part))
                )
            return formatted

        return when(
            parsed.isNotNull(),
            let(permute_day(parsed["day"], permute).cast("string"), format_date),
        )

    return let(coalesce(*map(parse_date, _DATE_FORMATS)), pseudonymize_parsed_date)


def _pseudonymize_email(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize an email's local part, preserving each character's class and case. The domain is unchanged."""
    domain = substring_index(value, "@", -1)

    def encode_char(char: Column) -> Column:
        code = F.ascii(char)
        ascii_ranges = [(ord(first), ord(last)) for first, last in ("09", "AZ", "az")]
        offset = coalesce(
            *(when(code.between(first, last), first) for first, last in ascii_ranges),
            code,
        )
        radix = coalesce(
            *(
                when(code.between(first, last), last - first + 1)
                for first, last in ascii_ranges
            ),
            lit(1),
        )
        return struct(
            offset.alias("least"), radix.alias("radix"), (code - offset).alias("rank")
        )

    def pseudonymize_chars(encoded_chars: Column) -> Column:
        permuted = permute(
            encoded_chars["rank"],
            encoded_chars["radix"],
            concat(lit("@"), lower(domain)),
        )
        local_part = zip_with(
            permuted, encoded_chars["least"], lambda rank, offset: F.char(rank + offset)
        )
        return concat(array_join(local_part, ""), lit("@"), domain)

    return let(
        transform(split(substring_index(value, "@", 1), ""), encode_char),
        pseudonymize_chars,
    )


@dataclass(frozen=True)
class _PiiFormat:
    """A PII detection regex and its pseudonymization function, which returns null if a match fails validation."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


_EMAIL_FORMAT = _PiiFormat(
    "email",
    r"[\w.%+-]{1,64}+@[A-Za-z0-9][A-Za-z0-9.-]{0,250}\.[A-Za-z]{2,24}",
    _pseudonymize_email,
)
_NUMERIC_FORMATS = (
    # No card starts with 20. Matching a preceding year as the first group would fail validation and leave the card exposed.
    _PiiFormat(
        "card",
        r"\d{16}|(?!20)[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    _PiiFormat("iban", _iban_pattern(), _pseudonymize_iban),
    _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    _PiiFormat(
        "date", r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}", _pseudonymize_date
    ),
    _PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
        r"|\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
        _pseudonymize_north_american_phone,
    ),
    _PiiFormat(
        "phone",
        r"\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}",
        _pseudonymize_international_phone,
    ),
)
PII_KINDS = frozenset(
    pii_format.kind for pii_format in (_EMAIL_FORMAT, *_NUMERIC_FORMATS)
)

# Match a number only if it is not part of a longer word or number. A date may be followed by a time.
_CANDIDATE_PATTERN = (
    rf"(?<!\w)(?:(?<![.%+-]){_EMAIL_FORMAT.pattern}|(?=[\d+(A-Z])(?<!\d[.-])"
    rf"(?:{'|'.join(pii_format.pattern for pii_format in _NUMERIC_FORMATS)})(?:(?=T\d\d:)|(?!\w|[.-]\d)))"
)


def pseudonymize(
    documents: DataFrame,
    key: str,
    *,
    kinds: Collection[str] = PII_KINDS,
    restore: bool = False,
    text: str = "text",
) -> DataFrame:
    """Replace valid PII values throughout each text with same-length pseudonyms, and list them in ``pseudonyms``.

    ``pseudonyms`` contains the ``kind`` and new ``value`` of each replacement in text order; original values are not
    retained. Matches that fail validation and all other text are left unchanged. A null text stays null and gets an
    empty list. Rows are processed independently, including duplicates, and empty input returns an empty result. Other
    columns pass through, except that an existing ``pseudonyms`` column is overwritten.

    Args:
        kinds: Subset of ``PII_KINDS`` to replace.
        restore: Whether to convert pseudonyms back to their original values.
    """
    if unknown_kinds := set(kinds) - PII_KINDS:
        raise ValueError(
            f"unknown kinds {sorted(unknown_kinds)}; choose from {sorted(PII_KINDS)}"
        )
    permute = FeistelCipher(key, inverse=restore)
    original = text_column(text)

    def pseudonymize_match(value: Column) -> Column:
        def try_format(pii_format: _PiiFormat) -> Column:
            def tag_with_kind(pseudonym: Column) -> Column:
                return when(
                    pseudonym.isNotNull(),
                    struct(
                        lit(pii_format.kind).alias("kind"), pseudonym.alias("value")
                    ),
                )

            return when(
                value.rlike(f"^(?:{pii_format.pattern})$"),
                let(pii_format.rewrite(value, permute), tag_with_kind),
            )

        unchanged = struct(lit(None).cast("string").alias("kind"), value.alias("value"))
        return coalesce(
            *(
                try_format(pii_format)
                for pii_format in (_EMAIL_FORMAT, *_NUMERIC_FORMATS)
                if pii_format.kind in kinds
            ),
            unchanged,
        )

    def build_result(replacements: Column) -> Column:
        pseudonyms = F.filter(replacements, lambda x: x["kind"].isNotNull())
        rewritten = when(
            size(pseudonyms) > 0,
            _interleave(split(original, _CANDIDATE_PATTERN), replacements["value"]),
        )
        return struct(
            coalesce(rewritten, original).alias(text), pseudonyms.alias("pseudonyms")
        )

    # Every candidate contains a digit or "@", which is much cheaper to check than the full pattern.
    candidates = when(
        original.rlike(r"[0-9@]"),
        regexp_extract_all(original, lit(_CANDIDATE_PATTERN), 0),
    )
    replacements = transform(coalesce(candidates, array()), pseudonymize_match)
    return expand_struct(
        documents, let(replacements, build_result), [text, "pseudonyms"]
    )
