"""Clean and validate customer-entered text. Trimming removes only leading and trailing U+0020, and nulls propagate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_replace,
    rlike,
    trim,
    try_element_at,
    upper,
)

# Email validation regexes by policy. The lenient pattern's unescaped dot matches any character, so
# "a@bcd" and "a@b@c" pass; the strict pattern requires a single @ and a literal dot in the domain.
EMAIL_PATTERNS = {
    "lenient": r"^[^@]+@[^@]+.[^@]+$",
    "strict": r"^[^@]+@[^@]+[.][^@]+$",
}

# Country codes and their lowercase aliases.
COUNTRY_ALIASES = {
    "US": ("united states", "usa", "u.s.a.", "u.s.", "us"),
    "UK": ("united kingdom", "great britain", "uk"),
    "CA": ("canada", "ca"),
    "AU": ("australia", "au"),
    "DE": ("germany", "deutschland", "de"),
    "FR": ("france", "fr"),
    "IN": ("india", "in"),
    "JP": ("japan", "jp"),
    "BR": ("brazil", "br"),
    "CN": ("china", "cn"),
    "SG": ("singapore", "sg"),
}


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text."""
    return lower(trim(text))


def extract_digits(text: Column | str) -> Column:
    """Keep only the digits 0-9, returning an empty string if there are none."""
    return regexp_replace(text, "[^0-9]+", "")


def is_email(text: Column | str, policy: str = "lenient") -> Column:
    """Check whether the untrimmed text matches the email pattern for ``policy``."""
    if policy not in EMAIL_PATTERNS:
        raise ValueError(
            f"unknown e-mail policy {policy!r}; expected one of {', '.join(EMAIL_PATTERNS)}"
        )
    return rlike(text, lit(EMAIL_PATTERNS[policy]))


def lookup_country_code(country: Column | str) -> Column:
    """Return the country code for a known alias, otherwise null."""
    code_by_alias = {
        alias: code for code, aliases in COUNTRY_ALIASES.items() for alias in aliases
    }
    return try_element_at(
        map_from_arrays(lit(list(code_by_alias)), lit(list(code_by_alias.values()))),
        normalize_text(country),
    )


def country_code(country: Column | str) -> Column:
    """Return the country code for a known alias, falling back to the trimmed, uppercased input."""
    return coalesce(lookup_country_code(country), upper(trim(country)))


def full_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Concatenate the trimmed first and last names with a space. Return null if either is null."""
    return concat(trim(first_name), lit(" "), trim(last_name))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
