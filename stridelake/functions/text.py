"""Normalization of text keys. Joins between zones never use these functions; they require exact matches."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    sha2,
    translate,
    trim,
    when,
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_key(key: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, correcting the two ways in which keys get mistyped."""
    return ascii_lower(trim(key))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number; null for placeholders, which have no nonzero digit."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(digits.rlike("[1-9]"), digits)


def pseudonymize_email(email: Column | str, salt: str) -> Column:
    """Return the SHA-256 digest of the salt followed by the email, as lowercase hex."""
    return sha2(concat(lit(salt), email), 256)
