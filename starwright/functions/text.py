"""Text normalization, classification and matching. "Space" means U+0020 only."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value placeholders and accepted boolean strings, all lowercase.
PLACEHOLDERS = ("", "-", "n/a", "null", "unknown")
YES = ("y", "yes", "1", "true")
FALSE_VALUES = ("n", "no", "0", "false")


def normalize_code(text: Column | str) -> Column:
    """Trim and lowercase the text so that manually entered codes compare equal."""
    return F.lower(F.trim(text))


def normalize_spaces(text: Column | str) -> Column:
    """Trim the text and collapse consecutive spaces into one."""
    return F.regexp_replace(F.trim(text), " {2,}", " ")


def match_form(text: Column | str) -> Column:
    """Normalize spaces and lowercase the text; accents and Unicode composition are unchanged."""
    return F.lower(normalize_spaces(text))


def null_if_in(text: Column, *values: str) -> Column:
    """Replace the given values with null."""
    return F.when(~text.isin(*values), text)


def is_placeholder(text: Column | str) -> Column:
    """Return whether the text is a missing-value placeholder such as ``n/a``."""
    return normalize_code(text).isin(*PLACEHOLDERS)


def parse_flag(text: Column | str) -> Column:
    """Parse a yes/no flag as a boolean; return null for unrecognized values."""
    code = normalize_code(text)
    return F.when(code.isin(*YES), True).when(code.isin(*FALSE_VALUES), False)


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches; unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def value_pattern(text: Column | str) -> Column:
    """Return a value's format mask: ASCII digits become ``9``, uppercase letters ``A`` and lowercase ``a``."""
    return F.translate(
        text,
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        "9" * 10 + "A" * 26 + "a" * 26,
    )


def normalize_email(text: Column | str) -> Column:
    """Normalize an email address for comparison; return null if it has no ``@``."""
    address = normalize_code(text)
    return F.when(address.contains("@"), address)


def usable_phone(text: Column | str) -> Column:
    """Extract a phone number's digits; return null if there are fewer than seven or all are zero."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when((F.length(digits) >= 7) & digits.rlike("[1-9]"), digits)
