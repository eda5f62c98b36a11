"""Column expressions for listing data quality rules and derived attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    sha2,
    struct,
    to_json,
    trim,
    try_divide,
    unhex,
    upper,
    when,
)

MIN_SURFACE = 10
MAX_SURFACE = 500
MAX_PRICE = 5_000_000
MAX_CODE_LENGTH = 10
ENERGY_CLASSES = tuple("ABCDEFG")
WORST_ENERGY_CLASSES = ("F", "G")

_UUID_PATTERN = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"


def _is_in_range(col_name: str, min_exclusive: int, max_inclusive: int) -> Column:
    value = col(col_name)
    return value.isNotNull() & (value > min_exclusive) & (value <= max_inclusive)


def has_valid_surface() -> Column:
    """Check that the floor area is in (10, 500] square metres. Never null."""
    return _is_in_range("surface", MIN_SURFACE, MAX_SURFACE)


def has_valid_price() -> Column:
    """Check that the price is positive and at most five million euros. Never null; NaN fails."""
    return _is_in_range("price", 0, MAX_PRICE)


def is_valid() -> Column:
    """Check that the listing passes both data quality rules. Never null."""
    return has_valid_surface() & has_valid_price()


def rejection_reason() -> Column:
    """Return the first failed quality rule, 'surface' or 'price'; null for a valid listing."""
    return when(~has_valid_surface(), "surface").when(~has_valid_price(), "price")


def has_uuid() -> Column:
    """Check that the entire id matches the UUID format, case-insensitively. Never null."""
    return col("id").isNotNull() & col("id").rlike(_UUID_PATTERN)


def key_rejection_reason() -> Column:
    """Return the first warehouse constraint violated by the id or commune code; null if none."""
    return (
        when(col("id").isNull(), "missing_id")
        .when(~has_uuid(), "malformed_id")
        .when(col("code_insee").isNull(), "missing_code_insee")
        .when(length("code_insee") > MAX_CODE_LENGTH, "code_insee_too_long")
    )


def listing_id() -> Column:
    """Return the listing key: the lowercased id, since UUIDs are case-insensitive."""
    return lower("id")


def price_per_m2() -> Column:
    """Compute the asking price per square metre; null if `surface` is null or zero."""
    return try_divide("price", "surface")


def log_price_per_m2() -> Column:
    """Compute the log of the price per square metre; null unless both inputs are positive."""
    return log("price") - log("surface")


def energy_class() -> Column:
    """Normalize `dpe` to an energy class from A to G; null for any other value."""
    normalized = upper(trim("dpe"))
    return when(normalized.isin(*ENERGY_CLASSES), normalized)


def description_words(min_length: int) -> Column:
    """Tokenize the full description into distinct lowercase words; empty if it is missing."""
    text = lower(coalesce("description", lit("")))
    word_pattern = rf"[\p{{L}}\p{{M}}]{{{min_length},}}"
    return array_distinct(regexp_extract_all(text, lit(word_pattern), 0))


def fingerprint(*fields: str) -> Column:
    """Hash the full field values with SHA-256; digests match iff all fields match (null-safe)."""
    return unhex(sha2(to_json(struct(*fields)), 256))
