"""Normalize and validate column names for export tables. Arguments and results are SQL strings."""

from string import ascii_lowercase, ascii_uppercase

# MySQL's maximum identifier length.
MAX_LENGTH = 64


def normalize_column_name(field: str) -> str:
    """Lowercase the ASCII letters in a field name, leaving other characters unchanged."""
    lowercased = f"translate({field}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(lower({field}) = {field}, {field}, {lowercased})"


def column_names(fields: str) -> str:
    """Apply :func:`normalize_column_name` to an array, with a fast path if it is all lowercase."""
    concatenated = f"concat_ws('', {fields})"
    normalized = f"transform({fields}, one -> {normalize_column_name('one')})"
    return f"IF(lower({concatenated}) = {concatenated}, {fields}, {normalized})"


def is_valid_name(name: str) -> str:
    """Check that the name is non-empty and at most ``MAX_LENGTH`` characters long."""
    return f"(length({name}) > 0 AND length({name}) <= {MAX_LENGTH})"


def are_valid_names(names: str) -> str:
    """Check that all column names in an array are valid and unique."""
    return f"""(forall({names}, one -> {is_valid_name('one')})
                AND size(array_distinct({names})) = size({names}))"""
