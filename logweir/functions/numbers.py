"""Number parsing and formatting. Arguments and results are SQL strings."""

import re

from logweir.functions.sql_text import literal

_PADDING = r"[\x00-\x20]*+"
_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+[fFdD]?+"
_PADDED_NUMBER = rf"{_PADDING}[+-]?+(?:Infinity|{_DECIMAL}){_PADDING}"
_NUMBER = literal(rf"^{_PADDED_NUMBER}\z")
_INTEGER = literal(rf"^{_PADDING}[+-]?+\d++{_PADDING}\z")
_LONG_MANTISSA = literal(r"\d\.\d{15,}+E|\dE-32\d")
_PRINTF_FORM = literal(r"(\.\d+?)0*e\+?(-?)0*(\d+)")
_LONG_MAX = 2**63 - 1


def is_number(constant: str) -> bool:
    """Check on the driver whether :func:`number` would accept a Python string."""
    return re.fullmatch(_PADDED_NUMBER, constant, re.ASCII) is not None


def number(text: str) -> str:
    """Parse the text as a double; null if it is not numeric.

    Accepts an optional sign followed by ``Infinity`` or a decimal with an optional exponent and
    type suffix. A plain cast would also accept ``NaN`` and ``inf``, and NaN compares greater than
    any other number.
    """
    return f"CASE WHEN {text} RLIKE {_NUMBER} THEN try_cast({text} AS DOUBLE) END"


def finite_number(text: str) -> str:
    """Like :func:`number`, but infinite values become null."""
    return f"""CASE WHEN abs({number(text)}) < double('Infinity')
                    THEN try_cast({text} AS DOUBLE) END"""


def parse_long(text: str) -> str:
    """Parse as a long truncated toward zero, or null. Integers stay exact; overflow saturates."""
    return f"""coalesce(
        CASE WHEN {text} RLIKE {_INTEGER} THEN try_cast({text} AS BIGINT) END,
        try_cast({number(text)} AS BIGINT),
        CAST(signum({number(text)}) AS BIGINT) * {_LONG_MAX})"""


def has_long_float(text: str) -> str:
    """Check whether the text contains a float the JVM may have formatted with excess digits."""
    return f"(contains({text}, 'E') AND {text} RLIKE {_LONG_MANTISSA})"


def shorten_float(token: str) -> str:
    """Rewrite a float in a non-string JSON token to its shortest round-trip representation.

    Before version 19, Java formats some doubles with excess digits: 2e23 as
    ``1.9999999999999998E23``. All versions add a redundant second digit to the smallest values:
    5e-324 becomes ``4.9E-324``.
    """
    candidates = f"""filter(
        transform(array('%#.0e', '%.14e', '%.15e', '%.16e'),
                  form -> replace(format_string(form, double({token})), '.e', '.0e')),
        digits -> double(digits) = double({token}))"""
    return f"""CASE WHEN {has_long_float(token)}
        THEN coalesce(regexp_replace(get({candidates}, 0), {_PRINTF_FORM}, '$1E$2$3'), {token})
        ELSE {token} END"""
