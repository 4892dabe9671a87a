"""Parse and serialize record values using Python's standard JSON library."""

import json
import math
import re
from decimal import Decimal

ABSENT = object()
_NUMBER = re.compile(
    r"[+-]?(Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)", re.ASCII
)
_TRIM_CHARS = "".join(map(chr, range(0x21)))
_ESCAPES = {code: f"\\u{code:04X}" for code in range(0x20)} | {
    ord(char): "\\" + letter for char, letter in zip('"\\\b\t\n\f\r', '"\\btnfr')
}
_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def _reject_constant(constant):
    raise ValueError(constant)


def parse(value):
    """Classify a raw value and return (kind, parsed content), using ABSENT for non-JSON input."""
    if value is None:
        return "null_value", ABSENT
    trimmed = value.strip(" \t\r\n")
    if not trimmed:
        return "blank", ABSENT
    try:
        content, end = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(
            trimmed
        )
    except ValueError:
        return "malformed", ABSENT
    if isinstance(content, dict):
        return "object", content
    return ("not_object", content) if end == len(trimmed) else ("malformed", ABSENT)


def format_float(x):
    if x == 0 or 1e-3 <= abs(x) < 1e7:
        return repr(x)
    normalized = Decimal(repr(x)).normalize()
    digits = "".join(map(str, normalized.as_tuple().digits))
    return f"{'-' * (x < 0)}{digits[0]}.{digits[1:] or '0'}E{normalized.adjusted()}"


def compact(content):
    if isinstance(content, dict):
        return (
            "{"
            + ",".join(f"{compact(k)}:{compact(v)}" for k, v in content.items())
            + "}"
        )
    if isinstance(content, list):
        return "[" + ",".join(map(compact, content)) + "]"
    if isinstance(content, str):
        return '"' + content.translate(_ESCAPES) + '"'
    return format_float(content) if isinstance(content, float) else json.dumps(content)


def text(content):
    if content is ABSENT:
        return None
    if isinstance(content, (dict, list)):
        return ""
    return content if isinstance(content, str) else compact(content)


def json_type(content):
    return _TYPES.get(type(content), "number")


def number(field_text):
    trimmed = (field_text or "").strip(_TRIM_CHARS)
    return float(trimmed.rstrip("fFdD")) if _NUMBER.fullmatch(trimmed) else None


def finite(field_text):
    parsed = number(field_text)
    return parsed if parsed is not None and math.isfinite(parsed) else None


def epoch_seconds(content):
    parsed = number(text(content))
    if parsed is None:
        return int(content is True)
    trimmed = text(content).strip(_TRIM_CHARS)
    seconds = int(trimmed) if re.fullmatch(r"[+-]?\d+", trimmed) else parsed
    return int(max(min(seconds, 2**63 - 1), -(2**63) + 1))


def to_column_name(field):
    return re.sub("[A-Z]", lambda match: match[0].lower(), field)


def has_valid_column_names(fields):
    names = [to_column_name(field) for field in fields]
    return all(0 < len(name) <= 64 for name in names) and len(set(names)) == len(names)
