"""Losslessly parse a JSON object into its members and serialize it back.

Arguments and results are SQL strings; ``documents`` and ``rewrites`` expose them as columns.

No single Spark type represents a schemaless object exactly. ``variant`` sorts the fields and turns
``10.0`` into ``10``; ``map<string,string>`` preserves both but cannot tell ``"7"`` from ``7``. So a
marker space is inserted after every quote before the text is parsed as a map. After a closing quote
it is whitespace; after an opening quote it becomes the string's first character. A *member* is one
entry of that map: its value is null for JSON null, starts with a space for a string, and is JSON
text for anything else. The marker is internal to this module.
"""

from collections.abc import Callable, Sequence

from logweir.functions.numbers import has_long_float, shorten_float
from logweir.functions.patterns import STRING, WORD
from logweir.functions.sql_text import let, literal

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_OPTIONS = "map({})".format(", ".join(f"'{k}', '{v}'" for k, v in STRICT_JSON.items()))
_ESCAPED_QUOTE = literal(r"\"")
_QUOTE_CODE = literal(r"\u0022")
_ESCAPED_BACKSLASH = literal(r"\\")
_BACKSLASH_CODE = literal(r"\u005C")
_STRING_MARKER_PATTERN = literal(r'(\\.)|(") ')
_NEEDS_ESCAPE = literal(r'["\\\x00-\x1f]')
_SURROGATE_ESCAPE = literal(r"\uD")
_TOKEN_PATTERN = literal(rf"{STRING}|{WORD}|.")
_NAMES_VALUES_AND_BRACKETS = literal(rf"{STRING}:?|{WORD}|[^,]")


def parse(value: str) -> str:
    """Parse a JSON object into ordered members, keeping duplicate keys; null for non-objects."""
    return f"map_entries(from_json({_mark_strings(value)}, 'map<string,string>', {_OPTIONS}))"


def parse_bare_value(value: str) -> str:
    """Parse any JSON value into an unnamed member; null unless the text is exactly one value.

    The parser ignores anything after the closing bracket. Trailing text could close a wrapping
    object or array early, but not both, so the value is parsed both ways.
    """
    in_array = f"from_json(concat('[', {value}, ']'), 'array<string>', {_OPTIONS})"
    in_object = parse(f"""concat('{{"":', {value}, '}}')""")
    return f"CASE WHEN size({in_array}) = 1 THEN get({in_object}, 0) END"


def distinct(members: str) -> str:
    """Deduplicate members by key, keeping each key's first position and last value."""
    return let(
        "given",
        members,
        """CASE WHEN size(array_distinct(given.key)) = size(given) THEN given
           ELSE transform(array_distinct(given.key),
                          once -> element_at(filter(given, other -> other.key = once), -1)) END""",
    )


def find(members: str, field: str) -> str:
    """Return the last member named ``field``, or null. Bind ``members`` first: it is used twice."""
    reverse_position = f"array_position(reverse({members}.key), concat(' ', {field}))"
    return f"get(reverse({members}), int({reverse_position}) - 1)"


def read(members: str, field: str, extractor: Callable[[str], str]) -> str:
    """Apply an extractor such as :func:`text` to the member named ``field`` (a Python string)."""
    member = let("among", members, find("among", literal(field)))
    return let("found", member, extractor("found"))


def find_or_null(members: str, field: str) -> str:
    """Return the last member named ``field``, defaulting to one with a JSON null value."""
    return f"named_struct('key', concat(' ', {field}), 'value', {find(members, field)}.value)"


def name(member: str) -> str:
    """Return the member's decoded name."""
    return f"substring({member}.key, 2)"


def json_type(member: str) -> str:
    """Return the type (string, number, boolean, null, object or array), or SQL null if missing."""
    return f"""CASE WHEN {member} IS NULL THEN NULL
                    WHEN {member}.value IS NULL THEN 'null'
                    WHEN startswith({member}.value, ' ') THEN 'string'
                    WHEN startswith({member}.value, '{{') THEN 'object'
                    WHEN startswith({member}.value, '[') THEN 'array'
                    WHEN {member}.value IN ('true', 'false') THEN 'boolean'
                    ELSE 'number' END"""


def text(member: str) -> str:
    """Return a scalar (including ``null``) as unquoted text; empty for an object or array."""
    return f"""CASE WHEN startswith({member}.value, ' ') THEN substring({member}.value, 2)
                    WHEN {member} IS NULL THEN NULL
                    WHEN {member}.value IS NULL THEN 'null'
                    WHEN {opens_container(f'{member}.value')} THEN ''
                    ELSE {shorten_float(f'{member}.value')} END"""


def string(member: str) -> str:
    """Return the content of a JSON string, or null for any other type."""
    return f"CASE WHEN startswith({member}.value, ' ') THEN substring({member}.value, 2) END"


def children(member: str) -> str:
    """Return the members of a nested object, or null for any other type."""
    return f"""CASE WHEN startswith({member}.value, '{{')
                    THEN map_entries(from_json({member}.value, 'map<string,string>')) END"""


def map_array_elements(
    member: str, fields: Sequence[str], func: Callable[..., str]
) -> str:
    """Apply ``func`` to the members named in ``fields`` for each object in a nested array.

    Missing members are treated as JSON null. A non-object element makes the whole array null,
    except JSON null, which has no members. ``fields`` must be simple identifiers.
    """
    schema = ", ".join(f"` {field}`: string" for field in fields)
    selected_members = (
        f"named_struct('value', element.` {field}`)" for field in fields
    )
    return f"""CASE WHEN startswith({member}.value, '[')
                    THEN transform(from_json({member}.value, 'array<struct<{schema}>>'),
                                   element -> {func(*selected_members)}) END"""


def compact(member: str) -> str:
    """Serialize the member's value as compact JSON."""
    unmarked = f"regexp_replace({member}.value, {_STRING_MARKER_PATTERN}, '$1$2')"
    return f"""CASE WHEN startswith({member}.value, ' ')
                        THEN {quote(f'substring({member}.value, 2)')}
                    WHEN {member}.value IS NULL THEN 'null'
                    WHEN {opens_container(f'{member}.value')}
                        THEN {_deduplicate_keys(_normalize_json(unmarked))}
                    ELSE {shorten_float(f'{member}.value')} END"""


def render(members: str) -> str:
    """Serialize the members as a compact JSON object; null if the array is null."""
    pair = f"concat_ws(':', {quote(name('pair'))}, {compact('pair')})"
    return f"concat('{{', array_join(transform({members}, pair -> {pair}), ','), '}}')"


def quote(content: str) -> str:
    """Quote and escape the text as a JSON string."""
    return f"""IF({content} RLIKE {_NEEDS_ESCAPE}, btrim(to_json(array({content})), '[]'),
                  concat('"', {content}, '"'))"""


def opens_container(json: str) -> str:
    """Check whether the text starts like a JSON object or array."""
    return f"(startswith({json}, '{{') OR startswith({json}, '['))"


def needs_normalization(json: str) -> str:
    """Check whether Spark's JSON output may contain surrogate escapes or excess float digits."""
    return f"(contains({json}, {_SURROGATE_ESCAPE}) OR {has_long_float(json)})"


def _mark_strings(value: str) -> str:
    """Insert a marker space after each unescaped quote."""
    encoded = f"replace({value}, {_ESCAPED_BACKSLASH}, {_BACKSLASH_CODE})"
    encoded = f"replace({encoded}, {_ESCAPED_QUOTE}, {_QUOTE_CODE})"
    return f"""replace(IF(contains({value}, {_ESCAPED_QUOTE}), {encoded}, {value}), '"', '" ')"""


def _normalize_json(json: str) -> str:
    """Unescape surrogate pairs (such as emoji) and shorten floats in Spark's JSON output."""
    reserialized = (
        "btrim(to_json(from_json(concat('[', token, ']'), 'array<string>')), '[]')"
    )
    token = f"""CASE WHEN contains(token, {_SURROGATE_ESCAPE}) THEN {reserialized}
                     WHEN startswith(token, '"') THEN token
                     ELSE {shorten_float('token')} END"""
    tokens = (
        f"transform(regexp_extract_all(written, {_TOKEN_PATTERN}, 0), token -> {token})"
    )
    return let(
        "written",
        json,
        f"IF({needs_normalization('written')}, array_join({tokens}, ''), written)",
    )


def _deduplicate_keys(json: str) -> str:
    """Deduplicate object keys at every nesting level of valid JSON.

    The variant parser rejects duplicate keys, which detects the rare values to rebuild. Their
    tokens are folded over a stack of open containers, innermost first, each a list of its items.
    """
    pairs = """transform(
        array_distinct(filter(stack[0], item -> endswith(item, ':'))),
        label -> concat(
            label, element_at(stack[0], 1 - int(array_position(reverse(stack[0]), label)))))"""
    container_json = f"""IF(token = ']', concat('[', array_join(stack[0], ','), ']'),
                                 concat('{{', array_join({pairs}, ','), '}}'))"""
    deduplicated = f"""aggregate(
        regexp_extract_all(nested, {_NAMES_VALUES_AND_BRACKETS}, 0),
        CAST(array(array()) AS ARRAY<ARRAY<STRING>>),
        (stack, token) -> CASE
            WHEN token IN ('{{', '[') THEN concat(array(CAST(array() AS ARRAY<STRING>)), stack)
            WHEN token IN ('}}', ']')
                THEN concat(array(concat(stack[1], array({container_json}))), slice(stack, 3, size(stack)))
            ELSE concat(array(concat(stack[0], array(token))), slice(stack, 2, size(stack))) END
        )[0][0]"""
    return let(
        "nested", json, f"IF(try_parse_json(nested) IS NULL, {deduplicated}, nested)"
    )
