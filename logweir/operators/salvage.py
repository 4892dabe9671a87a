"""Recover JSON objects from values that the jobs reject, without inferring missing data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from logweir.functions import members
from logweir.functions.fields import with_fields
from logweir.functions.patterns import SPACE, STRING, WORD
from logweir.functions.sql_text import let, literal

_SINGLE_QUOTED = r"'(?:[^'\\]++|\\.)*+'"
_OPENS_OBJECT = literal(rf"^{SPACE}\{{")
_OPENS_ARRAY = literal(rf"^{SPACE}\[")
_OPENS_STRING = literal(rf'^{SPACE}"')
_OPENS_SINGLE_QUOTED = literal(rf"^{SPACE}\{{{SPACE}'")

# A double- or single-quoted string, an unterminated string, a trailing comma, a word, or one character.
_LOOSE_TOKEN = literal(
    rf"""(?s){STRING}|{_SINGLE_QUOTED}|["'].*+|,{SPACE}[\]}}]|{WORD}|."""
)
_IS_SINGLE_QUOTED = literal(rf"(?s)^{_SINGLE_QUOTED}\z")
_REDUNDANT_PREFIX = literal(rf"^,{SPACE}(?=.)|^(-?)0+(?=\d)")

# Python and JavaScript literals mapped to valid JSON replacements.
_JSON_WORDS = {
    "True": "true",
    "False": "false",
    "None": "null",
    "undefined": "null",
    "NaN": "null",
    "Infinity": '"Infinity"',
    "-Infinity": '"-Infinity"',
}

# A number or bare word is complete only if a delimiter follows; otherwise it may be truncated.
_VALUE_START = rf"(?:{STRING}|[\[{{]|{WORD}(?=[ \t\r\n,]))"
_MEMBER_START = rf"(?:^{SPACE}\{{|{SPACE},){SPACE}{STRING}{SPACE}:{SPACE}{_VALUE_START}"
# A member up to the end of a scalar or the start of a container, a string, or any other text.
_STRUCTURE_TOKEN = literal(rf"""(?s){_MEMBER_START}|{STRING}|".*+|[^"\[\]{{}},]++|.""")
_STARTS_MEMBER = literal(rf'^{SPACE}[{{,]{SPACE}"')


def salvage(records: DataFrame) -> DataFrame:
    """Recover JSON objects where possible, keeping all rows and adding the ``recovery`` method.

    * ``intact``: the value was an object and is unchanged.
    * ``double_encoded``: it was a JSON string containing an object.
    * ``array_wrapped``: it was an array; each object in it becomes a row, numbered by ``piece``.
    * ``single_quoted``: it had single quotes.
    * ``loose_syntax``: it had trailing commas, leading zeros or literals like ``NaN``.
    * ``cut_off``: it was truncated; only the complete fields are kept.
    * ``unrecoverable``: none of these applied, and the value is unchanged.
    """
    value_column = "record_value"
    recovery_sql = f"IF({value_column} RLIKE {_OPENS_SINGLE_QUOTED}, 'single_quoted', 'loose_syntax')"
    closed_object_sql = (
        f"concat(left(strict, {_complete_members_length_sql('strict')}), '}}')"
    )
    repair_sql = let(
        "strict",
        _normalize_json_sql(value_column),
        f"""IF({members.parse('strict')} IS NULL,
               {_recovery_attempt_sql("'cut_off'", f"array({closed_object_sql})")},
               {_recovery_attempt_sql(recovery_sql, "array(strict)")})""",
    )
    attempt_sql = f"""CASE
        WHEN is_object THEN named_struct('recovery', 'intact', 'objects', array({value_column}))
        WHEN {value_column} RLIKE {_OPENS_OBJECT} THEN {repair_sql}
        WHEN {value_column} RLIKE {_OPENS_ARRAY}
            THEN {_recovery_attempt_sql("'array_wrapped'", f"from_json({value_column}, 'array<string>')")}
        WHEN {value_column} RLIKE {_OPENS_STRING}
            THEN {_recovery_attempt_sql("'double_encoded'", f"array(get_json_object({value_column}, '$'))")} END"""
    exploded = (
        with_fields(records)
        .withColumn("_attempt", expr(attempt_sql))
        .selectExpr("*", "posexplode_outer(_attempt.objects) AS (_index, _object)")
    )
    return exploded.withColumn(
        value_column, coalesce("_object", value_column)
    ).selectExpr(
        *records.columns,
        "ifnull(_index, 0) + 1 AS piece",
        "IF(_object IS NULL, 'unrecoverable', _attempt.recovery) AS recovery",
    )


def _recovery_attempt_sql(recovery_sql: str, candidates_sql: str) -> str:
    """Build SQL for a struct of the recovery method and the candidates that are strict JSON objects."""
    objects_sql = f"filter({candidates_sql}, candidate -> {members.parse('candidate')} IS NOT NULL)"
    return f"named_struct('recovery', {recovery_sql}, 'objects', {objects_sql})"


def _complete_members_length_sql(json_sql: str) -> str:
    """Build SQL for the end position of an object's last complete member, using bracket depth.

    The depth is 0 between members, and null from the first top-level token that starts no member.
    """
    depth_delta_sql = """CASE WHEN startswith(token, '"') THEN 0
                     WHEN right(token, 1) IN ('[', '{') THEN 1
                     WHEN token IN (']', '}') THEN -1 ELSE 0 END"""
    depth_sql = f"IF(seen.depth = 0 AND token NOT RLIKE {_STARTS_MEMBER}, NULL, seen.depth + {depth_delta_sql})"
    return f"""aggregate(
        regexp_extract_all({json_sql}, {_STRUCTURE_TOKEN}, 0),
        named_struct('depth', 0, 'length', 0, 'whole', 0),
        (seen, token) -> named_struct(
            'depth', {depth_sql},
            'length', seen.length + length(token),
            'whole', IF(seen.depth = 0, seen.length, seen.whole)),
        seen -> IF(seen.depth = 0, seen.length, seen.whole))"""


def _normalize_json_sql(json_sql: str) -> str:
    """Build SQL that rewrites non-standard tokens as strict JSON, preserving string contents."""
    literal_cases_sql = " ".join(
        f"WHEN token = {literal(token)} THEN {literal(replacement)}"
        for token, replacement in _JSON_WORDS.items()
    )
    content_sql = "get_json_object(token, '$')"
    normalized_token_sql = f"""CASE {literal_cases_sql}
        WHEN token RLIKE {_IS_SINGLE_QUOTED} THEN coalesce({members.quote(content_sql)}, token)
        ELSE regexp_replace(token, {_REDUNDANT_PREFIX}, '$1') END"""
    tokens_sql = f"regexp_extract_all({json_sql}, {_LOOSE_TOKEN}, 0)"
    return f"array_join(transform({tokens_sql}, token -> {normalized_token_sql}), '')"
