"""Extract named top-level JSON fields into typed columns.

    with_fields(logs, user_key=USER, action=text("action"), amount=number("amount"))

Field names are literal and case-sensitive (``a.b`` is one name). Duplicate keys resolve to their
last value. Values that are not JSON objects have no fields.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StringType, StructField, StructType

from logweir.execution import evaluate_once
from logweir.functions import members, numbers
from logweir.functions.patterns import SPACE
from logweir.functions.sql_text import let, literal, literal_array

VALUE = "record_value"
UNKNOWN_USER = "unknown"

_NULL_MEMBER = literal(f":{SPACE}null")
_MAYBE_NON_STRING = literal(r"^(?:true|false|null|[-\d.E]*+)\z")


@dataclass(frozen=True)
class Field:
    """A field name and a converter from its text to the output value, both as SQL expressions."""

    name: str
    convert: Callable[[str], str]


def text(name: str) -> Field:
    """Extract as text: ``null`` for JSON null, empty for an object or array, null if missing."""
    return Field(name, lambda raw: raw)


def number(name: str) -> Field:
    """Extract as a double, accepting numeric strings and infinities; null if not numeric."""
    return Field(name, numbers.number)


def finite_number(name: str) -> Field:
    """Like :func:`number`, but infinite values become null."""
    return Field(name, numbers.finite_number)


def string(name: str) -> Field:
    """Extract the field's value if it is a JSON string, else null."""
    return Field(
        name,
        lambda raw: f"""CASE WHEN {raw} NOT RLIKE {_MAYBE_NON_STRING}
                                 OR {raw} IS NULL OR {_field_json_type(name)} = 'string'
                               THEN {raw} END""",
    )


def has_value(name: str) -> Field:
    """Check that the field is present and not JSON null."""
    return Field(
        name,
        lambda raw: f"{raw} IS NOT NULL AND ({raw} != 'null' OR {_field_json_type(name)} != 'null')",
    )


def epoch_seconds(name: str) -> Field:
    """Extract as a long, truncated toward zero; 1 for JSON true; 0 if missing or unparseable."""

    def convert(raw: str) -> str:
        is_true = f"{raw} <=> 'true' AND {_field_json_type(name)} = 'boolean'"
        return f"coalesce({numbers.parse_long(raw)}, IF({is_true}, 1, 0))"

    return Field(name, convert)


USER = Field("user", lambda raw: f"coalesce({raw}, '{UNKNOWN_USER}')")
ACTIVITY_TIME = epoch_seconds("timestamp")


def with_fields(df: DataFrame, **columns: Field) -> DataFrame:
    """Add ``is_object`` and one column per keyword, from a single parse of ``record_value``.

    The parser skips unrequested fields. It cannot distinguish JSON null from a missing field, or
    an object or array from a string, so the few ambiguous records fall back to a full parse.
    """
    names = list(dict.fromkeys(field.name for field in columns.values()))
    field_refs = [f"_skimmed.f{position}" for position in range(len(names))]
    any_null = " OR ".join(f"{ref} IS NULL" for ref in field_refs) or "false"
    fallback_conditions = [
        f"({any_null}) AND contains({VALUE}, 'null') AND {VALUE} RLIKE {_NULL_MEMBER}",
        *map(members.opens_container, field_refs),
        *map(numbers.has_long_float, field_refs),
    ]
    selected_members = f"transform({literal_array(names)}, wanted -> {members.find('parsed', 'wanted')})"
    full_parse = let(
        "parsed",
        members.parse(VALUE),
        f"transform({selected_members}, m -> {members.text('m')})",
    )
    texts = f"""CASE WHEN _skimmed IS NULL OR _skimmed.unparsed IS NOT NULL THEN NULL
                     WHEN {' OR '.join(fallback_conditions)} THEN {full_parse}
                     ELSE array({', '.join(field_refs)}) END"""
    output_cols = {
        column: expr(field.convert(f"_texts[{names.index(field.name)}]"))
        for column, field in columns.items()
    }
    parsed_df = df.withColumn("_skimmed", _parse_selected_fields(names)).withColumn(
        "_texts", expr(texts)
    )
    is_object = expr("_texts IS NOT NULL")
    return evaluate_once(parsed_df, is_object=is_object, **output_cols).drop(
        "_skimmed", "_texts"
    )


def _parse_selected_fields(names: list[str]) -> Column:
    """Parse only ``names`` into ``f0``, ``f1``, ...; ``unparsed`` is set for non-objects."""
    corrupt_record_col = "_" + max(names, key=len, default="")
    schema = StructType(
        [StructField(name, StringType()) for name in [*names, corrupt_record_col]]
    )
    options = {**members.STRICT_JSON, "columnNameOfCorruptRecord": corrupt_record_col}
    fields_ddl = "".join(f"f{position}: string, " for position in range(len(names)))
    return from_json(VALUE, schema, options).cast(
        f"struct<{fields_ddl}unparsed: string>"
    )


def _field_json_type(name: str) -> str:
    return members.read(members.parse(VALUE), name, members.json_type)
