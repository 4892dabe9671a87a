"""Column expressions that classify JSON values and list their fields.

Each function takes the *name* of a string column. None of them fails on malformed input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode

from logweir.functions import members
from logweir.functions.patterns import BLANK
from logweir.functions.sql_text import literal

_ATTRIBUTE_EXTRACTORS = {
    "name": members.name,
    "type": members.json_type,
    "text": members.text,
    "json": members.compact,
}


def classify_value(json_col: str, is_object: str) -> Column:
    """Classify a value as ``object``, ``null_value``, ``blank``, ``malformed`` or ``not_object``.

    ``not_object`` covers all other valid JSON. ``is_object`` is a condition computed by an earlier
    parse, so only the few non-object values are parsed again.
    """
    return expr(f"""CASE WHEN {is_object} THEN 'object'
                 WHEN {json_col} IS NULL THEN 'null_value'
                 WHEN {json_col} RLIKE {literal(BLANK)} THEN 'blank'
                 WHEN {members.parse_bare_value(json_col)} IS NULL THEN 'malformed'
                 ELSE 'not_object' END""")


def list_fields(json_col: str, *attributes: str) -> Column:
    """Return an object's fields in order as an array of structs, or null for non-objects.

    ``attributes`` selects the struct fields from ``name``, ``type``, ``text`` and ``json``.
    """
    struct_args = ", ".join(
        f"'{attr}', {_ATTRIBUTE_EXTRACTORS[attr]('field')}" for attr in attributes
    )
    fields = members.distinct(members.parse(json_col))
    return expr(f"transform({fields}, field -> named_struct({struct_args}))")


def explode_fields(df: DataFrame, json_col: str, *attributes: str) -> DataFrame:
    """Explode each JSON object into one row per field, dropping ``json_col``.

    Adds a 1-based ``field_position`` and ``field_<attribute>`` columns (see :func:`list_fields`).
    """
    other_cols = [column for column in df.columns if column != json_col]
    fields = posexplode(expr(members.distinct(members.parse(json_col))))
    return df.select(*other_cols, fields.alias("_index", "_field")).selectExpr(
        *other_cols,
        "_index + 1 AS field_position",
        *(
            f"{_ATTRIBUTE_EXTRACTORS[attr]('_field')} AS field_{attr}"
            for attr in attributes
        ),
    )


def field_names(json_col: str) -> Column:
    """Return an object's distinct field names in order, or null for non-objects."""
    names = f"transform({members.parse(json_col)}, field -> {members.name('field')})"
    return expr(f"array_distinct({names})")


def field_json(json_col: str, field: str) -> Column:
    """Return a field's value as compact JSON, or the string ``null`` if it is missing."""
    return expr(members.read(members.parse(json_col), field, members.compact))
