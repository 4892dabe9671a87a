"""Envelopes: records with an embedded all-string schema, for loaders that require one.

``{"a":1}`` is serialized as::

    {"schema":{"type":"struct","fields":[{"type":"string","field":"a"}],"optional":false},
     "payload":{"a":"1"}}
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from logweir.functions import documents, members
from logweir.functions.column_names import are_valid_names, column_names
from logweir.functions.sql_text import let
from logweir.operators.table_rows import build_validated_rows

_PAYLOAD = "map_from_entries(_fields)"
_ENVELOPE = f"""named_struct(
    'schema', named_struct(
        'type', 'struct',
        'fields', transform(_fields, f -> named_struct('type', 'string', 'field', f.name)),
        'optional', false),
    'payload', {_PAYLOAD})"""


def processed_name(topic: str) -> str:
    """Return the name of a topic's envelope stream and of its export table."""
    return f"{topic}_processed"


def stringify_fields(records: DataFrame) -> DataFrame:
    """Convert every field of each JSON object to a string. Other values are unchanged."""
    return _rewrite_objects(records, _PAYLOAD)


def wrap_envelopes(records: DataFrame) -> DataFrame:
    """Wrap each JSON object in an envelope with string fields. Other values are unchanged."""
    return _rewrite_objects(records, _ENVELOPE)


def unwrap_envelopes(envelopes: DataFrame) -> DataFrame:
    """Validate each envelope against its embedded schema and return accepted and rejected rows.

    The rejection reason is the first that applies:

    * ``not_object``: the value is not a JSON object.
    * ``no_envelope``: its fields are not exactly ``schema`` and ``payload``.
    * ``bad_schema``: the schema is not a struct whose fields are all named strings.
    * ``bad_name``: a declared name is empty, too long, or a duplicate after lowercasing.
    * ``bad_payload``: the payload is not an object with a string for every declared field.

    Payload fields that the schema does not declare are ignored.
    """
    payload_text_sql = let(
        "found", members.find("_payload", "declared"), members.string("found")
    )
    parsed = (
        envelopes.selectExpr("*", f"{members.parse('record_value')} AS _top")
        .selectExpr(
            "*",
            f"{members.read('_top', 'schema', members.children)} AS _schema",
            f"{members.read('_top', 'payload', members.children)} AS _payload",
        )
        .selectExpr(
            "*", f"{members.read('_schema', 'fields', _declared_names)} AS _declared"
        )
        .selectExpr(
            "*",
            f"{column_names('_declared')} AS _names",
            f"transform(_declared, declared -> {payload_text_sql}) AS _texts",
        )
    )
    top_level_names_sql = (
        f"sort_array(array_distinct(transform(_top, top -> {members.name('top')})))"
    )
    reason_sql = f"""CASE
        WHEN _top IS NULL THEN 'not_object'
        WHEN {top_level_names_sql} != array('payload', 'schema') THEN 'no_envelope'
        WHEN NOT {members.read('_schema', 'type', members.string)} <=> 'struct' OR _names IS NULL
             OR exists(_names, declared -> declared IS NULL) THEN 'bad_schema'
        WHEN NOT {are_valid_names('_names')} THEN 'bad_name'
        WHEN _payload IS NULL OR exists(_texts, cell -> cell IS NULL) THEN 'bad_payload' END"""
    return build_validated_rows(
        parsed, reason_sql, "_names", "_texts", envelopes.columns
    )


def _rewrite_objects(records: DataFrame, output_sql: str) -> DataFrame:
    parsed = records.withColumn(
        "_fields", documents.list_fields("record_value", "name", "text")
    )
    value = expr(f"IF(_fields IS NULL, record_value, to_json({output_sql}))")
    return parsed.withColumn("record_value", value).drop("_fields")


def _declared_names(fields: str) -> str:
    """Build SQL for the name of each entry in a schema's ``fields``; null for an invalid entry."""
    return members.map_array_elements(
        fields,
        ["type", "field"],
        lambda dtype, name: f"IF({members.string(dtype)} = 'string', {members.string(name)}, NULL)",
    )
