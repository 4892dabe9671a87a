"""Helpers for building expressions as Spark SQL strings.

The JSON expressions have hundreds of nodes. As strings they reach the JVM in one Py4J call instead
of one call per node, an overhead that a streaming job would otherwise incur in every micro-batch.
"""

import re
from collections.abc import Iterable


def literal(text: str) -> str:
    """Return a SQL string literal that is safe for any ``text`` and any parser configuration."""
    if re.fullmatch(r"[A-Za-z0-9_ .-]*", text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def literal_array(values: Iterable[str]) -> str:
    """Return an ``array<string>`` literal, which may be empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def let(name: str, expression: str, body: str) -> str:
    """Return ``body`` with ``name`` bound to ``expression``, which is evaluated only once."""
    return f"transform(array({expression}), {name} -> {body})[0]"


def identifier(name: str) -> str:
    """Quote a column name so that ``col`` treats it literally, including dots and backticks."""
    return "`{}`".format(name.replace("`", "``"))
