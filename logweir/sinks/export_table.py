"""Export tables with nullable string columns, no primary key and additive schema evolution."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, map_keys, struct, to_json

from logweir.functions.sql_text import identifier, literal

# Stores fields that cannot have their own column as a JSON object. Field names are lowercase, so
# none can collide with this name.
OVERFLOW_COLUMN = "Other_Fields"


class ExportTable(ABC):
    """Base class for export targets. Subclasses implement schema changes, reads and writes.

    Each field gets its own column, and database errors from adding one are propagated. A field goes
    to :data:`OVERFLOW_COLUMN` only if its name is unsupported or collides with another. That column
    is added when the first such name appears, or if the table's first rows have no fields.
    """

    @abstractmethod
    def columns(self) -> list[str]:
        """Return column names in creation order, or an empty list if the table does not exist."""

    @abstractmethod
    def add_columns(self, names: Sequence[str]) -> None:
        """Add columns, creating the table if needed. New columns are null in existing rows."""

    @abstractmethod
    def insert(self, df: DataFrame, load_id: str) -> None:
        """Append rows matching :meth:`columns`, unless ``load_id`` is already committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame with no columns if it does not exist."""

    def upsert(self, cells: DataFrame, key: str, load_id: str) -> None:
        """Upsert rows on the ``key`` column, if the backend supports it."""
        raise NotImplementedError(f"{type(self).__name__} is append-only")

    def allows(self, name: str) -> bool:
        """Return whether ``name`` is a valid column name for this backend."""
        return True

    def load(self, cells: DataFrame, load_id: str) -> None:
        """Evolve the schema, then insert one row per map in the ``cells`` column."""
        if columns := self.evolve(cells):
            self.insert(expand_cells_to_columns(cells, columns), load_id)

    def evolve(self, cells: DataFrame) -> list[str]:
        """Add columns for new fields in ``cells``, most frequent first, and return all columns."""
        existing = self.columns()
        field_names = cells.select(explode(map_keys("cells")).alias("name"))
        new_fields = (
            field_names.filter(f"NOT {_in_list_sql('name', existing)}")
            .groupBy("name")
            .count()
        )

        used_names = {
            normalize_identifier(name) for name in (*existing, OVERFLOW_COLUMN)
        }
        added, needs_overflow = [], False
        for name, _ in sorted(new_fields.collect(), key=lambda row: (-row[1], row[0])):
            if self.allows(name) and normalize_identifier(name) not in used_names:
                used_names.add(normalize_identifier(name))
                added.append(name)
            else:
                needs_overflow = True
        if not existing and not added:
            needs_overflow = not cells.isEmpty()
        if needs_overflow and OVERFLOW_COLUMN not in existing:
            added.append(OVERFLOW_COLUMN)
        if added:
            self.add_columns(added)
        return existing + added


def expand_cells_to_columns(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand the ``cells`` map column into the given ``columns``."""
    overflow_expr = (
        f"map_filter(cells, (name, cell) -> NOT {_in_list_sql('name', columns)})"
    )
    exprs = (
        (
            f"nullif(to_json({overflow_expr}), '{{}}')"
            if name == OVERFLOW_COLUMN
            else f"cells[{literal(name)}]"
        )
        for name in columns
    )
    return cells.selectExpr(*(f"{expr} AS c{i}" for i, expr in enumerate(exprs))).toDF(
        *columns
    )


def to_row_json(df: DataFrame) -> DataFrame:
    """Serialize each row's non-null values to a ``row_json`` column, sorted by field name.

    The output schema is fixed, so export tables with different columns can be compared.
    """
    names = sorted(name for name in df.columns if name != OVERFLOW_COLUMN)
    columns_json = to_json(
        struct(*map(identifier, names)), {"ignoreNullFields": "true"}
    )
    if OVERFLOW_COLUMN not in df.columns:
        return df.select(columns_json.alias("row_json"))
    entries = ", ".join(
        f"map_entries(from_json({column}, 'map<string,string>'))"
        for column in ("own", OVERFLOW_COLUMN)
    )
    merged_json = f"to_json(map_from_entries(sort_array(concat({entries}))))"
    return df.select(columns_json.alias("own"), OVERFLOW_COLUMN).selectExpr(
        f"IF({OVERFLOW_COLUMN} IS NULL, own, {merged_json}) AS row_json"
    )


def normalize_identifier(name: str) -> str:
    """Case-fold a name to detect collisions in Spark or a database, such as ``É`` and ``é``."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")


def _in_list_sql(column: str, values: Sequence[str]) -> str:
    return f"({column} IN ({', '.join(map(literal, values))}))" if values else "false"
