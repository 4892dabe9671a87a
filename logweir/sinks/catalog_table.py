"""An export table registered in the Spark catalog for SQL access."""

from pyspark.sql import DataFrame

from logweir.folders import Folder
from logweir.functions.sql_text import identifier
from logweir.sinks.parquet_table import ParquetTable


class CatalogTable(ParquetTable):
    """A :class:`ParquetTable` registered as the external table ``name`` or ``db.name``.

    The files are the source of truth, and the catalog is synced after each load. If a crash occurs
    before the sync or the catalog loses the table, the next load or read repairs the entry.
    """

    def __init__(self, folder: Folder, name: str):
        super().__init__(folder)
        self._spark = folder.spark
        self.name = ".".join(map(identifier, name.split(".")))

    def allows(self, name: str) -> bool:
        # "${" would trigger Spark's variable substitution in the ADD COLUMNS statement.
        return "${" not in name

    def insert(self, df: DataFrame, load_id: str) -> None:
        super().insert(df, load_id)
        self._update_catalog()

    def upsert(self, cells: DataFrame, key: str, load_id: str) -> None:
        super().upsert(cells, key, load_id)
        if self.location():
            self._update_catalog()

    def read(self) -> DataFrame:
        if self.location() is None:
            return super().read()
        self._update_catalog()
        return self._spark.table(self.name).select(*map(identifier, self.columns()))

    def _update_catalog(self) -> None:
        catalog = self._spark.catalog
        schema = self.schema()
        path = self.location().path
        if not catalog.tableExists(self.name):
            catalog.createTable(
                self.name, path, "parquet", schema, recursiveFileLookup="true"
            )
            return
        self._spark.sql(f"ALTER TABLE {self.name} SET LOCATION :at", {"at": path})
        existing = self._spark.table(self.name).columns
        missing = [
            f"{identifier(name)} STRING"
            for name in schema.names
            if name not in existing
        ]
        if missing:
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(missing)})"
            )
        catalog.refreshTable(self.name)
