"""JDBC-backed export table. The database's JDBC driver must be on Spark's classpath."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logweir.execution import empty_frame
from logweir.folders import sanitize_name
from logweir.sinks.export_table import ExportTable

# Unbounded text type for each JDBC subprotocol. Other databases use TEXT.
_TEXT_TYPES = {
    "derby": "CLOB",
    "h2": "CLOB",
    "mariadb": "LONGTEXT",
    "mysql": "LONGTEXT",
}
_MYSQL_FAMILY = ("mariadb", "mysql")
_STAGING_ATTEMPTS = 3


class JdbcTable(ExportTable):
    """A database table with exactly-once loads.

    Executors write each load to a staging table in parallel. A single transaction then copies it to
    the target table and records the load ID in ``<table>_loads``, which makes retries idempotent.

    ``options`` are passed to Spark's JDBC source and to the connection: ``user``, ``password``,
    ``batchsize``, and ``numPartitions``, which limits concurrent connections and defaults to 16.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, **options: str):
        self._spark = spark
        self._url = url
        self._table = table
        self._ledger = f"{table}_loads"
        self._options = {"numPartitions": "16", **options}
        self._database = url.split(":")[1]
        self._text_type = _TEXT_TYPES.get(self._database, "TEXT")

    def columns(self) -> list[str]:
        with self._transaction() as connection:
            return self._stored_columns(connection)

    def add_columns(self, names: Sequence[str]) -> None:
        table = self._quote(self._table)
        with self._transaction() as connection:
            execute = connection.createStatement().executeUpdate
            existing = self._stored_columns(connection)
            missing = [name for name in names if name not in existing]
            if existing:
                for name in missing:
                    execute(f"ALTER TABLE {table} ADD COLUMN {self._declare([name])}")
            else:
                execute(f"CREATE TABLE {table} ({self._declare(missing)})")

    def allows(self, name: str) -> bool:
        # MySQL rejects these names, and PostgreSQL silently truncates names over 63 bytes.
        is_invalid = name[-1].isspace() or not all(
            0 < ord(char) < 0x10000 for char in name
        )
        return not is_invalid and (
            self._database != "postgresql" or len(name.encode()) <= 63
        )

    def insert(self, df: DataFrame, load_id: str) -> None:
        ledger = self._quote(self._ledger)
        load_id_literal = f"'{sanitize_name(load_id)}'"
        with self._transaction() as connection:
            if not _table_exists(connection, self._ledger):
                statement = f"CREATE TABLE {ledger} (load_id VARCHAR(190) PRIMARY KEY)"
                connection.createStatement().executeUpdate(statement)
        if self._count(f"{ledger} WHERE load_id = {load_id_literal}"):
            return
        columns = ", ".join(map(self._quote, df.columns))
        with self._staged(df) as staging_table, self._transaction() as connection:
            execute = connection.createStatement().executeUpdate
            execute(f"INSERT INTO {ledger} VALUES ({load_id_literal})")
            execute(
                f"INSERT INTO {self._quote(self._table)} ({columns}) SELECT * FROM {staging_table}"
            )

    def read(self, predicates: list[str] | None = None) -> DataFrame:
        """Read the table. With no partition column, parallel reads need disjoint ``predicates``."""
        if not self.columns():
            return empty_frame(self._spark, StructType())
        return self._spark.read.jdbc(
            self._url,
            self._quote(self._table),
            predicates=predicates,
            properties=self._options,
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its name, and drop it on exit.

        A task lost just after committing is retried and inserts duplicates, so the row count is
        validated before the table is used.
        """
        positional_df = df.toDF(
            *(f"c{position}" for position in range(len(df.columns)))
        )
        expected_count = positional_df.count()
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = self._quote(f"staging_{uuid.uuid4().hex}")
            self._execute(
                f"CREATE TABLE {staging_table} ({self._declare(positional_df.columns)})"
            )
            try:
                positional_df.write.jdbc(
                    self._url, staging_table, "append", self._options
                )
                if self._count(staging_table) == expected_count:
                    yield staging_table
                    return
            finally:
                self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"could not stage a batch for {self._table} without duplicates"
        )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self._spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _stored_columns(self, connection: JavaObject) -> list[str]:
        if not _table_exists(connection, self._table):
            return []
        schema_query = f"SELECT * FROM {self._quote(self._table)} WHERE 1 = 0"
        with closing(connection.createStatement()) as statement:
            metadata = statement.executeQuery(schema_query).getMetaData()
            return [
                metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
            ]

    def _execute(self, statement: str) -> None:
        with self._transaction() as connection:
            connection.createStatement().executeUpdate(statement)

    def _count(self, from_clause: str) -> int:
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {from_clause}"
            )
            result.next()
            return result.getLong(1)

    def _declare(self, names: Sequence[str]) -> str:
        return ", ".join(f"{self._quote(name)} {self._text_type}" for name in names)

    def _quote(self, name: str) -> str:
        quote_char = "`" if self._database in _MYSQL_FAMILY else '"'
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char


def _table_exists(connection: JavaObject, name: str) -> bool:
    tables = connection.getMetaData().getTables(
        connection.getCatalog(), connection.getSchema(), name, None
    )
    # getTables treats the name as a LIKE pattern, so it can also match other tables.
    while tables.next():
        if tables.getString("TABLE_NAME") == name:
            return True
    return False
