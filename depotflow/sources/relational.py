"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from depotflow.operators.latest import with_load_time
from depotflow.session import Steps, get_settings_with_prefix
from depotflow.sources.tables import Batch, Table

JDBC_SCHEME = "jdbc:"

# Maximum connections per read or write, unless overridden by the `numPartitions` property.
DEFAULT_CONNECTIONS = 8

_JDBC_BATCH_SIZE = 10_000


class RelationalTable:
    """A database table with the same write interface as `Table`, created on first write.

    Spark commits each task's rows separately, so executor loss can cause partial or duplicate
    writes. To prevent this, each write goes to its own staging table. Once the row count is
    validated, a single transaction copies the rows into the target. Batches are recorded in the
    same transaction, in a table with the suffix `_batches`.

    `properties` are Spark JDBC options, such as `user`, `password` and `numPartitions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: str,
        properties: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self._batches = _with_suffix(name, "_batches")
        self._url = url
        self._properties = {
            "numPartitions": str(DEFAULT_CONNECTIONS),
            **(properties or {}),
        }

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        try:
            with self._transaction() as txn:
                txn.count(f"{self.name} where 1 = 0")
        except Py4JJavaError as error:
            # SQLSTATE class 42 includes undefined object errors, such as a missing table.
            if (error.java_exception.getSQLState() or "").startswith("42"):
                return False
            raise
        return True

    def read(self) -> DataFrame:
        """Read the table, in parallel range partitions of the first integer column if any."""
        reader = self.spark.read.options(
            preferTimestampNTZ=True, fetchsize=_JDBC_BATCH_SIZE
        )
        int_cols = [
            field.name
            for field in self.schema
            if isinstance(field.dataType, IntegralType)
        ]
        unpartitioned_df = reader.jdbc(
            self._url, self.name, properties=self._properties
        )
        if not int_cols:
            return unpartitioned_df.to(self.schema)
        partition_col = {name.lower(): name for name in unpartitioned_df.columns}[
            int_cols[0]
        ]
        with self._transaction() as txn:
            min_value, max_value = (
                txn.number(
                    f"select {agg_func}({txn.quoted(partition_col)}) from {self.name}"
                )
                for agg_func in ("min", "max")
            )
        reader.options(
            partitionColumn=partition_col, lowerBound=min_value, upperBound=max_value
        )
        return reader.jdbc(self._url, self.name, properties=self._properties).to(
            self.schema
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append `df` and return the row count. Replaying a committed batch is a no-op."""
        return (
            0
            if batch and self.holds(batch)
            else self._load(df, batch, keep_stored=True)
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table's contents with `df`, preserving grants and indexes."""
        return self._load(df, None, keep_stored=False)

    def load(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append `df` as a single load, with `dt_load` set to the current time."""
        return self.append(with_load_time(df), batch)

    def tidy(self) -> None:
        """No-op: the database manages its own storage."""

    def holds(self, batch: Batch) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        empty_df = self.spark.range(0).selectExpr("'' as writer", "id as batch_no")
        self._save(
            empty_df, self._batches, createTableColumnTypes="writer varchar(200)"
        )
        with self._transaction() as txn:
            predicate = f"{txn.quoted('writer')} = ? and {txn.quoted('batch_no')} >= ?"
            return txn.count(f"{self._batches} where {predicate}", *batch) > 0

    def _load(self, df: DataFrame, batch: Batch | None, keep_stored: bool) -> int:
        df = df.to(self.schema)
        self._save(df.limit(0), self.name)
        staging_table = _with_suffix(self.name, f"_{uuid.uuid4().hex[:12]}")
        self._save(df.limit(0), staging_table, mode="errorifexists")
        try:
            # Materialize first so the JDBC connection limit does not cap upstream parallelism.
            with Steps() as steps:
                materialized_df, row_count = steps.store_measuring(df, F.count("*"))
                self._save(materialized_df, staging_table)
            with self._transaction() as txn:
                if txn.count(staging_table) != row_count:
                    raise RuntimeError(
                        f"a retried task doubled rows; {self.name} is unchanged"
                    )
                if not keep_stored:
                    txn.run(f"delete from {self.name}")
                cols = ", ".join(map(txn.quoted, self.schema.names))
                txn.run(
                    f"insert into {self.name} ({cols}) select {cols} from {staging_table}"
                )
                if batch:
                    txn.run(f"insert into {self._batches} values (?, ?)", *batch)
            return row_count
        finally:
            with self._transaction() as txn:
                txn.run(f"drop table {staging_table}")

    def _save(
        self, df: DataFrame, table: str, mode: str = "append", **options: str
    ) -> None:
        writer = df.write.options(batchsize=_JDBC_BATCH_SIZE, **options)
        writer.jdbc(self._url, table, mode, self._properties)

    @contextmanager
    def _transaction(self) -> Iterator["_Statements"]:
        """Open a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield _Statements(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


StoredTable = Table | RelationalTable


def open_relational(
    spark: SparkSession, url: str, name: str, schema: str
) -> RelationalTable:
    """Open a database table using the `spark.depotflow.jdbc.*` settings as JDBC properties.

    This allows `user` and `password` to be kept in a properties file.
    """
    return RelationalTable(
        spark,
        url,
        name,
        schema,
        get_settings_with_prefix(spark, "spark.depotflow.jdbc."),
    )


def open_database_table(
    spark: SparkSession, database: str, name: str, schema: str
) -> StoredTable:
    """Open the named table in `database`, which is either a `jdbc:` URL or a directory."""
    if database.startswith(JDBC_SCHEME):
        return open_relational(spark, database, name, schema)
    return Table(spark, f"{database}/{name}", schema)


class _Statements:
    """Executes SQL statements on an open JDBC connection."""

    def __init__(self, connection: Any):
        self._connection = connection

    def quoted(self, column: str) -> str:
        """Quote a column identifier the way Spark does when it creates the table."""
        quote = self._connection.getMetaData().getIdentifierQuoteString()
        return f"{quote}{column}{quote}"

    def run(self, sql: str, *params: Any) -> None:
        self._prepare(sql, params).executeUpdate()

    def count(self, from_clause: str, *params: Any) -> int:
        return self.number(f"select count(*) from {from_clause}", *params)

    def number(self, query: str, *params: Any) -> int:
        """Run a scalar query and return its integer result, or 0 if it is null."""
        result = self._prepare(query, params).executeQuery()
        result.next()
        return result.getLong(1)

    def _prepare(self, sql: str, params: tuple) -> Any:
        statement = self._connection.prepareStatement(sql)
        for index, value in enumerate(params, start=1):
            statement.setObject(index, value)
        return statement


def _with_suffix(table: str, suffix: str) -> str:
    """Append a suffix to a table name, before the closing quote if the name is quoted."""
    stem = table.rstrip('"`]')
    return stem + suffix + table[len(stem) :]
