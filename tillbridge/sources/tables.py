"""Read input tables by logical name from a Parquet directory or a database."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillbridge.schemas import TABLES
from tillbridge.settings import require


class IdRange(NamedTuple):
    """The minimum ``id``, maximum ``id`` and count of a set of rows. Both ids are None if there are no rows."""

    first: int | None
    last: int | None
    rows: int


def get_declared_schema(name: str) -> str:
    """Return the declared schema of a logical table. Raise if the name is unknown."""
    require(
        name in TABLES, f"unknown table {name!r}; the tables are {', '.join(TABLES)}"
    )
    return TABLES[name]


class TableSource(ABC):
    """Base class for input table sources."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def _scan(self, name: str) -> DataFrame:
        """Read the full table with its declared schema."""

    def _stored_schema(self, name: str) -> StructType:
        return self._scan(name).schema

    def read(self, name: str, where: Mapping[str, object] | None = None) -> DataFrame:
        """Read the table with optional equality filters. Values are bound as literals, never interpolated into SQL."""
        df = self._scan(name)
        for column, value in (where or {}).items():
            df = df.filter(
                df[column].isNull() if value is None else df[column] == F.lit(value)
            )
        return df

    def read_ids(
        self, name: str, min_id: int, max_id: int, num_partitions: int = 1
    ) -> DataFrame:
        """Read the current rows in an inclusive ``id`` range. ``num_partitions`` sets the JDBC read parallelism."""
        return self._scan(name).filter(F.col("id").between(min_id, max_id))

    def id_span(self, name: str, min_id: int, max_id: int) -> IdRange:
        """Return the minimum id, maximum id and row count within an inclusive ``id`` range."""
        return IdRange(
            *self.read_ids(name, min_id, max_id)
            .selectExpr("min(id)", "max(id)", "count(*)")
            .first()
        )

    def check(self, name: str) -> None:
        """Raise ``ValueError`` if a declared column is missing from the stored table or has a different type."""
        declared_schema = StructType.fromDDL(get_declared_schema(name))
        actual_types = {
            column.name: column.dataType.simpleString()
            for column in self._stored_schema(name)
        }
        mismatches = [
            f"{column.name} should be {column.dataType.simpleString()} but is {actual_types.get(column.name, 'missing')}"
            for column in declared_schema
            if actual_types.get(column.name) != column.dataType.simpleString()
        ]
        require(not mismatches, f"table {name}: {'; '.join(mismatches)}")


class ParquetTables(TableSource):
    """Tables stored as ``<folder>/<name>.parquet``, each a file or directory. ``names`` overrides the stored names."""

    def __init__(
        self, spark: SparkSession, folder: str, names: Mapping[str, str] | None = None
    ):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self.names = dict(names or {})
        for name in self.names:
            get_declared_schema(name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing files and any added later."""
        reader = self.spark.readStream.schema(get_declared_schema(name))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # File streams accept a single file only via a glob; the braces create one that matches exactly this name.
        return reader.parquet(f"{self.folder}/{{{self._stored_name(name)}}}")

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(get_declared_schema(name)).parquet(
            f"{self.folder}/{self._stored_name(name)}"
        )

    def _stored_schema(self, name: str) -> StructType:
        return self.spark.read.parquet(
            f"{self.folder}/{self._stored_name(name)}"
        ).schema

    def _stored_name(self, name: str) -> str:
        return self.names.get(name, f"{name}.parquet")


@dataclass(frozen=True)
class DatabaseTable:
    """A table in the back-office database.

    ``columns`` maps declared column names to database column names where they differ, or to ``None`` if the column
    doesn't exist. ``options`` holds Spark JDBC options for this table; set ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` to read a large table in parallel.
    """

    name: str
    columns: Mapping[str, str | None] = field(default_factory=dict)
    options: Mapping[str, object] = field(default_factory=dict)


class JdbcTables(TableSource):
    """Tables read over JDBC, with columns renamed and cast to match their declared schemas."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        tables: Mapping[str, DatabaseTable],
        **options: object,
    ):
        super().__init__(spark)
        self.tables = dict(tables)
        self.options = {
            "url": url,
            "preferTimestampNTZ": True,
            "fetchsize": 10_000,
            **options,
        }
        for name in self.tables:
            get_declared_schema(name)

    def check(self, name: str) -> None:
        """Raise ``ValueError`` if a column is missing or is not assignable to its declared type under SQL rules."""
        try:
            self._renamed(name).to(StructType.fromDDL(get_declared_schema(name)))
        except AnalysisException as exc:
            raise ValueError(f"table {name}: {exc.getMessage()}") from None

    def read_ids(
        self, name: str, min_id: int, max_id: int, num_partitions: int = 1
    ) -> DataFrame:
        table = self.tables[name]
        partitioning = {
            "partitionColumn": table.columns.get("id", "id"),
            "numPartitions": num_partitions,
        }
        table = replace(
            table,
            options={
                **table.options,
                **partitioning,
                "lowerBound": min_id,
                "upperBound": max_id,
            },
        )
        partitioned_source = JdbcTables(
            self.spark, tables={name: table}, **self.options
        )
        return partitioned_source.read(name).filter(F.col("id").between(min_id, max_id))

    def id_span(self, name: str, min_id: int, max_id: int) -> IdRange:
        """Push the aggregation down to the database, which can use its index, so no ids are fetched."""
        id_column = self.stored_column(name, "id")
        query = f"""SELECT MIN({id_column}) AS first_id, MAX({id_column}) AS last_id, COUNT(*) AS id_count
            FROM {self.tables[name].name} WHERE {id_column} BETWEEN {min_id:d} AND {max_id:d}"""
        stats_row = self.spark.read.load(
            format="jdbc", query=query, **self.options
        ).collect()[0]
        return IdRange(*(None if value is None else int(value) for value in stats_row))

    def connect(self):
        """Open an autocommit JDBC connection on the Spark driver. The caller must close it."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for option, value in self.options.items():
            if option not in ("url", "driver", "preferTimestampNTZ", "fetchsize"):
                properties.setProperty(option, str(value))
        return java.sql.DriverManager.getConnection(self.options["url"], properties)

    def quoted(self, identifier: str) -> str:
        """Quote an identifier for this database's SQL dialect."""
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.options["url"]).quoteIdentifier(identifier)

    def stored_column(self, name: str, column: str) -> str:
        """Return the quoted database column name for a declared column."""
        db_columns = {
            db_column.lower(): db_column for db_column in self._stored(name).columns
        }
        source = self.tables[name].columns.get(column, column)
        require(
            source and source.lower() in db_columns,
            f"table {name}: the database has no column for {column}",
        )
        return self.quoted(db_columns[source.lower()])

    def _stored(self, name: str) -> DataFrame:
        require(name in self.tables, f"no database table is set for {name!r}")
        table = self.tables[name]
        return self.spark.read.load(
            format="jdbc", **{**self.options, **table.options, "dbtable": table.name}
        )

    def _renamed(self, name: str) -> DataFrame:
        """Read the table with its declared column names, keeping the database's types."""
        declared_schema = StructType.fromDDL(get_declared_schema(name))
        df, table = self._stored(name), self.tables[name]
        mapping = {
            column: table.columns.get(column, column)
            for column in declared_schema.names
        }
        return df.select(
            [
                (df[source] if source else F.lit(None)).alias(target)
                for target, source in mapping.items()
            ]
        )

    def _scan(self, name: str) -> DataFrame:
        df = self._renamed(name)

        def cast_if_needed(column: StructField) -> Column:
            # Even a no-op cast prevents predicate pushdown to the database on string columns.
            type_matches = df.schema[column.name].dataType == column.dataType
            return (
                df[column.name]
                if type_matches
                else df[column.name].cast(column.dataType)
            )

        return df.select(
            [
                cast_if_needed(column)
                for column in StructType.fromDDL(get_declared_schema(name))
            ]
        )


class LiveTables(ParquetTables):
    """Reads tables from the database where configured, and the rest, such as landed shop data, from Parquet."""

    def __init__(
        self, database: JdbcTables, folder: str, names: Mapping[str, str] | None = None
    ):
        super().__init__(database.spark, folder, names)
        self.database = database

    def check(self, name: str) -> None:
        self._holder(name).check(name)

    def read_ids(
        self, name: str, min_id: int, max_id: int, num_partitions: int = 1
    ) -> DataFrame:
        return self._holder(name).read_ids(name, min_id, max_id, num_partitions)

    def id_span(self, name: str, min_id: int, max_id: int) -> IdRange:
        return self._holder(name).id_span(name, min_id, max_id)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        require(
            name not in self.database.tables,
            f"{name} is in the database, which can only be followed by id",
        )
        return super().stream(name, max_files_per_trigger)

    def _scan(self, name: str) -> DataFrame:
        return self._holder(name)._scan(name)

    def _holder(self, name: str) -> TableSource:
        return self.database if name in self.database.tables else super()
