"""Append-only tables backed by a directory, a relational database or Cassandra."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from tillstream import files
from tillstream.functions.numbers import finite_or_null
from tillstream.reporting import log
from tillstream.sinks.versions import Batch
from tillstream.sources.tables import build_file_stream_reader
from tillstream.workspace import checkpointed

LABEL_COLUMN = "load_label"
SLICE_COLUMN = "load_slice"


class Store(ABC):
    """An append-only table with a declared schema, created on first write.

    `options`, including credentials, are passed to the Spark reader and writer for the store type.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        table: str,
        schema: StructType | str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.table = table
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.options = dict(options or {})

    @abstractmethod
    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append a batch idempotently: retrying the same batch does not duplicate its rows."""

    @abstractmethod
    def read(self, batch: Batch | None = None) -> DataFrame:
        """Read all stored rows, or only those of the given batch."""


class FolderStore(Store):
    """Parquet files under `location/table`, with one subdirectory per batch."""

    def append(self, df: DataFrame, batch: Batch) -> None:
        writer = df.select(self.schema.names).write.options(**self.options)
        files.write_once(self.spark, self._folder(batch), writer.parquet)

    def read(self, batch: Batch | None = None) -> DataFrame:
        path = self._folder(batch)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(path) if files.exists(self.spark, path) else reader.parquet()
        )

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has already been written."""
        return files.exists(self.spark, self._folder(batch))

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream, including batches appended later."""
        files.make_folder(self.spark, self._folder(None))
        return build_file_stream_reader(
            self.spark, self.schema, files_per_batch
        ).parquet(self._folder(None))

    def _folder(self, batch: Batch | None) -> str:
        table_path = f"{self.location}/{self.table}"
        return f"{table_path}/{LABEL_COLUMN}={batch.label}" if batch else table_path


class _DatabaseStore(Store):
    """A connector-backed table. Columns missing from an externally created table are not written."""

    FORMAT: str

    def read(self, batch: Batch | None = None) -> DataFrame:
        df = self._load(**self._read_options())
        if batch:
            if LABEL_COLUMN not in self._columns:
                raise ValueError(
                    f"{self.table} does not record which batch wrote a row"
                )
            df = df.filter(F.col(LABEL_COLUMN) == batch.label)
        missing_columns = {
            name: F.lit(None) for name in self.schema.names if name not in self._columns
        }
        typed_columns = [
            F.col(field.name).cast(field.dataType) for field in self.schema
        ]
        return df.withColumns(missing_columns).select(typed_columns)

    @abstractmethod
    def _address(self) -> dict[str, str]:
        """Return the connection options for the table."""

    def _read_options(self) -> dict[str, str]:
        return {}

    def _open(self) -> DataFrame:
        return self._load()

    @cached_property
    def _columns(self) -> set[str]:
        columns = {name.lower() for name in self._open().columns}
        if missing_columns := [
            name for name in self.schema.names if name not in columns
        ]:
            log.warning(
                "%s has no columns for %s, which are not stored",
                self.table,
                missing_columns,
            )
        return columns

    def _load(self, **options: str) -> DataFrame:
        return self.spark.read.format(self.FORMAT).load(**(self._address() | options))

    def _save(self, df: DataFrame) -> None:
        writer = df.select([name for name in df.columns if name in self._columns]).write
        writer.format(self.FORMAT).save(mode="append", **self._address())


class JdbcStore(_DatabaseStore):
    """A table in the database at the JDBC URL `location`, such as MySQL.

    Tasks commit independently, so a failed batch may be partially written. Rows are tagged with
    their batch label, and a retry inserts only the missing ones; without the label column, the
    whole batch is inserted again. Rows also get a slice number, used as the partition column for
    parallel reads. NaN and infinity, which most databases reject, are stored as null.
    """

    FORMAT = "jdbc"
    DEFAULTS = {"batchsize": "10000", "fetchsize": "10000", "numPartitions": "32"}
    SLICES = 1024

    def append(self, df: DataFrame, batch: Batch) -> None:
        float_columns = [
            f.name
            for f in self.schema
            if isinstance(f.dataType, FloatType | DoubleType)
        ]
        df = df.select(self.schema.names).withColumns(
            {n: finite_or_null(F.col(n)) for n in float_columns}
        )
        if batch.may_be_retry and LABEL_COLUMN in self._columns:
            existing_df = self.read(batch)
            if not existing_df.isEmpty():
                # Checkpoint so that a retried task does not see rows inserted by this same write.
                df = checkpointed(df.exceptAll(existing_df))
        self._save(self._as_stored(df, batch))

    def _address(self) -> dict[str, str]:
        return {
            **self.DEFAULTS,
            **self.options,
            "url": self.location,
            "dbtable": self.table,
        }

    def _read_options(self) -> dict[str, str]:
        if SLICE_COLUMN not in self._columns:
            return {}
        return {
            "partitionColumn": SLICE_COLUMN,
            "lowerBound": "0",
            "upperBound": str(self.SLICES),
        }

    def _open(self) -> DataFrame:
        empty_df = self._as_stored(
            self.spark.read.schema(self.schema).parquet(), Batch()
        )
        writer = empty_df.write.option(
            "createTableColumnTypes", f"{LABEL_COLUMN} varchar(100)"
        )
        writer.format(self.FORMAT).save(mode="ignore", **self._address())
        return self._load()

    def _as_stored(self, df: DataFrame, batch: Batch) -> DataFrame:
        # MySQL returns a FLOAT with six digits, so a retry would not match the rows it wrote.
        # Casting to double via string keeps 27.97 from becoming 27.9699993.
        float32_columns = [
            field.name for field in self.schema if isinstance(field.dataType, FloatType)
        ]
        df = df.withColumns(
            {n: F.col(n).cast("string").cast("double") for n in float32_columns}
        )
        slice_number = F.pmod(F.hash(F.monotonically_increasing_id()), self.SLICES)
        return df.withColumns(
            {LABEL_COLUMN: F.lit(batch.label), SLICE_COLUMN: slice_number}
        )


class CassandraStore(_DatabaseStore):
    """An existing table in the keyspace `location`, accessed via the Spark Cassandra connector.

    Cassandra upserts by primary key, so a retried batch overwrites its own rows. Use the message
    partition and offset as the key to keep every message, including those without an order id.
    """

    FORMAT = "org.apache.spark.sql.cassandra"

    def append(self, df: DataFrame, batch: Batch) -> None:
        self._save(df.select(self.schema.names))

    def _address(self) -> dict[str, str]:
        return {**self.options, "keyspace": self.location, "table": self.table}


STORE_KINDS: dict[str, type[Store]] = {
    "folder": FolderStore,
    "jdbc": JdbcStore,
    "cassandra": CassandraStore,
}
