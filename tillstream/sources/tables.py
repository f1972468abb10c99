"""Batch and streaming readers for the Parquet tables in a data directory.

Each table in `schemas.TABLE_SCHEMAS` is stored as `<table>.parquet`, either a file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstream import files, schemas

# Maximum input bytes per micro-batch of a file stream. A batch always includes at least one file.
BATCH_BYTES_SETTING = "spark.tillstream.batchBytes"
_BATCH_BYTES_PER_CORE = 256 * 2**20

# Pass as `files_per_batch` to process all new files in a single batch.
ALL_FILES = 2**31 - 1

# Spark's minimum split size per scan task, and the minimum size that justifies a parsing task.
_MIN_SCAN_BYTES = 4 * 2**20
_MIN_PARSE_BYTES = 128 * 2**10


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table whose rows all need parsing; see `repartition_small_input`."""
    return repartition_small_input(
        read_table(spark, data_dir, table_name), get_table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a file stream, including files added later."""
    return build_file_stream_reader(spark, schemas.TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` if scanning its source `path` would leave most cores idle.

    A few compressed megabytes are read by a single task but take many seconds to parse. Larger
    inputs already have enough parallelism and are not shuffled.
    """
    spark = df.sparkSession
    size = files.size_in_bytes(spark, path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size // _MIN_PARSE_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * (size // _MIN_SCAN_BYTES + 1)
        else df
    )


def build_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a reader that limits batches by file count, or else by bytes scaled to the cluster."""
    # By default, Spark ignores a new file whose timestamp is a week older than the latest file's.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    default_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return reader.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes))
    )
