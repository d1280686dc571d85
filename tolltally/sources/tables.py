"""Read the input tables of a data folder with their declared schemas.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a folder of files). Reading with a declared schema keeps column
types stable whatever wrote the files, and lets Spark prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tolltally.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables that grow with the feed; their scans are spread over the cluster.
GROWING_TABLES = ("messages", "payloads", "drop_lines")


def balanced(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it came out in fewer partitions.

    A large input already splits into many file splits and is returned as
    is; a small one packed in a single row group would otherwise be decoded
    by one task while the rest of the cluster idles.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` (declared schema when known)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    return balanced(df) if name in GROWING_TABLES else df


def single_path_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source needs a folder or a glob; wrapping the last
    character in a class turns one file into a one-file glob.
    """
    p = path.rstrip("/")
    return p[:-1] + "[" + p[-1] + "]"


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                 latest_first: bool = False) -> DataFrame:
    """Read a Parquet file or folder as a stream with a declared schema.

    New files appearing under a folder become new micro-batches; the source
    records every file it has read in the query's checkpoint, so a restart
    never reads a file twice.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if latest_first:
        reader = reader.option("latestFirst", "true")
    return reader.parquet(single_path_glob(path))


def stream_input_table(spark: SparkSession, data_dir: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream input table ``name`` of ``data_dir``."""
    return stream_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name],
                        max_files_per_trigger)
