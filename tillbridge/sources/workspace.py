"""Intermediate files in the cluster's shared directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's entry names, or an empty list if it doesn't exist. Names must not contain commas."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    # Fetch the listing as a single string, because one JVM call per name costs more than the listing itself.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return [entry.rpartition("/")[2] for entry in listing.split(",") if entry]


def write_lines(spark: SparkSession, file: str, lines: Iterable[str]) -> None:
    """Write lines to a small text file from the driver."""
    fs, path = resolve_hadoop_path(spark, file)
    with closing(fs.create(path, True)) as stream:
        stream.write("".join(f"{line}\n" for line in lines).encode())


def read_lines(spark: SparkSession, file: str) -> list[str]:
    """Read the lines of a file written by ``write_lines``."""
    fs, path = resolve_hadoop_path(spark, file)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode().splitlines()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbridge-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/tillbridge/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store data materialized inside the block in a temporary directory that is deleted on exit.

    This keeps streaming jobs from leaking files with each micro-batch. DataFrames materialized inside the
    block must not be used after it exits.
    """
    scratch_dir = new_folder_path(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        fs, path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


def _new_table_path(spark: SparkSession) -> str:
    scratch_dir = _scratch_folder.get()
    return (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_folder_path(spark, "table")
    )


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the DataFrame to the shared directory and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. Using Parquet also enables downstream column pruning and gives
    the planner accurate size statistics.
    """
    path = _new_table_path(df.sparkSession)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate data it materialized."""
    path = _new_table_path(spark)
    with scratch_space(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def observe_counts(df: DataFrame, **conditions: str) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an ``Observation`` that counts the rows matching each condition during the write."""
    counts = Observation()
    return (
        df.observe(
            counts,
            *(
                F.count_if(F.expr(expr)).alias(name)
                for name, expr in conditions.items()
            ),
        ),
        counts,
    )
