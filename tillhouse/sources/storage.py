"""Parquet tables and scratch space on the cluster's shared file system."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Computes a DataFrame once and returns the stored copy.
Materializer = Callable[[DataFrame], DataFrame]
# Overwrites the table at a path and returns the stored copy.
TableWriter = Callable[[DataFrame, str], DataFrame]


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing a schema skips the schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a whole Parquet table, so reruns are idempotent, and return the stored rows."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which is accessible to every executor.

    Only a local session may fall back to a local temporary directory.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_CONF_KEY, None) or context.getCheckpointDir()
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/tillhouse-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. The checkpoint survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet, which gives Spark accurate size statistics and column pruning.

    Use it for the side of a join that is likely to be small. Spark then broadcasts it if its
    measured size allows, and shuffles it otherwise.
    """
    return _materialize(df, resolve_output_folder(df.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``Materializer`` for temporary tables, which are deleted when the block exits."""
    folder = resolve_output_folder(spark)
    try:
        yield lambda df: _materialize(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        file_system, hadoop_path = _get_fs_and_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def staged_table(
    writer: DataFrameWriter, spark: SparkSession, path: str
) -> Iterator[None]:
    """Write a staging table and delete it on exit. If the block fails, keep it for recovery."""
    with shuffle_cleanup(spark):
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )
    yield
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each query's shuffle files are deleted as soon as it finishes."""
    return session_setting(spark, _SHUFFLE_CLEANUP_CONF_KEY, "true")


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and delete the shuffle files that it makes redundant."""
    spark = df.sparkSession
    with shuffle_cleanup(spark):
        df.write.option("compression", "zstd").parquet(path)
    return read_table(spark, path, df.schema)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting.

    If overlapping blocks set the same value, only the first restores the original.
    """
    original_value = spark.conf.get(name)
    if original_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def literal_path(path: str) -> str:
    """Escape glob characters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path. Fail if it exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")
    return file_system.makeQualified(hadoop_path).toString()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which is atomic even on object stores. Fail if it exists."""
    create_file(spark, path, b"")


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fail if it exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON metadata file, using a temp file and a rename to prevent partial reads."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    create_file(spark, temp_path, json.dumps(note).encode())
    rename_file(spark, temp_path, name)


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON metadata file written by ``write_note``, or return None if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def pin_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Save the initial settings for a folder's tables, and raise if a later run changes them."""
    path = f"{folder}/_settings.json"
    requested = {name: str(value) for name, value in settings.items()}
    pinned = read_metadata(spark, path)
    if pinned is None:
        write_note(spark, path, requested)
    elif pinned != requested:
        raise ValueError(
            f"{folder} was begun with {pinned} and cannot go on with {requested}"
        )


def move_files(spark: SparkSession, pattern: str, folder: str) -> None:
    """Move files matching a glob into ``folder``, prefixing each with its source folder's name."""
    file_system, target = _get_fs_and_path(spark, folder)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    file_system.mkdirs(target)
    for status in file_system.globStatus(path_class(pattern)) or ():
        source = status.getPath()
        name = "-".join(source.toString().split("/")[-2:])
        if not file_system.rename(source, path_class(target, name)):
            raise OSError(f"cannot move {source.toString()} to {folder}")


def move_file(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file within its file system, creating parent folders as needed."""
    file_system, source = _get_fs_and_path(spark, path)
    target = spark._jvm.org.apache.hadoop.fs.Path(new_path)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        raise OSError(f"cannot move {path} to {new_path}")


def rename_file(spark: SparkSession, path: str, new_name: str) -> None:
    """Give a file or folder another name in the folder that holds it."""
    file_system, source = _get_fs_and_path(spark, path)
    target = spark._jvm.org.apache.hadoop.fs.Path(source.getParent(), new_name)
    if not file_system.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_name}")
