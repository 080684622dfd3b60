"""File system operations that Spark's readers and writers do not provide. They work on any Hadoop path."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> int | None:
    """Return the file's modification time in epoch milliseconds, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.getFileStatus(hadoop_path).getModificationTime()
        if file_system.exists(hadoop_path)
        else None
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file. It cannot be partially written, so it is safe to use as a commit marker."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Intended only for directories that the current run created for its own use."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
