"""File operations on any Hadoop-compatible filesystem (HDFS, object stores, local disk)."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_path_strings(spark: SparkSession, statuses):
    """Convert a ``FileStatus`` array to a Java list of path strings without a Py4J call per entry."""

    def to_object_array(array):
        objects = spark.sparkContext._gateway.new_array(
            getattr(spark._jvm, "java.lang.Object"), len(array)
        )
        getattr(spark._jvm, "java.lang.System").arraycopy(
            array, 0, objects, 0, len(array)
        )
        return objects

    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_strings = getattr(
        spark._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toStringArray(to_object_array(paths))
    return getattr(spark._jvm, "java.util.Arrays").asList(to_object_array(path_strings))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so that it resolves identically on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path, or None if the path is not on the local filesystem."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if the path is missing or not a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None
    return status.getLen() if status is not None and status.isFile() else None


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partitions(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> list[str]:
    """Return the leaf partition paths relative to ``folder``, or ``[""]`` if there are no partition columns."""
    if not columns:
        return [""]
    fs, pattern = _get_filesystem_and_path(
        spark, "/".join([folder, *(f"{column}=*" for column in columns)])
    )
    joined_paths = getattr(spark._jvm, "java.lang.String").join(
        "\0", _get_path_strings(spark, fs.globStatus(pattern))
    )
    return [
        "/".join(path.split("/")[-len(columns) :])
        for path in joined_paths.split("\0")
        if path
    ]


def list_paths(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Return the ``path`` of every entry in the folders, including hidden and empty ones. Paths stay in the JVM."""
    paths = getattr(spark._jvm, "java.util.ArrayList")()
    for folder in folders:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        paths.addAll(_get_path_strings(spark, fs.listStatus(hadoop_path)))
    dataset = spark._jsparkSession.createDataset(
        paths, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("path")


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts old files. By default Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())
