"""Small-file I/O through the Hadoop FileSystem API, supporting any location Spark can read."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def full_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified, percent-encoded URI, which resolves identically in every process."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    file_system, path = _resolve(spark, location)
    return file_system.isFile(path)


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = _resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, path = _resolve(spark, location)
    if file_system.getUri().getScheme() == "file":
        # Skip the checksum file, which would make reads fail after a report is edited by hand.
        file_system = file_system.getRawFileSystem()
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
