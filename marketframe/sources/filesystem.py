"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def iter_input_file_sizes(df: DataFrame) -> Iterator[int]:
    """Lazily yield the size in bytes of each input file of ``df``."""
    spark = df.sparkSession
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    uri = getattr(spark._jvm, "java.net.URI")
    conf = spark._jsc.hadoopConfiguration()
    for file in df.inputFiles():
        path = hadoop_path(uri(file))
        yield path.getFileSystem(conf).getFileStatus(path).getLen()


class Folder:
    """A folder on local disk, HDFS or an object store. Names are resolved relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, pattern: str, depth: int = 1) -> list[str]:
        """Return the last ``depth`` path components of each glob match, in ascending order."""
        paths = (match.getPath().toString() for match in self._glob(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)`` without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target = self._resolve(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._resolve(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a path. Only for data the caller just wrote to a temporary subfolder."""
        self._files.delete(self._resolve(name), True)

    def subfolder(self, name: str) -> str:
        """Return the fully qualified path of a subfolder, creating it if needed."""
        self._files.mkdirs(self._resolve(name))
        return self._files.makeQualified(self._resolve(name)).toString()

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._resolve(name))
        self._files.deleteOnExit(self._resolve(name))
        return f"{self.path}/{name}"

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        return self._files.globStatus(self._resolve(pattern)) or []
