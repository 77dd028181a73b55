"""Small-file I/O on any file system that Spark is configured to access."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def path_part(uri: Column, index: int) -> Column:
    """Extract a URL-decoded segment from a Spark file URI. Index -1 is the file name."""
    return F.url_decode(
        F.replace(F.split_part(uri, F.lit("/"), F.lit(index)), F.lit("+"), F.lit("%2B"))
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, taken from Spark's file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf.relation()
        for leaf in map(leaves.apply, range(leaves.size()))
        if _java_class_name(leaf) == "LogicalRelation"
    ]
    return sum(
        scan.sizeInBytes()
        for scan in scans
        if _java_class_name(scan) == "HadoopFsRelation"
    )


def _java_class_name(java_object) -> str:
    return java_object.getClass().getSimpleName()


class Folder:
    """A folder on a Hadoop-compatible file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def depth(self) -> int:
        """Return the number of segments in the folder's absolute path."""
        return self._fs.makeQualified(self._path).depth()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._new_path(self._path, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_name = f"{name}.draft"
        self.create_text(temp_name, text)
        if not self._fs.rename(
            self._new_path(self._path, temp_name), self._new_path(self._path, name)
        ):
            raise OSError(f"Could not publish {name} in {self._path}")


class TemporaryFolder(Folder):
    """A new folder that is deleted on application exit, or earlier by calling ``discard``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._fs.exists(self._path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
