"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._io = spark._jvm.org.apache.hadoop.io.IOUtils
        self._name_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def entries(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self._files.exists(self._locate(name)):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def find(self, pattern: str) -> list[str]:
        """Return the URIs of files whose names match the glob ``pattern``, including hidden files Spark ignores."""
        return _get_file_uris(
            self._files.listStatus(
                self._hadoop_path(self.path), self._name_filter(pattern)
            )
        )

    def find_at_any_depth(self, pattern: str) -> list[str]:
        """Like `find`, but recursive. As with Spark's readers, the base path may also be a file or a glob."""
        uris, path_glob = [], self.path
        while self._files.globStatus(self._hadoop_path(path_glob)):
            uris += _get_file_uris(
                self._files.globStatus(
                    self._hadoop_path(path_glob), self._name_filter(pattern)
                )
                or []
            )
            path_glob += "/*"
        return uris

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(self._io.readFullyToByteArray(stream)).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing to a temporary file and renaming it."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the target already exists."""
        target = self._locate(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._locate(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each file in a scan's file index, including empty files that Spark skips."""
    spark = scan_df.sparkSession
    input_files = spark._jvm.scala.Predef.genericWrapArray(
        scan_df._jdf.inputFiles()
    ).toSeq()
    paths = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths.toDF(), spark).toDF("path")


def _get_file_uris(statuses) -> list[str]:
    return [
        status.getPath().toUri().toString() for status in statuses if status.isFile()
    ]
