"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. Every ``name`` argument is a path relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._new_path(self.location).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def absolute_path(self) -> str:
        """Return the directory's absolute path, without scheme or host."""
        return (
            self._fs.makeQualified(self._new_path(self.location))
            .toUri()
            .getPath()
            .rstrip("/")
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern.

        The paths are fetched from the JVM as a single string to avoid a Py4J call per path.
        """
        if not (statuses := self._fs.globStatus(self._hadoop_path(pattern))):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        first_path = paths[0].toString()
        serialized_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        root = first_path.removesuffix(_relative_name(first_path, pattern))
        return sorted(serialized_paths[1:-1].removeprefix(root).split(f",{root}"))

    def file_uris(self, pattern: str) -> dict[str, str]:
        """Map the relative path of each file that matches a glob pattern to its full URI."""
        paths = (
            status.getPath()
            for status in self._fs.globStatus(self._hadoop_path(pattern)) or ()
            if status.isFile()
        )
        return {
            _relative_name(path.toString(), pattern): path.toUri().toString()
            for path in paths
        }

    def is_empty(self, name: str) -> bool:
        return not self._fs.listStatus(self._hadoop_path(name))

    def n_bytes(self, name: str) -> int:
        return self._fs.getContentSummary(self._hadoop_path(name)).getLength()

    def make(self, name: str) -> bool:
        """Create a subdirectory if it does not exist, and return whether it was created."""
        path = self._hadoop_path(name)
        return not self._fs.exists(path) and self._fs.mkdirs(path)

    def move(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._hadoop_path(name), self._hadoop_path(new_name)):
            raise OSError(f"could not move {self.path(name)} to {new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory. Callers must only pass paths that they generated and wrote."""
        self._fs.delete(self._hadoop_path(name), True)

    def _hadoop_path(self, name: str):
        return self._new_path(self.path(name))


def _relative_name(path: str, pattern: str) -> str:
    return "/".join(path.split("/")[-1 - pattern.count("/") :])
