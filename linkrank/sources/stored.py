"""Parquet outputs, including tables that can be replaced during concurrent reads.

Nothing here overwrites or deletes data. A replacement is written to the next ``version-<n>``
directory and is committed only when Spark writes its success marker, so an interrupted write leaves
either the old or the new version, never a mix. Each table assumes a single writer at a time.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from linkrank.errors import StoredStateError
from linkrank.sources import files

SUCCESS_MARKER = "_SUCCESS"
MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
VERSION_PREFIX = "version-"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame backed by those files."""
    df.write.option(MARKER_OPTION, "true").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A table that is replaced atomically by writing a new version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def _versions(self) -> list[str]:
        names = files.list_dir(self.spark, self.path)
        return [name for name in names if name.startswith(VERSION_PREFIX)]

    def current_folder(self) -> str | None:
        """Return the directory of the latest committed version, if there is one."""
        for name in reversed(self._versions()):
            if files.exists(self.spark, f"{self.path}/{name}/{SUCCESS_MARKER}"):
                return f"{self.path}/{name}"
        return None

    def next_folder(self) -> str:
        """Return the directory for the next version, numbered after any uncommitted ones."""
        versions = [int(name.removeprefix(VERSION_PREFIX)) for name in self._versions()]
        return f"{self.path}/{VERSION_PREFIX}{max(versions, default=0) + 1:09d}"

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self.current_folder() is not None

    def read(self) -> DataFrame:
        """Read the latest committed version; later replacements do not affect the DataFrame."""
        version_dir = self.current_folder()
        if version_dir is None:
            raise StoredStateError(f"{self.path} holds no complete version")
        return self.spark.read.parquet(version_dir)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return the stored rows."""
        return write_table(df, self.next_folder())

    def seed(self, df: DataFrame) -> DataFrame:
        """Return the table's contents, initializing it from ``df`` if no version is committed."""
        return self.read() if self.exists() else self.replace(df)


class PartitionedTable:
    """A directory of named partitions, such as weeks or batches, each versioned independently."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def part(self, name: str) -> VersionedTable:
        """Return the named partition, whether or not it has been written."""
        return VersionedTable(self.spark, f"{self.path}/{name}")

    def claim(self, name: str, run_metadata: DataFrame) -> None:
        """Store run metadata in a one-row partition; raise if another run owns the directory."""
        metadata_table = self.part(name)
        if not metadata_table.exists():
            metadata_table.replace(run_metadata)
        elif (actual := metadata_table.read().first()) != (
            expected := run_metadata.first()
        ):
            raise StoredStateError(
                f"{self.path} holds a run with {actual}, not with {expected}"
            )

    def names(self) -> list[str]:
        """Return the sorted names of all partitions, including uncommitted ones."""
        return files.list_dir(self.spark, self.path)

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the named partitions (all by default), skipping uncommitted ones."""
        partitions = map(self.part, self.names() if names is None else names)
        version_dirs = [
            version_dir for part in partitions if (version_dir := part.current_folder())
        ]
        if not version_dirs:
            raise StoredStateError(f"{self.path} holds no complete part")
        return self.spark.read.parquet(*version_dirs)
