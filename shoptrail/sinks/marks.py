"""Marker files that record completed steps so an interrupted job can resume."""

from pyspark.sql import SparkSession

from shoptrail.session import resolve_hadoop_path


class Marks:
    """A directory of named marker files, each containing an optional note."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._file_system, self._folder = resolve_hadoop_path(spark, folder)

    def add(self, name: str, note: str = "") -> None:
        """Create a marker if it does not exist, renaming a temporary file to make the write atomic."""
        if name in self:
            return
        temp_path = self._folder.suffix(f"/_{name}")
        stream = self._file_system.create(temp_path, True)
        try:
            stream.write(note.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._folder.suffix(f"/{name}")):
            raise OSError(f"Could not set the mark {name} in {self._folder}")

    def __contains__(self, name: str) -> bool:
        return self._file_system.exists(self._folder.suffix(f"/{name}"))

    def note(self, name: str) -> str:
        """Read the note stored in a marker."""
        return "".join(
            row.value
            for row in self._spark.read.text(
                f"{self._folder}/{name}", wholetext=True
            ).collect()
        )

    def count(self, prefix: str) -> int:
        """Count the markers whose names start with `prefix`."""
        return len(
            self._file_system.globStatus(self._folder.suffix(f"/{prefix}*")) or ()
        )
