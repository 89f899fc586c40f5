"""Publishing several tables together.

Each publication is a new version folder of Parquet tables below one root.  Its
seal is written after the last table, and readers take the newest sealed
version.  So they see all new tables at once or all old ones, and a run that
stops midway leaves an unsealed folder that nobody reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.sources import fs

PREFIX, KIND = "version=", "tables"


def _numbers(spark: SparkSession, root: str) -> list[int]:
    names = fs.list_names(spark, root)
    return sorted(int(n.removeprefix(PREFIX)) for n in names if n.startswith(PREFIX))


def _path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{number:08d}"


class NewVersion:
    """A version in the making.  Two runs that make the same one: the later write fails."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = _path(root, max(_numbers(spark, root), default=0) + 1)

    def save(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table of this version and return it as read back."""
        table.write.mode("errorifexists").parquet(f"{self.path}/{name}")
        return self.spark.read.schema(table.schema).parquet(f"{self.path}/{name}")

    def publish(self) -> None:
        fs.seal(self.spark, self.path, KIND)


def latest_version(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete version below ``root``."""
    for number in reversed(_numbers(spark, root)):
        if fs.is_sealed(spark, _path(root, number), KIND):
            return _path(root, number)
    raise FileNotFoundError(f"nothing has been published below {root}")
