"""Access to an extract of the two source systems."""

import copy
from collections.abc import Iterable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lodgestar.sources.schemas import BUSINESS_TABLES, SCHEMAS

FILE_FORMATS = ("parquet", "orc", "json")


class Sources:
    """Reads source tables from ``folder``, each stored as a file or directory named ``<table>.<format>``.

    Tables are read with their declared schemas, so opening one triggers no Spark job. A table's files are
    listed once, on first access, so all steps of a run see the same rows even while new files arrive.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> None:
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"unknown source format {file_format!r}; choose from {FILE_FORMATS}"
            )
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self._given: dict[str, DataFrame] = {}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            reader = self.spark.read.schema(SCHEMAS[name]).format(self.file_format)
            self._opened.setdefault(
                name, reader.load(f"{self.folder}/{name}.{self.file_format}")
            )
        return self._opened[name]

    def tables(
        self, names: Iterable[str] = tuple(BUSINESS_TABLES)
    ) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}

    def replacing(self, **tables: DataFrame) -> Self:
        """Return a copy with the given tables overridden, for example by a JDBC read or a micro-batch."""
        clone = copy.copy(self)
        clone._given = self._given | {
            name: df.to(SCHEMAS[name]) for name, df in tables.items()
        }
        return clone

    def reopened(self) -> Self:
        """Return a copy with cached file listings cleared, to pick up newly arrived files."""
        clone = copy.copy(self)
        clone._opened = {}
        return clone
