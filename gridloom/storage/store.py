"""The backend-independent warehouse interface used by jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators.scenarios import loaded_scenarios, with_scenario
from gridloom.schemas import FACT_TABLES, LOAD_NO, FactTable
from gridloom.sources.tables import read_table, table_path


@dataclass(frozen=True)
class TableChange:
    """New ``facts`` for one table, and the scenario ids whose existing facts in that table they replace.

    The store assigns fact ids in ``LOAD_NO`` order if that column is present, and in row order
    otherwise. Facts copied into an empty table with their own ids keep them.
    """

    table: FactTable
    facts: DataFrame
    replaced_ids: DataFrame | None = None

    def numbered(self, highest_id: int) -> DataFrame:
        """Return the facts with the table's id column, generating ids above ``highest_id`` if it is missing."""
        if self.table.id_column in self.facts.columns:
            return self.facts
        id_offset = (
            F.col(LOAD_NO)
            if LOAD_NO in self.facts.columns
            else F.monotonically_increasing_id()
        )
        return self.facts.withColumn(self.table.id_column, id_offset + highest_id + 1)


class ReadableStore(ABC):
    """Read access to the scenario dimension and the two fact tables."""

    spark: SparkSession

    @abstractmethod
    def scenarios(self) -> DataFrame:
        """Return the scenario dimension: ``scenario_id``, ``duration`` and ``scenario``."""

    @abstractmethod
    def facts(self, table: FactTable) -> DataFrame:
        """Return the current facts: the table's id column, its ``columns`` and ``scenario_id``."""

    def keyed_facts(self, table: FactTable) -> DataFrame:
        """Return the current facts with their run key."""
        return with_scenario(self.facts(table), self.scenarios())

    def loaded_ids(self, table: FactTable) -> DataFrame:
        """Return the ``scenario_id`` of every scenario with facts in ``table``."""
        return loaded_scenarios(self.facts(table))


class Store(ReadableStore):
    """A writable warehouse that supports one writer at a time."""

    @abstractmethod
    def add_scenarios(self, scenarios: DataFrame) -> None:
        """Commit new dimension rows immediately, so that their ids persist even if the load later fails."""

    @abstractmethod
    def commit(
        self, changes: Sequence[TableChange], side_tables: Mapping[str, DataFrame]
    ) -> None:
        """Apply ``changes`` atomically, and append to side tables such as those for rejected rows."""

    @abstractmethod
    def side_table(self, name: str) -> DataFrame | None:
        """Return all rows appended to a side table, or None if it is empty."""


class DataFolder(ReadableStore):
    """A read-only store over the warehouse tables in a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def scenarios(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "scenarios")

    def facts(self, table: FactTable) -> DataFrame:
        return read_table(self.spark, self.data_dir, table.name)


def write_snapshot(store: ReadableStore, data_dir: str) -> DataFolder:
    """Write the current dimension and facts as plain Parquet tables in a new data folder."""
    store.scenarios().write.parquet(table_path(data_dir, "scenarios"))
    for table in FACT_TABLES:
        store.facts(table).write.parquet(table_path(data_dir, table.name))
    return DataFolder(store.spark, data_dir)
