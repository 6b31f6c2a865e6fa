"""An append-only Parquet warehouse.

A load writes new folders and then commits them to the journal, so an interrupted load has no effect.
Fact ids increase monotonically across loads. A replace therefore only writes a tombstone per scenario
with the id up to which facts are deleted, and readers filter those out. Its cost scales with the
incoming rows rather than the warehouse size, and it needs no partitioning by scenario. Stored files
are never modified or removed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.filesystem import ManagedFolder, SharedFolder, escape_glob
from gridloom.operators.scenarios import with_scenario
from gridloom.operators.stacking import union_by_name
from gridloom.scaling.joins import estimate_fact_tasks, lookup_join
from gridloom.scaling.tasks import run_in_parallel
from gridloom.schemas import FACT_TABLES, SCHEMAS, FactTable
from gridloom.storage.journal import JournalEntry, Journal
from gridloom.storage.store import TableChange, Store

_SCENARIOS = "scenarios"
_ID_COLUMNS = {table.name: table.id_column for table in FACT_TABLES}
_TOMBSTONE_SCHEMA = "scenario_id bigint, void_through bigint"


class Warehouse(Store):
    """A Parquet warehouse at ``root``. Tables read as empty until they are first loaded.

    In addition to their own columns, facts have a ``source_id`` identifying their source file or batch.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = SharedFolder(spark, root).uri()
        self._journal = Journal(spark, f"{self.root}/journal")

    @classmethod
    def copy_of(
        cls, spark: SparkSession, root: str, table_paths: Mapping[str, str]
    ) -> Warehouse:
        """Create a warehouse as a shallow clone of existing Parquet tables, given as a name-to-path mapping.

        The clone shares the tables' files, which is safe because loads never modify stored files.
        """
        entry = JournalEntry()
        warehouse = cls(spark, root)

        def register_table(name: str) -> None:
            folder = SharedFolder(spark, table_paths[name]).uri()
            df = spark.read.schema(SCHEMAS[name]).parquet(escape_glob(folder))
            _register_folder(
                entry,
                name,
                folder,
                df.agg(_highest_id(name)).first()[0] if name in _ID_COLUMNS else 0,
            )

        run_in_parallel(spark, *[partial(register_table, name) for name in table_paths])
        warehouse._journal.append(entry)
        return warehouse

    def scenarios(self) -> DataFrame:
        return self.table(_SCENARIOS, SCHEMAS[_SCENARIOS])

    def facts(self, table: FactTable) -> DataFrame:
        entry = self._journal.latest()
        return self._live(entry, table, self._written(entry, table))

    def keyed_facts(self, table: FactTable) -> DataFrame:
        """Return live facts with their run key. Tombstones are merged into the dimension so facts are joined once."""
        entry = self._journal.latest()
        if _tombstone_table_name(table.name) not in entry.folders:
            return super().keyed_facts(table)
        # Use a window instead of a join so the optimizer keeps a usable size estimate for the dimension.
        tombstones = self._read(
            entry, _tombstone_table_name(table.name), _TOMBSTONE_SCHEMA
        )
        combined = union_by_name(
            [
                self._read(entry, _SCENARIOS, SCHEMAS[_SCENARIOS]),
                tombstones.toDF("scenario_id", "noted"),
            ]
        )
        combined = combined.withColumn(
            "void_through", F.max("noted").over(Window.partitionBy("scenario_id"))
        )
        dimension = combined.filter(F.col("noted").isNull()).drop("noted")
        joined = with_scenario(self._written(entry, table), dimension)
        return joined.filter(_is_live(table)).drop("void_through")

    def loaded_ids(self, table: FactTable) -> DataFrame:
        """Return the ids of scenarios with live facts. Checking the latest fact of each is sufficient."""
        entry = self._journal.latest()
        max_ids = (
            self._written(entry, table)
            .groupBy("scenario_id")
            .agg(F.max(table.id_column).alias(table.id_column))
        )
        return self._live(entry, table, max_ids).select("scenario_id")

    def side_table(self, name: str) -> DataFrame | None:
        folders = self._paths(self._journal.latest(), name)
        return self.spark.read.parquet(*folders, mergeSchema=True) if folders else None

    def table(self, name: str, schema: str) -> DataFrame:
        """Read a side table with a known schema. The result is empty if nothing has been appended yet."""
        return self._read(self._journal.latest(), name, schema)

    def has_loaded(self, stream_name: str, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, in which case a replay of it must be skipped."""
        return self._journal.latest().stream_batches.get(stream_name, -1) >= batch_id

    def add_scenarios(self, scenarios: DataFrame) -> None:
        self.commit([], {_SCENARIOS: scenarios})

    def commit(
        self,
        changes: Sequence[TableChange],
        side_tables: Mapping[str, DataFrame],
        stream_batch: tuple[str, int] | None = None,
    ) -> None:
        """See ``Store.commit``. If given, ``stream_batch`` is committed atomically with its rows."""
        with self.committing(changes, side_tables) as entry:
            if stream_batch is not None:
                stream_name, batch_id = stream_batch
                entry.stream_batches[stream_name] = batch_id

    @contextmanager
    def committing(
        self, changes: Sequence[TableChange], side_tables: Mapping[str, DataFrame]
    ) -> Iterator[JournalEntry]:
        """Write a load's rows on entry, and commit them only if the block exits without an error."""
        entry = self._journal.latest()
        outputs = dict(side_tables)
        for change in changes:
            highest_id = entry.highest_ids.setdefault(change.table.name, 0)
            outputs[change.table.name] = _assign_fact_ids(change, highest_id)
            if change.replaced_ids is not None:
                outputs[_tombstone_table_name(change.table.name)] = (
                    change.replaced_ids.select(
                        "scenario_id",
                        F.lit(highest_id).cast("long").alias("void_through"),
                    )
                )
        self._add(entry, outputs)
        yield entry
        self._journal.append(entry)

    def rewrite(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically overwrite the named tables with the given DataFrames. Facts keep their ids."""
        entry = self._journal.latest()
        for name in tables:
            entry.folders.pop(name, None)
            entry.folders.pop(_tombstone_table_name(name), None)
        self._add(entry, tables)
        self._journal.append(entry)

    def compact(self) -> None:
        """Rewrite each table as one folder, with the live facts sorted by scenario for fast reads."""
        tables = {}
        for table in FACT_TABLES:
            sort_keys = ["scenario_id", *table.labels, table.id_column]
            tables[table.name] = (
                self.facts(table)
                .repartitionByRange(*sort_keys)
                .sortWithinPartitions(*sort_keys)
            )
        for name in self._journal.latest().folders.keys() - {
            *tables,
            *map(_tombstone_table_name, tables),
        }:
            tables[name] = self.side_table(name).hint("rebalance")
        self.rewrite(tables)

    def unused_folders(self) -> list[str]:
        """List the folders orphaned by failed loads and by rewrites, for an operator to clean up.

        The folders of a load that is still running are also reported as unused.
        """
        all_folders = [
            f"tables/{name}/{load_folder}"
            for name in SharedFolder(self.spark, f"{self.root}/tables").names()
            for load_folder in SharedFolder(
                self.spark, f"{self.root}/tables/{name}"
            ).names()
        ]
        in_use = set().union(*self._journal.latest().folders.values())
        return [
            f"{self.root}/{folder}" for folder in all_folders if folder not in in_use
        ]

    def _live(
        self, entry: JournalEntry, table: FactTable, facts: DataFrame
    ) -> DataFrame:
        if _tombstone_table_name(table.name) not in entry.folders:
            return facts
        tombstones = self._read(
            entry, _tombstone_table_name(table.name), _TOMBSTONE_SCHEMA
        )
        latest_tombstones = tombstones.groupBy("scenario_id").agg(
            F.max("void_through").alias("void_through")
        )
        joined = lookup_join(
            facts,
            latest_tombstones,
            ["scenario_id"],
            "left",
            tasks=estimate_fact_tasks(facts),
        )
        return joined.filter(_is_live(table)).select(*facts.columns)

    def _written(self, entry: JournalEntry, table: FactTable) -> DataFrame:
        return self._read(entry, table.name, f"{SCHEMAS[table.name]}, source_id bigint")

    def _read(self, entry: JournalEntry, name: str, schema: str) -> DataFrame:
        if name not in entry.folders:
            # limit(0) tells the optimizer that the table is empty.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*self._paths(entry, name))

    def _paths(self, entry: JournalEntry, name: str) -> list[str]:
        folders = entry.folders.get(name, [])
        return [
            escape_glob(folder if ":" in folder else f"{self.root}/{folder}")
            for folder in folders
        ]

    def _add(self, entry: JournalEntry, outputs: Mapping[str, DataFrame]) -> None:
        """Write each DataFrame to a new folder of its table, and register the folders in ``entry``."""

        def write_table(name: str) -> None:
            folder = ManagedFolder(
                self.spark, f"{self.root}/tables/{name}", f"load-{entry.number + 1:06d}"
            )
            observation = Observation()
            outputs[name].observe(observation, _highest_id(name)).write.parquet(
                folder.path, mode="append"
            )
            if not _register_folder(
                entry,
                name,
                folder.path.removeprefix(f"{self.root}/"),
                observation.get["highest_id"],
            ):
                folder.remove()

        run_in_parallel(self.spark, *[partial(write_table, name) for name in outputs])


def _highest_id(table_name: str) -> Column:
    """Build an aggregate for a table's highest id: 0 if it has no id column, and null if there are no rows."""
    return F.max(_ID_COLUMNS.get(table_name, F.lit(0))).alias("highest_id")


def _register_folder(
    entry: JournalEntry, table_name: str, folder: str, highest_id: int | None
) -> bool:
    """Register a folder under its table unless it has no rows. Return whether it was registered."""
    if highest_id is None:
        return False
    if table_name in _ID_COLUMNS:
        entry.highest_ids[table_name] = max(
            highest_id, entry.highest_ids.get(table_name, highest_id)
        )
    entry.folders.setdefault(table_name, []).append(folder)
    return True


def _is_live(table: FactTable) -> Column:
    return F.col("void_through").isNull() | (
        F.col(table.id_column) > F.col("void_through")
    )


def _tombstone_table_name(table_name: str) -> str:
    return f"voided_{table_name}"


def _assign_fact_ids(change: TableChange, highest_id: int) -> DataFrame:
    table = change.table
    facts = change.numbered(highest_id)
    source_id = (
        F.col("source_id") if "source_id" in facts.columns else F.lit(None).cast("long")
    )
    return facts.select(
        table.id_column, *table.columns, "scenario_id", source_id.alias("source_id")
    )
