"""A directory of named tables with atomic commits.

Plain Parquet has no transactions, and overwriting in place loses a table if the job fails midway. Instead, a job
writes new data to new directories and then *commits* a small JSON manifest that lists the directories of every table.
Readers see the previous state until the manifest exists, so restarts are safe even when several tables change together.

::

    <root>/<table>.parquet          an externally supplied table
    <root>/<table>/<write id>/      data written by a job, in ``slice=<value>`` subdirectories if partitioned
    <root>/_commits/00000007.json   the current directories, schema and row count of each written table

The store never deletes data; ``superseded`` lists what can be removed. Only one job may write to a store at a time.
"""

import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import Any, NamedTuple, TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketscope.sources.files import HadoopFiles, url_to_escaped_path
from marketscope.sources.schemas import TABLE_SCHEMAS, to_ddl

_log = logging.getLogger(__name__)

_MAX_CONCURRENT_WRITES = 8
_MIN_TASK_BYTES = 128 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_Result = TypeVar("_Result")
# A DataFrame with this column is partitioned by it on write, so ``read_slices`` can prune partitions. The column
# itself is not stored. Its values should be simple and low-cardinality, such as dates or numbers.
SLICE = "slice"


class WrittenTable(NamedTuple):
    """A table that a job has already written: all its directories, plus any layout metadata the next run needs."""

    columns: Mapping[str, str]
    folders: list[str]
    rows: int
    layout: Mapping[str, Any] | None = None


# Data to write. A callable runs concurrently with the other writes, and may return None to leave the table unchanged.
TableSource = DataFrame | Callable[[], DataFrame | WrittenTable | None]


class DerivedTable(NamedTuple):
    """The build function of a materialized table, and a fingerprint of its inputs."""

    build: Callable[[], DataFrame]
    inputs: str


def _collect_strings(value: Any) -> list[str]:
    """Recursively collect the string values from nested lists, tuples and dictionaries."""
    if isinstance(value, (list, tuple, dict)):
        return [
            text
            for item in (value.values() if isinstance(value, dict) else value)
            for text in _collect_strings(item)
        ]
    return [value] if isinstance(value, str) else []


class Store:
    """A snapshot of the tables under one root, as of this instance's creation or its most recent commit."""

    suffix = ".parquet"
    # Glob, relative to the root, that matches the paths returned by ``new_folder``.
    written_folders = f"[^_]*/{'[0-9a-f]' * 32}"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = HadoopFiles(spark)
        self.root = self._files.absolute(str(root))
        self._lock = threading.Lock()
        self._state = {"version": 0, "tables": {}, "notes": {}}
        for manifest_path in self._files.matches(
            f"{self.root}/_commits/*.json", last=1
        ):
            self._state = json.loads(self._files.read_text(manifest_path))

    def has(self, name: str) -> bool:
        """Check whether the table was committed or supplied externally."""
        return name in self._state["tables"] or self._files.exists(
            f"{self.root}/{name}{self.suffix}"
        )

    def written(self) -> list[str]:
        """Return the names of the tables written to this store, excluding those only referenced from another store."""
        return sorted(
            name
            for name, entry in self._state["tables"].items()
            if not entry.get("taken_over")
        )

    def folders(self, name: str) -> list[str]:
        """Return the table's data directories."""
        return self._located(self._entry(name))

    def files(self, name: str) -> list[str]:
        """Return the glob-escaped paths of the table's data files."""
        return [url_to_escaped_path(file) for file in self.read(name).inputFiles()]

    def listing(self, name: str) -> DataFrame:
        """List the ``path``, ``length`` and ``modified`` time of the table's files without reading their contents."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(self.folders(name)).selectExpr(
            "path", "length", "modificationTime AS modified"
        )

    def writes(self, name: str) -> int:
        """Return the number of separate writes that make up the table's current data."""
        return len(
            {part.partition(f"/{SLICE}=")[0] for part in self._entry(name)["parts"]}
        )

    def row_count(self, name: str) -> int:
        """Return the row count recorded at write time. Only externally supplied tables require a ``count()``."""
        recorded_count = self._entry(name).get("rows")
        return self.read(name).count() if recorded_count is None else recorded_count

    def layout(self, name: str) -> Mapping[str, Any] | None:
        """Return the layout metadata of the table's last ``WrittenTable``. Any other write clears it."""
        return self._state["tables"].get(name, {}).get("layout")

    def read(
        self,
        name: str,
        folders: Iterable[str] | None = None,
        schema: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the table, or some of its current or past directories. Later commits do not affect the result."""
        schema = schema or self._entry(name)["columns"]
        folders = self.folders(name) if folders is None else sorted(folders)
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {data_type}) AS `{column}`"
                for column, data_type in schema.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        return self._read_files(name, folders, schema)

    def read_slices(self, name: str, partition_values: Iterable[Any]) -> DataFrame:
        """Read the given partitions, plus any rows that were written unpartitioned."""
        selected_values = {str(value) for value in partition_values}
        parsed_folders = [
            (folder, *folder.rpartition(f"/{SLICE}=")[1:])
            for folder in self.folders(name)
        ]
        return self.read(
            name,
            [
                folder
                for folder, separator, value in parsed_folders
                if not separator or value in selected_values
            ],
        )

    def read_spread(self, name: str, folders: Iterable[str] | None = None) -> DataFrame:
        """Read a table with increased parallelism, for per-row work that costs far more than a shuffle.

        A moderately sized table with few files would use only a few cores, so it is repartitioned. Large tables are
        returned as is.
        """
        df = self.read(name, folders)
        parallelism = self.spark.sparkContext.defaultParallelism
        files = df.inputFiles()
        if len(files) >= parallelism:
            return df
        total_bytes = sum(self._files.size(unquote(file)) for file in files)
        num_partitions = min(parallelism, total_bytes // _MIN_TASK_BYTES)
        return (
            df.repartition(num_partitions)
            if len(files) < num_partitions
            and total_bytes < parallelism * _ROW_GROUP_BYTES
            else df
        )

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several tables into a dictionary keyed by name."""
        return {name: self.read(name) for name in names}

    def read_or(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the template's schema if it does not exist yet."""
        return self.read(name) if self.has(name) else template_df.limit(0)

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value that a job committed along with its tables."""
        return self._state["notes"].get(key, default)

    def fingerprints(self, *names: str) -> dict[str, str]:
        """Return a hash for each table, computed from the path, length and modification time of its files."""
        files_df = reduce(
            DataFrame.union,
            [self.listing(name).withColumn("table", F.lit(name)) for name in names],
        )
        digests = dict(
            files_df.groupBy("table")
            .agg(F.hex(F.bit_xor(F.xxhash64("path", "length", "modified"))))
            .collect()
        )
        return {name: digests.get(name, "empty") for name in names}

    def fingerprint(self, *names: str) -> str:
        """Return a combined fingerprint that changes whenever any of the tables changes."""
        return " ".join(self.fingerprints(*names).values())

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for a new write to the table."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def superseded(self) -> list[str]:
        """List written directories not in the latest commit. They can be deleted once no job or store reads them."""
        referenced = set(self._located({"parts": _collect_strings(self._state)}))
        referenced_parents, candidates = {
            folder.rpartition("/")[0] for folder in referenced
        }, []
        for folder in self._files.matches(f"{self.root}/{self.written_folders}"):
            candidates += (
                self._files.matches(f"{folder}/*=*")
                if folder in referenced_parents
                else [folder]
            )
        return [folder for folder in candidates if folder not in referenced]

    def start_from(self, source: "Store", create: Iterable[str] = ()) -> None:
        """Register the source's known tables that are missing from this store, by reference and without copying data.

        Tables listed in ``create`` that exist in neither store are created empty.
        """
        entries = {}
        for name in TABLE_SCHEMAS:
            if self.has(name):
                continue
            if source.has(name):
                overrides = {
                    "parts": source.folders(name),
                    "taken_over": True,
                    "layout": None,
                }
                entries[name] = {**source._entry(name), **overrides}
            elif name in create:
                entries[name] = {"columns": TABLE_SCHEMAS[name], "parts": [], "rows": 0}
        if entries:
            self._publish(entries)

    def declare(self, templates: Mapping[str, DataFrame]) -> None:
        """Create each missing table as an empty table with its template's schema."""
        missing = {
            name: dict(df.dtypes)
            for name, df in templates.items()
            if not self.has(name)
        }
        if missing:
            self._publish(
                {
                    name: {"columns": schema, "parts": [], "rows": 0}
                    for name, schema in missing.items()
                }
            )

    def commit(
        self,
        replace: Mapping[str, TableSource] | None = None,
        append: Mapping[str, TableSource] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace some tables and append to others. Appended rows may omit columns."""
        replace, append = replace or {}, append or {}
        writes = {
            name: partial(self._write, name, df)
            for name, df in {**replace, **append}.items()
        }
        entries = {
            name: entry for name, entry in self.concurrently(writes).items() if entry
        }
        for name in filter(self.has, append.keys() & entries.keys()):
            existing = self._entry(name)
            appended = entries[name]
            if not appended["columns"].items() <= existing["columns"].items():
                raise ValueError(
                    f"rows with columns {appended['columns']} do not fit table {name}"
                )
            row_stats = (
                {"rows": existing["rows"] + appended["rows"]}
                if "rows" in existing
                else {}
            )
            entries[name] = {
                "columns": existing["columns"],
                "parts": existing["parts"] + appended["parts"],
                **row_stats,
            }
        self._publish(entries, notes)

    def commit_routed(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Iterable[str]],
    ) -> None:
        """Replace several Parquet tables in one pass, routing rows by ``target_table``. Each keeps its own columns."""
        folder = self.new_folder(next(iter(columns_by_table)))
        dtypes = dict(df.dtypes)
        observation = Observation()
        counts = [
            F.count_if(F.col("table") == name).alias(name) for name in columns_by_table
        ]
        df.withColumn("table", target_table).observe(
            observation, *counts
        ).write.partitionBy("table").parquet(folder)
        entries = {}
        for name, columns in columns_by_table.items():
            partition_path = f"{folder}/table={name}"
            parts = (
                [partition_path.removeprefix(f"{self.root}/")]
                if self._files.exists(partition_path)
                else []
            )
            entries[name] = {
                "columns": {c: dtypes[c] for c in columns},
                "parts": parts,
                "rows": observation.get[name],
            }
        self._publish(entries)

    def materialize(
        self, derived_tables: Mapping[str, DerivedTable], refresh: bool = False
    ) -> list[str]:
        """Build the derived tables that are missing, corrupt or stale, and return their names.

        Each table is committed as soon as it is written, so an interrupted job keeps its completed work.
        """

        def compute_signature(name: str, entry: Mapping[str, Any]) -> dict[str, Any]:
            return {
                "inputs": derived_tables[name].inputs,
                "bytes": sum(map(self._files.size, self._located(entry))),
            }

        def is_up_to_date(name: str) -> bool:
            entry = self._state["tables"].get(name)
            return entry is not None and entry.get("stamp") == compute_signature(
                name, entry
            )

        def build_and_commit(name: str) -> None:
            entry = self._write(name, derived_tables[name].build)
            self._publish({name: {**entry, "stamp": compute_signature(name, entry)}})

        stale_names = [
            name for name in derived_tables if refresh or not is_up_to_date(name)
        ]
        _log.info(
            "%s: building %d results and reusing %d",
            self.root,
            len(stale_names),
            len(derived_tables) - len(stale_names),
        )
        self.concurrently(
            {name: partial(build_and_commit, name) for name in stale_names}
        )
        return stale_names

    def concurrently(
        self, actions: Mapping[str, Callable[[], _Result]]
    ) -> dict[str, _Result]:
        """Run independent Spark jobs concurrently, so that the short final stages of one overlap with the others."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            futures = {
                name: pool.submit(inheritable_thread_target(self.spark)(action))
                for name, action in actions.items()
            }
        return {name: future.result() for name, future in futures.items()}

    def _read_files(
        self, name: str, folders: list[str], schema: Mapping[str, str]
    ) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(*folders)

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _entry(self, name: str) -> dict[str, Any]:
        if name in self._state["tables"]:
            return self._state["tables"][name]
        if name not in TABLE_SCHEMAS:
            raise KeyError(f"{self.root} has no table {name}")
        return {"columns": TABLE_SCHEMAS[name], "parts": [f"{name}{self.suffix}"]}

    def _located(self, entry: Mapping[str, Any]) -> list[str]:
        """Resolve an entry's absolute paths. Paths under the root are stored as relative, so the store can be moved."""
        return [
            part if ":" in part else f"{self.root}/{part}" for part in entry["parts"]
        ]

    def _write(self, name: str, source: TableSource) -> dict[str, Any] | None:
        table = source if isinstance(source, DataFrame) else source()
        if table is None:
            return None
        schema, folders, row_count, layout = (
            table if isinstance(table, WrittenTable) else self._write_rows(name, table)
        )
        parts = [folder.removeprefix(f"{self.root}/") for folder in folders]
        return {
            "columns": dict(schema),
            "parts": parts,
            "rows": row_count,
            "layout": layout,
        }

    def _write_rows(self, name: str, df: DataFrame) -> WrittenTable:
        folders = [self.new_folder(name)]
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("rows"))
        if SLICE in df.columns:
            df.write.partitionBy(SLICE).parquet(folders[0])
            folders = self._files.matches(f"{folders[0]}/{SLICE}=*")
        else:
            self._write_files(df, folders[0])
        return WrittenTable(
            {column: data_type for column, data_type in df.dtypes if column != SLICE},
            folders,
            observation.get["rows"],
        )

    def _publish(
        self, entries: Mapping[str, Any], notes: Mapping[str, Any] | None = None
    ) -> None:
        with self._lock:
            state = {
                "version": self._state["version"] + 1,
                "tables": {**self._state["tables"], **entries},
                "notes": {**self._state["notes"], **(notes or {})},
            }
            self._files.create_text(
                f"{self.root}/_commits/{state['version']:08}.json",
                json.dumps(state, indent=1),
            )
            self._state = state
        _log.info(
            "%s, commit %d: %s",
            self.root,
            state["version"],
            ", ".join([*entries, *(notes or ())]),
        )
