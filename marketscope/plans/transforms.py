"""Materialized tables with declared dependencies, so that a change rebuilds only the downstream tables."""

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.sources.scratch import run_once
from marketscope.sources.store import DerivedTable, Store

MANIFEST = "manifest"
_MANIFEST_SCHEMA = "struct<table_name: string, inputs: array<string>, row_count: bigint, rebuilt: boolean>"


class Transform(NamedTuple):
    """A table derived from its ``inputs``, which name source tables or other transforms.

    ``build`` receives one DataFrame per input, in order. Bump ``version`` when ``build`` changes to trigger a rebuild.
    """

    inputs: Sequence[str]
    build: Callable[..., DataFrame]
    version: str = ""


def refresh_stale_tables(
    source: Store,
    store: Store,
    transforms: Mapping[str, Transform],
    refresh: bool = False,
) -> None:
    """Build the tables that are missing, corrupt or stale, or all tables if ``refresh`` is set.

    Each table is committed as soon as it is written. The ``manifest`` is written last and records each table's inputs,
    its row count as observed during the write, and whether this run rebuilt it.
    """
    build_order = list(
        TopologicalSorter(
            {name: transform.inputs for name, transform in transforms.items()}
        ).static_order()
    )
    source_tables = [name for name in build_order if name not in transforms]
    if missing := [name for name in source_tables if not source.has(name)]:
        raise ValueError(
            f"neither {source.root} nor a transform provides {', '.join(missing)}"
        )
    fingerprints = source.fingerprints(*source_tables)

    def read_table(name: str) -> DataFrame:
        if name not in transforms:
            return source.read(name)
        refreshers[name]()
        return store.read(name)

    def refresh_table(name: str) -> bool:
        transform = transforms[name]
        table = DerivedTable(
            lambda: transform.build(
                *[readers[input_name]() for input_name in transform.inputs]
            ),
            fingerprints[name],
        )
        return bool(store.materialize({name: table}, refresh))

    readers = {name: run_once(partial(read_table, name)) for name in build_order}
    refreshers = {
        name: run_once(partial(refresh_table, name))
        for name in build_order
        if name in transforms
    }
    for name in refreshers:
        hash_inputs = [
            transforms[name].version,
            *map(fingerprints.get, transforms[name].inputs),
        ]
        fingerprints[name] = hashlib.sha256(
            json.dumps(hash_inputs).encode()
        ).hexdigest()
    manifest_rows = [
        {
            "table_name": name,
            "inputs": transforms[name].inputs,
            "row_count": store.row_count(name),
            "rebuilt": rebuilt,
        }
        for name, rebuilt in store.concurrently(refreshers).items()
    ]
    manifest_expr = F.inline(
        F.from_json(F.lit(json.dumps(manifest_rows)), f"array<{_MANIFEST_SCHEMA}>")
    )
    store.commit(
        replace={MANIFEST: store.spark.range(1, numPartitions=1).select(manifest_expr)}
    )
