"""A warehouse of versioned tables and views, organized in layers under one root directory."""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from farehouse.session import run_concurrently, new_scratch_path
from farehouse.sources.folders import Folder
from farehouse.sources.tables import Table

# Unmodified source data, cleaned data, analytics-ready tables, and audit results.
LAYERS = ("raw", "staging", "marts", "audit")

# Access policy hook: takes a table's name, query and columns, and returns the query exposed to readers.
Guard = Callable[[str, str, Sequence[str]], str]

# The alias that a view's query uses to reference its source table.
SOURCE = "source_table"

# Spark does not replace a view atomically, so catalog access must be serialized across threads.
_CATALOG_LOCK = threading.RLock()


class Warehouse:
    """A collection of tables named ``<layer>.<name>``.

    Without a root, the warehouse uses a new directory under ``spark.checkpoint.dir``. This is useful
    for trial runs, since it leaves existing data untouched.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def table(self, name: str, partition_by: Column | None = None) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        return Table(
            self.spark, self._path(name), partition_by, on_commit=_update_live_view
        )

    def replace_tables(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables in a layer concurrently, and return their stored rows by name."""
        writes = [
            partial(self.table(f"{layer}.{name}").replace, df)
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def names_used(self) -> list[str]:
        """Return the names of all tables and views that have a directory, including dropped ones."""
        folder = Folder(self.spark, self.root)
        return [
            f"{layer}.{name}"
            for layer in LAYERS
            for name in folder.names(f"{layer}/*")
            if name.isidentifier()
        ]

    def table_names(self) -> list[str]:
        """Return the names of existing tables, ordered by layer."""
        return [name for name in self.names_used() if self.table(name).exists()]

    def all_tables(self) -> list[Table]:
        """Return every table that was ever written, including dropped ones."""
        return [self.table(name) for name in self.names_used()]

    def write_note(self, name: str, key: str, value: object) -> None:
        """Persist a small JSON metadata entry for a table or view, superseding earlier values for ``key``."""
        folder = Folder(self.spark, self._path(name))
        folder.publish_text(
            f"{key}/{folder.count(f'{key}/*.json') + 1:08d}.json", json.dumps(value)
        )

    def read_note(self, name: str, key: str, default: Any = None) -> Any:
        """Return the latest metadata value for ``key``, or ``default`` if there is none."""
        folder = Folder(self.spark, self._path(name))
        latest = folder.count(f"{key}/*.json")
        return (
            json.loads(folder.read_text(f"{key}/{latest:08d}.json"))
            if latest
            else default
        )

    def publish_view(self, name: str, query: str, source: str | None = None) -> None:
        """Persist and register a view. Later ``register`` calls use it until a table is written under the same name.

        The query may read the latest version of the table ``source`` through the alias ``SOURCE``.
        """
        self.write_note(
            name,
            "views",
            {
                "query": query,
                "source": source,
                "hides": self.table(name).version().number,
            },
        )
        self.register(name)

    def is_view(self, name: str) -> bool:
        """Return whether the name currently refers to a view."""
        view = self.read_note(name, "views")
        return view is not None and view["hides"] == self.table(name).version().number

    def register(self, *names: str, guard: Guard | None = None) -> None:
        """Enter tables and views, by default all, in Spark's catalog, so that SQL can name ``marts.fct_trips``.

        Each layer becomes a schema, and each table a view of its present version behind the ``guard``.
        Readers keep seeing that version, whatever is written meanwhile, until this is called again.
        A view reads its source table behind the guard as well.
        """
        for name in names or self.names_used():
            _create_or_update_view(self.spark, name, self._query(name, guard))

    def read(self, name: str, guard: Guard | None = None) -> DataFrame:
        """Register a table or view and read it through Spark's catalog."""
        with _CATALOG_LOCK:
            self.register(name, guard=guard)
            return self.spark.table(name)

    def live_view(self, name: str) -> str:
        """Create a view of a table that is refreshed on every commit made with this catalog, and return its name."""
        table = self.table(name)
        _create_or_update_view(self.spark, _live_view_name(table), table.as_sql())
        return _live_view_name(table)

    def _query(self, name: str, guard: Guard | None) -> str | None:
        if self.is_view(name):
            view = self.read_note(name, "views")
            if not (source := view["source"]):
                return view["query"]
            source_query = self._guarded(
                source, f"SELECT * FROM {self.live_view(source)}", guard
            )
            return f"WITH {SOURCE} AS ({source_query}) {view['query']}"
        table = self.table(name)
        return self._guarded(name, table.as_sql(), guard) if table.exists() else None

    def _guarded(self, name: str, query: str, guard: Guard | None) -> str:
        return (
            guard(name, query, self.table(name).version().columns) if guard else query
        )

    def _path(self, name: str) -> str:
        return "/".join([self.root, *_split_table_name(name)])


def _create_or_update_view(spark: SparkSession, name: str, query: str | None) -> None:
    """Create or replace a view, or drop it if there is no query. Skip it if the query hash in its comment matches."""
    query_hash = hashlib.sha256((query or "").encode()).hexdigest()
    with _CATALOG_LOCK:
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).description == query_hash
        ):
            return
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.partition('.')[0]}")
        create_sql = f"CREATE OR REPLACE VIEW {name} COMMENT '{query_hash}' AS {query}"
        spark.sql(create_sql if query else f"DROP VIEW IF EXISTS {name}")


def _live_view_name(table: Table) -> str:
    return f"audit.live_{hashlib.sha256(table.path.encode()).hexdigest()[:16]}"


def _update_live_view(table: Table) -> None:
    if table.spark.catalog.tableExists(_live_view_name(table)):
        _create_or_update_view(
            table.spark,
            _live_view_name(table),
            table.as_sql() if table.exists() else None,
        )


def _split_table_name(name: str) -> tuple[str, str]:
    layer, _, table = name.partition(".")
    if layer not in LAYERS or not table.isidentifier():
        raise ValueError(
            f"Expected <layer>.<name> with a layer of {LAYERS}, got {name!r}"
        )
    return layer, table
