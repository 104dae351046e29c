"""A directory-based table store with atomic multi-table commits.

Every table write or append goes to its own immutable directory. A versioned JSON manifest, written
last, lists the directories that make up each table::

    manifests/00000007.json
    tables/<table>/<part>/part-*.parquet

Readers use the latest manifest, so uncommitted output from an aborted job is never visible. Nothing
is ever deleted or overwritten. A store supports only one writer job at a time. Tables with a bucket
key in :mod:`wordtide.tables` are written as Spark bucketed Parquet.
"""

from __future__ import annotations

import copy
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce
from itertools import starmap
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StructType

from wordtide.functions.expressions import isin_bulk, create_local_df
from wordtide.runtime import run_in_parallel
from wordtide.sources import files
from wordtide.sources.buckets import get_num_buckets, read_buckets, write_buckets
from wordtide.sources.tsv import read_headerless_tsv, write_headerless_tsv
from wordtide.tables import get_bucket_key

PARQUET = "parquet"
TSV = "tsv"
TSV_GZIP = "tsv.gz"
TEXT = "text"

# Column holding the name of the data file that contains each row.
FILE_COLUMN = "_stored_in_file"

# IDs overflow Parquet's dictionaries and then take eight bytes each; delta encoding needs only a
# few bits. Size statistics add overhead for every value, and no search uses them.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
}


class Store:
    """The latest snapshot of the tables and properties in ``folder``, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.version = self._newest_version()
        self._manifest = {"tables": {}, "properties": {}}
        self._changing = False
        if self.version:
            self._manifest = files.read_json(spark, self._manifest_path(self.version))

    def reopen(self) -> Store:
        """Return a new instance of this store at the latest committed version."""
        return Store(self.spark, self.folder)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically on exit, or roll them back if it raises.

        Changes are visible to this instance immediately. A nested transaction joins the outer one.
        Within a transaction, multiple threads may modify different tables.
        """
        if self._changing:
            yield
            return
        snapshot, self._changing = copy.deepcopy(self._manifest), True
        try:
            yield
            if self._manifest != snapshot:
                files.create_json(
                    self.spark, self._manifest_path(self.version + 1), self._manifest
                )
                self.version += 1
        except BaseException:
            self._manifest = snapshot
            raise
        finally:
            self._changing = False

    @property
    def tables(self) -> list[str]:
        return list(self._manifest["tables"])

    def has(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def paths(self, table: str, file_format: str | None = None) -> list[str]:
        """Return a table's data directories, oldest first, or an empty list if it is missing."""
        return [
            f"{self.folder}/{part['path']}"
            for part in self._manifest["tables"].get(table, {}).get("parts", [])
            if file_format in (None, part["format"])
        ]

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by this version: superseded or from aborted jobs.

        They are safe to delete once no job is writing and no reader is using an older version.
        """
        referenced = {
            path.rpartition("/")[2]
            for table in self.tables
            for path in self.paths(table)
        }
        folders = files.glob_paths(self.spark, f"{self.folder}/tables/*/*")
        return [
            folder for folder in folders if folder.rpartition("/")[2] not in referenced
        ]

    def read(
        self,
        table: str,
        empty_schema: str | None = None,
        parts: slice = slice(None),
        *,
        by_key: bool = False,
        with_file: bool = False,
    ) -> DataFrame:
        """Read a table, or a slice of its :meth:`paths`.

        A missing table raises FileNotFoundError, or reads as empty if ``empty_schema`` is given.
        ``by_key`` exposes the bucketing to Spark for filters and joins on the bucket key.
        ``with_file`` adds the ``FILE_COLUMN`` column.
        """
        if not self.has(table) and empty_schema is None:
            raise FileNotFoundError(f"{self.folder} has no table {table!r}")
        entry = self._manifest["tables"].get(
            table, {"schema": empty_schema, "parts": []}
        )
        schema = entry["schema"]
        replaced = self.replaced_files(table)
        paths = defaultdict(list)
        for part in entry["parts"][parts]:
            bucket_spec = (
                (part["key"], part["buckets"]) if by_key and "key" in part else ()
            )
            paths[part["format"], bucket_spec].append(f"{self.folder}/{part['path']}")
        if not paths:
            return create_local_df(
                self.spark,
                [],
                f"{schema}, {FILE_COLUMN} string" if with_file else schema,
            )

        def scan(file_format: str, bucket_spec: tuple) -> DataFrame:
            folders = paths[file_format, bucket_spec]
            if file_format in (TSV, TSV_GZIP):
                return read_headerless_tsv(self.spark, folders, schema)
            if bucket_spec:
                df = read_buckets(self.spark, folders, schema, *bucket_spec)
            else:
                df = self.spark.read.load(folders, format=file_format, schema=schema)
            if replaced:
                df = df.where(~isin_bulk("_metadata.file_name", replaced))
            return (
                df.withColumn(FILE_COLUMN, col("_metadata.file_name"))
                if with_file
                else df
            )

        return reduce(DataFrame.unionByName, starmap(scan, sorted(paths)))

    def append(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = PARQUET,
        dealt: Collection[str] = (),
    ) -> None:
        """Append rows to tables in parallel, creating any tables that do not exist.

        Tables listed in ``dealt`` are already partitioned by bucket and skip the shuffle.
        """
        conformed = {
            name: df.to(self._schema(name)) if self.has(name) else df
            for name, df in tables.items()
        }
        with self.transaction():
            for name, new_entry in self._write_all(
                conformed, file_format, dealt
            ).items():
                entry = self._manifest["tables"].setdefault(
                    name, {**new_entry, "parts": []}
                )
                entry["parts"] += new_entry["parts"]

    def replace(
        self, tables: Mapping[str, DataFrame], file_format: str = PARQUET
    ) -> None:
        """Replace the contents of tables. The new data may be derived from the current data."""
        with self.transaction():
            self._manifest["tables"].update(self._write_all(tables, file_format))

    def replace_files(self, table: str, file_names: list[str], df: DataFrame) -> None:
        """Append ``df`` and mark the given Parquet files as replaced so that readers skip them."""
        with self.transaction():
            self.append({table: df})
            self._manifest["tables"][table]["replaced_files"] = (
                self.replaced_files(table) + file_names
            )

    def replaced_files(self, table: str) -> list[str]:
        return self._manifest["tables"].get(table, {}).get("replaced_files", [])

    def forget(self, *tables: str) -> None:
        """Drop tables from the manifest, keeping their files for readers of older versions."""
        with self.transaction():
            for table in tables:
                self._manifest["tables"].pop(table, None)

    def get(self, name: str, default: Any = None) -> Any:
        """Return a manifest property."""
        return copy.deepcopy(self._manifest["properties"].get(name, default))

    def set(self, name: str, value: Any) -> None:
        """Set a manifest property to a small JSON-serializable value."""
        with self.transaction():
            self._manifest["properties"][name] = value

    def write_document(self, name: str, content: Any) -> None:
        """Publish a JSON file for external consumers."""
        path = f"documents/{name}-{uuid.uuid4().hex}.json"
        files.create_json(self.spark, f"{self.folder}/{path}", content)
        self.set("documents", {**self.get("documents", {}), name: path})

    def document_path(self, name: str) -> str:
        """Return the path of the current version of a file written by :meth:`write_document`."""
        return f"{self.folder}/{self.get('documents', {})[name]}"

    def _schema(self, table: str) -> StructType:
        return StructType.fromDDL(self._manifest["tables"][table]["schema"])

    def _write_all(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str,
        dealt: Collection[str] = (),
    ) -> dict[str, Any]:
        """Write each table to a new directory and return the manifest entries by table name."""
        writes = [
            partial(self._write, name, df, file_format, name in dealt)
            for name, df in tables.items()
        ]
        return {
            name: {"schema": df.schema.toNullable().toDDL(), "parts": [part]}
            for (name, df), part in zip(
                tables.items(), run_in_parallel(self.spark, writes)
            )
        }

    def _write(
        self, table: str, df: DataFrame, file_format: str, dealt: bool
    ) -> dict[str, Any]:
        path = f"tables/{re.sub('[^A-Za-z0-9_]', '-', table)}/{uuid.uuid4().hex}"
        part = {"path": path, "format": file_format}
        folder = f"{self.folder}/{path}"
        if file_format in (TSV, TSV_GZIP):
            write_headerless_tsv(df, folder, gzip=file_format == TSV_GZIP)
        elif file_format == PARQUET and (key := get_bucket_key(table, df.columns)):
            part |= {"key": key, "buckets": get_num_buckets(self.spark)}
            write_buckets(
                df, folder, key, part["buckets"], dealt, **_parquet_encoding_options(df)
            )
        else:
            df.write.save(folder, format=file_format, **_parquet_encoding_options(df))
        return part

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/manifests/{version:08d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _parquet_encoding_options(df: DataFrame) -> dict[str, str]:
    """Return delta encoding options for all-integer tables with word IDs (counts and postings)."""
    data_types = (
        getattr(field.dataType, "elementType", field.dataType) for field in df.schema
    )
    is_encoded = "w1" in df.columns and all(
        isinstance(dtype, IntegralType) for dtype in data_types
    )
    return _DELTA_ENCODING_OPTIONS if is_encoded else {}
