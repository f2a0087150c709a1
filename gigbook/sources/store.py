"""A folder of named Parquet tables changed only by atomic commits.

Data files are never modified: every append or replacement writes a new
data folder, and a commit writes the next numbered manifest naming the data
folders that make up each table. Readers take the highest manifest, so a job
that stops part way leaves the tables as the last commit left them, and
several tables can change in one commit. Older manifests stay readable,
which lets a restarted job see the tables exactly as they were when it
began. A manifest may also point at Parquet files outside the root, such as
a read-only table from which a history starts.

Single writer: two jobs committing to one store at once are detected (the
second manifest of one number cannot be created) but not merged.

Layout::

    root/_manifest/00000000000000000001.json
    root/<table>/<uuid>/part-*.parquet
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigbook.sources.files import publish

MANIFEST_DIR = "_manifest"


class _Files:
    """The manifests: small text files."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def write_new(self, path: str, text: str) -> None:
        """Create ``path``, whole or not at all; fail if it exists (the commit point)."""
        publish(self._spark, path, lambda out: out.write(bytearray(text.encode("utf-8"))))

    def read(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def names(self, folder: str) -> list[str]:
        fs, p = self._fs(folder)
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return [n for n in names if n.endswith(".json")]


class TableStore:
    """Named tables under ``root``, read and changed through manifests."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = manifest

    # -- opening ----------------------------------------------------------

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, T.StructType],
        sources: Mapping[str, Sequence[str]] | None = None,
    ) -> "TableStore":
        """Start a store whose tables hold the given Parquet paths (or nothing)."""
        sources = sources or {}
        manifest = {
            "version": 0,
            "tables": {
                name: {"schema": schema.json(), "paths": list(sources.get(name, []))}
                for name, schema in schemas.items()
            },
            "meta": {},
        }
        store = cls(spark, root, manifest)
        return store._commit(manifest["tables"], manifest["meta"])

    @classmethod
    def open(cls, spark: SparkSession, root: str, version: int | None = None) -> "TableStore":
        """Open the latest version of a store, or the given earlier one."""
        files = _Files(spark)
        folder = f"{root.rstrip('/')}/{MANIFEST_DIR}"
        versions = sorted(int(n[:-5]) for n in files.names(folder))
        if not versions:
            raise FileNotFoundError(f"no table store at {root}")
        chosen = versions[-1] if version is None else version
        manifest = json.loads(files.read(f"{folder}/{chosen:020d}.json"))
        return cls(spark, root, manifest)

    @classmethod
    def exists(cls, spark: SparkSession, root: str) -> bool:
        return bool(_Files(spark).names(f"{root.rstrip('/')}/{MANIFEST_DIR}"))

    # -- reading ----------------------------------------------------------

    @property
    def version(self) -> int:
        return int(self.manifest["version"])

    @property
    def meta(self) -> dict:
        return self.manifest["meta"]

    def names(self) -> list[str]:
        return list(self.manifest["tables"])

    def schema(self, name: str) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.manifest["tables"][name]["schema"]))

    def table(self, name: str) -> DataFrame:
        """The table's current rows, with its declared schema."""
        entry = self.manifest["tables"][name]
        schema = self.schema(name)
        if not entry["paths"]:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(*entry["paths"])
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def at(self, version: int) -> "TableStore":
        return TableStore.open(self.spark, self.root, version)

    # -- changing ---------------------------------------------------------

    def new_folder(self, name: str) -> str:
        """A fresh data folder for ``name``, for callers that must know it ahead."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame, path: str | None = None) -> str:
        """Write rows for ``name`` into a new data folder without committing;
        pass the folder to ``commit(written=...)`` to make them visible."""
        return self._write(name, df, path)

    def _write(self, name: str, df: DataFrame, path: str | None = None) -> str:
        schema = self.schema(name)
        path = path or self.new_folder(name)
        df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]) \
            .write.mode("errorifexists").parquet(path)
        return path

    def _commit(self, tables: dict, meta: dict) -> "TableStore":
        manifest = {"version": self.version + 1, "tables": tables, "meta": meta}
        path = f"{self.root}/{MANIFEST_DIR}/{manifest['version']:020d}.json"
        _Files(self.spark).write_new(path, json.dumps(manifest, sort_keys=True, indent=1))
        return TableStore(self.spark, self.root, manifest)

    def commit(
        self,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame | None] | None = None,
        meta: Mapping | None = None,
        folders: Mapping[str, str] | None = None,
        written: Mapping[str, str] | None = None,
        keep: Mapping[str, Sequence[str]] | None = None,
    ) -> "TableStore":
        """Write data, then make it visible in one new version.

        ``append`` adds rows to tables; ``replace`` sets a table's rows (None
        empties it, keeping the schema); ``meta`` updates free-form entries;
        ``folders`` names the data folder to use for a table's new rows;
        ``written`` appends folders already filled by ``write``; ``keep`` names
        the data files that a replaced table keeps beside its new rows.
        Returns the store at the new version.
        """
        tables = json.loads(json.dumps(self.manifest["tables"]))
        for name, df in (replace or {}).items():
            new = [] if df is None else [self._write(name, df, (folders or {}).get(name))]
            tables[name]["paths"] = [*(keep or {}).get(name, []), *new]
        for name, df in (append or {}).items():
            tables[name]["paths"].append(self._write(name, df, (folders or {}).get(name)))
        for name, path in (written or {}).items():
            tables[name]["paths"].append(path)
        new_meta = dict(self.meta)
        new_meta.update(meta or {})
        return self._commit(tables, new_meta)
