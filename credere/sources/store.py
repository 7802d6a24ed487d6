"""A folder of Parquet tables with all-or-nothing replacement, appending and retention.

``replace`` writes each new content to its own version folder
``<root>/<name>/v<time>-<id>``; Spark's file committer writes ``_SUCCESS``
only once every task has committed. Readers take the newest version holding
``_SUCCESS``, so a stopped write is never seen and the table is either wholly
old or wholly new. Rerunning a job writes a fresh version with the same rows,
so nothing doubles.

``append`` writes only the new rows. The version that it commits holds no rows
of its own but a list of folders: those of the version before, and the new one.
``adopt`` starts a table from files that lie elsewhere, without copying them.
One writer at a time may change a table.

``expire`` keeps the newest versions readable and frees the rest. It deletes
only folders that this object wrote; ``unneeded`` names all of them, for a
clean-up of earlier runs by whoever owns the storage.

``write_segment`` stores one named piece of an append-only table as a new
folder ``<root>/<name>/segments/<segment>@v<time>``; writing the same segment
name again supersedes the earlier copy (readers take the newest committed
one), which makes reloading a batch idempotent.

Paths go through the Hadoop file system API, so the store works on any file
system Spark can write to.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"
#: File in a version folder that lists the folders holding its rows, one a line.
FOLDERS = "_folders"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._written: set[str] = set()

    # ------------------------------------------------------------ paths
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(p) if s.isDirectory())

    def _committed(self, path: str) -> bool:
        return self._fs.exists(self._Path(f"{path}/{SUCCESS}"))

    def versions(self, name: str) -> list[str]:
        """Paths of the committed versions of ``name``, the oldest first."""
        paths = [f"{self.table_dir(name)}/{v}" for v in self._children(self.table_dir(name)) if v.startswith("v")]
        return [p for p in paths if self._committed(p)]

    def current_version(self, name: str) -> str | None:
        return next(reversed(self.versions(name)), None)

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def _new_folder(self, name: str, prefix: str = "v") -> str:
        path = f"{self.table_dir(name)}/{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self._written.add(path)
        return path

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), False)
        out.write(bytearray(text.encode()))
        out.close()

    def folders(self, version: str) -> list[str]:
        """The folders or files that hold the rows of a version."""
        listed = self._Path(f"{version}/{FOLDERS}")
        if not self._fs.exists(listed):
            return [version]
        lines = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(self._fs.open(listed), "UTF-8")
        return lines.splitlines()

    def _commit(self, name: str, folders: list[str]) -> str:
        path = self._new_folder(name)
        self._write_text(f"{path}/{FOLDERS}", "\n".join(folders))
        self._write_text(f"{path}/{SUCCESS}", "")
        return path

    # ------------------------------------------------------------ whole tables
    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Store ``df`` as the new content of ``name``; returns the version path."""
        path = self._new_folder(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def replace_by(self, name: str, df: DataFrame, column: str) -> list[tuple[object, str]]:
        """Store one version for each value of ``column``, in ascending order, from one pass over ``df``.

        Returns the values with their version paths. There should be few values, such as months.
        """
        data = self._new_folder(name, "by-")
        df.withColumn("__version", df[column]).hint("rebalance", "__version").write.partitionBy("__version").parquet(data)
        values = [r[0] for r in df.select(column).distinct().sort(column).collect()]
        committed = []
        for value in values:
            folder = f"{data}/__version={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
            self._written.add(folder)
            committed.append((value, self._commit(name, [folder])))
        return committed

    def adopt(self, name: str, path: str) -> str:
        """Start or replace ``name`` with the Parquet files at ``path``, which stay where they are."""
        return self._commit(name, [path])

    def append(self, name: str, df: DataFrame) -> str:
        """Add the rows of ``df`` to ``name`` and leave its present files as they are; returns the new rows' folder."""
        current = self.current_version(name)
        before = self.folders(current) if current else []
        path = self._new_folder(name, "added-")
        df.write.mode("errorifexists").parquet(path)
        self._commit(name, [*before, path])
        return path

    def read(self, name: str, schema=None) -> DataFrame:
        path = self.current_version(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.read_version(path, schema)

    def read_version(self, version: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*self.folders(version))

    # ------------------------------------------------------------ retention
    def unneeded(self, name: str, keep: int) -> list[str]:
        """Folders that only versions older than the newest ``keep`` use."""
        if keep < 1:
            raise ValueError("at least the newest version is kept")
        versions = self.versions(name)
        kept = {f for v in versions[-keep:] for f in [v, *self.folders(v)]}
        return sorted({f for v in versions[:-keep] for f in [v, *self.folders(v)]} - kept)

    def expire(self, name: str, keep: int) -> list[str]:
        """Delete what ``unneeded`` names, as far as this object wrote it; returns the deleted folders."""
        mine = [f for f in self.unneeded(name, keep) if f in self._written]
        for folder in mine:
            self._fs.delete(self._Path(folder), True)
            self._written.discard(folder)
        return mine

    # ------------------------------------------------------------ append-only segments
    def write_segment(self, name: str, segment: str, df: DataFrame) -> str:
        """Store ``df`` as segment ``segment`` of ``name``; a newer copy supersedes older ones."""
        path = f"{self.table_dir(name)}/segments/{segment}@v{time.time_ns():020d}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def _latest_segments(self, name: str) -> dict[str, str]:
        base = f"{self.table_dir(name)}/segments"
        latest: dict[str, str] = {}
        for child in self._children(base):
            segment = child.split("@", 1)[0]
            path = f"{base}/{child}"
            if self._committed(path):
                latest[segment] = path
        return latest

    def segment_names(self, name: str) -> list[str]:
        return sorted(self._latest_segments(name))

    def segment_path(self, name: str, segment: str) -> str:
        return self._latest_segments(name)[segment]

    def segments(self, name: str) -> list[str]:
        return [path for _, path in sorted(self._latest_segments(name).items())]

    def read_segments(self, name: str, schema) -> DataFrame:
        paths = self.segments(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
