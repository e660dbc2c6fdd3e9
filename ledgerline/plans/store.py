"""Versioned Parquet tables with atomic replacement of days, months or the whole table.

Plain Parquet folders have no DELETE or MERGE, a dynamic partition overwrite keeps a
day whose new result is empty, and a job cannot overwrite a folder it is reading.
So every write goes to a new folder, and a small commit file then names, for each
partition value (a day, a month, or '*' for an unpartitioned table), the folders
that hold its current rows.  A commit file is written under a temporary name and
renamed into place, so readers see either the old or the new state of a day, never
a half-written one.  A job stopped before its commit leaves only an unreferenced
folder, which readers ignore.  Superseded folders are kept; retention is a separate
housekeeping concern.  One writer per table is assumed.
"""

import datetime as dt
import json
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ALL = "*"

_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock_for(path: str) -> threading.Lock:
    """One lock per table path, so jobs running on several driver threads commit to
    a shared table (audit log, quarantine) one after another."""
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(path, threading.Lock())


class _FileSystem:
    """The Hadoop file system of a path, reached through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self._jvm = jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark._jsc.hadoopConfiguration()
        self.fs = self._path_cls(path).getFileSystem(conf)

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_atomic(self, p: str, text: str) -> None:
        """Write text under a temporary name, then rename it to ``p``; fail if ``p``
        already exists (another writer committed first)."""
        tmp = f"{p}.{uuid.uuid4().hex}.tmp"
        out = self.fs.create(self.path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self.fs.rename(self.path(tmp), self.path(p)):
            raise RuntimeError(f"commit {p} failed: a concurrent writer committed first")


class VersionedTable:
    """A table made of immutable data folders and numbered commit files."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition: str | None = None, apart: bool = True):
        """Partition values have files of their own. If not ``apart``, rows are written in the
        order they come in, which suits tables that are written for many values at once."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition
        self.apart = apart and partition is not None
        self._fs = _FileSystem(spark, self.path)

    # -- commits -------------------------------------------------------------
    def _commit_dir(self) -> str:
        return f"{self.path}/_commits"

    def _latest(self) -> tuple[int, dict[str, list[str]]]:
        seqs = [
            int(n[:-5]) for n in self._fs.list_names(self._commit_dir())
            if n.endswith(".json") and n[:-5].isdigit()
        ]
        if not seqs:
            return 0, {}
        seq = max(seqs)
        text = self._fs.read_text(f"{self._commit_dir()}/{seq:010d}.json")
        return seq, json.loads(text)["parts"]

    def _commit(self, seq: int, parts: dict[str, list[str]], note: str) -> None:
        body = json.dumps({"parts": parts, "note": note, "at": dt.datetime.now().isoformat()})
        self._fs.write_atomic(f"{self._commit_dir()}/{seq + 1:010d}.json", body)

    def exists(self) -> bool:
        return self._latest()[0] > 0

    def parts(self) -> dict[str, list[str]]:
        """Committed partition values and the folders that hold them."""
        return self._latest()[1]

    def _location(self, folder: str) -> str:
        """Folders are relative to the table, except adopted ones given whole."""
        return folder if "://" in folder or folder.startswith("/") else f"{self.path}/{folder}"

    # -- reads ---------------------------------------------------------------
    def read(self) -> DataFrame:
        parts = self.parts()
        if self.partition is None:
            folders = parts.get(ALL, [])
            if not folders:
                return self.spark.createDataFrame([], self.schema)
            return self.spark.read.schema(self.schema).parquet(
                *[self._location(f) for f in folders]
            ).select(*self.schema.fieldNames())
        by_folder: dict[str, list[str]] = {}
        for value, folders in parts.items():
            for f in folders:
                by_folder.setdefault(f, []).append(value)
        frames = []
        for folder, values in sorted(by_folder.items()):
            df = self.spark.read.schema(self.schema).parquet(self._location(folder))
            frames.append(
                df.where(F.col(self.partition).cast("string").isin(values)).select(
                    *self.schema.fieldNames()
                )
            )
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    # -- writes --------------------------------------------------------------
    def stage(self, df: DataFrame, key: str = "") -> str:
        """Write rows to a new folder without committing them (the first half of a
        two-phase write); readers do not see them until a commit names the folder."""
        folder = f"data/{dt.datetime.now().strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:10]}{key}"
        out = df.select(*self.schema.fieldNames())
        if self.apart:
            # Rebalance lets AQE cut each partition value into files of the advisory
            # size: a day is neither one huge file nor a file per upstream task.
            out = out.hint("rebalance", self.partition)
        writer = out.write.mode("errorifexists").option("compression", "zstd")
        if self.apart:
            writer = writer.partitionBy(self.partition)
        writer.parquet(f"{self.path}/{folder}")
        return folder

    _write_folder = stage

    def commit_staged(self, folder: str, note: str = "") -> None:
        """Make a staged folder the whole content of an unpartitioned table."""
        if self.partition is not None:
            raise ValueError("commit_staged is for unpartitioned tables")
        with _lock_for(self.path):
            seq, _ = self._latest()
            self._commit(seq, {ALL: [folder]}, note)

    def replace_parts(self, df: DataFrame, values: list, note: str = "") -> None:
        """Make ``df`` the whole content of the given partition values; values
        without rows in ``df`` become empty.  Other partitions are untouched."""
        if self.partition is None:
            raise ValueError("replace_parts needs a partitioned table")
        keys = sorted({str(v) for v in values})
        folder = self._write_folder(df.where(F.col(self.partition).cast("string").isin(keys)))
        with _lock_for(self.path):
            seq, parts = self._latest()
            for k in keys:
                parts[k] = [folder]
            self._commit(seq, parts, note)

    def overwrite(self, df: DataFrame, note: str = "") -> None:
        """Replace the whole table."""
        folder = self._write_folder(df)
        if self.partition is None:
            new_parts = {ALL: [folder]}
        else:
            values = [
                str(r[0]) for r in self.spark.read.schema(self.schema)
                .parquet(f"{self.path}/{folder}").select(self.partition).distinct().collect()
            ]
            new_parts = {v: [folder] for v in values}
        with _lock_for(self.path):
            seq, _ = self._latest()
            self._commit(seq, new_parts, note)

    def append(self, df: DataFrame, note: str = "", key: str = "") -> None:
        """Add rows to an unpartitioned table.  Rows with a ``key`` are added once: if
        the table already holds an append with that key, nothing happens."""
        if self.partition is not None:
            raise ValueError("append is for unpartitioned tables")
        key = f"-{key}" if key else ""
        if key and any(f.endswith(key) for f in self.parts().get(ALL, [])):
            return
        folder = self._write_folder(df, key)
        with _lock_for(self.path):
            seq, parts = self._latest()
            parts.setdefault(ALL, []).append(folder)
            self._commit(seq, parts, note)

    def compact(self, note: str = "compacted") -> None:
        """Rewrite the current content into one new folder and commit it, so reads no
        longer union the folders of many earlier commits (day replacements, stream
        micro-batches).  Superseded folders are left in place."""
        with _lock_for(self.path):
            seq, parts = self._latest()
            if seq == 0:
                return
            folder = self._write_folder(self.read())
            if self.partition is None:
                new_parts = {ALL: [folder]}
            else:
                new_parts = {value: [folder] for value in parts}
            self._commit(seq, new_parts, note)

    def adopt(self, location: str, note: str = "adopted") -> None:
        """Make an existing Parquet folder the table's content without copying it.
        The folder is only read, never changed or removed."""
        if self.partition is not None:
            raise ValueError("adopt is for unpartitioned tables")
        with _lock_for(self.path):
            seq, _ = self._latest()
            self._commit(seq, {ALL: [location]}, note)

    def create_if_absent(self, note: str = "created") -> bool:
        """Commit an empty table if none exists; True when it was created."""
        with _lock_for(self.path):
            seq, _ = self._latest()
            if seq > 0:
                return False
            self._commit(seq, {} if self.partition else {ALL: []}, note)
            return True
