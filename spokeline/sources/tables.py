"""A folder of Parquet tables that can be replaced or appended to without ever
exposing a half-written state.

Parquet files cannot be changed in place, and overwriting a path that the same
plan reads deletes the input before it is read. So every write goes to a new,
numbered commit folder of the table::

    <root>/<table>/c00000001-snapshot/part-*.parquet, _SUCCESS
    <root>/<table>/c00000002-append/part-*.parquet, _SUCCESS

Spark's output committer writes ``_SUCCESS`` only when the whole job has
committed, so a folder without it is a failed or interrupted write and is
ignored. A reader takes the last committed snapshot plus the committed appends
after it. Older commits stay on disk until removed by the owner of the data.

A table can be partitioned by columns. Its commit folders are then partitions themselves
(``commit=c00000001-append/state=new/part-*.parquet``), so Spark reads only the folders that a
filter on those columns needs, of all commits at once.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMIT = re.compile(r"^(?:commit=)?c(\d{8})-(snapshot|append)$")


class TableStore:
    """Tables below ``root`` on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _listing(self, name: str) -> list[tuple[int, str, str]]:
        table = self._Path(self.path(name))
        if not self._fs.exists(table):
            return []
        out = []
        for status in self._fs.listStatus(table):
            folder = status.getPath().getName()
            match = _COMMIT.match(folder)
            if not match:
                continue
            out.append((int(match.group(1)), match.group(2), f"{self.path(name)}/{folder}"))
        return sorted(out)

    def commits(self, name: str) -> list[tuple[int, str, str]]:
        """Committed folders that make up the current table, oldest first."""
        current = []
        for commit in reversed(self._listing(name)):
            if self._fs.exists(self._Path(f"{commit[2]}/_SUCCESS")):
                current.append(commit)
                if commit[1] == "snapshot":
                    return current[::-1]
        return []

    def superseded(self, name: str) -> list[str]:
        """Folders of the table that no reader needs any more, and that its owner may delete
        while nothing is being written."""
        current = {full for _, _, full in self.commits(name)}
        return [full for _, _, full in self._listing(name) if full not in current]

    def exists(self, name: str) -> bool:
        return bool(self.commits(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        parts = self.commits(name)
        if not parts and schema is None:
            raise FileNotFoundError(f"table {name} does not exist under {self.root}")
        return self.read_commits(name, parts, schema)

    def read_commits(self, name: str, parts: list[tuple[int, str, str]], schema: StructType | None = None) -> DataFrame:
        """The rows of some of the table's commits; none without ``parts``. A partitioned
        table needs its ``schema``."""
        if not parts:
            return self.spark.createDataFrame([], schema or self.read(name).schema)
        if schema is None:
            schema = self.spark.read.parquet(parts[0][2]).schema
        reader, folders = self.spark.read.schema(schema), [p[2] for p in parts]
        if "/commit=" in folders[0]:
            return reader.option("basePath", self.path(name)).parquet(*folders).select(*schema.fieldNames())
        return reader.parquet(*folders)

    def partitions(self, name: str, column: str) -> set[str]:
        """The values of a column that the table is partitioned by first, as text. They are known from
        the names of its folders, so no rows are read."""
        folders = [status.getPath().getName() for _, _, full in self.commits(name)
                   for status in self._fs.listStatus(self._Path(full))]
        return {unquote(f.removeprefix(f"{column}=")) for f in folders if f.startswith(f"{column}=")}

    def _next_folder(self, name: str, kind: str) -> str:
        seq = max((c[0] for c in self._listing(name)), default=0) + 1
        return f"{self.path(name)}/c{seq:08d}-{kind}"

    def _write(self, name: str, df: DataFrame, kind: str, partition_by: tuple[str, ...]) -> str:
        folder = self._next_folder(name, kind)
        if partition_by:
            table, commit = folder.rsplit("/", 1)
            folder = f"{table}/commit={commit}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
        return folder

    def replace(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as the whole new content of the table."""
        return self._write(name, df, "snapshot", partition_by)

    def replace_in_turn(self, name: str, df: DataFrame, by: str) -> None:
        """Replace the whole table once for each value of ``by``, in ascending order, with the
        rows of that value (without ``by``).

        Each value gets a snapshot of its own, but one job writes them all, so ``df`` is read
        once however many there are. They are committed one after the other.
        """
        values = sorted(r[0] for r in df.select(by).distinct().collect())
        first = max((c[0] for c in self._listing(name)), default=0) + 1
        folders = [f"c{number:08d}-snapshot" for number, _ in enumerate(values, first)]
        named = self.spark.createDataFrame([*zip(values, folders)], StructType([df.schema[by]]).add("commit", "string"))
        rows = df.join(F.broadcast(named), by).drop(by)
        rows.hint("rebalance", F.col("commit")).write.mode("append").partitionBy("commit").parquet(self.path(name))
        for folder in folders:
            self._fs.create(self._Path(f"{self.path(name)}/commit={folder}/_SUCCESS")).close()

    def append(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Add the rows of ``df``. The table must exist (see :meth:`ensure`); a partitioned one
        starts with its first rows."""
        if self.exists(name):
            return self._write(name, df, "append", partition_by)
        if not partition_by:
            raise FileNotFoundError(f"append to missing table {name}; ensure it first")
        return self.replace(name, df, partition_by)

    def add_few(self, name: str, df: DataFrame) -> str:
        """Add rows to a small table by writing it anew as one file. So reading it stays
        quick however often rows are added."""
        return self.replace(name, self.read(name, df.schema).unionByName(df).coalesce(1))

    def few(self, rows: list[tuple], schema: StructType) -> DataFrame:
        """A frame of a few rows. They are handed over as columns, so no task starts Python
        to read them."""
        return self.spark.createDataFrame(
            pa.table({name: [row[i] for row in rows] for i, name in enumerate(schema.fieldNames())}), schema)

    def ensure(self, name: str, schema: StructType) -> bool:
        """Create the table empty with ``schema`` unless it exists; True if created."""
        if self.exists(name):
            return False
        self.replace(name, self.spark.createDataFrame([], schema))
        return True
