"""Reading the input tables and publishing new versions of the warehouse tables.

Parquet folders have no MERGE or transactions, so each load writes a complete new version of a table
to a fresh folder and then publishes it with one atomic step: creating an empty marker file in that
folder. Readers only ever see folders that carry the marker, so a reader sees either the old or the
new version, never a mix, and a failed write leaves the old version current. Before the first
publish the table reads from its ``initial`` location.

A table may be stored in buckets of its key. Spark then joins a batch to it on the key without moving
the stored rows: only the batch is shuffled, and each task writes the bucket it read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources.catalog import point_table_at

PUBLISHED_MARKER = "_PUBLISHED"
BUCKETS_MARKER = "_BUCKETS_"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class _FileSystem:
    """The Hadoop file system of a path, so the same code works on local disk, HDFS or object stores."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self._Path(p)))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self._Path(p)) if s.isDirectory()]

    def names(self, p: str) -> list[str]:
        return [s.getPath().getName() for s in self.fs.listStatus(self._Path(p))] if self.exists(p) else []

    def touch(self, p: str) -> None:
        self.fs.create(self._Path(p), False).close()

    def remove(self, p: str) -> None:
        self.fs.delete(self._Path(p), True)


class TableVersions:
    """A table kept as numbered, published versions under ``root``.

    ``publish(df)`` writes version n+1 and marks it published; ``read()`` reads the latest published
    version (or ``initial`` when nothing was published yet). A version may carry a ``tag`` (such as
    a streaming batch id) so that a replayed step can see it already ran.

    With ``keep``, publishing removes older versions than the latest ``keep``, but only those that this
    object published itself. At least 2 are needed: a replayed step starts from the version before.

    With ``buckets``, versions are stored in that many buckets of ``key``. With ``follow``, the catalog table
    of that name is moved to every version that is published, so SQL readers see each load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: str | None = None,
        keep: int | None = None,
        key: str | None = None,
        buckets: int | None = None,
        follow: str | None = None,
    ):
        if keep is not None and keep < 2:
            raise ValueError("keep at least 2 versions")
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial
        self.keep = keep
        self.key = key
        self.buckets = buckets
        self.follow = follow
        self._own: list[str] = []
        self._fs = _FileSystem(spark, self.root)

    def _published(self) -> list[tuple[int, str]]:
        out = []
        for name in self._fs.children(self.root):
            if not name.startswith("v="):
                continue
            if self._fs.exists(f"{self.root}/{name}/{PUBLISHED_MARKER}"):
                number = int(name[2:].split("_", 1)[0])
                tag = name.split("_", 1)[1] if "_" in name else ""
                out.append((number, tag))
        return sorted(out)

    def _folder(self, number: int, tag: str = "") -> str:
        return f"{self.root}/v={number:08d}" + (f"_{tag}" if tag else "")

    def latest(self) -> tuple[int, str] | None:
        published = self._published()
        return published[-1] if published else None

    def current_path(self) -> str:
        latest = self.latest()
        if latest is None:
            if self.initial is None:
                raise FileNotFoundError(f"no published version under {self.root}")
            return self.initial
        return self._folder(*latest)

    def read(self) -> DataFrame:
        return self._read(self.current_path())

    def _read(self, folder: str) -> DataFrame:
        """The rows of a version folder, as a bucketed table if it is one."""
        counts = [n[len(BUCKETS_MARKER):] for n in self._fs.names(folder) if n.startswith(BUCKETS_MARKER)] if self.key else []
        if not counts:
            return self.spark.read.parquet(folder)
        table = self._table_name(folder)
        if not self.spark.catalog.tableExists(table):
            columns = self.spark.read.parquet(folder)._jdf.schema().toDDL()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
                f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {counts[0]} BUCKETS LOCATION '{folder}'"
            )
        return self.spark.table(table)

    @staticmethod
    def _table_name(folder: str) -> str:
        return f"version_{hashlib.sha256(folder.encode()).hexdigest()[:20]}"

    def store_in_buckets(self) -> None:
        """Publish the current rows in buckets, unless they are stored so, or ``buckets`` is not set."""
        if self.buckets and not any(n.startswith(BUCKETS_MARKER) for n in self._fs.names(self.current_path())):
            self.publish(self.read().repartition(self.buckets, self.key))

    def path_before(self, tag: str) -> str:
        """The version current before the first version carrying ``tag`` (the latest if none does).

        A replayed streaming batch merges into this version again, so the replay reproduces the
        same table and the same load statistics as the first attempt.
        """
        published = self._published()
        for i, (number, t) in enumerate(published):
            if t == tag:
                if i == 0:
                    if self.initial is None:
                        raise FileNotFoundError(f"no version before {tag} under {self.root}")
                    return self.initial
                return self._folder(*published[i - 1])
        return self.current_path()

    def read_before(self, tag: str) -> DataFrame:
        return self._read(self.path_before(tag))

    def publish(self, df: DataFrame, tag: str = "") -> str:
        """Write ``df`` as the next version and publish it in one step; returns its folder."""
        # Folders of failed writes stay unpublished; the next number skips past them.
        taken = [int(n[2:].split("_", 1)[0]) for n in self._fs.children(self.root) if n.startswith("v=")]
        number = max(taken, default=0) + 1
        folder = self._folder(number, tag)
        if self.buckets:
            writer = df.write.format("parquet").mode("errorifexists").option("path", folder)
            writer.bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(self._table_name(folder))
            self._fs.touch(f"{folder}/{BUCKETS_MARKER}{self.buckets}")
        else:
            df.write.mode("errorifexists").parquet(folder)
        self._fs.touch(f"{folder}/{PUBLISHED_MARKER}")
        self._own.append(folder)
        while self.keep is not None and len(self._own) > self.keep:
            old = self._own.pop(0)
            if self.buckets:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._table_name(old)}")
            self._fs.remove(old)
        if self.follow:
            point_table_at(self.spark, self.follow, folder)
        return folder
