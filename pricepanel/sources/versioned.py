"""A Parquet table whose partitions are replaced batch by batch, behind commit markers.

Layout: `<path>/<p1>=../<p2>=../version=<n>_<attempt>/part-*.parquet` and a marker `<path>/_commits/<n>`
that holds the folder of every partition as of that version, and which partitions it replaced.
A batch writes complete new contents for the partitions it touches into folders of its own
(appending; nothing is ever deleted or overwritten), then writes its marker, in rising order of
versions. A reader opens the newest marker alone and reads the folders it names. An attempt that
stops half-way leaves folders no marker names: readers ignore them, and a rerun of the batch writes
a fresh attempt, so reruns and restarts give the same table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
#: Partitions of more files than this, on average, get fewer when they are rewritten.
FILES_COPIED = 8


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, partition_cols: list[str], schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_cols = list(partition_cols)
        self.schema = schema
        self._pending: dict[int, str] = {}

    # -- filesystem helpers (Hadoop API, so any cluster filesystem works) -----------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _load(self, name: str) -> dict | None:
        """The JSON file `name` of the table; None if it is absent, empty or cut off."""
        fs, p = self._fs(f"{self.path}/{name}")
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            data = bytes(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()
        try:
            return json.loads(data.decode("utf-8"))
        except ValueError:
            return None

    def _store(self, name: str, body: dict) -> None:
        """Write the JSON file `name`, which gets its name when it is complete; an unreadable one is replaced."""
        folder, _, last = f"{self.path}/{name}".rpartition("/")
        fs, draft = self._fs(f"{folder}/_{last}_{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(body).encode("utf-8")))
        out.close()
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        rename = getattr(hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        draft = fs.makeQualified(draft)
        context = hadoop.FileContext.getFileContext(draft.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        context.rename(draft, hadoop.Path(draft.getParent(), last), options)

    # -- commit markers --------------------------------------------------------------------------
    def _marker(self, version: int) -> dict | None:
        return self._load(f"{COMMITS}/{version}")

    def _named_versions(self) -> list[int]:
        fs, p = self._fs(f"{self.path}/{COMMITS}")
        if not fs.exists(p):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(p) if s.getPath().getName().isdigit())

    def committed_versions(self) -> list[int]:
        return [version for version in self._named_versions() if self.is_committed(version)]

    def is_committed(self, version: int) -> bool:
        """Whether a complete marker names the version; an empty or cut-off one doesn't count."""
        return self._marker(version) is not None

    def newest_version(self, max_version: int | None = None) -> int | None:
        """The newest committed version, up to `max_version` if given; None for a table without any."""
        for version in reversed(self._named_versions()):
            if (max_version is None or version <= max_version) and self.is_committed(version):
                return version
        return None

    def partition_folders(self, max_version: int | None = None) -> dict[tuple, str]:
        """{partition values as text: its current folder, relative to the table}."""
        newest = self.newest_version(max_version)
        return {} if newest is None else {tuple(key): folder for key, folder in self._marker(newest)["folders"]}

    def replaced_partitions(self, version: int) -> list[tuple]:
        """The partitions that a committed version replaced, values as text."""
        return [tuple(key) for key in self._marker(version)["replaced"]]

    def _written_folders(self, version: int) -> dict[tuple, str]:
        """{partition values as text: folder} of the attempt that `write` made for `version` last."""
        if version not in self._pending:
            return {}
        pattern = "/".join([*(f"{c}=*" for c in self.partition_cols), f"version={self._pending[version]}"])
        fs, root = self._fs(self.path)
        prefix = fs.makeQualified(root).toString()
        found = fs.globStatus(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}"))
        folders = [status.getPath().toString()[len(prefix) + 1:] for status in found or []]
        return {tuple(part.split("=", 1)[1] for part in folder.split("/")[:-1]): folder for folder in folders}

    def commit(self, version: int, partitions: list[tuple] | None = None) -> None:
        """Make the attempt written by `write(..., version)` visible for `partitions` (values as
        tuples; None: it is the whole table). A listed partition without rows becomes empty."""
        newest = self.newest_version()
        if newest is not None and newest >= version:
            raise ValueError(f"version {version} of {self.path} comes after version {newest}, which is committed")
        written = self._written_folders(version)
        replaced = set(written) if partitions is None else {tuple(str(v) for v in key) for key in partitions}
        current = {} if partitions is None else self.partition_folders()
        current = {key: folder for key, folder in current.items() if key not in replaced}
        current |= {key: folder for key, folder in written.items() if key in replaced}
        self._store(f"{COMMITS}/{version}", {"replaced": sorted(replaced), "folders": sorted(current.items())})

    # -- reading and writing ---------------------------------------------------------------------
    def ensure_layout(self, layout: dict) -> None:
        """Record `layout` beside the table on first use; refuse to open it with a different one."""
        found = self._load("_layout.json")
        if found is None:
            self._store("_layout.json", layout)
        elif found != layout:
            raise ValueError(f"table at {self.path} has layout {found}, not {layout}")

    def read(self, max_version: int | None = None, keep=None) -> DataFrame:
        """The committed table, as of `max_version` if given.

        `keep(partition values as text)` reads only the partitions it accepts; others aren't listed.
        """
        folders = self.partition_folders(max_version).items()
        dirs = sorted(f"{self.path}/{folder}" for key, folder in folders if keep is None or keep(key))
        full = self.schema + ", " + ", ".join(f"{c} int" for c in self.partition_cols) + ", version string"
        if not dirs:
            # the limit tells Spark that no row can come, so nothing is shuffled to be joined with this
            return self.spark.createDataFrame([], full).limit(0).drop("version")
        return self.spark.read.schema(full).option("basePath", self.path).parquet(*dirs).drop("version")

    def write(
        self,
        df: DataFrame,
        version: int,
        finish: Callable[[DataFrame], DataFrame] | None = None,
        copied: DataFrame | None = None,
    ) -> None:
        """Write new contents for the partitions present in `df` and `copied` as a fresh attempt of `version`.

        Nothing becomes visible until commit(version, ...). Appends into new folders only. `finish` adds
        columns that follow from others, once the rows are dealt to their partitions. `copied` has rows as
        read from this table: they lie by partition already and are written where they are read, without a
        shuffle, unless they come from more than FILES_COPIED files a partition, which are then joined.
        """
        self._pending[version] = f"{version:010d}_{uuid.uuid4().hex[:16]}"
        folders = [] if copied is None else [file.rpartition("/")[0] for file in copied.inputFiles()]
        scattered = len(folders) > FILES_COPIED * len(set(folders))
        if scattered:
            df = df.unionByName(copied)
        dealt = df.hint("rebalance", *self.partition_cols)
        if copied is not None and not scattered:
            dealt = dealt.unionByName(copied)
        (
            (finish(dealt) if finish else dealt)
            .withColumn("version", F.lit(self._pending[version]))
            .write.mode("append")
            .option("compression", "snappy")
            .partitionBy(*self.partition_cols, "version")
            .parquet(self.path)
        )

    def replace(
        self,
        df: DataFrame,
        version: int,
        partitions: list[tuple] | None = None,
        finish: Callable[[DataFrame], DataFrame] | None = None,
        copied: DataFrame | None = None,
    ) -> None:
        """write + commit: after this, the rows written are the table's contents for their partitions.

        `partitions` must list the partition values present in them; None only when they rewrite
        the whole table. `finish` and `copied` are those of `write`.
        """
        self.write(df, version, finish, copied)
        self.commit(version, partitions)
