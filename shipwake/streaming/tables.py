"""Tables written step by step, safe to replay.

Each step, a micro-batch or a batch load, writes a new ``epoch=<id>-<attempt>``
folder.  Readers see only finished folders, and a step that runs again after a
failure is not written twice.  An append-only table is the union of its epochs;
a versioned table keeps a complete copy per epoch and is read at its latest.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EpochTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._versions: list[str] = []
        self._complete: set[str] = set()

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path, jvm

    def _folders(self) -> dict[int, str]:
        """The folder of each epoch that was written completely, in order.

        The listing comes in one piece, and a folder that was complete once is not looked into again.
        """
        fs, path, jvm = self._fs()
        if not fs.exists(path):
            return {}
        found = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path)))
        done = {}
        for name, epoch in re.findall(r"/(epoch=(-?[0-9]+)-[0-9a-f]{32})(?=[,}])", found):
            if name in self._complete or fs.exists(jvm.org.apache.hadoop.fs.Path(path, f"{name}/_SUCCESS")):
                self._complete.add(name)
                done.setdefault(int(epoch), f"{self.root}/{name}")
        return dict(sorted(done.items()))

    def epochs(self) -> list[int]:
        """Epochs that were written completely."""
        return list(self._folders())

    def write(self, df: DataFrame, epoch: int, partition_by: Sequence[str] = ()) -> str | None:
        """Write an epoch's rows, unless it is complete; returns the new folder."""
        if epoch in self._folders():
            return None
        folder = f"{self.root}/epoch={epoch}-{uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def write_version(self, df: DataFrame, epoch: int, keep: int = 3) -> None:
        """Write a complete copy of the table, and delete all but the last ``keep`` copies that this object wrote.

        The copy before the newest must stay, as a step that runs again starts from it.
        """
        folder = self.write(df, epoch)
        if folder:
            self._versions.append(folder)
        fs, _, jvm = self._fs()
        while len(self._versions) > max(keep, 2):
            fs.delete(jvm.org.apache.hadoop.fs.Path(self._versions.pop(0)), True)

    def _load(self, *folders: str, step_column: str | None = None) -> DataFrame:
        rows = self.spark.read.schema(f"{self.schema}, epoch string").option("basePath", self.root).parquet(*folders)
        step = F.regexp_extract("epoch", "^-?[0-9]+", 0).cast("long")
        return (rows.withColumn(step_column, step) if step_column else rows).drop("epoch")

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self, before: int | None = None, among: Sequence[int] | None = None, step_column: str | None = None) -> DataFrame:
        """Union of the complete epochs (before ``before``, and only those in ``among`` if given).

        ``step_column`` names a column for the epoch that wrote each row.
        """
        paths = [folder for epoch, folder in self._folders().items()
                 if (before is None or epoch < before) and (among is None or epoch in among)]
        if paths:
            return self._load(*paths, step_column=step_column)
        return self._empty().withColumn(step_column, F.lit(None).cast("long")) if step_column else self._empty()

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version (before ``before``), or None."""
        chosen = [folder for epoch, folder in self._folders().items() if before is None or epoch < before]
        return self._load(chosen[-1]) if chosen else None

    def new_batches(self, feed: DataFrame) -> tuple[DataFrame, int | None]:
        """Feed batches after the last that was loaded here, and the number of the newest (None: nothing new).

        For tables whose epochs are numbered by the newest feed batch they
        hold, so that a batch that arrives again is not loaded again.
        """
        done = self.epochs()
        fresh = feed.filter(F.col("batch_id") > done[-1]) if done else feed
        return fresh, fresh.agg(F.max("batch_id")).first()[0]


class KeyedTable:
    """A table whose rows are replaced by key, step by step.

    A step writes only the rows that changed.  Every ``merge_every`` steps the
    whole table is written, so a reader merges few changes.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], merge_every: int = 20):
        self.changes = EpochTable(spark, f"{root}/changes", schema)
        self.whole = EpochTable(spark, f"{root}/whole", schema)
        self.keys, self.merge_every = list(keys), merge_every

    def write(self, changed: DataFrame, epoch: int) -> None:
        self.changes.write(changed, epoch)
        if epoch % self.merge_every == self.merge_every - 1:
            self.whole.write_version(self.read(before=epoch + 1), epoch)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest row of each key."""
        merged = [e for e in self.whole.epochs() if before is None or e < before]
        rows = self.whole.read(among=merged[-1:]).withColumn("_step", F.lit(-1).cast("long"))
        later = [e for e in self.changes.epochs() if (not merged or e > merged[-1]) and (before is None or e < before)]
        rows = rows.unionByName(self.changes.read(among=later, step_column="_step"))
        values = [c for c in rows.columns if c not in (*self.keys, "_step")]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_step").alias("_row"))
        return newest.select(*self.keys, "_row.*").select(*[c for c in rows.columns if c != "_step"])
