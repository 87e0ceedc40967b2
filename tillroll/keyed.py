"""Tables with one row a key, kept as the rows that each batch changed.

A live job changes a few keys every few seconds.  Writing the whole table each time costs more
the longer the job runs, so a batch appends its changed rows only, and readers take the newest
row of each key.  Now and then the newest rows become a new base, which bounds what a reader
has to go through.  A base is sorted by key, so a reader that filters by key reads only the part
of it where that key lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import storage
from tillroll.fs import hadoop_fs

#: Writes after which the table gets a new base.
COMPACT_EVERY = 32
BATCH = "_batch"


class KeyedTable:
    """The table in the folder ``root`` whose rows are told apart by the columns ``keys``.

    Batches come in order of their ids; one that is already there is not written again.  Base
    ``n`` holds the newest rows of all batches below ``n``.  An object that writes also removes
    what it wrote itself once two newer bases have taken its place; other folders stay.
    """

    def __init__(self, root: str, keys: list[str]):
        self.root = root.rstrip("/")
        self.bases = f"{self.root}/bases"
        self.keys = keys
        self._own: list[tuple[int, str]] = []

    def newest(self, spark: SparkSession) -> int:
        """Id of the newest batch in the table, -1 if there is none."""
        found = storage.latest_batch(spark, self.root)
        return found[0] if found else -1

    def start(self, initial: DataFrame) -> None:
        """Make ``initial`` the base of a table that has neither batches nor a base yet."""
        spark = initial.sparkSession
        if storage.latest_batch(spark, self.bases) is None and self.newest(spark) < 0:
            rows = initial.withColumn(BATCH, F.lit(-1).cast("long"))
            storage.write_batch(storage.clustered(rows, self.keys), self.bases, 0)

    def write(self, changed: DataFrame, batch_id: int) -> bool:
        """Append the changed rows of a batch; True if this call wrote them.

        ``changed`` may span several batches up to ``batch_id``, if ``_batch`` says which row
        belongs to which; a key then has a row for each.
        """
        spark = changed.sparkSession
        if self.newest(spark) >= batch_id:
            return False
        if BATCH not in changed.columns:
            changed = changed.withColumn(BATCH, F.lit(batch_id).cast("long"))
        storage.write_batch(changed, self.root, batch_id)
        self._own.append((batch_id, storage.latest_batch(spark, self.root)[1]))
        base = storage.latest_batch(spark, self.bases)
        if len(storage.complete_batches(spark, self.root, above=base[0] - 1 if base else -1)) >= COMPACT_EVERY:
            self._compact(spark, batch_id + 1, base[0] if base else 0)
        return True

    def _compact(self, spark: SparkSession, base_id: int, before: int) -> None:
        storage.write_batch(storage.clustered(self._rows(spark), self.keys), self.bases, base_id)
        for batch_id, folder in self._own:
            if batch_id < before:  # readers may still hold what the last base stands for
                fs, path = hadoop_fs(spark, folder)
                fs.delete(path, True)
        self._own = [(k, folder) for k, folder in self._own if k >= before]
        self._own.append((base_id, storage.latest_batch(spark, self.bases)[1]))

    def _rows(self, spark: SparkSession) -> DataFrame | None:
        base = storage.latest_batch(spark, self.bases)
        folders = [*storage.complete_batches(spark, self.root, above=base[0] - 1 if base else -1).values()]
        folders += [base[1]] if base else []
        if not folders:
            return None
        rows = spark.read.schema(spark.read.parquet(folders[-1]).schema).parquet(*folders)
        if len(folders) == 1 and base:
            return rows
        others = [c for c in rows.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), BATCH).alias("_newest"))
        return newest.select(*self.keys, "_newest.*").select(*rows.columns)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The newest row of each key, or None for a table that was never written."""
        rows = self._rows(spark)
        return rows.drop(BATCH) if rows is not None else None
