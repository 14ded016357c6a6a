"""Streaming building blocks over the case feed.

The feed is read with ``readStream``; progress (which files or offsets are
done) lives in the query checkpoint. Work happens in ``foreachBatch``
functions that write durable tables, partitioned by micro-batch id:

* ``KeyedTable``: rows with a key, each key stored once. The table is dealt
  into buckets by the hash of the key, and a batch compares its keys (anti join
  on the stored key column; null is one key) with the buckets that they fall
  into. It writes new keys to its own ``_batch`` partitions. The stored table is the set
  of seen keys, so it survives restarts with the data. A batch replayed after a
  stop overwrites its own partitions and compares only with earlier ones, so it
  writes the same rows again, never twice. ``FirstReportLog`` keeps the first
  row of each key in this way.
* ``DeltaLog``: per-batch additive aggregates (counts and sums of the new
  first reports); the current result is the sum over batches. Late reports
  simply add to the weeks or jurisdictions they belong to.

Per-key work is done by Spark joins and aggregates, with no per-key Python
calls. Finding first rows and leaving out stored keys share one shuffle and
sort of the batch; of the store only keys move. Spark reads a batch anew with
all its columns each time that it is used, so a job selects from the feed what
it needs before it starts the query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewatch.operators.cleaning import first_per_key
from casewatch.schema import CASE_REPORTS

BATCH_COL = "_batch"
BUCKET_COL = "_bucket"
#: Errors of reading a table that has no folder, or no file because all batches were empty.
NOTHING_STORED = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
#: Parquet options for columns with hardly a value twice: trying a dictionary for them takes a third of the writing time.
PLAIN_COLUMNS = {f"parquet.enable.dictionary#{c}": "false" for c in ("case_id", "lab_id", "received_at", "record_seq")}
#: So many rows nearly always fall into all buckets.
FEW_ROWS = 1000


def write_batch_partition(df: DataFrame, path: str, batch_id: int, within: Sequence[str] = ()) -> None:
    """Write ``df`` as partition ``_batch=batch_id`` of ``path`` (or of each folder by ``within``), replacing only that."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .options(**PLAIN_COLUMNS)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*within, BATCH_COL)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The partitions written so far (only those before ``before`` if given); None if none."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NOTHING_STORED:
            return None
        raise
    return df if before is None else df.where(F.col(BATCH_COL) < before)


class KeyedTable:
    """A stored table that grows by batches and holds each key once."""

    def __init__(self, path: str, schema: StructType, key: str = "case_id", buckets: int = 16):
        self.path = path
        self.schema = schema
        self.key = key
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def beside(self, rows: DataFrame, before: int) -> DataFrame:
        """What batches earlier than ``before`` stored in the buckets that the keys of ``rows`` fall into."""
        spark = rows.sparkSession
        stored = read_batches(spark, self.path, before)
        if stored is None:
            return spark.createDataFrame([], self.schema)
        dealt = rows.select(self._bucket())
        touched = {r[0] for r in dealt.limit(FEW_ROWS).collect()}
        if len(touched) < self.buckets:
            touched = {r[0] for r in dealt.distinct().collect()}  # at most one for each bucket
        return stored.where(F.col(BUCKET_COL).isin(*touched)).select(*self.schema.fieldNames())

    def unseen(self, rows: DataFrame, before: int, among: DataFrame | None = None) -> DataFrame:
        """The rows whose key no batch earlier than ``before`` stored (null is one key).

        ``among`` is a table with at least the keys of ``rows`` that costs less to read, such as what they were
        made from: it tells the buckets, so that ``rows`` is computed only once.
        """
        seen = self.beside(rows if among is None else among, before).select(self.key)
        # Rows are dealt and sorted by key already where the first of each was looked for, and a merge join by plain
        # equality uses that. It also never collects the stored keys, which compress so well that Spark takes them for few.
        fresh = rows.select(*self.schema.fieldNames()).join(seen.hint("merge"), self.key, "left_anti")
        return fresh if seen.where(F.col(self.key).isNull()).isEmpty() else fresh.where(F.col(self.key).isNotNull())

    def insert(self, rows: DataFrame, batch_id: int, among: DataFrame | None = None) -> DataFrame:
        """Store the :meth:`unseen` rows; return them (read back from storage). ``rows`` has each key once."""
        dealt = self.unseen(rows, batch_id, among).select(*self.schema.fieldNames(), self._bucket().alias(BUCKET_COL))
        # Large buckets are written by several tasks, small ones by one.
        write_batch_partition(dealt.hint("rebalance", F.col(BUCKET_COL)), self.path, batch_id, [BUCKET_COL])
        return self.current(rows.sparkSession, batch_id)

    def current(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """All stored rows, or those of one batch; no rows if nothing is stored yet."""
        stored = read_batches(spark, self.path)
        if stored is None:
            return spark.createDataFrame([], self.schema)
        return (stored if batch_id is None else stored.where(F.col(BATCH_COL) == batch_id)).select(*self.schema.fieldNames())


class FirstReportLog(KeyedTable):
    """Stores the first row of each key exactly once."""

    def __init__(self, path: str, schema: StructType = CASE_REPORTS, key: str = "case_id"):
        super().__init__(path, schema, key)

    def append(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's rows with the smallest ``record_seq`` of keys not seen before; return them."""
        return self.insert(first_per_key(batch.select(*self.schema.fieldNames()), self.key), batch_id, batch)


class DeltaLog:
    """Per-batch additive aggregates; ``current`` sums them per key."""

    def __init__(self, path: str, keys: Sequence[str], measures: Sequence[str]):
        self.path = path
        self.keys = list(keys)
        self.measures = list(measures)

    def append(self, deltas: DataFrame, batch_id: int) -> None:
        write_batch_partition(deltas.select(*self.keys, *self.measures), self.path, batch_id)

    def current(self, nothing: DataFrame) -> DataFrame:
        """The sums over all batches; ``nothing`` is an empty table of aggregates, in case none was stored."""
        log = read_batches(nothing.sparkSession, self.path)
        log = nothing if log is None else log
        return log.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])


def run_available(writer, checkpoint: str) -> None:
    """Start a query over everything available now, wait for it, surface its error."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
