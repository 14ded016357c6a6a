"""Alerts for investigations that miss their target of closing within three weeks of the report.

The clock of the stream is the latest arrival in the feed, so an investigation
becomes overdue as time passes, also when nothing more arrives about it. Each
batch reads the cases that were still undecided after the batch before, adds
the cases reported first in it, and takes over later versions of either. Cases
whose moment has come are decided once and leave the table; what is carried
from batch to batch is therefore only the reports of the last few weeks.

The feed must come in arrival order, and rows that arrived at the same moment
in one batch. A batch replayed after a stop starts from the same undecided
cases and overwrites what it wrote, so every alert is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewatch.functions.dates import parse_date
from casewatch.operators.courses import OPEN_INVESTIGATION
from casewatch.schema import CASE_REPORTS
from casewatch.sources.workspace import join
from casewatch.streaming.feed import BATCH_COL, FirstReportLog, KeyedTable, read_batches, run_available, write_batch_partition

TARGET_DAYS = 21
VERSION = ("record_seq", "disease_name", "jurisdiction_id", "investigation_status")
REPORT = StructType([CASE_REPORTS[c] for c in ("case_id", "report_date", "received_at", "record_seq")])
LATEST = "struct<" + ", ".join(f"{c}: {CASE_REPORTS[c].dataType.simpleString()}" for c in VERSION) + ">"
WATCHED = f"case_id string, report_date date, alert_at timestamp, latest {LATEST}, decided boolean"
ALERT = "case_id string, disease_name string, jurisdiction_id string, investigation_status string, report_date date, alert_at timestamp"


def latest_in_time(due: DataFrame, batch: DataFrame) -> DataFrame:
    """Give each case in ``due`` the last version in the batch that arrived by ``alert_at``, if later than its ``latest``."""
    arrived = batch.select(F.col("case_id").alias("_case"), F.col("received_at").alias("_arrived"), F.struct(*VERSION).alias("_version"))
    in_time = (F.col("case_id") == F.col("_case")) & (F.col("_arrived") <= F.col("alert_at"))
    # A merge join leaves each case's rows side by side, so that they need not move again to be aggregated.
    versions = due.hint("merge").join(arrived, in_time, "left").groupBy("case_id")
    latest = F.greatest(F.max("latest"), F.max("_version")).alias("latest")
    return versions.agg(F.first("report_date").alias("report_date"), F.first("alert_at").alias("alert_at"), latest).where("latest is not null")


class OverdueWatch:
    """``foreachBatch`` function over the case feed."""

    def __init__(self, out_dir: str, target_days: int = TARGET_DAYS):
        self.target_days = target_days
        self.first = FirstReportLog(join(out_dir, "reports"), REPORT)
        self.watched = join(out_dir, "watched")
        self.alerts = KeyedTable(join(out_dir, "alerts"), StructType.fromDDL(ALERT))

    def _after(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The cases that a batch watched, decided or not."""
        found = read_batches(spark, self.watched)
        columns = StructType.fromDDL(WATCHED)
        return spark.createDataFrame([], columns) if found is None else found.where(F.col(BATCH_COL) == batch_id).select(*columns.fieldNames())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = parse_date("report_date")
        overdue = F.timestamp_seconds((F.unix_date(day) + self.target_days + 1).cast("long") * 86400)  # midnight UTC
        new = self.first.append(batch.where("case_id is not null"), batch_id).where(day.isNotNull())
        new = new.select("case_id", day.alias("report_date"), F.greatest(overdue, "received_at").alias("alert_at"))
        waiting = self._after(spark, batch_id - 1).where("not decided").drop("decided")

        watched = latest_in_time(new.withColumn("latest", F.lit(None).cast(LATEST)).unionByName(waiting), batch)
        now = batch.agg(F.unix_micros(F.max("received_at"))).first()[0] or 0
        write_batch_partition(watched.withColumn("decided", F.unix_micros("alert_at") <= now), self.watched, batch_id)

        decided = self._after(spark, batch_id).where("decided").select("case_id", "latest.*", "report_date", "alert_at")
        self.alerts.insert(decided.where(F.col("investigation_status").isin(*OPEN_INVESTIGATION)), batch_id)


def stream_overdue_investigations(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """One alert for each investigation still open when its target had passed, over all that is available now.

    The version of the case that was known at that moment decides; later ones
    withdraw nothing. Cases without a valid report date have no target.
    Rerunning with the same ``out_dir`` goes on after the last batch.
    """
    watch = OverdueWatch(out_dir)
    run_available(feed.select("case_id", "report_date", "received_at", *VERSION).writeStream.foreachBatch(watch), join(out_dir, "_checkpoint"))
    return watch.alerts.current(spark)
