"""Versions of a case report as corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.operators.cleaning import CASE_IDENTITY_COLS, ORDER_COL


def case_version_history(cases: DataFrame) -> DataFrame:
    """Every version of each case with its period of validity and changed fields.

    A report starts a version if it is the case's first or differs from the
    report before it in anything but identity and time of delivery. Copies of
    a report follow it in feed order without a difference, so they start none.
    Both windows share one shuffle on the case id; reports without one are left out.
    """
    fields = [c for c in cases.columns if c not in CASE_IDENTITY_COLS]
    in_order = Window.partitionBy("case_id").orderBy(ORDER_COL)
    before = F.col("_before")
    changed = F.concat_ws("|", *[F.when(~F.col(c).eqNullSafe(before[c]), c) for c in fields])
    versions = (
        cases.where(F.col("case_id").isNotNull())
        .withColumn("_before", F.lag(F.struct(*fields)).over(in_order))
        .withColumn("changed_fields", F.when(before.isNull(), "").otherwise(changed))
        .where(before.isNull() | (F.col("changed_fields") != ""))
    )
    return versions.select(
        "case_id",
        F.row_number().over(in_order).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_order).alias("valid_to"),
        F.lead(ORDER_COL).over(in_order).isNull().alias("is_current"),
        "changed_fields",
        ORDER_COL,
        *fields,
    )
