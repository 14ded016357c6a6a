"""Record linkage: clusters of case reports that describe the same case.

Two reports are linked when they carry the same non-null case id, or when
they are equal in every column except the case id and the delivery columns
(``received_at``, ``record_seq``). Clusters are the connected components of
these links; a cluster is named by its smallest ``record_seq``.

Plan:

1. Each row gets a 128-bit content fingerprint (two chained ``xxhash64``
   over every compare column with its null flag, so ``(null, 'a')`` and
   ``('a', null)`` differ). The chance that two different contents share a
   fingerprint is about n^2 / 2^129, under 1e-19 for ten billion rows.
2. Rows are reduced to distinct (case id, fingerprint) pairs with their
   smallest ``record_seq`` - a partial aggregate, so repeated deliveries and
   a hot case id shrink on the map side. Each pair is an edge between a
   case-id node and a content node of a bipartite graph.
3. A pair is known by its smallest ``record_seq`` and linked to the smallest
   one of its case id and of its fingerprint. The clusters are the connected
   components of these links; see :mod:`casewatch.functions.graph`.
4. Rows get the label of their pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from casewatch.functions.graph import connected_components
from casewatch.sources.workspace import stored

IDENTITY_COLS = ("case_id", "received_at", "record_seq")


def content_fingerprint(df: DataFrame, compare: list[str]) -> Column:
    """128-bit fingerprint (struct of two longs) of the compare columns, null-aware."""
    parts: list[Column] = []
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in compare:
        v = F.col(c)
        if isinstance(types[c], (DoubleType, FloatType)):
            v = v + F.lit(0.0)  # -0.0 and 0.0 are equal values
        parts += [F.col(c).isNull(), v]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit("casewatch-content"), *parts).alias("h2"))


def linked_report_clusters(reports: DataFrame, folder: str, identity_cols=IDENTITY_COLS) -> DataFrame:
    """One row per distinct record_seq: its case_id and cluster_id (smallest record_seq of its cluster).

    ``folder`` takes the intermediate tables.
    """
    compare = [c for c in reports.columns if c not in identity_cols]
    rows = reports.select("record_seq", "case_id", content_fingerprint(reports, compare).alias("fp"))
    pairs = stored(rows.groupBy("case_id", "fp").agg(F.min("record_seq").alias("label")), folder, "pairs")

    def to_first(key: str) -> DataFrame:
        first = stored(pairs.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("label").alias("b")), folder, f"first-{key}")
        return pairs.join(first, key).select(F.col("label").alias("a"), "b")

    clusters = connected_components(to_first("case_id").unionByName(to_first("fp")), folder).toDF("label", "cluster_id")
    named = stored(pairs.join(clusters, "label").select(F.col("case_id").alias("_cid"), F.col("fp").alias("_fp"), "cluster_id"), folder, "named")
    labelled = rows.join(named, rows["case_id"].eqNullSafe(F.col("_cid")) & (rows["fp"] == F.col("_fp")))
    return labelled.groupBy("record_seq").agg(F.min("case_id").alias("case_id"), F.min("cluster_id").alias("cluster_id"))
