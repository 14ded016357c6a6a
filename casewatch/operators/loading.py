"""Constrained load: the rows that a table with declared keys, required
fields, code checks and references would accept, and the rest quarantined
with the first rule they break.

Rows are taken in ``record_seq`` order. A row loads when its key is not null,
no earlier row of its key loaded, its required fields are present, its
checks pass and (for labs and contacts) its case id is a loaded case. So the
loaded row of a key is the earliest row that passes the row rules; every
other row of the key is rejected, as a duplicate when it comes after the
loaded one and for its own broken rule otherwise.

The per-key decision is an aggregate (the smallest passing ``record_seq``) over
the keys alone, joined back to the rows: the only step that moves whole rows.
Where several rows of a key pass, identical copies of the loaded row are
collapsed and counted by a partial aggregate on (key, record_seq), so no window
gathers a hot key's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.operators.quality import CHECK_RULES, NOT_NULL_RULES, SCORE_RANGE, check_failed

RULE_COL = "_rejected_rule"
SEVERAL_COL = "_several_pass"


def first_broken_rule(df: DataFrame, table: str) -> Column:
    """Name of the first required-field or check rule a row breaks (null if none)."""
    rules: list[tuple[str, Column]] = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL_RULES.get(table, ())]
    checks = list(CHECK_RULES.get(table, ()))
    if table == "case_reports":
        checks.append(("completeness_score", SCORE_RANGE))
    rules += [(f"check:{c}", check_failed(c, rule)) for c, rule in checks]
    out = None
    for name, cond in rules:  # one flat CASE: the first matching branch wins
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out if out is not None else F.lit(None).cast("string")


def classify(df: DataFrame, table: str, key: str, loaded_parents: DataFrame | None = None, order: str = "record_seq") -> DataFrame:
    """``df`` with ``_rejected_rule``: the first rule that a row breaks, null for the row that loads and its copies.

    ``_several_pass`` tells whether more than one row of the key passes, so
    that there can be copies. ``loaded_parents``: loaded case ids (column
    ``case_id``, no repeats) that a child's ``case_id`` must match. Rows that
    are equal in ``order`` are copies. Write the result before
    :func:`split_classified` reads it.
    """
    rule = first_broken_rule(df, table)
    passing = df.where(F.col(key).isNotNull() & rule.isNull())
    if loaded_parents is not None:
        parents = loaded_parents.select(F.col("case_id").alias("_parent"))
        passing = passing.select(key, order, "case_id").join(parents, F.col("case_id") == F.col("_parent"), "left_semi")
    first = passing.groupBy(key).agg(F.min(order).alias("_first_seq"), (F.count("*") > 1).alias(SEVERAL_COL))
    marked = df.withColumn("_rule", rule).join(first, on=key, how="left")
    is_candidate = F.coalesce(F.col("_rule").isNull() & (F.col(order) == F.col("_first_seq")), F.lit(False))
    duplicate = F.col(key).isNull() | (F.col("_first_seq").isNotNull() & (F.col(order) > F.col("_first_seq")))
    # A row that breaks no rule of its own and stands before the first passing row can only lack its parent.
    own = F.col("_rule") if loaded_parents is None else F.coalesce("_rule", F.lit("foreign_key:case_id"))
    verdict = F.when(is_candidate, F.lit(None).cast("string")).when(duplicate, F.lit("primary_key")).otherwise(own)
    return marked.select(*df.columns, verdict.alias(RULE_COL), F.coalesce(SEVERAL_COL, F.lit(False)).alias(SEVERAL_COL))


def split_classified(classified: DataFrame, key: str, order: str = "record_seq") -> tuple[DataFrame, DataFrame]:
    """Loaded rows and quarantined rows from rows tagged with ``_rejected_rule``.

    Untagged rows are the loaded row of their key and its identical copies
    (same key and ``record_seq``): one copy loads, the others are duplicates.
    Copies are counted by a partial aggregate on (key, record_seq), for keys
    with several passing rows only.
    """
    cols = [c for c in classified.columns if c not in (RULE_COL, SEVERAL_COL)]
    others = [c for c in cols if c not in (key, order)]
    untagged = classified.where(F.col(RULE_COL).isNull())
    copies = (
        untagged.where(SEVERAL_COL)
        .groupBy(key, order)
        .agg(F.count("*").alias("_copies"), *[F.any_value(c).alias(c) for c in others])
    )
    loaded = untagged.where(~F.col(SEVERAL_COL)).select(*cols).unionByName(copies.select(*cols))
    extra_copies = copies.where(F.col("_copies") > 1).select(
        *cols, F.explode(F.array_repeat(F.lit("primary_key"), (F.col("_copies") - 1).cast("int"))).alias(RULE_COL)
    )
    rejected = classified.where(F.col(RULE_COL).isNotNull()).drop(SEVERAL_COL)
    return loaded, rejected.unionByName(extra_copies)


def load_counts(table: str, rows_in: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row: table_name, rows_in, rows_loaded, rows_rejected."""
    n_in = rows_in.agg(F.count("*").alias("rows_in"))
    n_loaded = loaded.agg(F.count("*").alias("rows_loaded"))
    long = n_in.select(F.lit("in").alias("k"), F.col("rows_in").alias("v")).unionByName(
        n_loaded.select(F.lit("loaded").alias("k"), F.col("rows_loaded").alias("v"))
    )
    return long.agg(
        F.max(F.when(F.col("k") == "in", F.col("v"))).alias("rows_in"),
        F.max(F.when(F.col("k") == "loaded", F.col("v"))).alias("rows_loaded"),
    ).select(
        F.lit(table).alias("table_name"), "rows_in", "rows_loaded",
        (F.col("rows_in") - F.col("rows_loaded")).alias("rows_rejected"),
    )
