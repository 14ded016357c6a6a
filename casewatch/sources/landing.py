"""Landing headered CSV extracts of the four feeds as typed Parquet tables.

Each extract is read with the table's declared schema (the header must
match it by name: ``enforceSchema=False`` makes Spark check the header and
fail on a mismatch), with the empty field read as null. Two audit columns
are added: ``_load_timestamp`` (the load time) and ``_source_file`` (the
base name of the extract each row came from). Large extracts may come as a
folder of part files, each with the header, under the extract's name.
A missing extract is skipped with a warning; an extract without rows fails.
Files without embedded newlines stay splittable, so a large extract is read
by many tasks; ``multi_line=True`` handles quoted newlines at the cost of
one task per file.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewatch.schema import TABLE_SCHEMAS
from casewatch.sources.csv_files import column_counts, read_csv
from casewatch.sources.sinks import write_table
from casewatch.sources.workspace import join

log = logging.getLogger(__name__)

# landed table name -> (extract file name, feed schema name)
EXTRACTS = {
    "cases": ("cases_raw.csv", "case_reports"),
    "lab_results": ("lab_results_raw.csv", "lab_results"),
    "contacts": ("contacts_raw.csv", "contacts"),
    "jurisdictions": ("jurisdictions.csv", "jurisdictions"),
}
# Blanks around values are data (a code 'Y ' is invalid), so they are never trimmed.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class EmptyExtractError(ValueError):
    """An extract file exists but holds no rows."""


def load_typed_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read a headered CSV with a declared schema; the empty field is null."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", str(multi_line).lower())
        .schema(schema)
        .csv(path)
    )


def load_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Typed CSV with the two audit columns; raises if the file has no rows."""
    df = load_typed_csv(spark, path, schema, multi_line)
    # one full-width row: also makes Spark check the header against the schema now
    if not df.limit(1).collect():
        raise EmptyExtractError(f"{path} has no rows")
    return df.select(
        "*",
        F.current_timestamp().alias("_load_timestamp"),
        F.col("_metadata.file_name").alias("_source_file"),
    )


def land_raw_files(
    spark: SparkSession, csv_dir: str, out_dir: str, extracts: Mapping[str, tuple[str, str]] = EXTRACTS
) -> DataFrame:
    """Land every extract found in ``csv_dir`` as Parquet under ``out_dir``.

    Returns one row per landed table: table_name, source_file, row_count,
    column_count (the table's columns plus the two audit columns).
    """
    summaries = []
    for table, (file_name, feed) in extracts.items():
        path = join(csv_dir, file_name)
        try:
            landed = load_csv(spark, path, TABLE_SCHEMAS[feed]).withColumn("_source_file", F.lit(file_name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                log.warning("extract %s is missing; %s not landed", path, table)
                continue
            raise
        target = join(out_dir, table)
        write_table(landed, target)
        written = spark.read.parquet(target)
        summaries.append(
            written.agg(F.count("*").alias("row_count")).select(
                F.lit(table).alias("table_name"),
                F.lit(file_name).alias("source_file"),
                "row_count",
                F.lit(len(written.columns)).cast("int").alias("column_count"),
            )
        )
    if not summaries:
        raise FileNotFoundError(f"no extract found in {csv_dir}")
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


#: Spellings of a missing value in extracts from other systems.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def land_messy_files(
    spark: SparkSession, csv_dir: str, out_dir: str, extracts: Mapping[str, tuple[str, str]] = EXTRACTS, missing: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Land extracts with missing values in many spellings and notes over several lines as Parquet under ``out_dir``.

    Returns for each landed table and column the number of records, missing
    values and values with a line break. All extracts must exist.
    """
    counts = []
    for table, (file_name, feed) in extracts.items():
        target = join(out_dir, table)
        write_table(read_csv(spark, join(csv_dir, file_name), TABLE_SCHEMAS[feed], missing), target)
        counts.append(column_counts(spark.read.parquet(target), F.lit(table).alias("table_name")))
    return reduce(DataFrame.unionByName, counts).drop("position")
