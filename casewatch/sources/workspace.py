"""Where jobs write intermediate and output tables.

Jobs that persist tables, checkpoint lineage or keep streaming state need a
folder that every executor and the driver can reach. It comes from the
session's ``spark.checkpoint.dir``, or else from the SparkContext checkpoint
directory. A machine-local temporary folder would not survive executor loss on
a cluster, so an unset directory is an error there; only a session that runs
in one process (``local[*]``) gets a temporary folder of its own.

Two kinds of folder live there. ``job_dir`` is new for every call and holds
intermediate tables. What a job publishes goes to ``new_version``, a new folder
inside one that is stable for a job and an input folder, also across sessions.
``publish`` makes it the current version once everything is written. So a rerun
never changes files that an earlier result still reads, and whoever asks for
``current_version`` never sees half a run. Old versions stay until the operator
of the folder removes them.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession


_written: set[str] = set()
_versions: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder (URI or path) that the session's configuration names."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path and context.master.startswith("local") and "cluster" not in context.master:
        path = tempfile.mkdtemp(prefix="casewatch-")
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a directory every executor can reach"
        )
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one call of a job, under the shared folder."""
    return join(shared_dir(spark), "casewatch", "work", job, uuid.uuid4().hex[:12])


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder with the versions that a job has published for one input folder; a rerun finds the same one."""
    tag = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    return join(shared_dir(spark), "casewatch", "published", job, tag)


def new_version(spark: SparkSession, job: str, data_dir: str) -> str:
    """A fresh folder for what a run publishes."""
    path = join(output_dir(spark, job, data_dir), f"version-{uuid.uuid4().hex[:12]}")
    _versions.add(path)
    return path


def _pointer(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(join(folder, "CURRENT"))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def publish(spark: SparkSession, version: str) -> None:
    """Make a complete version the current one; a folder that a caller chose is left as it is."""
    if version in _versions:
        folder, _, name = version.rpartition("/")
        files, path = _pointer(spark, folder)
        with closing(files.create(path, True)) as out:
            out.write(bytearray(name, "utf-8"))


def current_version(spark: SparkSession, job: str, data_dir: str) -> str | None:
    """The folder that the last complete run published; None before the first."""
    folder = output_dir(spark, job, data_dir)
    files, path = _pointer(spark, folder)
    if not files.exists(path):
        return None
    return join(folder, spark.read.text(join(folder, "CURRENT")).first()[0])


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table once as Parquet and return it read back: later steps read
    files instead of recomputing, and survive the loss of executors."""
    path = join(folder, name)
    df.write.mode("overwrite").parquet(path)
    _written.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, folder: str, *names: str) -> None:
    """Delete tables that :func:`stored` has written in this process, once their successors are written."""
    for name in names:
        path = join(folder, name)
        if path not in _written:
            raise ValueError(f"not written here: {path}")
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
        _written.remove(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it ends, for jobs of many steps that each write a table.

    Spark keeps them otherwise until the driver's memory is collected. Only for
    use where no other thread writes with the same session.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def join(base: str, *parts: str) -> str:
    """Join path parts; works for plain paths and ``scheme://`` URIs."""
    if "://" in base or base.startswith("file:"):
        return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
    return os.path.join(base, *parts)
