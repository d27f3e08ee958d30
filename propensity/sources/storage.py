"""Where jobs write their outputs, and typed CSV and Parquet round trips.

Outputs live under a work folder that the cluster shares: the session's ``spark.checkpoint.dir``
unless a job is given an explicit ``out_dir``. Every write is a new version, a folder ``<name>.<time>-<id>``
that no later job touches, so no job appends rows or breaks the result of another. Once a version is complete,
the small file ``<name>.latest`` is replaced by one that holds its folder name. CSV exports are versions of
``<name>-csv``. Versions that ``.latest`` files no longer name are kept until their owner deletes them.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = os.path.dirname(current) if current else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach, "
            "or pass out_dir explicitly"
        )
    return root


def run_dir(spark: SparkSession, source_dir: str, as_of: str, out_dir: str | None = None) -> str:
    """Output folder of the runs over one snapshot and run date.

    The snapshot path is hashed into the folder name so that runs over different snapshots never
    share state.
    """
    if out_dir:
        return out_dir
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    name = os.path.basename(os.path.normpath(source_dir)) or "source"
    return os.path.join(shared_work_dir(spark), "propensity", f"{name}-{tag}", str(as_of))


# Written for NULL. Text that equals it, or starts with a backslash, gets one more backslash in front.
_CSV_NULL = "\\N"


def _csv_text(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def csv_sink(df: DataFrame, path: str) -> None:
    """Export ``df`` as header CSV, every text unchanged and NULL as ``\\N``; ``<path>-csv.latest`` names its folder.

    Earlier exports stay as they are, so whoever reads one is not disturbed.
    """
    marked = _csv_text(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    version = new_version(f"{path}-csv")
    (marked.write
       .option("header", True)
       .option("nullValue", _CSV_NULL)
       .option("emptyValue", "")
       .option("quoteAll", True)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(version))
    point_to(df.sparkSession, f"{path}-csv", version)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the latest header CSV written by :func:`csv_sink` with declared types (no inference)."""
    marked = (spark.read
              .schema(schema)
              .option("header", True)
              .option("mode", "FAILFAST")
              .option("nullValue", _CSV_NULL)
              .option("emptyValue", "")
              .option("escape", '"')
              .option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .csv(latest_version(spark, f"{path}-csv")))
    return _csv_text(marked, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 2 ** 31 - 1)).otherwise(c))


def parquet_sink(df: DataFrame, path: str, partition_by=None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_version(path: str) -> str:
    """Path of a new version of ``path``, which sorts after all earlier ones."""
    return f"{path}.{time.time_ns():020d}-{uuid.uuid4().hex}"


def _hadoop_file(spark: SparkSession, path: str):
    """The Hadoop path, its file system and the session's Hadoop settings."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(conf), conf


def point_to(spark: SparkSession, path: str, version: str) -> None:
    """Make ``<path>.latest`` name the folder ``version``, which lies beside ``path``, in one step.

    The new file takes the place of the old one by a rename, which is atomic on local and HDFS folders.
    """
    fs_package = spark.sparkContext._jvm.org.apache.hadoop.fs
    pointer, fs, conf = _hadoop_file(spark, f"{path}.latest")
    local = fs.getUri().getScheme() == "file"
    if local:  # a checksum file beside the pointer could not be replaced in the same step
        fs = fs_package.FileSystem.getLocal(conf).getRawFileSystem()
    written = fs_package.Path(f"{path}.latest-{uuid.uuid4().hex}")
    out = fs.create(written, False)
    out.write(os.path.basename(version).encode())
    out.close()
    if local:
        fs.rename(written, pointer)
        return
    overwrite = getattr(fs_package, "Options$Rename").OVERWRITE
    options = spark.sparkContext._gateway.new_array(getattr(fs_package, "Options$Rename"), 1)
    options[0] = overwrite
    fs_package.FileContext.getFileContext(fs.getUri(), conf).rename(written, pointer, options)


def latest_version(spark: SparkSession, path: str) -> str:
    """The version that ``<path>.latest`` names, or ``path`` itself without such a file."""
    pointer, fs, _ = _hadoop_file(spark, f"{path}.latest")
    if not fs.exists(pointer):
        return path
    stream = fs.open(pointer)
    try:
        name = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return os.path.join(os.path.dirname(path), name)


def latest_versions(spark: SparkSession, folder: str) -> dict[str, str]:
    """The newest version of everything that was written into ``folder``, by name."""
    jpath, fs, _ = _hadoop_file(spark, os.path.join(folder, "*.latest"))
    names = [found.getPath().getName().removesuffix(".latest") for found in fs.globStatus(jpath) or ()]
    return {name: latest_version(spark, os.path.join(folder, name)) for name in sorted(names)}


def _move(spark: SparkSession, old: str, new: str) -> None:
    source, fs, _ = _hadoop_file(spark, old)
    if not fs.rename(source, _hadoop_file(spark, new)[0]):
        raise OSError(f"could not move {old} to {new}")


def put_in_place(spark: SparkSession, finished: dict[str, str]) -> None:
    """Move finished folders to fixed paths (``{path: folder}``): all of them, or none if one move fails.

    What lay at a path before is kept beside it as ``<path>.<time>-<id>``. Between the two moves of a path there
    is a moment without it, so a reader that starts just then has to try again.
    """
    moved = []
    try:
        for path, folder in finished.items():
            steps = [(path, new_version(path))] if exists_any(spark, path) else []
            for old, new in [*steps, (folder, path)]:
                _move(spark, old, new)
                moved.append((old, new))
    except Exception:
        for old, new in reversed(moved):
            _move(spark, new, old)
        raise


def remove_version(spark: SparkSession, version: str) -> None:
    """Delete a version. Only for one that the caller wrote itself and has shown to nobody."""
    jpath, fs, _ = _hadoop_file(spark, version)
    fs.delete(jpath, True)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(latest_version(spark, path))


def write_and_reload_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as new versions of ``path`` (Parquet) and ``<path>-csv``; return the Parquet one read back.

    The Parquet copy cuts the lineage and can be split and pruned by later steps.
    """
    kept = write_and_reload_parquet(df, path)
    csv_sink(kept, path)
    return kept


def write_once(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` to ``path``, which must be new, and return it read back."""
    parquet_sink(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def write_and_reload_parquet(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as the new latest version of ``path`` and return that version read back."""
    version = new_version(path)
    kept = write_once(df, version, partition_by)
    point_to(df.sparkSession, path, version)
    return kept


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a completed write (Spark leaves ``_SUCCESS`` when a job commits)."""
    return exists_any(spark, os.path.join(latest_version(spark, path), "_SUCCESS"))


def exists_any(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (a folder of landed batches, for instance)."""
    jpath, fs, _ = _hadoop_file(spark, path)
    return bool(fs.exists(jpath))
