"""Declared schemas of the source tables and a reader that projects only the needed columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity.functions.time import timestamp_literal

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_TS, _D = T.TimestampNTZType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(("id", _L), ("created", _TS), ("media_id", _I), ("birthday", _D)),
    "applications": _schema(("id", _L), ("member_id", _L), ("created", _TS)),
    "excluded_members": _schema(("member_id", _L)),
    "users": _schema(("user_id", _L), ("master_user_id", _L), ("media_user_id", _L)),
    "access_logs": _schema(
        ("access_id", _L), ("user_id", _L), ("media_user_id", _L), ("hit_time", _TS),
        ("page_type", _S), ("url", _S), ("user_agent", _S), ("os", _S), ("visit_num", _I),
    ),
    "event_scroll_summaries": _schema(("access_id", _L), ("max_py", _L)),
    "sessions": _schema(("master_user_id", _L), ("session_num", _I), ("landing_page_type", _S)),
    "member_states": _schema(("member_id", _L), ("mail_domain", _S)),
    "member_locations": _schema(("id", _L), ("member_id", _L), ("pref_id", _I)),
    "member_occupations": _schema(("member_id", _L), ("occupation_id", _I), ("rank", _I)),
}

# When the rows of the event tables happened.
EVENT_TIMES = {"applications": "created", "access_logs": "hit_time"}


def table_path(source_dir: str, name: str) -> str:
    """Location of one source table: ``<source_dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(source_dir, f"{name}.parquet")


def table_scan(spark: SparkSession, source_dir: str, name: str, columns=None) -> DataFrame:
    """Read a source table with its declared schema, keeping only ``columns``.

    Projection and later filters reach the Parquet scan, so only the needed column chunks and
    row groups are read.
    """
    df = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))
    return df.select(*columns) if columns else df


class Sources:
    """Lazy access to the ten source tables of one snapshot folder.

    ``before``, a date, hides applications and page views from its midnight on, and those without a
    time: the tables as they stood on that day.
    """

    def __init__(self, spark: SparkSession, source_dir: str, before: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.before = before

    def table(self, name: str, columns=None) -> DataFrame:
        df = table_scan(self.spark, self.source_dir, name)
        if self.before and name in EVENT_TIMES:
            df = df.where(F.col(EVENT_TIMES[name]) < timestamp_literal(self.before))
        return df.select(*columns) if columns else df

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def table_stream(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int = 1) -> DataFrame:
    """Read a source table as a file stream with its declared schema, in file arrival order.

    A table stored as a folder is streamed directly; a table stored as one file is streamed from
    its folder with a file-name filter, since the file source watches folders.
    """
    path = table_path(source_dir, name)
    reader = (spark.readStream.schema(SOURCE_SCHEMAS[name])
              .option("maxFilesPerTrigger", max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
