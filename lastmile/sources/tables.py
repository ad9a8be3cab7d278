"""Batch and streaming readers for the log tables.

Each log is one Parquet table (a file or a folder of files) named after the
log inside a folder. Reads pass the fixed schema, so nothing is inferred and
Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _files(spark: SparkSession, path: str):
    """The file system that Spark itself uses for ``path``, and the path in its terms."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), at


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``file``, ``folder`` or None when nothing is there, with or without a scheme."""
    files, at = _files(spark, path)
    if not files.exists(at):
        return None
    return "folder" if files.getFileStatus(at).isDirectory() else "file"


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none when it isn't there."""
    if path_kind(spark, path) != "folder":
        return []
    files, at = _files(spark, path)
    return [status.getPath().getName() for status in files.listStatus(at)]


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file; empty when it isn't there."""
    if path_kind(spark, path) != "file":
        return ""
    files, at = _files(spark, path)
    stream = files.open(at)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file over an earlier one."""
    files, at = _files(spark, path)
    stream = files.create(at, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file only if nothing is at ``path``; False when something is.

    Of several writers, one succeeds, and no reader sees half a file. The store must
    refuse to rename onto an existing file, as HDFS does.
    """
    draft = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    files, at = _files(spark, path)
    own = _files(spark, draft)[1]
    if files.getScheme() != "file":
        done = files.rename(own, at)
    else:  # local renames overwrite, links don't
        try:
            os.link(own.toUri().getPath(), at.toUri().getPath())
            done = True
        except FileExistsError:
            done = False
    if files.exists(own):
        files.delete(own, False)
    return done


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new folder below ``parent`` for files needed only inside the ``with`` block, which removes it at its end."""
    path = f"{parent}/{uuid.uuid4().hex}"
    files, at = _files(spark, path)
    files.mkdirs(at)
    try:
        yield path
    finally:
        files.delete(at, True)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` (null is a value) the table at ``path`` doesn't
    hold yet, so that a second run adds nothing. ``keys`` are unique in ``rows``."""
    if path_kind(rows.sparkSession, path):
        held = rows.sparkSession.read.schema(rows.schema).parquet(path).select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        rows = rows.join(held, reduce(Column.__and__, same), "left_anti")
    rows.write.mode("append").parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one log or catalogue table in ``folder``."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files of one table.

    A table stored as ``<name>.parquet`` files directly in ``folder`` is read
    through a glob filter; a folder named ``<name>.parquet`` streams every
    file added to it.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if path_kind(spark, path) == "file":
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


# Topic records as columns of the order feed.
TOPIC_COLUMNS = {"partition": "msg_partition", "offset": "msg_offset", "timestamp": "msg_ts", "key": "msg_key", "value": "msg_value"}
# A topic is read from its start, and records that have expired there don't stop the reader.
TOPIC_OPTIONS = {"startingOffsets": "earliest", "failOnDataLoss": "false"}
FIXED_BY_SOURCE = ("kafka", "jdbc")  # formats that take no schema from the reader


def shaped(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the columns and types of the table ``name``; records of a topic become order feed rows."""
    if "msg_value" not in rows.columns and name == "order_feed":
        rows = rows.withColumnsRenamed(TOPIC_COLUMNS)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name]])


def _reader(reader, name: str, source: str, options: dict[str, str] | None):
    if source not in FIXED_BY_SOURCE:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.format(source).options(**(TOPIC_OPTIONS if source == "kafka" else {}) | (options or {}))


def read_source(spark: SparkSession, name: str, source: str, path: str | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of one log or catalogue table from any format that Spark knows,
    such as ``json``, ``orc``, ``jdbc`` or ``kafka``, with that format's options."""
    return shaped(_reader(spark.read, name, source, options).load(path), name)


def stream_source(spark: SparkSession, name: str, source: str, path: str | None = None,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Streaming read with the same formats, as far as they can be streamed."""
    return shaped(_reader(spark.readStream, name, source, options).load(path), name)
