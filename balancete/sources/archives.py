"""Unpacking delivered zip archives into one row per member.

Archives that come as rows are unpacked whole, each in one task. For archives on
storage, tasks first read their directories (at the end of each file) and
then each member by its place, so no task holds a whole archive. A damaged
archive yields a status row instead of members and never fails the job.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.workspace import arrow_filesystem, ship_package, stored

MEMBER_SCHEMA = "path string, member string, length long, content binary, error string"


def _unpack(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    members = [(info.filename, zf.read(info)) for info in zf.infolist()]
            except Exception as exc:  # any damage: skip the archive, keep the reason
                rows.append((path, None, None, None, f"{type(exc).__name__}: {exc}"))
                continue
            rows.extend((path, name, len(data), data, None) for name, data in members)
        if rows:
            yield pd.DataFrame(rows, columns=["path", "member", "length", "content", "error"])


def zip_files(files: DataFrame) -> DataFrame:
    """Delivered files whose path ends in '.zip' in any case."""
    return files.where(F.lower("path").endswith(".zip")).select("path", "content")


def unpack_archives(files: DataFrame) -> DataFrame:
    """Members of every archive, plus one error row per unreadable archive.

    Columns: path, member, length, content, error (NULL for members).
    """
    ship_package(files.sparkSession)
    return zip_files(files).mapInPandas(_unpack, MEMBER_SCHEMA)


def _open(uri: str) -> zipfile.ZipFile:
    filesystem, path = arrow_filesystem(uri)
    return zipfile.ZipFile(filesystem.open_input_file(path))


def _directory(batches):
    """Each archive's members with their place in its directory, or why it cannot be read."""
    for pdf in batches:
        rows = []
        for path, uri in zip(pdf["path"], pdf["uri"]):
            try:
                with _open(uri) as zf:
                    rows.extend((path, uri, place, info.filename, None) for place, info in enumerate(zf.infolist()))
            except Exception as exc:
                rows.append((path, uri, None, None, f"{type(exc).__name__}: {exc}"))
        listed = pd.DataFrame(rows, columns=["path", "uri", "place", "member", "error"])
        yield listed.astype({"place": "Int32"})


def _members_at(batches):
    for pdf in batches:
        for path, uri, place, member, error in pdf.itertuples(index=False):
            data = None
            if error is None:
                try:
                    with _open(uri) as zf:
                        data = zf.read(zf.infolist()[int(place)])
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
            size = None if data is None else len(data)
            yield pd.DataFrame([(path, member if data is not None else None, size, data, error)], columns=["path", "member", "length", "content", "error"])


def unpack_stored_archives(files: DataFrame) -> DataFrame:
    """As :func:`unpack_archives`, for archives that lie at ``uri``: a task holds one member at a time.

    An archive with a member that cannot be read gives no other members either.
    """
    ship_package(files.sparkSession)
    zips = files.where(F.lower("path").endswith(".zip")).select("path", "uri")
    listed = stored(zips.mapInPandas(_directory, "path string, uri string, place int, member string, error string"), "archive-directories")
    read = stored(listed.repartition("path", "place").mapInPandas(_members_at, MEMBER_SCHEMA), "archive-members")
    damaged = read.where(F.col("error").isNotNull()).groupBy("path").agg(F.min("error").alias("error"))
    whole = read.join(damaged.select("path"), "path", "left_anti")
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("member", "string"), ("length", "long"), ("content", "binary"))]
    return whole.select("path", "member", "length", "content", "error").union(damaged.select("path", *nothing, "error"))


def members(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("error").isNull()).select("path", "member", "length", "content")


def unreadable(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("error").isNotNull()).select("path", F.col("error").alias("motivo"))
