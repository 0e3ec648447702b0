"""Folders of many small named files: listing, reading and writing them with Spark tasks.

Spark's own file sources leave out empty files and choose the names of files that
they write. These functions see every file and write each one under its given
name. Paths can be local ones or URIs that ``pyarrow.fs`` knows; on a cluster all
machines have to see them. Folders are named by their path below the root.
"""

from __future__ import annotations

import uuid
from datetime import timezone

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.session import local_path, run_folder

ENTRIES = "folder string, file_name string, is_folder boolean, size long, written_at timestamp"
#: Bytes of file contents that a task hands over together.
BATCH_BYTES = 16 << 20


def open_root(root: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a root, and the root's path in it."""
    return pafs.FileSystem.from_uri(local_path(root).rstrip("/") or "/")


def _path(*parts: str) -> str:
    return "/".join(part for part in parts if part)


def _entries(root: str):
    """Lists the folders whose names a task receives."""
    def listed(batches):
        files, base = open_root(root)
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                found = files.get_file_info(pafs.FileSelector(_path(base, folder), allow_not_found=True))
                for begin in range(0, len(found), 50_000):
                    part = found[begin:begin + 50_000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([folder] * len(part)), pa.array([i.base_name for i in part]),
                        pa.array([i.type == pafs.FileType.Directory for i in part]), pa.array([i.size for i in part], pa.int64()),
                        pa.array([i.mtime and i.mtime.astimezone(timezone.utc) for i in part], pa.timestamp("us", "UTC"))],
                        names=["folder", "file_name", "is_folder", "size", "written_at"])
    return listed


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` with its ``folder``, ``file_name``, ``size`` and ``written_at``; none if it does not exist.

    Folders are listed level by level, each by one task. Only their names come to
    the driver.
    """
    listing, folders, level = run_folder(spark, "listing"), [""], 0
    while folders:
        names = spark.createDataFrame([(f,) for f in folders], "folder string").repartition(len(folders))
        names.mapInArrow(_entries(root), ENTRIES).write.parquet(f"{listing}/level={level}")
        inner = spark.read.schema(ENTRIES).parquet(f"{listing}/level={level}").filter("is_folder")
        folders = [_path(r.folder, r.file_name) for r in inner.select("folder", "file_name").collect()]
        level += 1
    return spark.read.schema(f"{ENTRIES}, level int").parquet(listing).filter("not is_folder").drop("is_folder", "level")


def with_bodies(files: DataFrame, root: str) -> DataFrame:
    """Listed files with their content as ``body``; a file that is gone by now has a null ``body``."""
    def read(batches):
        system, base = open_root(root)
        for batch in batches:
            begin, bodies, size = 0, [], 0
            for folder, name in zip(batch.column("folder").to_pylist(), batch.column("file_name").to_pylist()):
                try:
                    with system.open_input_stream(_path(base, folder, name)) as stream:
                        bodies.append(stream.read())
                except FileNotFoundError:
                    bodies.append(None)
                size += len(bodies[-1] or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(begin, len(bodies)).columns, pa.array(bodies, pa.binary())], names=[*batch.schema.names, "content"])
                    begin, bodies, size = begin + len(bodies), [], 0
            if bodies:
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(begin).columns, pa.array(bodies, pa.binary())], names=[*batch.schema.names, "content"])

    plain = files.select("folder", "file_name", "size", "written_at")
    # Names are dealt out evenly, so that a folder with most of the files is read by all tasks.
    return plain.repartition("folder", "file_name").mapInArrow(
        read, "folder string, file_name string, size long, written_at timestamp, content binary").select(
        "folder", "file_name", "size", "written_at", F.col("content").cast("string").alias("body"))


def write_files(files: DataFrame, root: str) -> int:
    """Write each row's ``body`` as the file ``file_name`` in ``folder`` below ``root``; returns the number of files.

    A file appears under its name once it is whole: it is written into a folder
    beside the root and then moved, so neither a reader nor a lost task ever leaves
    half a file. A file of that name is replaced. Null bodies make empty files.
    """
    draft = f".{uuid.uuid4().hex}.partial"

    def written(batches):
        system, base = open_root(root)
        # Tasks that share a folder for their drafts would wait for each other at every file.
        drafts, made = f"{base.rpartition('/')[0]}/{draft}/{uuid.uuid4().hex}", set()
        system.create_dir(drafts)
        for batch in batches:
            for folder, name, body in zip(*(batch.column(c).to_pylist() for c in ("folder", "file_name", "body"))):
                place = _path(base, folder)
                if place not in made:
                    system.create_dir(place)
                    made.add(place)
                whole = f"{drafts}/draft"
                with system.open_output_stream(whole) as stream:
                    stream.write((body or "").encode())
                system.move(whole, f"{place}/{name}")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    total = files.select("folder", "file_name", "body").mapInArrow(written, "n long").agg(F.sum("n")).first()[0]
    system, base = open_root(root)
    system.create_dir(base)
    if total:
        system.delete_dir(f"{base.rpartition('/')[0]}/{draft}")  # made above; holds what lost tasks left
    return total or 0
