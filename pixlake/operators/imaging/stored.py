"""Pixels of stored image bytes, decoded by Spark's image source.

The source reads files only, so the bytes of a listing are written to the cluster's shared folder first. A file's name holds
the row's other columns, so they and the pixels stay together without a join.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixlake.functions.paths import strip_file_scheme
from pixlake.sources.files import candidate_glob
from pixlake.sources.tables import shared_work_dir

#: First and last bytes of complete files in hex: PNG, JPEG, BMP and the two byte orders of TIFF. Decoders may fill up a file
#: that lacks its end.
SIGNATURES = (("89504E470D0A1A0A", "49454E44AE426082"), ("FFD8FF", "FFD9"), ("424D", ""), ("49492A00", ""), ("4D4D002A", ""))
#: Hex digits in one part of a file name; longer names go over several folders.
NAME_PART = 200
#: Files that one task decodes, and their bytes, about.
TASK_FILES = 500
TASK_BYTES = 32 << 20


def filesystem(folder: str):
    """pyarrow's file system of a folder, and the folder's path in it."""
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))


def write_files(files: DataFrame, folder: str) -> None:
    """Write the ``content`` of each row to the file ``name`` under ``folder``. A repeated task writes the same files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(folder)
        for batch in batches:
            for name, content in zip(batch.column("name").to_pylist(), batch.column("content"), strict=True):
                target = posixpath.join(base, name)
                fs.create_dir(posixpath.dirname(target), recursive=True)
                with fs.open_output_stream(target) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch([pa.array([len(batch)])], ["n"])

    files.select("name", "content").mapInArrow(run, "n long").agg(F.sum("n")).collect()


def maybe_complete(content: str) -> Column:
    """Whether bytes begin and end like a complete PNG, BMP, JPEG or TIFF. NULL gives false."""
    # Some writers fill a file up with zero bytes.
    head, tail = F.hex(F.substring(content, 1, 8)), F.regexp_replace(F.hex(F.substring(content, -1024, 1024)), "(00)+$", "")
    # A BMP gives its size in bytes 3 to 6, the lowest first.
    size = F.conv(F.concat(*(F.hex(F.substring(content, i, 1)) for i in (6, 5, 4, 3))), 16, 10).cast("long")
    known = F.greatest(*(head.startswith(start) & tail.endswith(end) for start, end in SIGNATURES))
    return F.coalesce(known & (~head.startswith("424D") | (F.octet_length(content) >= size)), F.lit(False))


def _write(rows: DataFrame, folder: str) -> tuple[int, int]:
    """Write each ``content`` to a file whose name holds ``row``; gives their number and bytes. A repeated task writes the same names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(folder)
        part, n = f"{base}/p{TaskContext.get().partitionId()}", 0
        fs.create_dir(part, recursive=True)
        for batch in batches:
            for row, content in zip(batch.column("row").to_pylist(), batch.column("content"), strict=True):
                name = row.encode().hex()
                parts = [name[i : i + NAME_PART] for i in range(0, len(name), NAME_PART)]
                target = posixpath.join(part, f"r{n}-{parts[0]}", *parts[1:])
                if len(parts) > 1:
                    fs.create_dir(posixpath.dirname(target), recursive=True)
                with fs.open_output_stream(target) as stream:
                    stream.write(content.as_buffer())
                n += 1
            yield pa.record_batch([pa.array([len(batch)]), pa.array([batch.column("content").nbytes])], ["n", "size"])

    fs, base = filesystem(folder)
    fs.create_dir(base, recursive=True)
    n, size = rows.mapInArrow(run, "n long, size long").agg(F.sum("n"), F.sum("size")).first()
    return n or 0, size or 0


def _read(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    reader = spark.read.format("image").option("dropInvalid", "false").option("recursiveFileLookup", "true")
    return reader.options(**options).load(folder)


def _pixels() -> list[Column]:
    ok = F.col("image.height") >= 0
    return [F.when(ok, F.col(f"image.{c}")).alias(c) for c in ("height", "width", "nChannels", "data")]


def pixels(listing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``source_path, height, width, nChannels, data`` of every row of a listing (path, content), NULL if it can't be decoded.

    The format comes from the bytes, not from the name. Repeated rows each keep their own row. Columns named in ``keep``, which
    should be short, follow the path.
    """
    spark = listing.sparkSession
    rows = listing.select(strip_file_scheme("path").alias("source_path"), *keep, "content")
    kept = rows.drop("content")
    folder = shared_work_dir(spark, "image-bytes")
    json = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    n, size = _write(rows.filter(maybe_complete("content")).select(F.to_json(F.struct(*kept.columns), json).alias("row"), "content"), folder)
    name = F.regexp_extract(F.col("image.origin"), r"/p\d+/r\d+-([0-9a-f/]+)$", 1)
    row = F.from_json(F.decode(F.unhex(F.replace(name, F.lit("/"))), "UTF-8"), kept.schema, json)
    # The source gives a task a few dozen files, however small they are, and starting a task takes longer than decoding them.
    tasks = max(4 * spark.sparkContext.defaultParallelism, n // TASK_FILES, size // TASK_BYTES)
    decoded = _read(spark, folder).coalesce(tasks).select(row.alias("row"), *_pixels()).select("row.*", "height", "width", "nChannels", "data")
    return decoded.unionByName(rows.filter(~maybe_complete("content")).drop("content"), allowMissingColumns=True)


def folder_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`pixels` of the image files in a live folder tree, read where they are.

    File sources skip names that begin with ``_`` or ``.``. A JPEG that was cut short may come with grey parts.
    """
    # The source reports URL-encoded origins such as file:///a%20b.png; '+' is literal in them.
    origin = F.url_decode(F.replace(F.col("image.origin"), F.lit("+"), F.lit("%2B")))
    path = strip_file_scheme(F.regexp_replace(origin, r"^file://(?=/)", "file:"))
    return _read(spark, folder, pathGlobFilter=candidate_glob()).select(path.alias("source_path"), *_pixels())


def three_channels(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Pixels as a height x width x 3 array in B, G, R order: grey is repeated, alpha dropped."""
    img = np.frombuffer(data, np.uint8).reshape(height, width, channels)
    return np.repeat(img, 3, axis=2) if channels == 1 else np.ascontiguousarray(img[..., :3])
