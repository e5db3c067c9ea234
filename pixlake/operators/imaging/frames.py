"""Image operators over listings of files: every job decodes an image once and works on its pixels in one Python step.

Pixels are arrays of height x width x 3 bytes in B, G, R order. Error rows carry NULL sizes and data.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixlake.functions.paths import is_candidate
from pixlake.operators.imaging import codecs, kernels, stored

UNREADABLE = "unreadable"

#: Bytes of results that a task gathers before it hands them to Spark.
BATCH_BYTES = 32 << 20

def each_image(listing: DataFrame, fn: Callable[..., tuple], fields: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``fn`` to the name, the pixels and the columns ``keep`` of every candidate file of a listing.

    Gives ``source_path, status, error``, the kept columns and ``fields`` (column definitions), whose values ``fn`` returns as
    a tuple. Files that are not a complete PNG, BMP, JPEG or TIFF become rows with error ``unreadable`` and NULL fields.
    Results leave the worker in batches of about ``BATCH_BYTES``, whatever the number of rows that came in.
    """
    pixels = stored.pixels(listing.filter(is_candidate("path")), keep)
    kept = [f for f in pixels.schema if f.name in keep]
    schema = StructType([*StructType.fromDDL("source_path string, status string, error string"), *kept, *StructType.fromDDL(fields)])
    nothing = (None,) * len(StructType.fromDDL(fields))

    # Values stay Python objects: pandas would turn whole numbers beside a NULL into floats.
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for source, *own, height, width, channels, data in batch.astype(object).itertuples(index=False, name=None):
                own = [None if pd.isna(v) else v for v in own]
                if data is None:
                    rows.append((source, "error", UNREADABLE, *own, *nothing))
                    continue
                values = fn(source, stored.three_channels(data, int(height), int(width), int(channels)), *own)
                rows.append((source, "ok", None, *own, *values))
                size += sum(memoryview(v).nbytes for v in values if isinstance(v, (bytes, np.ndarray)))
                if size > BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=schema.names, dtype=object)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=schema.names, dtype=object)

    return pixels.mapInPandas(run, schema)


def _channels(img: np.ndarray) -> int:
    return 1 if img.ndim == 2 else img.shape[2]


def decode_images(listing: DataFrame, step: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Pixels of every candidate file, after ``step`` if one is given; see :func:`each_image`."""

    def pixels(_source: str, img: np.ndarray) -> tuple:
        img = step(img) if step else img
        return img.shape[1], img.shape[0], _channels(img), img.tobytes()

    return each_image(listing, pixels, "width int, height int, n_channels int, data binary")


def normalize_pixels(listing: DataFrame) -> DataFrame:
    """Per-channel standardised float vector (R, G, B within each pixel) of every readable image of a listing."""
    values = each_image(listing, lambda _, img: (kernels.normalize(img),), "values array<float>")
    return values.filter(F.col("status") == "ok").select("source_path", "values")


def image_quality(listing: DataFrame) -> DataFrame:
    """Laplacian-variance sharpness, score and verdict of every readable image of a listing."""
    scored = each_image(listing, lambda _, img: (float(kernels.laplacian_variance(img)),), "lap_var double")
    return scored.filter(F.col("status") == "ok").select(
        "source_path",
        "lap_var",
        F.least(F.col("lap_var") / F.lit(kernels.QUALITY_SCALE), F.lit(1.0)).alias("score"),
        F.when(F.col("lap_var") < kernels.BLURRY_BELOW, F.lit("rejected_blurry"))
        .when(F.col("lap_var") > kernels.SHARP_ABOVE, F.lit("skip_sharpen"))
        .otherwise(F.lit("ok"))
        .alias("verdict"),
    )


#: Bytes of a source's name that go into its processed file's name.
STEM_BYTES = 180


def processed_name(source_path: str, fmt: str) -> str:
    """``<stem>_<hash>_processed.<ext>``; the short hash of the whole source path keeps equal stems apart."""
    name = source_path.rsplit("/", 1)[-1]
    stem = name.rsplit(".", 1)[0] if "." in name.lstrip(".") else name
    tag = hashlib.sha256(source_path.encode("utf-8")).hexdigest()[:10]
    # File systems take names of 255 bytes; the hash keeps shortened names apart.
    stem = stem.encode("utf-8")[:STEM_BYTES].decode("utf-8", "ignore")
    return f"{stem}_{tag}_processed.{codecs.extension_for(fmt)}"


class _Saver:
    """Writes processed files under one folder: temporary name first, then an atomic rename."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")
        self.fs, base = stored.filesystem(out_dir)
        self.base = base.rstrip("/")
        self.fs.create_dir(self.base, recursive=True)

    def save(self, source_path: str, fmt: str, data: bytes) -> str:
        name = processed_name(source_path, fmt)
        tmp = f"{self.base}/.{name}.{hashlib.md5(str(time.time_ns()).encode()).hexdigest()[:8]}.tmp"
        with self.fs.open_output_stream(tmp) as stream:
            stream.write(data)
        self.fs.move(tmp, f"{self.base}/{name}")
        return f"{self.out_dir}/{name}"


@lru_cache(maxsize=4)
def _saver(out_dir: str) -> _Saver:
    return _Saver(out_dir)


@dataclass(frozen=True)
class PreprocessSteps:
    """Which transforms run, in the fixed order denoise, sharpen, contrast, resize, colour conversion.

    ``sharpen`` may also be ``"auto"``: an image already sharp enough (Laplacian
    variance above the quality threshold) is not sharpened again.
    """

    denoise: bool = True
    sharpen: bool | str = True
    contrast: bool = True
    target: tuple[int, int] | None = (512, 512)
    color_mode: str = "RGB"

    def apply(self, img: np.ndarray) -> tuple[np.ndarray, str]:
        if self.denoise:
            img = kernels.denoise(img)
        if self.sharpen == "auto":
            if kernels.laplacian_variance(img) <= kernels.SHARP_ABOVE:
                img = kernels.sharpen(img)
        elif self.sharpen:
            img = kernels.sharpen(img)
        if self.contrast:
            img = kernels.equalize_contrast(img)
        if self.target is not None:
            img = kernels.resize_lanczos(img, self.target[0], self.target[1])
        return kernels.convert_colorspace(img, self.color_mode)


#: Decodes only, so that files are saved as they came.
UNCHANGED = PreprocessSteps(denoise=False, sharpen=False, contrast=False, target=None, color_mode="BGR")


def preprocess_images(listing: DataFrame, steps: PreprocessSteps = PreprocessSteps()) -> DataFrame:
    """All enabled transforms of every candidate file in one pass; ``mode`` is the channel layout of ``data``."""

    def run(_source: str, img: np.ndarray) -> tuple:
        img, mode = steps.apply(img)
        return img.shape[1], img.shape[0], _channels(img), mode, img.tobytes()

    return each_image(listing, run, "width int, height int, n_channels int, mode string, data binary")


_PROCESSED = (
    "original_width int, original_height int, processed_width int, processed_height int, processed_path string, "
    "file_size_bytes bigint, image_hash string, processing_duration_ms bigint"
)


#: Columns of a listing that give a file its own target size; NULL keeps the decoded size.
TARGET_COLUMNS = ("target_width", "target_height")


def process_files(
    listing: DataFrame, steps: PreprocessSteps, out_dir: str, fmt: str = "PNG", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Transform, encode and save every candidate file in one pass per image.

    Gives ``source_path, status, error``, the columns named in ``keep`` and those of :data:`_PROCESSED`. Encoded
    bytes never leave the Python worker: the file is written there and only its path, size and SHA-256 come back.
    If ``keep`` ends with :data:`TARGET_COLUMNS`, they take the place of the target size in ``steps``.
    """
    fmt = fmt.upper()
    codecs.extension_for(fmt)
    sized = keep[-2:] == TARGET_COLUMNS

    def save(source: str, img: np.ndarray, *own) -> tuple:
        began = time.perf_counter()
        target = (None if None in own[-2:] else (int(own[-2]), int(own[-1]))) if sized else steps.target
        done, mode = replace(steps, target=target).apply(img)
        data = codecs.encode_image(done, fmt, "RGB" if mode == "RGB" else "BGR")
        path = _saver(out_dir).save(source, fmt, data)
        elapsed = int((time.perf_counter() - began) * 1000)
        return (img.shape[1], img.shape[0], done.shape[1], done.shape[0], path, len(data), hashlib.sha256(data).hexdigest(), elapsed)

    return each_image(listing, save, _PROCESSED, keep)
