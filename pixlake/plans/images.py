"""Image jobs over the drop-folder listing: decode, pixel transforms, quality, encoding, files and whole runs."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable
from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixlake.functions.paths import folder_of
from pixlake.functions.runs import sanitize_run_id_py
from pixlake.operators import captioning, embedding, tagging
from pixlake.operators.imaging import codecs, frames, kernels
from pixlake.operators.imaging.frames import PreprocessSteps
from pixlake.operators.schema import PREPROCESS_MANIFEST
from pixlake.plans.publish import publish_run
from pixlake.plans.runs import PIPELINE_VERSION, parse_run_conf_frame
from pixlake.sources import files, versioned
from pixlake.sources.tables import read_table, shared_work_dir

log = logging.getLogger(__name__)

# Scheduler run id of the whole-run job over a tables folder.
CURATION_RUN = "manual__curation"


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_files")


def decode_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate file decoded to 3-channel B, G, R pixels with its size, or an error row."""
    return frames.decode_images(_listing(spark, tables_dir))


def convert_colorspace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded image in RGB channel order."""
    out = frames.decode_images(_listing(spark, tables_dir), lambda img: kernels.convert_colorspace(img, "RGB")[0])
    return out.filter(F.col("status") == "ok").select("source_path", F.lit("RGB").alias("mode"), "n_channels", "data")


def _transformed(spark: SparkSession, tables_dir: str, step: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    return frames.decode_images(_listing(spark, tables_dir), step).select("source_path", "width", "height", "data")


def sharpen_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded image sharpened with a 3x3 unsharp mask; error rows keep NULL data."""
    return _transformed(spark, tables_dir, kernels.sharpen)


def resize_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded image resized to 512x512; error rows keep NULL data."""
    return _transformed(spark, tables_dir, lambda img: kernels.resize_lanczos(img, 512, 512))


def denoise_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded image denoised with colour non-local means."""
    return _transformed(spark, tables_dir, kernels.denoise)


def equalize_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded image with its lightness contrast equalised."""
    return _transformed(spark, tables_dir, kernels.equalize_contrast)


def normalize_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ok image as a standardised float vector."""
    return frames.normalize_pixels(_listing(spark, tables_dir))


def image_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sharpness score and blur verdict of every ok image."""
    return frames.image_quality(_listing(spark, tables_dir))


def image_quality_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sharpness score and blurry count per source folder."""
    return (
        frames.image_quality(_listing(spark, tables_dir))
        .groupBy(folder_of("source_path").alias("folder"))
        .agg(
            F.count("*").alias("n_images"),
            F.avg("score").alias("mean_score"),
            F.count_if(F.col("verdict") == "rejected_blurry").alias("n_blurry"),
        )
    )


def preprocess_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded image through denoise, sharpen, contrast, resize and RGB conversion in one pass."""
    out = frames.preprocess_images(_listing(spark, tables_dir), PreprocessSteps())
    return out.select("source_path", "status", "width", "height", "n_channels", "mode", "data")


def encode_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded image encoded as PNG; error rows get NULL bytes."""
    encoded = frames.each_image(_listing(spark, tables_dir), lambda _, img: (codecs.encode_image(img, "PNG", "BGR"),), "encoded binary")
    return encoded.select("source_path", F.lit("PNG").alias("format"), "encoded")


def write_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ok image encoded as PNG and saved under a fresh output folder, with the path it went to."""
    out_dir = shared_work_dir(spark, "processed-images")
    saved = frames.process_files(_listing(spark, tables_dir), frames.UNCHANGED, out_dir)
    # Save the record once: the file writes run in this one action, later reads use the table.
    record = posixpath.join(out_dir, "written_paths")
    saved.filter(F.col("status") == "ok").select("source_path", "processed_path").write.mode("overwrite").parquet(record)
    return spark.read.parquet(record)


def preprocess_collection_frame(
    spark: SparkSession,
    listing: DataFrame,
    run_id: str,
    out_dir: str,
    steps: PreprocessSteps = PreprocessSteps(),
    fmt: str = "PNG",
    pipeline_version: str = PIPELINE_VERSION,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Process every candidate file of a listing into ``out_dir`` and return its manifest (read back).

    Columns named in ``keep`` are carried from the listing into the manifest; ``run_id`` among them takes the argument's place.

    One Python pass per image decodes, transforms, encodes and writes the
    file on the executor, returning only its path, size and content hash.
    The manifest is written as Parquet under
    ``out_dir/manifest`` and read back, so the image work runs exactly once
    however many actions follow.
    """
    processed = frames.process_files(listing, steps, posixpath.join(out_dir, "images"), fmt, keep)
    ok = F.col("status") == "ok"
    run = F.col("run_id") if "run_id" in keep else F.lit(run_id)
    ident = F.sha2(F.concat_ws("/", run, F.col("source_path")), 256)
    uuid_like = F.concat_ws(
        "-", *[F.substring(ident, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    )
    manifest = processed.select(
        F.when(ok, uuid_like).alias("image_id"),
        "source_path",
        "processed_path",
        "original_width",
        "original_height",
        "processed_width",
        "processed_height",
        "file_size_bytes",
        "image_hash",
        run.alias("run_id"),
        F.lit(pipeline_version).alias("pipeline_version"),
        "status",
        "error",
        "processing_duration_ms",
        *(c for c in keep if c != "run_id"),
    )
    path = posixpath.join(out_dir, "manifest")
    versioned.write_manifest(manifest, path)
    kept = [f for f in listing.schema.fields if f.name in keep and f.name != "run_id"]
    return versioned.read_manifest(spark, path, StructType(PREPROCESS_MANIFEST.fields + kept))


def preprocess_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn every candidate file into a processed PNG plus a manifest row (ok or error)."""
    listing = _listing(spark, tables_dir)
    out = shared_work_dir(spark, "preprocess")
    return preprocess_collection_frame(spark, listing, sanitize_run_id_py(CURATION_RUN), out)


def run_curation(
    spark: SparkSession,
    listing: DataFrame,
    label_vocab: DataFrame,
    dag_run_id: str,
    run_time,
    out_root: str,
    caption_backend: str = captioning.MOCK_NAME,
    steps: PreprocessSteps = PreprocessSteps(),
    fmt: str = "PNG",
    tagger: str = tagging.MOCK_BACKEND,
    embedder: str = "clip",
    device: str | None = None,
) -> tuple[DataFrame, dict]:
    """One whole run: validate, preprocess, caption, tag, version and report.

    Returns the published rows of the run and a report with the input count,
    the status counts and the output location. Each stage's output is
    written and read back before the next stage, so every image is decoded,
    processed and captioned once. ``tagger`` ``clip`` tags with the image-text
    model ``embedder``; ``device`` is where the models run. Unknown names
    fail before any image is read.
    """
    captioning.get_backend(caption_backend, device)
    embedding.check_tagger(tagger)
    embedding.get_backend(embedder, device)
    n_inputs = files.validate_inputs(listing).collect()[0].n_images
    run_id = sanitize_run_id_py(dag_run_id)
    manifest = preprocess_collection_frame(spark, listing, run_id, posixpath.join(out_root, "processed", run_id), steps, fmt)
    captioned = captioning.caption_manifest(manifest, caption_backend, device)
    tagged = embedding.tag_images(captioned, label_vocab, tagger, embedder, device).withColumn("tagging_duration_ms", F.lit(0).cast("bigint"))
    tagged_path = posixpath.join(out_root, "processed", run_id, "tagged")
    tagged.write.mode("overwrite").parquet(tagged_path)
    tagged = spark.read.schema(tagged.schema).parquet(tagged_path)
    dataset, lineage = posixpath.join(out_root, "dataset"), posixpath.join(out_root, "lineage")
    settings = {
        "preprocessing": asdict(steps), "output_format": fmt, "captioning": {"backend": caption_backend, "device": device},
        "tagging": {"backend": tagger, "model": embedder if tagger == tagging.SEMANTIC_BACKEND else None},
    }
    published = publish_run(spark, tagged, run_id, run_time, dataset, lineage, tagged_path, settings, n_inputs)
    counts = versioned.read_lineage(spark, lineage).filter(F.col("run_id") == run_id).collect()
    report = {
        "run_id": run_id,
        "input_images": n_inputs,
        "total_images": counts[0].total_images if counts else 0,
        "ok_count": counts[0].ok_count if counts else 0,
        "error_count": counts[0].error_count if counts else 0,
        "output": dataset,
    }
    log.info("curation run finished: %s", report)
    return published, report


def run_triggered(
    spark: SparkSession, listing: DataFrame, label_vocab: DataFrame, dag_runs: DataFrame, run_key: int, out_root: str,
    steps: PreprocessSteps = PreprocessSteps(), **settings,
) -> tuple[DataFrame, dict]:
    """:func:`run_curation` for one scheduler run, with the input folder, caption model, device and size that it was triggered with.

    Further ``settings`` go to :func:`run_curation`. Overrides that are not JSON fail before any image is read.
    """
    trigger = dag_runs.filter(F.col("run_key") == run_key)
    run, logical_date = parse_run_conf_frame(trigger).first(), trigger.select("logical_date").first()
    if run is None or not run.conf_ok:
        raise ValueError(f"scheduler run {run_key} is unknown or its overrides are not JSON")
    target = None if run.target_width is None or run.target_height is None else (run.target_width, run.target_height)
    return run_curation(
        spark, files.scan_images(listing, run.raw_images_dir), label_vocab, run.run_id, logical_date[0], out_root,
        run.captioning_backend, replace(steps, target=target), device=run.device, **settings,
    )


def run_image_curation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain over the drop-folder listing as one run, with stand-in caption and tag backends."""
    listing = _listing(spark, tables_dir)
    run_time = listing.agg(F.max("arrival_time")).collect()[0][0]
    published, _report = run_curation(
        spark, listing, read_table(spark, tables_dir, "label_vocab"), CURATION_RUN, run_time,
        shared_work_dir(spark, "curation"),
    )
    return published.select(
        "source_path", "status", "error", "processed_width", "processed_height", "tags", "caption", "image_hash",
        "run_id",
    )
