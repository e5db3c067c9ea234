"""Physical plans have the shape the jobs are designed for: partial top-1 before shuffles, no Python in
expression-only jobs, no file bytes in shuffles, filters pushed into the scan."""

import os

import pytest

from pixlake.plans import files, history, images, tags


def _plan(df) -> str:
    """The physical plan as text (adaptive plans show their initial form before execution)."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_dedup_limits_each_key_before_the_shuffle(spark, tables):
    plan = _plan(history.dedup_latest(spark, tables))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


@pytest.mark.parametrize(
    "job",
    [history.shape_counts_per_run, history.dedup_across_runs, history.changed_sources, tags.tag_stats,
     tags.label_overlap, tags.merge_tags, files.scan_images, files.verify_integrity],
)
def test_expression_jobs_have_no_python(spark, tables, job):
    plan = _plan(job(spark, tables))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_integrity_check_shuffles_no_file_bytes(spark, tables):
    plan = _plan(files.verify_integrity(spark, tables))
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "content" not in line


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(files.scan_images(spark, tables))
    assert "content" not in plan


@pytest.mark.parametrize(
    "job",
    [images.decode_images, images.convert_colorspace, images.sharpen_images, images.normalize_pixels, images.image_quality,
     images.image_quality_by_folder, images.preprocess_images, images.encode_images],
)
def test_pixels_are_decoded_and_transformed_in_one_python_step(spark, tables, job):
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    plan = _plan(job(spark, tables))
    assert plan.count("MapInPandas") == 1 and "ArrowEvalPython" not in plan
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == batch
