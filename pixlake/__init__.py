"""pixlake: image-dataset curation as Spark DataFrame jobs.

The package turns a drop folder of image files into a captioned, tagged,
deduplicated and versioned Parquet dataset with one lineage record per run,
and offers the queries a data team runs over that history.

Layout:

* ``functions``  -- column expressions (paths, run ids, timestamps, tags, JSON).
* ``sources``    -- scans, readers and writers (drop folder, manifests,
  versioned dataset, lineage, processed image files).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks (schema,
  dedup, captioning, tagging, pixel transforms, statistics).
* ``plans``      -- whole jobs that read a folder of tables and compose the
  operators; every job takes ``(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming jobs for incremental ingest.

No module creates or stops a SparkSession: callers own the session.
"""

__version__ = "0.1.0"
