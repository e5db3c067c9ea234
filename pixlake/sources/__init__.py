"""Scans, readers and writers: drop folder, manifests, versioned dataset, lineage, image files."""

from pixlake.sources.tables import read_table, shared_work_dir, table_path

__all__ = ["read_table", "shared_work_dir", "table_path"]
