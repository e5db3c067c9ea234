"""An expired history keeps its current state, an export stands alone, and reports on reruns count every rerun."""

import hashlib
import json
import os

import pytest

from oracle import assert_same
from pixlake.operators import dedup
from pixlake.plans import exports, history, retention, withdrawal
from pixlake.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_results_match_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert assert_same(history.explain_output_changes(spark, folder), history.EXPLAIN_OUTPUT_CHANGES_SQL, folder)
    assert assert_same(retention.expire_history(spark, folder), retention.EXPIRE_HISTORY_SQL, folder)
    package = exports.export_dataset(spark, folder)
    # The odd tables hold rows that tie in all of these columns and differ in others; either may be exported.
    columns = ["image_hash", "timestamp", "run_id", "source_path", "image_id", "stored_path"] if tables == "odd" else package.columns
    assert assert_same(package.select(*columns), f"SELECT {', '.join(columns)} FROM ({exports.EXPORT_DATASET_SQL})", folder)


def _files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(os.path.join(root, "dataset_rows")) for f in names if f.startswith("part-")}


def test_expiring_keeps_the_current_state(spark, sf_mid, scratch_dir):
    rows = read_table(spark, sf_mid, "dataset_rows")
    withdrawal.write_store(rows, scratch_dir, "dataset_rows")

    def state():
        stored = withdrawal.read_store(spark, scratch_dir, "dataset_rows").select(rows.columns)
        current = dedup.dedup_across_runs(stored).drop("n_versions")
        return sorted(map(str, current.collect())), sorted(map(str, dedup.latest_per_source(stored).select("source_path", "run_id", "image_hash", "timestamp").collect())), stored.count()

    before, files = state(), _files(scratch_dir)
    log = retention.expire(spark, scratch_dir, 30).collect()
    removed = sum(r.n_removed for r in log)
    after = state()
    assert removed > 0
    assert after == (*before[:2], before[2] - removed)
    kept = {r.run_id for r in log if not r.n_removed}
    assert all(f in _files(scratch_dir) for f in files if f.split(f"{withdrawal.PART}=")[1].split("/")[0] in kept)
    left = withdrawal.read_store(spark, scratch_dir, "dataset_rows").select(rows.columns)
    assert left.exceptAll(rows).count() == 0
    files = _files(scratch_dir)
    again = retention.expire(spark, scratch_dir, 30).collect()
    assert sum(r.n_removed for r in again) == 0
    assert {r.run_id for r in again} == {r.run_id for r in log if not r.dropped}
    assert _files(scratch_dir) == files


def test_a_package_stands_alone(spark, sf_small, scratch_dir):
    tables = read_table(spark, sf_small, "dataset_rows"), read_table(spark, sf_small, "processed_files")
    packages = []
    for _ in range(2):
        rows = exports.export(*tables, scratch_dir).collect()
        folder = exports.current_package(scratch_dir)
        images = {}
        for name in os.listdir(os.path.join(folder, "images")):
            if not name.startswith("."):
                with open(os.path.join(folder, "images", name), "rb") as file:
                    images[name] = hashlib.sha256(file.read()).hexdigest()
        assert all(name.split(".")[0] == digest for name, digest in images.items())
        assert sorted(images.values()) == sorted(r.image_hash for r in rows if r.stored_path)
        described = [json.loads(r.value) for r in spark.read.text(os.path.join(folder, "metadata_json")).collect()]
        assert sorted(r["image_hash"] for r in described) == sorted(r.image_hash for r in rows)
        assert set(described[0]) == {*exports.METADATA, "stored_path"}
        packages.append((folder, images, sorted(map(str, rows))))
    assert packages[0][0] != packages[1][0]
    assert packages[0][1:] == packages[1][1:]


def test_empty_tables(spark, sf_small, scratch_dir):
    rows, files = (read_table(spark, sf_small, name).limit(0) for name in ("dataset_rows", "processed_files"))
    assert exports.export(rows, files, scratch_dir).count() == 0
    assert retention.expired_versions(rows).count() == 0
