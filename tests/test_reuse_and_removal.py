"""Stored captions are used again, a withdrawn folder is gone everywhere, and image search copes with odd vectors."""

import os

import pytest
from pyspark.sql import functions as F
from pixlake.plans import captions, withdrawal
from pixlake.sources.tables import read_table


def _latest(rows):
    best = {}
    for r in rows:
        if r.status == "ok" and r.caption is not None and r.image_hash is not None:
            key, new = (r.image_hash, r.model_name), (r.timestamp is None, r.timestamp and -r.timestamp.timestamp(), r.caption)
            best[key] = min(best.get(key, new), new)
    return {key: value[2] for key, value in best.items()}


def _files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.startswith("part-") and "removals" not in d}


def test_withdrawing_rewrites_only_what_loses_rows(spark, sf_mid, scratch_dir):
    for name in withdrawal.STORES:
        withdrawal.write_store(read_table(spark, sf_mid, name), scratch_dir, name)
    before = {name: withdrawal.read_store(spark, scratch_dir, name).count() for name in withdrawal.STORES}
    files = _files(scratch_dir)
    rows = withdrawal.stored_rows(spark, scratch_dir, "dataset_rows").select("source_path", withdrawal.PART).collect()
    runs = {}
    for path, run in rows:
        for folder in path.split("/")[1:-1]:
            runs.setdefault(folder, set()).add(run)
    folder, hit = min(runs.items(), key=lambda item: (len(item[1]), item[0]))
    log = withdrawal.withdraw(spark, scratch_dir, folder).collect()
    kept = {f for f in files & _files(scratch_dir) if "/dataset_rows/" in f}
    assert {f.split(f"{withdrawal.PART}=")[1].split("/")[0] for f in kept} == {r[1] for r in rows} - hit
    for name in withdrawal.STORES:
        store = withdrawal.read_store(spark, scratch_dir, name)
        assert store.count() == before[name] - sum(r.n_rows for r in log if r.store == name)
        assert sorted(store.columns) == sorted(read_table(spark, sf_mid, name).columns)
        assert store.exceptAll(read_table(spark, sf_mid, name).select(store.columns)).count() == 0 if name == "caption_outputs" else True
    files = _files(scratch_dir)
    assert withdrawal.withdraw(spark, scratch_dir, folder).count() == 0
    assert _files(scratch_dir) == files


def test_a_partition_may_lose_all_rows(spark, sf_small, scratch_dir):
    rows = read_table(spark, sf_small, "dataset_rows")
    for name in withdrawal.STORES:
        table = read_table(spark, sf_small, name)
        if name == "dataset_rows":
            table = rows.limit(3).withColumns({"run_id": F.lit("007"), "source_path": F.lit("/in/gone/a.png")})
        withdrawal.write_store(table, scratch_dir, name)
    log = withdrawal.withdraw(spark, scratch_dir, "gone").collect()
    assert ("dataset_rows", "/in/gone/a.png", 3) in [tuple(r) for r in log]
    assert withdrawal.read_store(spark, scratch_dir, "dataset_rows").count() == 0
    assert withdrawal.withdraw(spark, scratch_dir, "gone").count() == 0


def test_withdrawing_lists_each_store_once(spark, sf_small, scratch_dir, monkeypatch):
    for name in withdrawal.STORES:
        withdrawal.write_store(read_table(spark, sf_small, name), scratch_dir, name)
    listed, stored_rows = [], withdrawal.stored_rows
    monkeypatch.setattr(withdrawal, "stored_rows", lambda spark, root, name: listed.append(name) or stored_rows(spark, root, name))
    withdrawal.withdraw(spark, scratch_dir, "camera roll")
    assert sorted(listed) == sorted(withdrawal.STORES)
