"""Inputs that look almost right: JSON with text around it, long names and folders with a common start."""

import numpy as np

from pixlake.functions.tags import parse_tags, valid_json_object
from pixlake.operators.components import star_components
from pixlake.operators.imaging import frames
from pixlake.plans.runs import parse_run_conf_frame


def test_json_must_be_the_whole_text(spark):
    texts = ['["a"]', '["a"]]', '["a"] x', "['a']", '["a"],"w":1', "[]", None, "{}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_tags("t").alias("v"), valid_json_object("t").alias("o")).collect()
    assert {r.t for r in rows if r.v is not None} == {'["a"]', "[]"}
    assert {r.t for r in rows if r.o} == {"{}"}


def test_long_names_fit_and_differ():
    names = {frames.processed_name(f"/in/{folder}/{'é' * 120}.png", "PNG") for folder in "ab"}
    assert len(names) == 2 and all(len(n.encode()) < 230 for n in names)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(130)] + [(500, 500), (600, 601)], "a long, b long")
    got = {r.node: r.component for r in star_components(edges).collect()}
    assert got == {**dict.fromkeys(range(131), 0), 500: 500, 600: 600, 601: 600}


def test_trigger_overrides_must_be_json_as_a_whole(spark):
    # Overrides made up for the test.
    confs = ['{"device": "gpu"}', '{"device": "gpu"} x', "[]", "", None]
    runs = spark.createDataFrame([(i, f"r{i}", c) for i, c in enumerate(confs)], "run_key int, dag_run_id string, conf string")
    got = [(r.device, r.conf_ok) for r in parse_run_conf_frame(runs).orderBy("run_key").collect()]
    assert got == [("gpu", True), ("cpu", False), ("cpu", True), ("cpu", False), ("cpu", True)]
