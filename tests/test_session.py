import json
import os
import subprocess
import sys
from functools import partial
from pathlib import Path
from threading import Barrier

from tracklake.session import run_in_parallel

# Each task of the "greedy" view attempts a single 1.5 GB allocation on a 1 GB heap.
OUT_OF_MEMORY_SCRIPT = """
import json, sys
from tracklake.plans.user_playlists import try_definitions
from tracklake.session import build_session
from tracklake.sources.tables import read_tables

data_dir, shared = sys.argv[1:]
spark = build_session({"spark.driver.memory": "1g", "spark.checkpoint.dir": shared})
view = "SELECT library_id, itunes_id, {} AS row_number FROM track".format
huge = "length(repeat(repeat('x', 15), int(100000000 + length % 2)))"
texts = [("greedy", view(huge)), ("good", view("bpm"))]
definitions = spark.createDataFrame(texts, "view_name string, sql_text string")
views = try_definitions(read_tables(spark, data_dir), definitions)
print(json.dumps({view.name: [view.status, view.error] for view in views}))
"""


def test_parallel_jobs_inherit_local_properties_but_do_not_share_them(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=60)

    def run_job(name):
        sc.setLocalProperty("test.own", name)
        barrier.wait()
        return sc.getLocalProperty("test.inherited"), sc.getLocalProperty("test.own")

    sc.setLocalProperty("test.inherited", "parent")
    try:
        results = run_in_parallel(spark, *(partial(run_job, name) for name in "abc"))
    finally:
        sc.setLocalProperty("test.inherited", None)
    assert results == [("parent", name) for name in "abc"]


def test_local_session_survives_view_that_exhausts_heap(tmp_path, data_dir):
    process = subprocess.run(
        [sys.executable, "-c", OUT_OF_MEMORY_SCRIPT, data_dir, tmp_path / "shared"],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": str(Path(__file__).resolve().parents[1])},
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert process.returncode == 0, process.stderr[-2000:]
    outcomes = json.loads(process.stdout.splitlines()[-1])
    assert outcomes == {"greedy": ["invalid", "Java heap space"], "good": ["ok", None]}
