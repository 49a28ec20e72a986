"""The shared folder in sessions with and without the setting, each in its own process."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from vinoscope.session import materialize, run_dir, shared_dir
builder = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
if len(sys.argv) > 1:
    builder = builder.config("spark.checkpoint.dir", sys.argv[1])
spark = builder.getOrCreate()
assert materialize(spark.range(5)).count() == 5
assert shared_dir(spark) == shared_dir(spark)
spark.range(3).write.parquet(run_dir(spark, "made"))
print("FOLDER", shared_dir(spark))
"""


@pytest.mark.parametrize("setting", [True, False])
def test_checkpoints_work_with_and_without_the_setting(tmp_path, setting):
    args = [str(tmp_path)] if setting else []
    env = os.environ | {"PYTHONPATH": ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")}
    out = subprocess.run([sys.executable, "-c", SCRIPT, *args], env=env, capture_output=True, text=True, timeout=120)
    assert out.returncode == 0, out.stderr[-2000:]
    if setting:
        assert f"FOLDER {tmp_path}" in out.stdout
