import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from tradelens.session import run_folder, shared_root
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
first = shared_root(spark)
second = shared_root(spark)
folder = run_folder(spark, "probe")
print(first == second, folder.startswith(first), spark.sparkContext.getCheckpointDir() is not None)
"""


def test_local_session_without_a_checkpoint_folder_gets_a_stable_one(tmp_path):
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path), PYTHONPATH=str(ROOT))
    out = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True,
                         timeout=300, env=env, cwd=str(tmp_path))
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.split()[-3:] == ["True", "True", "True"]


def test_configured_checkpoint_folder_is_the_shared_root(spark):
    from tradelens.session import run_folder, shared_root
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert run_folder(spark, "a") != run_folder(spark, "a")
