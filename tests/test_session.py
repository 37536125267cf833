"""The shared working folder of a session that names none."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
from tradeflow.session import create_session, materialize, shared_dir, stage
spark = create_session("local[1]", "tradeflow-no-folder")
assert not spark.conf.get("spark.checkpoint.dir", None)
first = shared_dir(spark)
assert first == shared_dir(spark)
assert stage(spark.range(3), "numbers").count() == materialize(spark.range(3)).count() == 3
print("folder:", first)
"""


def test_local_session_without_a_folder_gets_its_own(tmp_path):
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    env.pop("PYSPARK_GATEWAY_PORT", None)
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "folder: file:" in done.stdout
