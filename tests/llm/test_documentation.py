"""Test that the package's README example runs, even when the package is not installed on the executors."""

from __future__ import annotations

import os
import re
import subprocess
import sys
from pathlib import Path

import riskloom.llm

PACKAGE_DIR = Path(riskloom.llm.__file__).parent


def test_readme_example_runs_with_package_on_driver_only(table_sets, tmp_path):
    [example] = re.findall(
        r"```python\n(.*?)```",
        (PACKAGE_DIR / "README.md").read_text(encoding="utf-8"),
        re.DOTALL,
    )
    script = f"import sys; sys.path.append({str(PACKAGE_DIR.parents[1])!r})\n{example}"
    submit_args = "--conf spark.sql.shuffle.partitions=2 pyspark-shell"
    env = {**os.environ, "PYTHONPATH": "", "PYSPARK_SUBMIT_ARGS": submit_args}
    command = [sys.executable, "-c", script.replace('"data', f'"{table_sets["small"]}')]
    stdout = subprocess.check_output(command, cwd=tmp_path, env=env, text=True)
    assert (
        "repeated_words" in stdout and len(list(tmp_path.glob("shards/shard=*"))) == 8
    )
