"""Running a report as a script writes its result and exits cleanly."""

import os
import subprocess
import sys
from pathlib import Path

from tests.conftest import tables_dir

ROOT = Path(__file__).resolve().parent.parent


def _run(out, *extra):
    return subprocess.run(
        [sys.executable, "-m", "transitlens", "severity_index", tables_dir("sf0.001"), str(out), "--cores", "2",
         *extra],
        cwd=ROOT, env=dict(os.environ), capture_output=True, text=True, timeout=600,
    )


def test_script_writes_report_and_replaces_only_when_asked(spark, tmp_path):
    out = tmp_path / "severity_index"
    result = _run(out)
    assert result.returncode == 0, result.stderr[-2000:]
    assert _run(out).returncode != 0
    assert _run(out, "--replace").returncode == 0
    rows = spark.read.parquet(str(out)).collect()
    assert len(rows) == spark.read.parquet(os.path.join(tables_dir("sf0.001"), "feed_polls.parquet")).count()
