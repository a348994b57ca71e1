"""The command line runs a job end to end in its own process."""

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq

from vulnscope.plans.correlation import correlate_segment


def test_correlate_command_writes_the_matches(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "matches")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "vulnscope", "--master", "local[2]", "correlate",
                           "--tables", tiny, "--mode", "segment", "--out", out],
                          cwd=root, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert pq.read_table(out).num_rows == correlate_segment(spark, tiny).count()
