"""The command line runs whole jobs over a folder of exports."""

import os
import subprocess
import sys

from cohortcast.__main__ import main


def test_targeting_from_the_command_line(spark, data_root, scratch):
    out = os.path.join(scratch, "out")
    top = main(["targeting", os.path.join(data_root, "sf0.001"), out, "--k", "4", "--rank", "3"])
    rows = top.collect()
    assert 0 < len(rows) <= 5
    assert [r["ctr_pct"] for r in rows] == sorted((r["ctr_pct"] for r in rows), reverse=True)
    for part in ("cohorts", "assignments", "top_ctr", "top_ctr_csv", "audiences"):
        assert os.path.isdir(os.path.join(out, part)), part


def test_ingest_from_the_command_line(spark, data_root, scratch):
    counts = main(["ingest", os.path.join(data_root, "odd"), os.path.join(scratch, "out")])
    assert {r["table_name"] for r in counts.collect()} == {
        "plays", "song_artists", "notification_artists", "notification_clicks"}


def test_the_launcher_starts(data_root):
    launcher = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "run_cohortcast.py")
    done = subprocess.run([sys.executable, launcher, "--help"], cwd="/", capture_output=True, text=True, timeout=60)
    assert done.returncode == 0 and "targeting" in done.stdout
