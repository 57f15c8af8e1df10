"""Whole jobs on headerless CSV exports, with ids as decimal text and chosen notifications."""

import csv
import os
import subprocess
import sys

from cohortcast.operators import cleaning
from cohortcast.plans.targeting import run_chosen_targeting
from cohortcast.sources.raw import read_inputs, read_stream, read_table, table_path

LAUNCHER = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "run_cohortcast.py")

# Made up for the tests: a user id that CSV has to quote.
ODD_USER = ' a,"b"\r\nc '

# Everybody's most played artist is 10, so each cohort gets it however the users are grouped.
TABLES = {
    "plays": [(user, "1772409600", "s1", "20260302") for user in ("u1", "u1", "u2", "u3", "u4", ODD_USER)]
    + [("u1", "", "s2", ""), ("", "1", "s1", ""), ("u5", "1", "s1", "")],
    "song_artists": [("s1", "10.0"), ("s2", "20")],
    "notification_artists": [("9563.0", " 10"), ("9673.0", "20"), ("9700.0", "10"), ("bad", "10")],
    "notification_clicks": [("9563.0", ODD_USER, "20260302"), ("9563", "u1", ""), (" 9563", "u1", ""), ("9563.0", "stranger", ""),
                            ("9673.0", "u2", ""), ("9563.5", "u3", ""), ("9700.0", "u4", ""), ("9700.0", "u5", "")],
}


def write_exports(folder):
    for name, rows in TABLES.items():
        path = table_path(folder, name, "csv")
        os.makedirs(path)
        # Two files each, as a large export has many.
        for number, part in enumerate((rows[::2], rows[1::2])):
            with open(os.path.join(path, f"part-{number}.csv"), "w", newline="", encoding="utf-8") as file:
                csv.writer(file, lineterminator="\n").writerows(part)
    return folder


def test_text_comes_back_unchanged(spark, scratch):
    texts = ["", None, " lead", "trail ", "\t", '"', '\\"', "\\", "a,b", "x\ny", "x\r\ny", "\r", "NaN", "é 設"]
    path = os.path.join(scratch, "links.csv")
    with open(path, "w", newline="", encoding="utf-8") as file:
        for text in texts:
            file.write("," if text is None else f'"{text.replace(chr(34), chr(34) * 2)}",')
            file.write("7\n")
    rows = read_table(spark, path, "song_artists", "csv").collect()
    assert [tuple(row) for row in rows] == [(text, "7") for text in texts]


def test_notification_ids_are_read_in_cleaning(spark, scratch):
    raw = read_inputs(spark, write_exports(scratch), "csv")
    clicks = cleaning.clean_notification_clicks(raw.notification_clicks)
    assert clicks.schema["notification_id"].dataType.simpleString() == "bigint"
    assert sorted(r.notification_id for r in clicks.collect()) == [9563] * 4 + [9673, 9700, 9700]
    rejected = cleaning.quarantine("notification_clicks", raw.notification_clicks).collect()
    assert [(r.key_text, r.value_text, r.reason) for r in rejected] == [("9563.5", "u3", "invalid")]
    links = cleaning.quarantine("notification_artists", raw.notification_artists).collect()
    assert [(r.key_text, r.value_text, r.reason) for r in links] == [("bad", "10", "invalid")]
    assert read_stream(spark, table_path(scratch, "notification_clicks", "csv"), "notification_clicks",
                       fmt="csv").schema["notification_id"].dataType.simpleString() == "bigint"


def test_the_launcher_reads_csv(scratch):
    exports, out = write_exports(os.path.join(scratch, "in")), os.path.join(scratch, "out")
    done = subprocess.run([sys.executable, LAUNCHER, "targeting-chosen", exports, out, "--format", "csv", "--notifications",
                           "9563,9700", "--k", "2", "--rank", "2"], cwd="/", capture_output=True, text=True, timeout=600,
                          env={**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"})
    assert done.returncode == 0, done.stderr[-3000:]
    folders = os.listdir(os.path.join(out, "audiences", "csv"))
    assert sorted(name for name in folders if "=" in name) == ["notification_id=9563", "notification_id=9700"]
