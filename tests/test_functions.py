import datetime
from cohortcast.functions.ids import parse_id


def test_artist_id_parsing(spark):
    cases = [("2510", 2510), ("2510.0", 2510), (" 2510 ", 2510), ("\t2510\n", 2510), ("2510.", 2510),
             ("-7", -7), ("+7", 7), ("007", 7), ("9223372036854775807", 9223372036854775807),
             ("9223372036854775808", None), ("2510.5", None), ("NaN", None), ("unknown", None),
             ("", None), ("   ", None), ("1e3", 1000), ("-2.51E+3", -2510), ("15e-1", None), ("1e-30", None), ("1e30", None), ("0e5", 0), ("25 10", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = dict((r["t"], r["v"]) for r in df.select("t", parse_id("t").alias("v")).collect())
    for text, want in cases:
        assert got[text] == want, text
