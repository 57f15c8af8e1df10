"""A small set of raw exports that holds the edges of the targeting rules.

All ids are made up for the tests. The CSV texts are headerless, as the
service exports them.
"""

PLAYS = """u1,1,s1,20240101
u1,2,s1,20240101
u1,,s1,
u2,4,s1,20240101
u2,5,s2,20240101
u3,6,s3,20240101
u4,7,s2,20240101
u5,8,s2,20240101
u6,9,s3,20240101
u6,10,s3,20240101
u7,11,s9,20240101
u8,12,s4,20240101
,13,s1,20240101
u1,14,,20240101
"""

SONG_ARTISTS = """s1,10
s2,10
s2,20
s3,30
s4,40.0
s9,abc
"""

NOTIFICATION_ARTISTS = """100,10
200,30
300,10
300,30
400,40
500,20
600,NaN
"""

NOTIFICATION_CLICKS = """100,u1,20240102
100,u3,20240102
100,u9,20240102
200,u6,20240102
200,u6,20240103
300,u4,
500,u2,20240102
abc,u1,20240102
"""

COHORTS = [("u1", 0), ("u2", 0), ("u3", 0), ("u4", 1), ("u5", 1), ("u6", 2), ("u7", 3), ("u8", 4)]


def write_exports(folder: str) -> dict[str, str]:
    """Write the four tables as headerless CSV files; return their paths."""
    import os
    paths = {}
    for name, text in [("plays", PLAYS), ("song_artists", SONG_ARTISTS),
                       ("notification_artists", NOTIFICATION_ARTISTS),
                       ("notification_clicks", NOTIFICATION_CLICKS)]:
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w") as f:
            f.write(text)
        paths[name] = path
    return paths
