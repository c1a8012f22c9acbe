"""Loader parsers, service-log parsing and member/rating maintenance."""

import pytest
from pyspark.sql import functions as F

from reelrank.functions.hashing import java_string_hash
from reelrank.functions.text import java_split
from reelrank.plans import loader, members


def _java_hash(s: str) -> int:
    h = 0
    b = s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = (h * 31 + int.from_bytes(b[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_java_hash_matches_brute_force(spark):
    names = ["Aa", "BB", "", "a\U0001F600b", "héllo", "x" * 300, "éè"]
    df = spark.createDataFrame([(n,) for n in names], "s string").select("s", java_string_hash(F.col("s")).alias("h"))
    assert {r.s: r.h for r in df.collect()} == {n: _java_hash(n) for n in names}


def test_java_split_rules(spark):
    cases = {"a,b": ["a", "b"], "": [""], ",": [], ",,": [], "a,,b,,": ["a", "", "b"], ",a,": ["", "a"], " x , y": [" x ", " y"]}
    df = spark.createDataFrame([(k,) for k in cases], "g string").select("g", java_split(F.col("g"), ",").alias("p"))
    assert {r.g: r.p for r in df.collect()} == cases


def test_add_genre_preferences_brute_force(spark, folder):
    import os

    import pandas as pd

    def jsplit(g):
        if "," not in g:
            return [g]
        parts = g.split(",")
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    mem = pd.read_parquet(os.path.join(folder, "members.parquet"))
    req = pd.read_parquet(os.path.join(folder, "member_requests.parquet")).sort_values(["ts_ms", "request_id"])
    table = {r.username: [r.uid, bool(r.is_new), r.ts, list(r.pref_genres)] for r in mem.itertuples()}
    for r in req.itertuples():
        if r.kind == "register" and r.username not in table:
            table[r.username] = [_java_hash(r.username), True, r.ts_ms // 1000, []]
    for r in req.itertuples():
        if r.kind == "prefs" and r.genres is not None and r.username in table:
            table[r.username][3] += jsplit(r.genres)
            table[r.username][1] = False
    got = {r.username: [r.uid, r.is_new, r.ts, list(r.pref_genres)] for r in members.add_genre_preferences(spark, folder).collect()}
    assert got == table


def test_load_catalog_counts(spark, folder):
    import os

    import pandas as pd

    got = {r.file: (r.lines, r.accepted, r.rejected) for r in loader.load_catalog(spark, folder).collect()}
    lines = pd.read_parquet(os.path.join(folder, "loader_lines.parquet"))
    for file, job in (("movies", loader.read_movie_file), ("ratings", loader.read_rating_file), ("tags", loader.read_tag_file)):
        n = int((lines.file == file).sum())
        acc = job(spark, folder).count()
        assert got[file] == (n, acc, n - acc)


def test_delete_rows_job(spark, folder):
    rows = {r.table_name: (r.rows_before, r.rows_after) for r in members.delete_rows(spark, folder).collect()}
    assert set(rows) == {"members", "film_ratings", "film_tags", "films"}
    assert all(after <= before for before, after in rows.values())
