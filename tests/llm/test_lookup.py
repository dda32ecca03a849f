"""Vector search and URL filters against brute force on made-up rows."""

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylag.llm import url_filters, vector_search


@pytest.mark.parametrize("shard_rows", [16384, 150])
def test_top_k_matches_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 20)
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(0, 0.3, 6).astype(np.float32).tolist()) for i in range(700)]
    rows[100:300] = [(i, rows[100][1]) for i in range(100, 300)]
    odd = [(1000, None), (1001, [1.0, None]), (1050, [math.nan] * 6), (1002, [math.inf]), (1100, [0.5]), (1003, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = {i: np.floor(256 * np.pad(np.array(v, float), (0, 6 - len(v)))) for i, v in rows + odd[4:]}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        scored = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored)]
    got = vector_search.top_k(vectors, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("size", [3000.0, 2.0**20])
def test_large_scores_and_repeated_ids(spark, size):
    draw = np.random.default_rng(2)
    rows = [(i % 180, draw.uniform(-size, size, 64).tolist()) for i in range(300)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 170).collect()
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    (query,) = (v for i, v in whole if i == 170)
    scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in whole if i != 170)[:5]
    assert sorted(map(tuple, found)) == [(170, rank + 1, i, -s) for rank, (s, i) in enumerate(scored)]
    own = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 3).collect()
    assert own and all(r["vec_id"] != 3 for r in own)


def test_no_vectors(spark):
    assert vector_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_captures_meet_the_list_of_their_day(spark):
    draw, day = random.Random(4), lambda n: datetime.datetime(2024, 1, 1) + datetime.timedelta(days=n)
    entries = ["a.com", "x.a.com/p", "b.org/p/q/", "c.net", "com"]
    changes = [(e, draw.random() < 0.6, day(draw.randrange(60))) for e in entries for _ in range(6)] + [(None, True, day(1)), ("c.net", True, None), ("", True, day(1))]
    urls = ["http://x.A.com/p/1?q=/b", "https://a.com:80", "//b.org/p/q#x", "http://b.org/p", "https://u@www.c.net/", "http://ac.net", "no url", None, "", "http://" + "a." * 2000 + "com/" + "p/" * 2000]
    captures = [(i, u, day(n) if n >= 0 else None) for i, (u, n) in enumerate((u, n) for u in urls for n in range(-1, 62, 3))]
    got = url_filters.filter_captures(spark.createDataFrame(captures, "page_id int, url string, fetched_at timestamp"), spark.createDataFrame(changes, "entry string, listed boolean, changed_at timestamp"))

    def covers(entry, url):
        if not url or "//" not in url:
            return False
        host, _, path = url.lower().split("//", 1)[1].split("?")[0].split("#")[0].partition("/")
        host = host.split("@")[-1].split(":")[0]
        domain, _, below = entry.strip("/").partition("/")
        return (host == domain or host.endswith("." + domain)) and (not below or (path + "/").startswith(below + "/"))

    def active(entry, at):
        known = [(t, listed) for e, listed, t in changes if e == entry and t is not None and at is not None and t <= at]
        return bool(known) and max(known)[1]

    for r in got.collect():
        want = sorted(e.rstrip("/") for e in entries if covers(e, r["url"]) and active(e, r["fetched_at"]))
        assert (r["entries"], r["blocked"]) == (want, bool(want)), r
