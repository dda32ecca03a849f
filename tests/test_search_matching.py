"""Search answers from the substring index against a brute-force scan (made-up rows)."""

from __future__ import annotations

from skylag.operators import requests
from skylag.schema import AIRPORT_SEARCH_SCHEMA, FLIGHT_SCHEMA

CITIES = [("AAA", "Ángel Falls, QX"), ("AAB", "Portland, QM"), ("ABC", None), ("ABC", "Port - Side, XA"),
          ("XYZ", "São Luís, QZ"), ("PDX", "portland, QM")]
TERMS = ["", "a", "A", "ab", "aab - p", "port", "PORT", " - ", "%", "_", "ángel", "ÁNGEL", "s, q", "zzz",
         "o luís, qz", None, "x", "abc - port - side, xa", "abc - port - side, xa!"]


def _brute(k=10):
    entries = sorted({(a, c) for a, c in CITIES}, key=lambda e: (e[0], "" if e[1] is None else "\0" + e[1]))
    out = []
    for sid, term in enumerate(TERMS):
        if term is None:
            continue
        hits = [e for e in entries if term.lower() in (e[0] if e[1] is None else f"{e[0]} - {e[1]}").lower()]
        for rank, (a, c) in enumerate(hits[:k], start=1):
            out.append((sid, rank, a, c))
    return out


def test_index_matches_brute_force(spark):
    flights = spark.createDataFrame(
        [(2020, 1, 1, "X", "X", a, c, "BBB", "0600-0659", 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, False, False)
         for a, c in CITIES], FLIGHT_SCHEMA)
    searches = spark.createDataFrame([(i, 1, None, "origem", t) for i, t in enumerate(TERMS)], AIRPORT_SEARCH_SCHEMA)
    got = [(r.search_id, r.match_rank, r.airport, r.origin_city)
           for r in requests.airport_search_answers(searches, flights).collect()]
    assert got == _brute()
