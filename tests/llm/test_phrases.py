"""Mined phrases against counting every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from skylag.llm.phrases import collocations

SCHEMA = "lang string, text string, phrase int"


def plain_collocations(rows, min_count, most, percent):
    pieces, result = defaultdict(list), []
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        pieces[lang or "und"] += [re.findall("[^ \t]+", p) for p in re.split("[.,;:!?\n\v\f\r]", lowered)]
    for lang, found in pieces.items():
        f, total = Counter(), sum(map(len, found))
        for p in found:
            f.update(tuple(p[i:j]) for i in range(len(p)) for j in range(i + 1, min(len(p), i + 5) + 1))
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in often.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                longer[part] = max(longer[part], a)
        scored = []
        for p, a in often.items():
            if 100 * longer[p] < percent * a:
                score, k = min((1000 * a * total // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, p.decode(), -a, left, right, total, -score))
    return sorted(result)


def made_up():
    draw = random.Random(4)
    words = ["The", "the", "ÉTÉ", "été", "a", "b", "c", "d", "x\x01", "x", "new york", "a\tb", "a.b", "so, then", "\n", "rare"]
    texts = [" ".join(draw.choices(words, [9, 9, 3, 3, 5, 5, 5, 5, 2, 2, 6, 2, 2, 3, 2, 0.1], k=draw.randint(0, 60))) for _ in range(300)]
    rows = [(draw.choice(["en", "de", None, "und"]), t) for t in texts]
    return rows + [("en", None), ("en", ""), (None, ". .\n"), ("fr", "only once")] + [("en", "one two three four five six seven")] * 50


@pytest.mark.parametrize("options", [{}, {"group": 20}, {"per_language": 5, "contained_percent": 60}])
def test_phrases_equal_plain_counts(spark, options):
    rows = made_up()
    found = collocations(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(5), min_count=8, **options).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 8, options.get("per_language", 2000), options.get("contained_percent", 100))
    assert len(found) > 10


def test_scores_beyond_64_bits(spark):
    """The product behind the score passes 64 bits long before the score does."""
    row = spark.sql("SELECT (1000BD * CAST(900000000000001 AS decimal(16, 0)) * CAST(9000000000000007 AS decimal(16, 0))) div (CAST(900000000000003 AS decimal(19, 0)) * CAST(900000000000011 AS decimal(19, 0))) AS s").first()
    assert row["s"] == 1000 * 900000000000001 * 9000000000000007 // (900000000000003 * 900000000000011)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
