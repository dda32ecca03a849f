"""Line windows, SimHash groups and benchmark hits against brute force on made-up texts."""

import random
import re

import pytest

from skylag.llm import decontamination, line_dedup, near_duplicates

WORDS = "the of and tion ening erest whouan thly bleing stan éa ß x1".split()


def made_up(seed, words, line=9):
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + (draw.choice([". ", ".\n", "\n\n"]) if k % line == line - 1 else " ") for k in range(words))


def test_later_windows_are_cut(docs_of):
    shared = made_up(1, 60)
    rows = [(1, made_up(2, 40) + shared), (2, shared + made_up(3, 40)), (3, made_up(4, 50)), (4, None), (5, ""), (6, "A. A. A. A. A."), (7, "mark\x1ein text. " + shared), (None, shared)]
    menu = "".join(f"Dish {k}.\n" for k in range(12))
    rows += [(8, menu), (9, "Today.\n" + menu + "Enjoy.\n"), (10, "Dish 1.\nDish 2.\nDish 3.\nOther.\n")]
    end, first, want = re.compile(r"(?:(?<=\n)|(?<=[.!?] ))(?!\n)"), set(), {}
    for doc_id, text in rows:
        lines, covered = end.split(text or ""), set()
        for k in range(len(lines) - 2):
            window = tuple(x.strip(" ") for x in lines[k : k + 3])
            covered |= {k, k + 1, k + 2} if window in first else set()
            first.add(window)
        for k in sorted(covered):
            if k - 1 not in covered:
                end_of = next(j for j in range(k, len(lines) + 1) if j not in covered)
                if sum(map(len, lines[k:end_of])) < line_dedup.MIN_CHARS:
                    covered -= set(range(k, end_of))
        want[doc_id] = ("".join(x for k, x in enumerate(lines) if k not in covered) if covered else text, len(covered))
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.remove_repeated_lines(docs_of(rows)).collect()}
    assert got == want
    assert want[2][1] and not want[3][1]
    assert want[9] == ("Today.\nEnjoy.\n", 12) and not want[10][1]


def test_columns_of_any_name_stay(docs_of):
    text = made_up(1, 60)
    docs = docs_of([(1, text), (2, text), (3, None)]).selectExpr("doc_id", "text", "source AS ranges", "doc_id AS lines", "source AS doc", "doc_id AS text_hash", "7 AS removed_lines")
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "ranges", "lines", "doc", "text_hash", "removed_lines"]
    assert sorted((r["doc_id"], r["text"], r["ranges"], r["lines"], r["doc"], r["text_hash"]) for r in found.collect()) == [
        (1, text, "x", 1, "x", 1), (2, "", "x", 2, "x", 2), (3, None, "x", 3, "x", 3)]


def test_common_windows_are_found_too(docs_of, monkeypatch):
    monkeypatch.setattr(line_dedup, "MOST_COMMON", 20)  # of 20 windows, those that occur more than once count as common
    text = made_up(1, 60)
    rows = [(i, text) for i in range(9)] + [(20 + i, made_up(20 + i % 3, 60)) for i in range(6)]
    found = {r["doc_id"]: r["removed_lines"] > 0 for r in line_dedup.remove_repeated_lines(docs_of(rows)).collect()}
    assert found == {i: i not in (0, 20, 21, 22) for i, _ in rows}


@pytest.mark.parametrize("compared", [256, 1])
def test_groups_match_all_pairs(docs_of, compared):
    base = made_up(5, 400).split(" ")
    rows = [(i, " ".join(base[:i] + ["other"] + base[i + 1 :])) for i in range(1, 60)]
    rows += [(100 + i, made_up(i, 80)) for i in range(20)] + [(200, None), (201, ""), (202, "\t\n"), (7, rows[0][1]), (None, "one")]
    prints = [(i, near_duplicates.fingerprint((t or "").encode(), 3)) for i, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if ((prints[a][1] ^ prints[b][1]) & (2**64 - 1)).bit_count() <= 2:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    want = sorted((str(i), str(min((j for (j, _), h in zip(rows, group) if h == g and j is not None), default=None))) for (i, _), g in zip(rows, group))
    found = near_duplicates.near_duplicate_groups(docs_of(rows), compared=compared).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in found) == want


def test_one_document_of_each_group_stays(docs_of):
    text = made_up(6, 100)
    rows = [(3, text), (1, text), (1, text), (2, made_up(7, 100)), (2, made_up(8, 100)), (None, "alone")]
    kept = near_duplicates.keep_one_of_each(docs_of(rows))
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["1", "2", "2", "None"]


def brute_hits(text, items, size):
    words = decontamination.words_of(text)
    inside, found = set(), set()
    for item_id, item in items:
        own = decontamination.words_of(item)
        for k in range(max(1, len(own) - size + 1) if own else 0):
            window = own[k : k + size]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    inside |= set(range(at, at + len(window)))
                    found |= {item_id} - {None}
    return len(words), inside, found


@pytest.mark.parametrize("pass_chars", [10**6, 300])
def test_hits_match_brute_force(spark, docs_of, pass_chars):
    draw = random.Random(9)
    items = [(i, made_up(i, n)) for i, n in enumerate((12, 30, 4, 25))] + [(4, None), (5, "..."), (None, made_up(40, 12)), (0, made_up(41, 11))]
    texts = [made_up(50 + i, 30) + draw.choice([t for _, t in items if t]).upper() + made_up(80 + i, 200) for i in range(12)]
    texts += [None, "", "the", items[1][1], items[1][1] * 20, made_up(99, 3000)]
    docs, benchmark = docs_of(enumerate(texts)), spark.createDataFrame(items, "item_id long, text string")
    marked = decontamination.mark_benchmark_text(docs, benchmark, pass_chars=pass_chars)
    for r in marked.collect():
        n, inside, found = brute_hits(texts[r["doc_id"]], items, 10)
        assert (r["n_words"], set(r["items"])) == (n, found)
        assert {k for s in r["spans"] for k in range(s["from"], s["to"])} == inside
    for r in decontamination.remove_marked_text(marked).collect():
        text = texts[r["doc_id"]]
        _, inside, _ = brute_hits(text, items, 10)
        assert decontamination.words_of(r["text"]) == [w for k, w in enumerate(decontamination.words_of(text)) if k not in inside]


def test_empty_tables(spark, docs_of):
    none, some = docs_of([]), docs_of([(1, made_up(1, 50))])
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r["spans"] for r in decontamination.mark_benchmark_text(some, benchmark).collect()] == [[]]
