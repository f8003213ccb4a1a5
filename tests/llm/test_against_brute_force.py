"""Passages, URL rules, preference pairs and derived records against plain versions of the same rules.

All texts, chats, pages and addresses here are made up for the tests.
"""

import random

from tarmac.llm.decontamination import EDITS, Q, find_passages
from tarmac.llm.preferences import format_preferences
from tarmac.llm.url_rules import UrlRule, judge_urls
from tarmac.llm.warc import derive_records, plain_text, serialize_records, title


def fewest_edits(passage, text):
    """Edits between a passage and the part of a text that is most like it."""
    row = [0] * (len(text) + 1)
    for i, own in enumerate(passage, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (own != other), last[j] + 1, row[-1] + 1))
    return min(row)


def edited(pick, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = pick.randrange(len(letters))
        letters[at : at + pick.randrange(2)] = pick.choice(["", "b", "ab"])[:1]
    return "".join(letters)


def test_passages_equal_brute_force(spark):
    pick = random.Random(4)
    # Few letters, so that passages repeat runs and resemble each other.
    text = lambda size: "".join(pick.choice("ab" if size % 2 else "abcdefgh") for _ in range(size))
    passages = [text(pick.randrange(8, 90)) for _ in range(25)] + ["ab" * 40, "-" * 60, "-" * 9]
    texts = [text(150) for _ in range(10)] + ["-" * 70, "ab" * 35, "-"]
    texts += [text(40) + edited(pick, pick.choice(passages), pick.randrange(12)) + text(30) for _ in range(40)]
    got = find_passages(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string"), spark.createDataFrame([*enumerate(passages)], "item_id int, text string"))
    fewest = {}
    for r in got.collect():
        assert fewest_edits(passages[r.item_id], texts[r.doc_id][r.start : r.end]) <= r.edits
        fewest[r.doc_id, r.item_id] = min(r.edits, fewest.get((r.doc_id, r.item_id), r.edits))
    expected = {}
    for d, doc in enumerate(texts):
        for i, passage in enumerate(passages):
            allowed = min(int(len(passage) * EDITS), (len(passage) - Q) // Q)
            if (edits := fewest_edits(passage, doc)) <= allowed:
                expected[d, i] = edits
    assert fewest == expected and len({*expected.values()}) > 3


def test_passages_in_long_repetitive_texts(spark):
    sentence = "the quick brown fox jumps over a lazy dog near the river bank "
    texts, passages = ["-" * 300_000, sentence * 5000], ["-" * 8, "-" * 100, sentence.strip(), " ".join(map(str, range(20_000)))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    got = find_passages(docs, spark.createDataFrame([*enumerate(passages)], "item_id int, text string")).collect()
    found = lambda d, i: sorted((r.start, r.end) for r in got if (r.doc_id, r.item_id) == (d, i))
    assert found(0, 0) == [(0, 300_000)] and len(found(0, 1)) == 1 and len(found(1, 2)) == 5000
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 0), (0, 1), (1, 2)}


def test_url_verdicts_equal_brute_force(spark):
    pick = random.Random(6)
    parts, paths = ["a", "b", "ab", "net"], ["/", "/a", "/a/", "/ab/b", ""]
    hosts = [".".join(pick.choices(parts, k=pick.randrange(1, 4))) for _ in range(60)]
    rules = {(h, p): pick.choice(["allow", "block"]) for h, p in zip(hosts[:20], pick.choices(paths[:3], k=20))}
    pages = [(i, h, p) for i, (h, p) in enumerate((h, p + pick.choice(["", "x", "/a"])) for h in hosts for p in paths if p)]
    table = spark.createDataFrame([(i, f"http://{h}{p}?q=/a") for i, h, p in pages], "i int, url string")
    got = {r.i: r for r in judge_urls(table, [UrlRule(h, p, v) for (h, p), v in rules.items()]).collect()}
    for i, host, path in pages:
        fit = [(h, p) for h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        best = max(map(len, map("".join, fit)), default=0)
        assert (got[i].host, got[i].path) == (host, path)
        assert (got[i].rule, got[i].verdict) in ({("".join(r), rules[r]) for r in fit if len("".join(r)) == best} or {(None, "allow")})


def test_common_turns_equal_brute_force(spark):
    pick = random.Random(8)
    turns = lambda: [(pick.choice("ua"), pick.choice("xy")) for _ in range(pick.randrange(6))]
    rows = [(i, (common := turns()) + turns(), common + turns()) for i in range(200)]
    turn = "array<struct<role:string,text:string>>"
    got = format_preferences(spark.createDataFrame(rows, f"id int, chosen {turn}, rejected {turn}"))
    for r in got.collect():
        _, chosen, rejected = rows[r.id]
        same = next((k for k, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))
        assert (r.prompt_turns, len(r.chosen), len(r.rejected)) == (same, 2 * (len(chosen) - same), 2 * (len(rejected) - same))


def test_text_of_malformed_pages():
    pages = ["<title>" * 100_000, "<" + " " * 500_000 + "x", ("<" + " " * 1000 + "/" + " " * 1000) * 200, "<!--" * 100_000, "<script>" + "</script " * 50_000]
    assert [title(p) for p in pages] == [""] * 5 and [len(plain_text(p)) for p in pages] == [0, 3, 799, 0, 0]
    assert plain_text(f"&#{'9' * 6000};&#{'0' * 6000}65; < p>b") == "�A\nb"


def test_records_carry_the_headers_of_their_source(spark):
    block = "HTTP/1.1 200 OK\r\nServer: one\r\n two\r\nX-A: $1\r\n\r\nhi"
    responses = spark.createDataFrame([("<urn:uuid:1>", "http://a/", "2024-01-01T00:00:00Z", block)], "record_id string, target_uri string, date string, block string")
    records = {r.record.split("\r\n")[1]: r.record for r in serialize_records(derive_records(responses)).collect()}
    assert set(records) == {"WARC-Type: metadata", "WARC-Type: conversion"}
    for record in records.values():
        assert "\r\nWARC-Refers-To-Target-URI: http://a/\r\nWARC-Refers-To-Date: 2024-01-01T00:00:00Z\r\n" in record
    assert "\r\nsourceStatus: HTTP/1.1 200 OK\r\nsourceHeader-Server: one\r\n two\r\nsourceHeader-X-A: $1\r\n" in records["WARC-Type: metadata"]
