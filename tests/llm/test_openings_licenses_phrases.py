"""Conversation openings, license notices and collocations against plain-Python versions. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import pytest

from sessionstream.llm import collocations as phrases
from sessionstream.llm.collocations import collocations
from sessionstream.llm.license_scan import scan_licenses
from sessionstream.llm.list_ranking import sums_to_end
from sessionstream.llm.ordered import looked_up, numbered
from sessionstream.llm.prefix_trie import prefix_trie
from sessionstream.llm.samples import labelled_sample

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_places_go_on_from_block_to_block(spark):
    """One key has most rows, so its rows lie in several blocks."""
    rows = [("hot", i % 70, i) for i in range(300)] + [("cold", None, 1), ("cold", 2, 2), (None, 1, 3)]
    df = spark.createDataFrame(rows, "key string, at long, id long").repartition(5)
    got = {(r.key, r.id): (r.place, r.places) for r in numbered(df, "key", "at", "id").collect()}
    hot = sorted((at, i) for key, at, i in rows if key == "hot")
    assert [got["hot", i] for _, i in hot] == [(n, 300) for n in range(1, 301)]
    assert (got["cold", 1], got["cold", 2]) == ((1, 2), (2, 2))
    assert (None, 3) not in got


def test_lookup_keeps_rows_without_match(spark):
    rows = spark.createDataFrame([("a", i) for i in range(2000)] + [("b", 1), ("c", 2)], "k string, i long")
    found = looked_up(rows, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long"), ["k"])
    assert Counter((r.k, r.v) for r in found.collect()) == {("a", 1): 2000, ("b", 2): 1, ("c", None): 1}


def test_sums_along_lists_that_jump_between_chunks(spark):
    order = random.Random(1).sample(range(400), 400)
    lists = [order[:250], order[250:399], order[399:]]
    rows = [(i, after, i % 7) for one in lists for i, after in zip(one, [*one[1:], None], strict=True)]
    got = {r.id: r.v for r in sums_to_end(spark.createDataFrame(rows, "id long, next long, v long"), ["v"], chunk=30).collect()}
    assert got == {i: sum(x % 7 for x in one[n:]) for one in lists for n, i in enumerate(one)}


def trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows[min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest] += 1
    return rows


def test_openings_equal_a_tree_built_in_memory(spark):
    draw = random.Random(2)
    conversations = {i: [(draw.choice("ua"), draw.choice(["", "é", "yes"])) for _ in range(draw.randint(0, 5))] for i in range(-5, 120)}
    conversations[500] = [("u", str(i)) for i in range(1500)]  # one very deep branch
    conversations |= {i: [("u", "hello")] for i in range(600, 900)}  # one very common opening
    rows = [(i, n, r or None, t or None, "x") for i, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    df = spark.createDataFrame([*rows, (None, 1, "u", "lost", "x")], "conv_id long, turn long, role string, text string, size string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert Counter(map(tuple, prefix_trie(df.repartition(4), ids).collect())) == trie_rows(conversations)
    assert prefix_trie(df.limit(0)).count() == 0


def test_null_and_repeated_turns_come_in_a_fixed_order(spark):
    rows = [(1, 2, "u", "b"), (1, None, "u", "a"), (1, 2, "u", "b"), (2, 0, "u", "a"), (2, 1, "u", "b"), (2, 1, "u", "b")]
    got = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert Counter(map(tuple, got.collect())) == trie_rows({1: [("u", "a"), ("u", "b"), ("u", "b")], 2: [("u", "a"), ("u", "b"), ("u", "b")]})


def test_license_places_and_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated documentation files, to deal in the program without restriction"
    texts = [
        ("MIT License. mit-license CC  BY CC-BY-CC by", 10, 5, 0, 8, "cc-by,mit", "cc-by,mit", 1.0),
        ("the submit license, apache\nLicenses", 5, 0, None, None, "", "", 0.0),
        (None, 0, 0, None, None, "", "", 0.0),
        ("", 0, 0, None, None, "", "", 0.0),
        ("word " * 50_000 + "Apache\tLicense", 50_002, 1, 50_000, 50_000, "apache", "apache", 1.0),
        ("é " * 9 + notice + " etc" * 9, 45, 0, None, None, "", "mit-notice", None),
        (" x".join(notice.split()), 27, 0, None, None, "", "", 0.0),
    ]
    df = spark.createDataFrame([(i, t[0], "old") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in scan_licenses(df.repartition(3)).collect()}
    for i, (_, *expected, score) in enumerate(texts):
        r = got[i]
        assert [r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels] == expected, i
        assert r.score == score or (score is None and 0.9 <= r.score < 1)
    assert scan_licenses(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(df, notices={"long": ["a " * 100_001]})


def strongest(rows, least, top):
    totals, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, n in totals.items():
        held = {p: a for p, a in counts[lang].items() if a >= least}
        inside = {p[i : i + k] for p, a in held.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= held[p[i : i + k]]}
        ranked = []
        for p, a in held.items():
            if len(p) > 1 and p not in inside:
                score, cut = min((1000 * a * n // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), held[p[:cut]], held[p[cut:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return Counter(found)


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_collocations_are_exact_whatever_the_sample_proposes(spark, sample):
    draw = random.Random(3)
    words = ["New", "york", "é", "\x01", "a", "b", "c", "d", "e"]
    texts = ["".join(w + draw.choice("  \t    ,.\n") for w in draw.choices(words, range(9, 0, -1), k=60)) for _ in range(60)]
    rows = [(draw.choice(["en", "de", None]), t) for t in texts] + [("en", None), ("en", ""), ("fr", "one two"), ("en", "x y z " * 40)] * 2
    df = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert Counter(map(tuple, collocations(df, least=8, top=50, sample=sample).collect())) == strongest(rows, 8, 50)


def test_only_frequent_phrases_are_sent_with_their_words(spark, monkeypatch):
    sent, count = [], phrases._counted
    monkeypatch.setattr(phrases, "_counted", lambda *given: sent.append(count(*given)) or sent[-1])
    rows = [("en", f"common words r{i} s{i}") for i in range(30)]
    found, _ = phrases.frequent_phrases(spark.createDataFrame(rows, "lang string, text string"), 20, 3, sample=1.0)
    often = {"common", "words", "common words"}
    assert {r.phrase for r in found.collect()} == often
    assert {r.phrase for df in sent for r in df.where("words > 0 AND phrase IS NOT NULL").collect()} == often


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_only_labels_0_and_1_are_learnt_from(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(6)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (1, 1), (2, 2), (3, -1), (4, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    assert Counter(map(tuple, labelled_sample(docs, labels, "toxic", 10).collect())) == {("text 0", 0): 1, ("text 1", 1): 1}


def test_scores_pass_64_bits(spark):
    from sessionstream.llm.collocations import _scored

    a, n = 3_000_000_000_000, 9_000_000_000_000
    frequent = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, a + 7), ("en", "y", 1, a + 9)], "lang string, phrase string, words int, count long")
    row = _scored(frequent, spark.createDataFrame([("en", n)], "lang string, n long")).first()
    assert row.score == 1000 * a * n // ((a + 7) * (a + 9))
