"""The corpus operators on small tables, against plain-Python versions. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_copies, encode
from sessionstream.config import checkpointed
from sessionstream.llm import components
from sessionstream.llm.bloom import packed_keys, seen_twice
from sessionstream.llm.bpe import decode_texts, encode_and_decode, encode_texts, read_tokenizer
from sessionstream.llm.components import connected_components
from sessionstream.llm.exact_dedup import mark_copies, one_text_per_digest
from sessionstream.llm.fingerprints import GRAM, WINDOW, fingerprint, likeness, winnow
from sessionstream.llm.line_dedup import dedup_lines
from sessionstream.llm.mixing import mix_sources, plan_mix
from sessionstream.llm.ngram_join import link_groups, sketch
from sessionstream.llm.parts import in_parts
from sessionstream.llm.quality import train_quality, train_word_vectors
from sessionstream.llm.sharding import assign_shards
from sessionstream.llm.suffix_dedup import anchored_pieces, copied_texts, crowded_anchors, remove_repeated, suspects
from sessionstream.llm.toxicity import train_toxicity

BITS = 1 << 16
SCHEMA = "doc_id long, text string, source string, size string, kept string"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeéfgh", k=draw.randint(2, 6))) for _ in range(count)]


def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared lines and passages, and odd rows: null, empty, blank, very long, without id."""
    base, line = words(1, 120), "A shared line, long enough to count"
    rows: list[tuple[int | None, str | None]] = [(i, " ".join(words(100 + i, 60)) + "\n" + line) for i in range(12)]
    for i in range(20, 32):
        changed = list(base)
        changed[(i * 7) % 120] = "changed"
        rows.append((i, " ".join(changed)))
    rows += [(40, " ".join(base).upper()), (41, " ".join(base)), (42, None), (43, ""), (44, " \t\n"), (45, "one two"), (46, "One  two")]
    return [*rows, (47, " ".join(words(9, 30_000))), (48, "\n".join([line] * 3)), (None, line), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with further columns, two of which have names that operators add."""
    return spark.createDataFrame([(i, t, None if (i or 0) % 5 == 0 else f"s{i % 3}", "x", "y") for i, t in texts()], SCHEMA).repartition(3)


def with_id():
    return [(i, t or "") for i, t in texts() if i is not None]


def test_shards_have_gapless_slots_and_grow_only_into_the_new_one(spark):
    rows = spark.range(3000).withColumn("slot", F.lit("old"))
    few = {r.id: r for r in assign_shards(rows, "id", [1, 1, 2]).collect()}
    more = {r.id: r.shard for r in assign_shards(rows, "id", [1, 1, 2, 1]).collect()}
    for shard in range(3):
        slots = sorted(r.slot for r in few.values() if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert 1300 < sum(r.shard == 2 for r in few.values()) < 1700
    assert {more[i] for i in more if more[i] != few[i].shard} == {3}
    assert assign_shards(rows.limit(0), "id", [1.0]).count() == 0
    with pytest.raises(ValueError):
        assign_shards(rows, "id", [0.0])


def test_exact_copies_keep_the_largest_id(docs):
    groups: dict[str, list] = {}
    upper = {i: i + 32 for i in range(65, 91)}
    for i, t in texts():
        groups.setdefault((t or "").translate(upper), []).append(i)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert mark_copies(docs.limit(0)).count() == 0


def test_texts_that_share_a_digest_stop_the_job(spark):
    groups = spark.createDataFrame([("d", "a", 1, 1), ("d", "b", 2, 1)], "text_sha256 string, content string, keep_id long, group_size long")
    with pytest.raises(Exception, match="share the digest"):
        one_text_per_digest(groups).collect()


def test_repeated_lines_stay_in_the_largest_id_only(docs):
    holders: dict[str, set[int]] = {}
    key = lambda line: line.strip("\t\n\x0b\x0c\r ").lower()
    for i, t in with_id():
        for line in t.split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(i)
    last = {k: max(ids) for k, ids in holders.items() if len(ids) >= 3}
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in dedup_lines(docs, filter_bits=BITS).collect() if r.doc_id is not None}
    for i, t in with_id():
        kept = [line for line in t.split("\n") if last.get(key(line), i) == i]
        assert got[i] == ("\n".join(kept), t.count("\n") + 1, t.count("\n") + 1 - len(kept))
    assert dedup_lines(docs.limit(0), filter_bits=BITS).count() == 0


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_fragments_encode_like_whole_texts(spark, file):
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    odd = ["don't  stop\t\n now", "a<|endoftext|> b", "é ́x   y", "x1 2y'S", " lead", "trail \n", "　宽 字", "😀 😀😀", None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(odd + [t for _, t in texts()])], "n int, text string")
    for r in decode_texts(encode_texts(rows, tokenizer_json), tokenizer_json).collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.token_ids), "<u4").tolist() == ids
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    apart = decode_texts(encode_texts(rows, tokenizer_json), tokenizer_json).collect()
    assert encode_and_decode(rows, tokenizer_json).collect() == apart


def test_encoded_documents_tell_what_they_decode_to(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = spark.createDataFrame([(1, "One two,  three!", "en", "a"), (2, None, "en", "a")], "doc_id long, text string, lang string, source string")
    for r in encode(spark, rows, "").collect():
        text = tokenizer.decode(np.frombuffer(bytes(r.token_ids), "<u4").tolist(), skip_special_tokens=False)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest() and (r.n_tokens > 0) == (r.doc_id == 1)


def test_near_copies_are_grouped_as_by_comparing_all_pairs(docs):
    sets = {}
    for i, t in with_id():
        w = t.encode().lower().split()  # of bytes, lower() changes A to Z only
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_groups(docs, filter_bits=BITS).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 10
    compared_at_once = link_groups(docs, filter_bits=BITS, rounds=0).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in compared_at_once} == got
    assert link_groups(docs.limit(0), filter_bits=BITS).count() == 0


def test_sketches_differ_in_no_more_bits_than_sets_in_members():
    draw = np.random.default_rng(3)
    for size, own in ((0, 1), (40, 0), (300, 30), (5000, 2000)):
        members = draw.integers(0, 1 << 63, size + 2 * own, np.uint64)
        a, b = (np.bitwise_count(sketch(s).view(np.uint64)) for s in (members[: size + own], members[own:]))
        assert a.sum() <= size + own and b.sum() <= size + own
        differing = np.bitwise_count((sketch(members[: size + own]) ^ sketch(members[own:])).view(np.uint64)).sum()
        assert differing <= 2 * own


def test_texts_come_in_parts_of_bounded_size():
    texts = ["aa", None, "é" * 10, "", "b" * 4, "cccc", None]
    batches = [pa.array(texts, pa.string()), pa.array([], pa.string()), pa.array(texts, pa.string())]
    parts = [part.to_pylist() for part in in_parts(batches, size=8)]
    assert parts == [["aa", None], ["é" * 10], ["", "b" * 4, "cccc", None]] * 2
    record = pa.RecordBatch.from_arrays([pa.array(range(7)), batches[0]], ["n", "text"])
    assert [part.column("n").to_pylist() for part in in_parts([record], size=8)] == [[0, 1], [2], [3, 4, 5, 6]]


def test_near_copies_are_dropped_by_row(spark, tmp_path):
    first, other, third = (" ".join(words(i, 100)) for i in (1, 2, 3))
    rows = [(1, first), (2, first + " end"), (2, other), (3, third), (3, third), (3, third), (None, first), (4, other), (5, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    kept = drop_near_copies(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (2, other), (3, third), (None, first), (5, None)], key=str)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_few_links_are_joined_without_rounds_of_shuffles(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "checkpointed", lambda df: stored.append(df) or checkpointed(df))
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (None, 3)], "a long, b long").repartition(3)
    expected = {i: 0 for i in range(41)} | {50: 50, 60: 50}
    assert {r.id: r.component for r in connected_components(links).collect()} == expected and len(stored) == 1
    assert {r.id: r.component for r in connected_components(links, chunk=4).collect()} == expected and len(stored) > 2
    assert connected_components(links.limit(0)).count() == 0


def test_mix_comes_near_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 50)), [None, "a", "b", "c"][0 if i < 300 else 1 + i % 3]) for i in range(3000)] + [(3000, None, "empty")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = plan_mix(frame, [5, 2, 1]).groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.first("source_size").alias("size"), F.max("copies").alias("most"))
    found = {r.source: r for r in planned.collect()}
    assert sum(r.target for r in found.values()) == pytest.approx(sum(r.size for r in found.values()))
    assert all(abs(r.taken - r.target) <= 60 and r.target <= 3 * r.size and r.most <= 3 for r in found.values())
    mixed = mix_sources(frame, [5, 2, 1])
    assert mixed.columns == frame.columns and sorted(mixed.collect(), key=str) == sorted(mixed.collect(), key=str)
    assert plan_mix(frame.limit(0), [1]).count() == 0


def test_a_lone_document_above_its_target_is_in_some_mixes(spark):
    frame = spark.createDataFrame([(1, "w " * 100, "a"), *[(i, "w " * 10, "b") for i in range(2, 12)]], "doc_id long, text string, source string")
    mixes = [{r.doc_id: r.copies for r in plan_mix(frame, [1, 4], seed=seed).collect()} for seed in (*range(8), 0)]
    assert {m[1] for m in mixes} == {0, 1} and mixes[0] == mixes[-1]


def test_targets_stop_at_three_times_a_source(spark):
    rows = [(1, "w " * 10, "a"), (2, "w " * 500, "b"), (3, "w " * 500, "c")]
    got = {r.source: r.target for r in plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), [5, 2, 1]).collect()}
    assert got == pytest.approx({"a": 30, "b": 980 * 2 / 3, "c": 980 / 3})


@pytest.mark.parametrize("crowd", [2, 1 << 14])
def test_passages_of_earlier_documents_go(docs, crowd):
    seen: set[bytes] = set()
    cleaned = remove_repeated(docs, filter_bits=BITS, crowd=crowd)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in cleaned.collect() if r.doc_id is not None}
    for i, t in sorted(with_id()):
        raw = t.encode()
        strings = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = [False] * len(raw)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + 50] = [True] * 50
        seen |= set(strings)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert got[i] == (bytes(b for b, g in zip(raw, gone, strict=True) if not g), len(raw), sum(gone), spans)
    assert remove_repeated(docs.limit(0), filter_bits=BITS).count() == 0


def test_of_equal_texts_only_the_first_is_searched(spark):
    text = " ".join(words(1, 40))
    rows = spark.createDataFrame([(i, text) for i in range(3, 40)] + [(1, "short"), (2, "short")], "doc_id long, text string")
    rows = rows.withColumns({"form": F.hash("text"), "copy": F.xxhash64("doc_id", "text")})
    searched, copies = copied_texts(rows, BITS)
    held = [r.doc_id for r in rows.collect() if searched.holds(np.array([r.copy], np.int64).view(np.uint64))[0]]
    assert sorted(held) == [1, 3]
    spans = copies.select("doc_id", "start", "strings", "owner").collect()
    assert sorted(map(tuple, spans)) == [(i, 0, len(text.encode()) - 49, 3) for i in range(4, 40)]


def test_a_passage_after_many_different_texts_does_not_meet_in_one_task(spark):
    passage = " ".join(words(1, 40))
    rows = pa.table({"text": [" ".join(words(i, 20)) + passage for i in range(100, 400)]})
    batch = rows.to_batches()[0]
    keys = [packed_keys(np.concatenate([anchored_pieces(t.encode())[0] for t in batch.column("text").to_pylist()]))]
    shared = seen_twice(spark.createDataFrame(pa.Table.from_batches(keys)), BITS)

    def most(crowded):
        _, (anchors, digests, _, _) = suspects(batch, shared, crowded)
        return max(Counter(a for a, _ in set(zip(anchors.tolist(), digests.tolist(), strict=True))).values())

    assert most(np.zeros(0, np.uint64)) > 100
    assert most(crowded_anchors(spark.createDataFrame(rows), 20)) <= 20


def test_fingerprints_find_shared_passages(docs):
    left, right = " ".join(words(1, 80)), " ".join(words(2, 80))
    shared = " ".join(words(3, 40))[: GRAM + WINDOW - 1]
    a, b = winnow(left + shared), winnow(shared + right)
    found = {(h, p - len(left)) for h, p in zip(a[0].tolist(), a[1].tolist(), strict=True)} & set(zip(b[0].tolist(), b[1].tolist(), strict=True))
    assert found and all(0 <= p < WINDOW for _, p in found)
    prints = docs.select("doc_id", "text", fingerprint(F.col("text")).alias("f")).select("*", likeness(F.col("f.hashes"), F.col("f.hashes")).alias("same"))
    rows = prints.collect()
    by_text = {r.text or "": r.f.hashes for r in rows}
    assert all(r.same == 1 and r.f.hashes == by_text[r.text or ""] and len(r.f.hashes) == 8 * len(r.f.positions) for r in rows)


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_classifiers_tell_held_out_texts_apart(spark, kind):
    def text(i):
        plain = words(i, 60)
        if i % 3 == 0:
            plain = [w + " zzblah" if k == 20 else w for k, w in enumerate(plain)] if kind == "toxicity" else [w + "!!" for w in plain]
        return " ".join(plain)

    rows = [(i, text(i), int((i % 3 == 0) == (kind == "toxicity"))) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    sample = frame.where("doc_id < 400")
    train = train_toxicity if kind == "toxicity" else lambda s: train_quality(s, train_word_vectors(frame))
    scored = train(sample).score(frame.where("doc_id >= 400").union(spark.createDataFrame([(-1, None, 0), (-2, "", 0)], frame.schema)), into="score").collect()
    right = [(r.score >= 0.5) == (r.label == 1) for r in scored if r.doc_id >= 0]
    assert sum(right) >= 0.95 * len(right) and all(0 <= r.score <= 1 for r in scored)
    assert all(0 < r.score < 1 for r in train(sample.limit(0)).score(frame.limit(2), into="score").collect())
