"""Operators that compare, order or store whole tables, against plain versions
on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from civicflow.llm import repeated_passages
from civicflow.llm.host_reputation import judge_urls, url_host, url_path
from civicflow.llm.near_duplicates import bag_minhash, near_duplicate_classes, parities
from civicflow.llm.shards import write_shards
from civicflow.llm.token_files import TokenFile, WordTokenizer, pack, read_token_files, write_token_files
from civicflow.llm.web_archive import read_archives, write_archives
from pyspark.sql import functions as F


def similarity(a: str, b: str) -> float:
    bags = []
    for text in (a, b):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
        bags.append(Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))))
    return (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()


def test_bag_minhash_estimates_weighted_similarity():
    keys = np.arange(1, 61, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    one, two = np.array([1, 5, 2] * 20), np.array([3, 4, 2] * 20)
    made = bag_minhash(np.repeat([0, 1], 60), np.concatenate([keys, keys]), np.concatenate([one, two]), 2, 4000)
    true = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((made[0] == made[1]).mean() - true) < 0.04


def test_near_duplicates_equal_plain_comparison(documents):
    rng = random.Random(4)
    texts = [None, "", " .", "one word", "One, word!", "a b c d e", "a b c d e"]
    for _ in range(12):
        words = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(120)]
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(120)] = "new"
            texts.append(" ".join(copy))
    label = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if a and b and re.search(r"\w", a) and re.search(r"\w", b) and similarity(a, b) >= 0.8:
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    got = {r["doc_id"]: (r["class_id"], r["class_size"]) for r in near_duplicate_classes(documents(texts)).collect()}
    assert got == {i: (x, label.count(x)) for i, x in enumerate(label)}
    assert near_duplicate_classes(documents(texts).limit(0)).count() == 0


def test_equal_shingles_with_exchanged_counts_are_no_copies(documents):
    first, second = "one two three four five six ", "red blue green pink grey black "
    texts = [first * 100 + second * 2, first * 2 + second * 100, first * 100 + second * 2]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents(texts)).collect()}
    assert classes == {0: 0, 1: 1, 2: 0}


def test_near_copies_on_both_sides_of_the_limit(documents):
    rng = random.Random(8)
    base = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(150)]
    texts = []
    for number in range(60):
        copy = list(base)
        for place in rng.sample(range(150), rng.randint(1, 6)):
            copy[place] = f"new{number}"
        texts.append(" ".join(copy))
    label = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if similarity(a, b) >= 0.8:
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    assert 1 < len(set(label)) < len(texts)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents(texts)).collect()}
    assert got == dict(enumerate(label))


@pytest.mark.parametrize("array_bytes", [1 << 20, 2000])
def test_repeated_passages_equal_plain_removal(documents, monkeypatch, array_bytes):
    monkeypatch.setattr(repeated_passages, "ARRAY_BYTES", array_bytes)
    rng = random.Random(6)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(700)) for _ in range(4)]
    texts = [None, "", "a" * 199, "a" * 200, "b" * 201, "ab" * 300, "é" * 150]
    for _ in range(60):
        cuts = [(rng.choice(base), rng.randint(0, 500), rng.randint(100, 500)) for _ in range(rng.randint(1, 3))]
        texts.append("".join(b[i : i + n] + rng.choice(["", "z", "é"]) for b, i, n in cuts))
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(documents(texts)).collect()}
    for doc, b in enumerate(raw):
        gone = {j for i in range(len(b) - 199) if seen[b[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(got[doc]["kept"]) == bytes(x for i, x in enumerate(b) if i not in gone)
        assert (got[doc]["n_bytes"], got[doc]["n_removed"]) == (len(b), len(gone))
        assert got[doc]["n_spans"] == len([i for i in gone if i - 1 not in gone])


def test_suffix_order_equals_sorting():
    rng = random.Random(3)
    for _ in range(200):
        text = [rng.randint(1, 3) for _ in range(rng.randint(0, 50))]
        assert repeated_passages.suffix_order(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_shards_are_ordered_even_and_gapless(documents, scratch):
    rng = random.Random(2)
    texts = [None, "", *("é" * rng.randint(0, 300) for _ in range(500))]
    rows = write_shards(documents(texts, first=-200), scratch + "/a", shards=5).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == texts
    assert [r["size"] for r in rows] == [len((t or "").encode()) + 1 for t in texts]
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    for shard in range(5):
        own = [r for r in rows if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in rows) / 5) < 700
    hot = documents([f"text {i}" for i in range(400)]).withColumn("doc_id", F.lit(7))
    sizes = [r["count"] for r in write_shards(hot, scratch + "/b", shards=4).groupBy("shard").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 130
    assert write_shards(hot.limit(0), scratch + "/c").count() == 0


def test_url_rules_and_reputation(spark):
    urls = ["http://a.NET/x", "https://b.example.net/en/1?q", "http://example.com/de/", "ftp://c.org/fr/x#y", "no url", None, "http://bad.org", "http://good.org/?a", "http://new.bad.org/x", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("VERDICT", F.lit("old"))
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    outcomes = spark.createDataFrame([("bad.org", True)] * 60 + [("good.org", False)] * 60 + [("bad.org", None), (None, True)], "host string, bad boolean")
    got = {r["page_id"]: r for r in judge_urls(pages, outcomes, rules).collect()}
    assert [got[i]["rule"] for i in range(4)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/"]
    assert [(got[i]["host"], got[i]["path"]) for i in (0, 3, 4, 5, 9)] == [("a.net", "/x"), ("c.org", "/fr/x"), ("", ""), ("", ""), ("net", "")]
    assert [got[i]["verdict"] for i in range(10)] == ["block", "allow", "block", "allow", "allow", "allow", "block", "allow", "block", "allow"]
    assert judge_urls(pages, outcomes.limit(0), {}).filter("verdict = 'block'").count() == 0


def test_url_parts(spark):
    row = spark.createDataFrame([("x://H.de?a/b#c://d",)], "u string").select(url_host(F.col("u")), url_path(F.col("u"))).first()
    assert tuple(row) == ("h.de", "")


def test_archives_return_every_record(spark, scratch):
    long = "<p>" + "é" * 80
    pages = [(3, "http://a/ b", long), (1, None, long), (2, "x", long), (4, "y", "short"), (5, "y", "short"), (6, "", None), (7, "z", "\r\n\r\n" * 60)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    got = {r["page_id"]: r for r in read_archives(write_archives(table, scratch)).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        raw = (html or "").encode()
        assert (got[page]["payload_bytes"], got[page]["payload_digest"]) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert got[page]["refers_to"] == (1 if page in (2, 3) else None)
        assert got[page]["record_type"] == ("revisit" if page in (2, 3) else "response")
        if page not in (2, 3):
            assert bytes(got[page]["payload"]) == raw


def test_token_files_address_every_token(documents, scratch, vocabulary):
    rng = np.random.default_rng(1)
    ids = rng.choice([1, 255, 256, 70_000, 2**31], 3000).astype("<u4")
    file = TokenFile(pack([5, None], np.array([1000, 3000]), ids))
    assert [file[i] for i in range(3000)] == ids.tolist()
    assert all((file.slice(i, i + 77) == ids[i : i + 77]).all() for i in range(0, 2900, 13))

    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "It's THE\tend. <|endoftext|> <|ENDOFTEXT|>", "a\x1cb É\u0301 Σς", *(f"text {i} word's" for i in range(50))]
    manifest = write_token_files(documents(texts), scratch, lambda: WordTokenizer(path).encode, end_id=2)
    rows, start = read_token_files(manifest).orderBy("start").collect(), 0
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    for r, text in zip(rows, texts):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r["start"], r["n_tokens"]) == (start, len(want))
        assert r["ids_crc32"] == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)


def test_parities_differ_no_more_than_texts():
    rng = np.random.default_rng(5)
    base = np.arange(1, 400, dtype=np.uint64)
    for changed in (0, 3, 40, 300):
        counts = rng.integers(1, 4, len(base))
        other = np.maximum(counts + rng.integers(-2, 3, len(base)) * (rng.permutation(len(base)) < changed), 0)
        on = other > 0
        texts = np.repeat([0, 1], [len(base), on.sum()])
        made = parities(texts, np.concatenate([base, base[on]]), np.concatenate([counts, other[on]]), 2).to_pylist()
        bits = sum(((a ^ b) & (2**64 - 1)).bit_count() for a, b in zip(*made))
        distance = int(np.abs(counts - other).sum())
        assert distance * 0.6 <= bits <= distance
