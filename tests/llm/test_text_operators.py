"""Operators that judge or encode each text by itself, against plain versions
of the same rules.  All texts are made up for the tests."""

from __future__ import annotations

import pickle
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from civicflow.llm import benchmark_leaks
from civicflow.llm.benchmark_leaks import add_benchmark_leaks, build_patterns, find_leaks
from civicflow.llm.blocks import Slice, text_slices
from civicflow.llm.personal_data import Finder, add_personal_spans, redact_personal_data
from civicflow.llm.pieces import PieceCodec, add_pieces, check_scores
from civicflow.llm.quality import add_quality, main_script
from pyspark.sql import functions as F

ODD = [None, "", " ", "\n\n", "x", "é" * 5000, "same text", "same text"]


def shuffled(letters: str, count: int, length: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, length))) for _ in range(count)]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += sum(divmod(int(d) * (1 + i % 2), 10))
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, fits in kinds for m in re.finditer(pattern, text) if fits(m)]


def test_personal_spans_equal_plain_patterns(documents):
    # Invented addresses and numbers; the card number is a public test number.
    texts = [*ODD, "a@b.cd x@y, 4111 1111 1111 1111, +49 (30) 1234567", "1.2.3.4.5 300.1.1.1", *shuffled("+0123456789.. --()@ab.", 800, 50, 1)]
    for r in add_personal_spans(documents(texts)).collect():
        found = [tuple(s) for s in r["personal_spans"]]
        assert [s for s in found if s[0] in ("email", "ip", "card", "phone")] == base_spans(r["text"] or "")


def test_cues_add_accounts_logins_and_streets(documents):
    # Invented; the account number is the public example of its format.
    text = "IBAN: DE89 3704 0044 0532 0130 00, ftp://me:secret@host.example, 12 Long Elm Street"
    kinds = {s["kind"]: text[s["start"] : s["end"]] for s in add_personal_spans(documents([text])).first()["personal_spans"]}
    assert kinds["account"] == "DE89 3704 0044 0532 0130 00"
    assert kinds["login"] == "me:secret@host.example"
    assert kinds["street"] == "12 Long Elm Street"
    hidden = redact_personal_data(documents([text, None])).orderBy("doc_id").collect()
    assert hidden[0]["text"] == "IBAN: <ACCOUNT>, ftp://<LOGIN>, <STREET>"
    assert hidden[1]["text"] == ""


def leak_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_leaks_equal_plain_search(spark, documents):
    rng = random.Random(5)
    make = lambda n: " ".join(rng.choice(["a", "B", "c.", "É"]) for _ in range(n))
    items = [(str(i), make(n)) for i, n in enumerate([1, 3, 7, 9, 10, 12, 14, 30])] + [("9", None), (None, "a a"), ("10", "..."), ("2", make(4))]
    texts = [*ODD, *(make(rng.randint(0, 60)) for _ in range(400))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    strings = [(i, w[s : s + 10]) for i, t in items if i for w in [leak_words(t)] for s in range(max(1, len(w) - 9)) if w]
    # The small block size makes several passes.
    for size in (1 << 20, 40):
        for r in add_benchmark_leaks(documents(texts), benchmark, block_bytes=size).collect():
            words, hits, names = leak_words(r["text"]), set(), set()
            for name, string in strings:
                for i in range(len(words) - len(string) + 1):
                    if words[i : i + len(string)] == string:
                        hits |= set(range(i, i + len(string)))
                        names.add(name)
            assert (r["n_words"], r["hit_words"], r["leaked_items"]) == (len(words), sorted(hits), sorted(names))
    empty = add_benchmark_leaks(documents(["a b"]), benchmark.limit(0)).first()
    assert (empty["n_words"], empty["hit_words"]) == (2, [])


def made_slice(texts: list[str]) -> Slice:
    return next(text_slices(pa.record_batch({"text": texts}), "text", 1 << 30))


def test_leaks_are_confirmed_where_hashes_are_equal(monkeypatch):
    # Only two hashes for all words, so most strings share a bucket.
    plain = benchmark_leaks.hash_ranges
    monkeypatch.setattr(benchmark_leaks, "hash_ranges", lambda *a: plain(*a) & np.uint64(1))
    rng = random.Random(6)
    items = [[rng.choice("abcd") for _ in range(n)] for n in (2, 4, 12, 12, 40)]
    tables = build_patterns([(str(i), " ".join(x).encode()) for i, x in enumerate(items)])
    texts = [[rng.choice("abcd") for _ in range(30)] for _ in range(50)] + [["d", *items[3], "a"]]
    _, _, found = find_leaks(made_slice([" ".join(x) for x in texts]), tables)
    for words, names in zip(texts, found):
        line = " ".join(words)
        assert names == {str(i) for i, x in enumerate(items) for s in range(max(1, len(x) - 9)) if " ".join(x[s : s + 10]) in line}
    assert "3" in found[-1]


def test_leak_tables_take_a_few_times_the_benchmark():
    rng = random.Random(8)
    words = shuffled("etaoinsr", 5000, 9, 9)
    items = [(str(i), " ".join(rng.choices(words, k=80)).encode()) for i in range(4000)]
    assert len(pickle.dumps(build_patterns(items), 5)) < 10 * sum(len(text) for _, text in items)


def test_good_prose_is_kept(documents, vocabulary):
    # Plain sentences written for the test; none repeats.
    prose = (
        "The harbour town wakes early in summer. Fishing boats return before seven, and their crews carry crates of "
        "herring up the stone steps to the market hall. A baker opens the shutters of her shop while two children wait "
        "outside with coins for warm rolls. By noon the square is full of visitors who came by train from the city. "
        "They ask about the lighthouse, buy postcards, and walk along the old wall until the evening wind turns cold."
    )
    assert add_quality(documents([prose]), vocabulary("piece_bpe_32k.model")).first()["kept"]


def test_only_byte_pair_models_are_taken():
    check_scores([0.0, -1.0, -2.0])
    with pytest.raises(ValueError):
        check_scores([-2.31, -3.7, -9.02])


def test_quality_measures_equal_plain_counts(documents, vocabulary):
    rng = random.Random(7)
    texts = [*ODD, *("".join(rng.choice(["ab", "c#", "é", " ", " ", "\n", "\t", "ab c"]) for _ in range(rng.randint(0, 400))) for _ in range(200))]
    for r in add_quality(documents(texts), vocabulary("piece_bpe_32k.model")).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t")]
        threes = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) if threes[tuple(words[i : i + 3])] > 1 for j in range(3)}
        assert r["n_words"] == len(words)
        assert r["word_chars"] == sum(map(len, words))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == len(repeated)
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r["kept"] and r["base_failed"])


def test_quality_bands_reject_symbols_and_foreign_bytes(documents, vocabulary):
    rng = random.Random(8)
    common = "the of and to in is that it for was on are with as his they at be this from have or by one had not but what all were when".split()
    prose = " ".join(rng.choice(common) + rng.choice(["", "ing", "ly", "er"]) for _ in range(400))
    noise = " ".join("".join(chr(rng.randint(0x1F000, 0x1F9FF)) for _ in range(3)) for _ in range(200))
    kept = {r["doc_id"]: r["kept"] for r in add_quality(documents([prose, noise]), vocabulary("piece_bpe_32k.model")).collect()}
    assert not kept[1]


def test_quality_bands_hold_for_any_spelling_of_the_language(documents, vocabulary):
    rng = random.Random(9)
    common = "the of and to in is that it for was on are with as his they at be this from have or by one had not but what all were when".split()
    table = " | ".join(rng.choice(common) for _ in range(300))
    rows = documents([table] * 8).withColumn("lang", F.element_at(F.array(*map(F.lit, ["en", "EN", "en-US", "en_GB", "it", "xx", "", None])), F.col("doc_id").cast("int") + 1))
    assert not any(r["kept"] for r in add_quality(rows, vocabulary("piece_bpe_32k.model")).collect())


def test_main_script():
    texts = {"latin": "Tiếng Việt, 漢", "cyrillic": "Это text по-русски", "han": "これは日本語です ok", "hangul": "한국어 a", "greek": "Ελληνικά", "other": "ქართული", "": "12 $$$ 🙂"}
    assert {script: main_script(text) for script, text in texts.items()} == {script: script for script in texts}


def test_pieces_equal_the_library_and_decode(documents, vocabulary):
    from sentencepiece import SentencePieceProcessor

    path = vocabulary("piece_bpe_32k.model")
    library, codec = SentencePieceProcessor(model_file=path), PieceCodec(path)
    texts = [*(t or "" for t in ODD), *shuffled("ab  éł\n\t0. 🙂漢字theing  ", 3000, 40, 3), "<s> <0x0A>", " " * 70]
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.tolist() == library.encode(text)
        assert codec.decode(ids) == text
    rows = add_pieces(documents([*ODD, "▁"]), path).collect()
    assert {r["text"]: r["round_trip"] for r in rows}["▁"] is False
    assert all(r["round_trip"] and r["n_pieces"] == len(r["piece_ids"]) for r in rows if r["text"] != "▁")


def test_long_runs_of_digits_take_no_longer_than_other_text():
    text = "7" * 1_000_000 + ".1.2.3 and 10.0.0.1.5"
    before = time.process_time()
    assert [s for s in Finder().spans(text) if s[0] == "ip"] == [("ip", 1_000_011, 1_000_019)]
    assert time.process_time() - before < 5
