"""Toxicity scores and the label model; all texts and insults are made up."""

from __future__ import annotations

import random

import numpy as np

from civicflow.llm.blocks import Slice
from civicflow.llm.label_model import LabelModel
from civicflow.llm.toxicity import KeyTable, add_toxicity, word_key


def test_label_model_finds_accuracies_of_voters_that_copy_each_other():
    rng = np.random.default_rng(2)
    n = 40_000
    truth = rng.random(n) < 0.2
    votes = [np.where(truth, rng.random(n) < hit, rng.random(n) < miss) for hit, miss in ((0.8, 0.05), (0.7, 0.1), (0.6, 0.02), (0.5, 0.15))]
    # The last two voters copy the second one most of the time.
    votes += [np.where(rng.random(n) < 0.9, votes[1], rng.random(n) < 0.3) for _ in range(2)]
    known = np.where(rng.random(n) < 0.1, truth, 2)
    pattern = sum(v.astype(int) << i for i, v in enumerate(votes))
    counts = np.zeros((64, 3))
    np.add.at(counts, (pattern, known), 1)
    model = LabelModel(counts)
    want = np.array([[v[truth].mean(), 1 - v[~truth].mean()] for v in votes]).T
    assert np.abs(model.accuracy - want).max() < 0.05
    guess = model.chance[pattern, 2]
    exact = np.bincount(pattern, truth, 64) / np.maximum(np.bincount(pattern, minlength=64), 1)
    assert np.abs(guess - exact[pattern]).mean() < 0.03


def test_keys_are_found_once_per_text():
    texts = ["an idiot, idiots and idiot", "", "no", "extraordinarily"]
    raw = [t.encode() for t in texts]
    part = Slice(None, None, np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    table = KeyTable(np.array([word_key(w) for w in ("idiot", "no", "extraordinary", "and", "xyz")], np.uint64))
    assert [x.tolist() for x in table.find(part)] == [[0, 0, 2, 3], [0, 3, 1, 2]]


def test_held_out_texts_are_told_apart(spark, documents):
    rng = random.Random(1)
    plain = ["".join(rng.choice("abcdefghiklmno") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    texts, toxic = [], []
    for _ in range(900):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 80))]
        toxic.append(rng.random() < 0.2)
        if toxic[-1]:
            # One insult is in a lexicon, the others only in what people label.
            words += [rng.choice(["Idiot", "qurz" + rng.choice(plain), "vopp" + rng.choice(plain)]) for _ in range(2)]
        rng.shuffle(words)
        texts.append(" ".join(words))
    texts += [None, "", "idiot", "word " * 300_000 + "qurzen you idiot", texts[0]]
    table = documents(texts).withColumnRenamed("N_WORDS", "TOXICITY")
    labels = [(i, int(t)) for i, t in enumerate(toxic) if i % 3] + [(1, None), (None, 1), (4, int(toxic[4]))]
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = add_toxicity(table, known)
    assert scored.columns == ["doc_id", "text", "lang", "toxicity"]
    got = {r["doc_id"]: r["toxicity"] for r in scored.collect()}
    right = [(got[i] >= 0.5) == t for i, t in enumerate(toxic) if i % 3 == 0]
    assert len(got) == len(texts) and sum(right) / len(right) > 0.97
    assert got[900] == got[901] < 0.5 < got[902] and got[903] > 0.5 and got[904] == got[0]
    assert add_toxicity(table.limit(0), known).count() == 0
    assert {r["toxicity"] for r in add_toxicity(table.limit(9), known.limit(0)).collect()} == {0.0}
