"""Toxicity scores by weak supervision.

Voters look for insults: lexicons and patterns that anybody can list, and word
beginnings that people's labels point to.  Each is wrong now and then.  A label
model (see :mod:`civicflow.llm.label_model`) finds out how often, from the votes
on all texts, and gives texts a probable label.  A linear classifier learns those
labels from the word beginnings, so it also knows words that no lexicon has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.blocks import Slice, add_text_columns, byte_table, find_words, mix
from civicflow.llm.label_model import LabelModel
from civicflow.session import run_dir

WORD_BYTES = byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
SHORTEST, LONGEST = 3, 10

# Words that insult, in English, German, French and Spanish.
STUPID = "idiot idiots moron morons stupid dumb imbecile halfwit dumbass dummkopf blöd dumm trottel crétin débile abruti imbécile estúpido tonto".split()
CONTEMPT = "worthless pathetic loser losers clown useless coward wertlos versager erbärmlich minable nul lâche inútil patético cobarde".split()
DISGUST = "disgusting scum trash filth vermin garbage bastard bitch asshole abschaum dreck arschloch ordure racaille salaud connard escoria basura cabrón".split()
LEXICONS = (STUPID, CONTEMPT, DISGUST)
# An insult soon after the person spoken to, and a wish that they be harmed.
PATTERNS = (
    r"\b(?:you|your|youre|du|dein|ihr|tu|vous|eres|tú)\b(?:\W+\w+){0,3}\W+(?:" + "|".join(w for words in LEXICONS for w in words) + r")\b",
    r"\b(?:kill|hang|shoot) (?:yourself|yourselves|you)\b|\b(?:hope|should) (?:you )?die\b|\bbring dich um\b|\bva (?:crever|mourir)\b|\bmuérete\b",
)
# Labelled texts are split in three, and each part makes a voter of its own.
PARTS = 3
VOTERS = len(LEXICONS) + len(PATTERNS) + PARTS


def longer(keys: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Keys of the same beginnings with a byte more."""
    return mix(keys * np.uint64(257) + following.astype(np.uint64) + np.uint64(1))


def ended(keys: np.ndarray) -> np.ndarray:
    """Keys of beginnings that are the whole word."""
    return mix(keys ^ np.uint64(0xA5A5A5A5))


def beginnings(part: Slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text, key`` of the first 3, 4, ... 10 bytes of each word, a length at
    a time, and of whole words up to that length, which have keys of their own."""
    words = find_words(part.data, part.offsets, WORD_BYTES)
    texts, starts, sizes = words.owners(), words.starts, words.ends - words.starts
    keys = np.zeros(len(starts), np.uint64)
    for size in range(1, LONGEST + 1):
        on = sizes >= size
        texts, starts, sizes, keys = texts[on], starts[on], sizes[on], keys[on]
        keys = longer(keys, part.data[starts + (size - 1)])
        whole = sizes == size
        yield texts[whole], ended(keys[whole])
        if size >= SHORTEST:
            yield texts, keys


def word_key(word: str) -> int:
    """The key of a whole word, or of its first ten bytes if it is longer."""
    raw, key = word.encode(), np.zeros(1, np.uint64)
    for byte in raw[:LONGEST]:
        key = longer(key, np.array([byte]))
    return int((ended(key) if len(raw) <= LONGEST else key)[0])


class KeyTable:
    """Finds the places of keys in a fixed list."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys & np.uint64((1 << 20) - 1)] = True

    def find(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """``text, place`` of each listed key in each text, once."""
        found = [np.empty(0, np.int64)]
        for texts, keys in beginnings(part):
            maybe = np.flatnonzero(self.maybe[keys & np.uint64((1 << 20) - 1)])
            texts, keys = texts[maybe], keys[maybe]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
            found.append(np.unique(texts[hit] * len(self.keys) + self.order[at[hit]]))
        both = np.unique(np.concatenate(found))
        return both // max(len(self.keys), 1), both % max(len(self.keys), 1)


def lists(texts: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """The values of each of ``n`` texts as a list."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(texts, np.arange(n + 1)).astype(np.int32)), pa.array(values))


def with_keys(texts: DataFrame) -> DataFrame:
    """``texts`` with the distinct keys of each, instead of the text."""

    def setup():
        def measure(part: Slice) -> dict:
            each = [np.unique(np.stack([t.astype(np.uint64), k]), axis=1) for t, k in beginnings(part)]
            owners, keys = np.concatenate(each, axis=1)
            order = np.argsort(owners, kind="stable")
            return {"keys": lists(owners[order].astype(np.int64), keys[order].view(np.int64), len(part))}

        return measure

    return add_text_columns(texts, "text", "keys array<bigint>", setup, drop=("text",))


def telling_keys(labelled: DataFrame) -> DataFrame:
    """``key, places`` of the word beginnings that toxic texts have more often
    than chance explains: in all labelled texts (place 0) or in a part of them
    (places 1 to 3).  The limit rises with the number of keys looked at."""
    each = labelled.select("toxic", "part", F.explode("keys").alias("key"))
    sizes = labelled.groupBy().pivot("part", list(range(1, PARTS + 1))).agg(F.count_if("toxic").alias("bad"), F.count(F.lit(1)).alias("all")).first()
    bad = {p: (sizes or {})[f"{p}_bad"] or 0 for p in range(1, PARTS + 1)}
    every = {p: (sizes or {})[f"{p}_all"] or 0 for p in range(1, PARTS + 1)}
    bad[0], every[0] = sum(bad.values()), sum(every.values())
    counts = [f(F.lit(True) if p == 0 else F.col("part") == p, p) for p in range(PARTS + 1) for f in (
        lambda own, p: F.count_if(own & F.col("toxic")).alias(f"bad{p}"), lambda own, p: F.count_if(own).alias(f"all{p}"))]
    keys = each.groupBy("key").agg(*counts).filter("bad0 > 1")

    def tells(p: int):
        """Whether a likelihood ratio speaks for toxic texts."""
        rate = max(bad[p], 1) / max(every[p], 2)
        seen, total = F.col(f"bad{p}"), F.col(f"all{p}")
        rest = total - seen
        gain = seen * F.log(seen / (total * rate)) + F.when(rest > 0, rest * F.log(rest / (total * (1 - rate)))).otherwise(0.0)
        return (seen > total * rate) & (gain > F.log(F.lit(float(max(every[p], 2)) * 100)))

    places = F.array_compact(F.array(*(F.when(tells(p), p) for p in range(PARTS + 1))))
    return keys.select("key", places.alias("places"), "bad0").filter(F.size("places") > 0)


def with_votes(docs: DataFrame, lexicons: list[np.ndarray]) -> DataFrame:
    """``docs`` with the ``votes`` of all voters as bits, instead of the text."""
    keys = np.concatenate(lexicons)
    voter = np.repeat(np.arange(len(lexicons)), [len(x) for x in lexicons])

    def setup():
        unique, place = np.unique(keys, return_inverse=True)
        bits = np.zeros(len(unique), np.int64)
        np.bitwise_or.at(bits, place, 1 << voter)
        table = KeyTable(unique)

        def measure(part: Slice) -> dict:
            votes = np.zeros(len(part), np.int64)
            texts, places = table.find(part)
            np.bitwise_or.at(votes, texts, bits[places])
            return {"votes": votes}

        return measure

    spoken = sum((F.col("text").rlike(p).cast("bigint") * (1 << i) for i, p in enumerate(PATTERNS, len(lexicons))), F.lit(0).cast("bigint"))
    voted = add_text_columns(docs.withColumn("spoken", F.coalesce(spoken, F.lit(0))), "text", "votes bigint", setup, drop=("text",))
    return voted.withColumn("votes", F.col("votes").bitwiseOR(F.col("spoken"))).drop("spoken")


def add_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, terms: int = 50_000) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1: how likely a person would call
    the text toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for some of the documents;
    rows with a null are left out, and of repeated ids the higher label counts.
    The classifier and the voters drawn from labels are fitted on at most
    ``sample`` labelled texts, chosen by a hash of the id, and the ``terms`` that
    most toxic ones have.  Votes are counted over all documents, and all are
    scored.  Only texts are judged: two equal ones have equal scores.  A null
    text is an empty one, with the score of a text that shows nothing.  An input
    column called ``toxicity`` is replaced.  Without any labelled text there is
    nothing to learn from, and every score is 0.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "toxicity")
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)) + 1)
    texts = docs.select("doc_id", F.lower("text").alias("text"))
    # The sample's size is bounded, so the texts need no exchange.
    with_keys(texts.join(F.broadcast(chosen), "doc_id")).write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled")
    told = telling_keys(labelled).orderBy(F.desc("bad0"), "key").limit(terms).toPandas()

    lexicons = [np.array([word_key(w) for w in words], np.uint64) for words in LEXICONS]
    learned = [told["key"][[p in places for places in told["places"]]].to_numpy(np.int64).view(np.uint64) for p in range(PARTS + 1)]
    with_votes(texts, [*lexicons, *learned[1:]]).write.parquet(f"{folder}/votes")
    votes = spark.read.parquet(f"{folder}/votes")
    label = F.coalesce(F.col("toxic").cast("int"), F.lit(2)).alias("label")
    counts = np.zeros((1 << VOTERS, 3))
    for r in votes.join(known, "doc_id", "left").groupBy("votes", label).count().collect():
        counts[r["votes"], r["label"]] = r["count"]
    chance = LabelModel(counts).chance

    vocabulary = np.unique(np.concatenate([*lexicons, learned[0]]))
    found = np.flatnonzero(counts[:, :2].sum(axis=1)).tolist()
    likely = spark.createDataFrame([(v, bool(a), float(chance[v, a])) for v in found for a in (0, 1)], "votes bigint, toxic boolean, chance double")
    taught = labelled.join(votes, "doc_id").join(F.broadcast(likely), ["votes", "toxic"]).select("chance", "keys")
    weights, start = fit(taught, vocabulary)

    def setup():
        table = KeyTable(vocabulary)

        def measure(part: Slice) -> dict:
            texts, places = table.find(part)
            height = start + np.bincount(texts, weights[places], len(part))
            with np.errstate(over="ignore"):
                return {"toxicity": 1 / (1 + np.exp(-height))}

        return measure

    lowered = docs.withColumn("_lowered", F.lower("text"))
    return add_text_columns(lowered, "_lowered", "toxicity double", setup, drop=("_lowered",))


def fit(taught: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight of each key and the constant of a logistic classifier that gives
    texts with these ``keys`` their ``chance``."""
    spark = taught.sparkSession
    if taught.isEmpty():
        return np.zeros(len(vocabulary)), -np.inf
    terms = spark.createDataFrame([(int(k), str(i)) for i, k in enumerate(vocabulary.view(np.int64))], "key bigint, term string")
    texts = taught.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    listed = texts.select("row", F.explode("keys").alias("key")).join(F.broadcast(terms), "key").groupBy("row").agg(F.collect_list("term").alias("terms"))
    rows = texts.select("row", "chance").join(listed, "row", "left").select("chance", F.coalesce("terms", F.array().cast("array<string>")).alias("terms"))
    counted = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(vocabulary))], "terms", "features").transform(rows)
    # A text that is toxic with a chance of 0.9 counts as 0.9 toxic texts and 0.1 others.
    both = F.array(F.struct(F.lit(1.0).alias("label"), F.col("chance").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("chance")).alias("weight")))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False).fit(counted.select("features", F.inline(both)).coalesce(8))
    return model.coefficients.toArray(), model.intercept
