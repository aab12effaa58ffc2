"""SentencePiece encoding by Viterbi over a trie of words, and decoding.

The distinct words of a batch, each with its space marks in front, are sorted,
which puts them in the order of a depth-first walk through their trie.  The
forward table of a word holds the last piece of the best path to each of its
positions; the next word keeps the table up to where the two words part and
goes on from there.  An Aho-Corasick automaton of the pieces tells which of them
end at a position.

A byte-pair vocabulary allows a piece after another only if merging their
joint text leaves the two apart.  With these transitions exactly one path
reaches each position, the one that the vocabulary's merges produce, so the
ids equal those of the sentencepiece library.  Characters that the vocabulary
lacks become byte pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicflow.llm.blocks import Slice, add_text_columns
from civicflow.llm.word_cache import WordCache

MARK = "▁"
CACHED_PAIRS = 300_000
CACHED_STEPS = 300_000


def check_scores(scores: Iterable[float]) -> None:
    """Refuses a model whose scores aren't merge ranks, which are whole numbers.
    A unigram model's are log probabilities, and its best path is another."""
    if any(score != int(score) for score in scores):
        raise ValueError("the model is not a byte-pair model")


class PieceCodec:
    """Encodes to and decodes from the ids of a byte-pair SentencePiece model
    whose pieces hold space marks only in front."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.bytes_from = next((i for i in range(size) if model.is_byte(i)), None)
        if self.bytes_from is None:
            raise ValueError("the model has no byte pieces")
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {names[i]: i for i in plain}
        self.names = names
        self.scores = {names[i]: model.get_score(i) for i in plain}
        check_scores(self.scores.values())
        if any(MARK in name.lstrip(MARK) for name in self.ids):
            raise ValueError("the model has pieces that reach across words")
        self.begun = {name[:end] for name in self.ids for end in range(1, len(name) + 1)}
        self.steps: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self.raw = [b""] * size
        for i in plain:
            self.raw[i] = names[i].replace(MARK, " ").encode()
        for i in range(256):
            self.raw[self.bytes_from + i] = bytes([i])
        self.words = WordCache(self.encode_words)
        self.apart: dict[int, bool] = {}  # by left * size + right
        self.units = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+").findall

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging its best pair until none is left."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, -np.inf) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > -np.inf:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], -np.inf)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], -np.inf)
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        if len(self.apart) >= CACHED_PAIRS:
            self.apart.clear()
        a, b = self.names[left], self.names[right]
        known = self.apart[left * len(self.names) + right] = self._merged(a + b) == [a, b]
        return known

    def _step(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """The longest end of the text that a piece begins with, and the pieces
        that the text ends in, longest first, with their lengths."""
        if len(self.steps) >= CACHED_STEPS:
            self.steps.clear()
        state = next((text[i:] for i in range(len(text)) if text[i:] in self.begun), "")
        ends = ((self.ids.get(state[i:]), len(state) - i) for i in range(len(state)))
        found = self.steps[text] = state, [(piece, size) for piece, size in ends if piece is not None]
        return found

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word, as little-endian 32-bit integers."""
        out, before = {}, ""
        # Per position: the piece that ends there (-1 for none or bytes), its start, and the automaton's state.
        last, starts, states = [-1], [0], [""]
        step, apart, size_of_model = self.steps.get, self.apart.get, len(self.names)
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :], starts[shared + 1 :], states[shared + 1 :]
            state = states[shared]
            for end, letter in enumerate(word[shared:], shared + 1):
                text = state + letter
                state, pieces = step(text) or self._step(text)
                for piece, size in pieces:
                    left = last[end - size]
                    if left >= 0:
                        known = apart(left * size_of_model + piece)
                        if not (self._stay_apart(left, piece) if known is None else known):
                            continue
                    last.append(piece)
                    starts.append(end - size)
                    break
                else:
                    last.append(-1)
                    starts.append(end - 1)
                states.append(state)
            path, at = [], len(word)
            while at:
                piece, start = last[at], starts[at]
                if piece >= 0:
                    path.append(piece)
                else:
                    path += [self.bytes_from + b for b in reversed(word[start:at].encode())]
                at = start
            out[word] = pack(f"<{len(path)}i", *reversed(path))
            before = word
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        split = [self.units(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        known = self.words.covering(split)
        return [np.frombuffer(b"".join(map(known.__getitem__, x)), "<i4") for x in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        text = b"".join(map(self.raw.__getitem__, ids.tolist()))
        return (text[1:] if text[:1] == b" " else text).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def open_codec(model_file: str) -> PieceCodec:
    """The codec of a model, kept with its words between the tasks of a worker."""
    return PieceCodec(model_file)


def id_lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts) if parts else np.empty(0, np.int32)))


def add_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, their number ``n_pieces``, and
    ``round_trip``: whether decoding them gives the text back.

    A null or empty text has no ids.  Only a text that holds the space mark
    itself fails the round trip, as it comes back as a space.  Repeated rows
    are encoded alike.  The pass is narrow: no row moves between tasks.
    """

    def setup():
        codec = open_codec(model_file)

        def measure(part: Slice) -> dict:
            texts = part.texts.to_pylist()
            ids = codec.encode(texts)
            return {
                "piece_ids": id_lists(ids),
                "n_pieces": np.array([len(x) for x in ids], np.int64),
                "round_trip": np.array([codec.decode(x) == t for x, t in zip(ids, texts)], bool),
            }

        return measure

    return add_text_columns(docs, text, "piece_ids array<int>, n_pieces bigint, round_trip boolean", setup)
