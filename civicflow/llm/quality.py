"""Quality rules on how a public vocabulary splits a text.

Prose of a language that a vocabulary covers takes few, varied tokens.  Runs
of symbols, random strings and text in a wrong encoding take many tokens per
character, fall back to bytes, or repeat few tokens.  Each measure has a band
per language, or per script where the language is unknown; a document outside
any band is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicflow.llm.blocks import Slice, Words, add_text_columns, byte_table, find_words, hash_ranges, mix, per_text, windows

WORD_BYTES = ~byte_table((0x20, 0x20), (0x09, 0x0D))
LINE_BYTES = ~byte_table((0x0A, 0x0A))
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WORDS = 3


@dataclass(frozen=True)
class Band:
    """Accepted values: characters per token from ``min_chars`` to
    ``max_chars``, the share of byte tokens up to ``max_bytes``, and bits of
    token entropy from ``min_entropy``."""

    min_chars: float
    max_chars: float
    max_bytes: float
    min_entropy: float


# Lower limits per language lie between labelled prose, of which under one
# document in a hundred falls outside, and text with a symbol run in every
# other word.
COMMON_LATIN = Band(2.12, 8.0, 0.10, 5.95)
BANDS = {
    **dict.fromkeys("it pt nl sv da nb no ca gl ro id ms pl hr sl eu".split(), COMMON_LATIN),
    "en": Band(2.35, 8.0, 0.10, 6.00),
    "de": Band(2.36, 8.0, 0.10, 6.00),
    "es": Band(2.12, 8.0, 0.10, 6.00),
    "fr": Band(2.13, 8.0, 0.10, 5.95),
}
# Limits per script leave in nearly all natural text of each language measured,
# such as Vietnamese and Turkish for Latin.  The last band is for scripts that
# the vocabulary covers by bytes, and for those not measured.
SCRIPT_BANDS = {
    "latin": Band(1.40, 8.0, 0.10, 5.95),
    "greek": Band(0.95, 8.0, 0.10, 4.50),
    "cyrillic": Band(1.30, 8.0, 0.10, 5.60),
    "arabic": Band(0.70, 8.0, 0.30, 3.60),
    "devanagari": Band(0.85, 8.0, 0.20, 4.65),
    "thai": Band(0.93, 8.0, 0.10, 5.00),
    "han": Band(0.80, 8.0, 0.45, 5.95),
    "hangul": Band(0.80, 8.0, 0.30, 5.95),
}
OTHER = Band(0.25, 8.0, 0.98, 3.30)

# First characters of the ranges of letters, each up to the next.
SCRIPT_STARTS = [
    (0x00, ""), (0x41, "latin"), (0x5B, ""), (0x61, "latin"), (0x7B, ""), (0xC0, "latin"), (0x250, ""), (0x370, "greek"), (0x400, "cyrillic"),
    (0x530, "other"), (0x600, "arabic"), (0x700, "other"), (0x750, "arabic"), (0x780, "other"), (0x900, "devanagari"), (0x980, "other"),
    (0xE00, "thai"), (0xE80, "other"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, ""),
    (0x2C00, "other"), (0x2E00, ""), (0x3040, "han"), (0x3130, "hangul"), (0x3190, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0xFB50, "arabic"), (0xFE00, ""), (0xFE70, "arabic"), (0xFEFF, ""), (0x10000, "other"),
    (0x1F000, ""), (0x20000, "han"), (0x323B0, ""),
]

COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, "
    "n_tokens bigint, chars_per_token double, byte_share double, token_entropy double, kept boolean"
)


def repeated_lines(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """Per text, its lines with a word that equal an earlier line."""
    lines = find_words(data, offsets, LINE_BYTES)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    keys = mix(hash_ranges(data, lines.starts, lines.ends) + lines.owners().astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return per_text(again & filled, lines.bounds)


def repeated_words(hashes: np.ndarray, words: Words) -> np.ndarray:
    """Per text, its words in a run of three words that the text repeats."""
    owners = words.owners()
    keys = windows(hashes, REPEAT_WORDS)
    n = len(keys)
    inside = owners[:n] == owners[REPEAT_WORDS - 1 :][:n] if n else np.empty(0, bool)
    at = np.flatnonzero(inside)
    keys = mix(keys[at] + owners[at].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys) + 1, bool)
    twice[1:-1] = same
    twice[:-1][: len(same)] |= same
    covered = np.zeros(len(hashes), bool)
    for j in range(REPEAT_WORDS):
        covered[at[order[twice[: len(order)]]] + j] = True
    return per_text(covered, words.bounds)


def token_measures(ids: np.ndarray, chars: int, first_byte: int) -> tuple[float, float, float]:
    """Characters per token, share of byte tokens, and bits of entropy per
    token, corrected for the number of tokens seen (Miller and Madow)."""
    n = len(ids)
    if not n:
        return 0.0, 0.0, 0.0
    line_break = first_byte + 10
    of_bytes = (ids >= first_byte) & (ids < first_byte + 256) & (ids != line_break)
    counts = np.unique(ids, return_counts=True)[1]
    entropy = np.log2(n) - (counts * np.log2(counts)).sum() / n + (len(counts) - 1) / (2 * n * np.log(2))
    return chars / n, float(of_bytes.mean()), float(entropy)


def main_script(text: str) -> str:
    """The script of most letters of ``text``; empty without letters."""
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ranges = np.bincount(np.searchsorted([start for start, _ in SCRIPT_STARTS], chars, "right") - 1, minlength=len(SCRIPT_STARTS))
    counts = {script: 0 for _, script in SCRIPT_STARTS if script}
    for (_, script), n in zip(SCRIPT_STARTS, ranges.tolist()):
        if script:
            counts[script] += n
    most = max(counts, key=counts.get)
    return most if counts[most] else ""


def band_of(lang: str | None, text: str | None, bands: dict[str, Band], default: Band | None) -> Band:
    """The band of a language code like ``en``, ``EN`` or ``en-US``; without
    one ``default``, or else the band of the text's main script."""
    code = (lang or "").strip().lower().replace("_", "-").partition("-")[0]
    return bands.get(lang) or bands.get(code) or default or SCRIPT_BANDS.get(main_script(text or ""), OTHER)


def add_quality(docs: DataFrame, model_file: str, bands: dict[str, Band] | None = None, default: Band | None = None, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with the measures and ``kept``.

    A text fails at once with fewer than 50 words or with more than half of
    its words in repeated runs of three (``base_failed``).  The bands judge
    the others.  Without a language column, or with a null or unlisted
    language, ``default`` holds, or if that is None the band of the text's main
    script.  Null and empty texts have no words
    and fail.  Every row is judged alone, so repeated rows are judged alike.
    """
    bands = BANDS if bands is None else bands
    language = next((c for c in docs.columns if c.lower() == lang.lower()), None)

    def setup():
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        first_byte = model.piece_to_id("<0x00>")

        def measure(part: Slice) -> dict:
            words = find_words(part.data, part.offsets, WORD_BYTES)
            hashes = hash_ranges(part.data, words.starts, words.ends)
            n_words = np.diff(words.bounds)
            chars = per_text((part.data & 0xC0) != 0x80, part.offsets)
            in_words = per_text(((part.data & 0xC0) != 0x80) & WORD_BYTES[part.data], part.offsets)
            repeats = repeated_words(hashes, words)
            failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
            texts = part.texts.to_pylist()
            ids = [np.array(model.encode(t), np.int32) for t in texts]
            made = np.array([token_measures(x, int(n), first_byte) for x, n in zip(ids, chars)]).reshape(-1, 3)
            langs = part.batch.column(language).to_pylist() if language else [None] * len(part)
            limits = [band_of(x, t, bands, default) for x, t in zip(langs, texts)]
            good = [b.min_chars <= c <= b.max_chars and s <= b.max_bytes and e >= b.min_entropy for b, (c, s, e) in zip(limits, made.tolist())]
            return {
                "n_words": n_words.astype(np.int64),
                "word_chars": in_words,
                "n_symbols": per_text(SYMBOLS[part.data], part.offsets),
                "n_dup_lines": repeated_lines(part.data, part.offsets, words),
                "n_repeat_words": repeats,
                "base_failed": failed,
                "n_tokens": np.array([len(x) for x in ids], np.int64),
                "chars_per_token": pa.array(made[:, 0]),
                "byte_share": pa.array(made[:, 1]),
                "token_entropy": pa.array(made[:, 2]),
                "kept": ~failed & np.array(good, bool),
            }

        return measure

    return add_text_columns(docs, text, COLUMNS, setup)
