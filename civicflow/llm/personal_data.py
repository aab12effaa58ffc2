"""Personal data found by expanding anchors.

One Aho-Corasick pass over a text finds at-signs, digits, plus signs, URL
schemes, and words that announce an account or a street.  A small parser per
anchor then expands to the left and right of it and validates what it finds,
so text without anchors costs one look per character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from civicflow.llm.blocks import Slice, add_text_columns

KINDS = ("email", "ip", "card", "phone", "account", "login", "street")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Numbers start with a digit or plus sign and hold only these characters, so
# each such zone can be searched by itself.
ZONE = re.compile(r"[0-9+][\x20().0-9+-]*")
# If a run of digits starts no address, no later digit of it does.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?:\s*(?:no\.?|number|nr\.?))?[\s:#]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}|[0-9](?:[\x20-]?[0-9]){5,19})")
LOGIN = re.compile(r"[^\s/:@]{1,256}:[^\s/@]{1,256}@[\w.-]{0,255}\w")
STREET = re.compile(r"[0-9]{1,5}\x20(?:[A-Z][a-z'-]{1,20}\x20){1,3}$")
CUES = {
    "account": ("account", "Account", "ACCOUNT", "IBAN", "iban", "Konto", "konto", "cuenta", "Cuenta", "compte", "Compte"),
    "street": ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive"),
}


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number holds."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban(text: str) -> bool:
    """Whether the check digits of an account number with country code hold."""
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def numbers(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Addresses, cards and phones in a zone.  A match that fails its check is
    dropped; no shorter one is tried in its place."""
    for m in IP.finditer(text, start, end):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text, start, end):
        if m.end() - m.start() >= 13 and 13 <= len(d := re.sub(r"[\x20-]", "", m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in PHONE.finditer(text, start, end):
        if 9 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
            yield "phone", *m.span()


class Finder:
    """Finds the spans of personal data in a text."""

    def __init__(self):
        import ahocorasick

        self.anchors = ahocorasick.Automaton()
        for word in ("@", "+", *"0123456789"):
            self.anchors.add_word(word, (word if word == "@" else "number", 1))
        self.anchors.add_word("://", ("login", 3))
        for kind, words in CUES.items():
            for word in words:
                self.anchors.add_word(word, (kind, len(word)))
        self.anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """``kind, start, end`` in code points, ordered by kind, then start."""
        found, zone, mail, account = [], 0, 0, 0
        for last, (kind, size) in self.anchors.iter(text):
            if kind == "number":
                if last >= zone:
                    zone = ZONE.match(text, last).end()
                    if zone - last > 6:
                        found += numbers(text, last, zone)
            elif kind == "@":
                start = last
                while start > mail and text[start - 1] in LOCAL_PART:
                    start -= 1
                if start < last and (m := DOMAIN.match(text, last + 1)):
                    found.append(("email", start, m.end()))
                    mail = m.end()
                else:
                    mail = last + 1
            elif kind == "login":
                if m := LOGIN.match(text, last + 1):
                    found.append(("login", *m.span()))
            elif kind == "account":
                m = ACCOUNT.match(text, last + 1)
                if m and m.start(1) >= account and (m[1][0].isdigit() or iban(m[1])):
                    found.append(("account", *m.span(1)))
                    account = m.end(1)
            elif m := STREET.search(text, max(0, last + 1 - size - 70), last + 1 - size):
                found.append(("street", m.start(), last + 1))
        return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


SPANS = "personal_spans array<struct<kind:string,start:bigint,end:bigint>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def add_personal_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_spans``: kind, start and end of each finding in
    code points, end exclusive, by kind and start.  Null and empty texts have
    none; spans of different kinds may overlap."""

    def setup():
        finder = Finder()

        def measure(part: Slice) -> dict:
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in finder.spans(t)] for t in part.texts.to_pylist()]
            return {"personal_spans": pa.array(rows, _SPANS_ARROW)}

        return measure

    return add_text_columns(docs, text, SPANS, setup)


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each run of overlapping spans replaced by the kind of its
    first one in angle brackets."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in its text replaced by ``<KIND>``.  The
    column keeps its name and moves to the end; a null text becomes empty."""

    def setup():
        finder = Finder()
        return lambda part: {text: pa.array([redacted(t, finder.spans(t)) for t in part.texts.to_pylist()], pa.string())}

    return add_text_columns(docs, text, f"`{text}` string", setup)
