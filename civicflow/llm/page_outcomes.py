"""Outcomes of web pages, judged by what their own html shows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(?:script|style|head)\b.*?(?:</(?:script|style|head)|\z)"
LINK = r"(?is)<a\b.*?(?=</?a\b|\z)"
TAG = r"<[^<>]*>"
ESCAPED_SYMBOL = r"&(?:amp|lt|gt|#124|#35|#36|#37|#42);"
SYMBOL = r"[#*$%&|<>]"
MAX_SYMBOLS_PER_WORD = 0.2
MAX_LINKED_SHARE = 0.5
MAX_REPEATED_SHARE = 0.5


def plain_text(html: Column) -> Column:
    """``html`` without tags; an escaped symbol is one symbol, other escapes
    are spaces."""
    text = F.regexp_replace(F.regexp_replace(html, TAG, " "), ESCAPED_SYMBOL, "#")
    return F.trim(F.regexp_replace(text, r"&#?\w+;|\s+", " "))


def with_page_outcomes(pages: DataFrame) -> DataFrame:
    """``pages`` with ``bad``: whether the page's own text has many symbols,
    lies mostly in links, or mostly repeats its runs of three words.  A page
    without text has a null outcome."""
    shown = pages.withColumn("_shown", F.regexp_replace("html", HIDDEN, " "))
    texts = shown.withColumns({"_text": plain_text(F.col("_shown")), "_unlinked": plain_text(F.regexp_replace("_shown", LINK, " "))})
    split = texts.withColumn("_words", F.split("_text", r"\s+")).withColumn("_n", F.size("_words"))
    word = lambda i: F.get("_words", i)
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.col("_n") - 3, F.lit(0))), lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)))
    measured = split.withColumn("_runs", runs)
    symbols = F.regexp_count("_text", F.lit(SYMBOL)) > MAX_SYMBOLS_PER_WORD * F.col("_n")
    linked = F.regexp_count("_unlinked", F.lit(r"\S+")) < (1 - MAX_LINKED_SHARE) * F.col("_n")
    repeated = F.size(F.array_distinct("_runs")) < (1 - MAX_REPEATED_SHARE) * F.size("_runs")
    return measured.withColumn("bad", F.when(F.col("_text") != "", symbols | linked | repeated)).select(*pages.columns, "bad")
