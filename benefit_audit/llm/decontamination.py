"""Finding passages of benchmark items inside documents.

Texts are read as words: runs of digits, letters and non-ASCII characters, with
A-Z lower-cased. Every run of ``window`` item words becomes a pattern, and all
patterns share one Aho-Corasick automaton whose letters are whole words, so a
document is scanned once, whatever the number of items, and a match position is
a word number. Word numbers of matches are mapped back to characters of the
original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import Stager
from .columns import unused_name

# Bytes that are not part of a word become blanks; A-Z become a-z.
_TO_WORDS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)
_WORD = re.compile(rb"[^ ]+")
# Words are written as single characters from here on; the range below holds surrogates.
_FIRST_LETTER = 0xE000
# Windows in one automaton; each takes up to 64 bytes for each of its words, so about 160 MB in all.
BLOCK_WORDS = 250_000

FOUND = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,"
    " words: array<struct<first: int, end: int>>, spans: array<struct<start: int, end: int>>>"
)
_RANGES = [pa.list_(pa.struct({a: pa.int32(), "end": pa.int32()})) for a in ("first", "start")]
_FOUND_ARROW = pa.struct(
    {"n_words": pa.int64(), "n_hit": pa.int64(), "item_ids": pa.list_(pa.string()), "words": _RANGES[0], "spans": _RANGES[1]}
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_WORDS).split()


def item_blocks(items: DataFrame, item_id: str, text: str, window: int, block_words: int) -> Iterator[dict]:
    """Windows of all items, each with the ids of its items, in blocks of about ``block_words`` windows.

    Items stream through the driver one partition at a time.
    """
    block: dict[tuple, set] = defaultdict(set)
    chosen = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).cast("binary").alias("text"))
    for row in chosen.toLocalIterator():
        words = words_of(row["text"])
        for i in range(max(1, len(words) - window + 1) if words else 0):
            block[tuple(words[i : i + window])].add(row["id"])
            if len(block) >= block_words:
                yield dict(block)
                block.clear()
    yield dict(block)


def build_automaton(block: dict) -> tuple[dict[bytes, str], ahocorasick.Automaton]:
    """The letter of each item word, and the automaton over windows written in these letters."""
    letters: dict[bytes, str] = {}
    automaton = ahocorasick.Automaton()
    for words, ids in block.items():
        key = "".join([letters.setdefault(w, chr(_FIRST_LETTER + len(letters))) for w in words])
        automaton.add_word(key, (len(words), sorted(i for i in ids if i is not None)))
    automaton.make_automaton()
    return letters, automaton


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def characters(text: bytes, flat: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Character ranges of the original text that hold the given ranges of its words."""
    places = [m.span() for m in _WORD.finditer(flat)] if ranges else []
    spans, byte, char = [], 0, 0
    for first, end in ranges:
        ends = []
        for to in (places[first][0], places[end - 1][1]):
            char += len(text[byte:to].decode("utf-8", "replace"))
            byte = to
            ends.append(char)
        spans.append({"start": ends[0], "end": ends[1]})
    return spans


def scan(text: bytes | None, earlier: dict | None, letters: dict, automaton: ahocorasick.Automaton) -> dict:
    """What one automaton finds in one text, together with what earlier ones found."""
    text = text or b""
    flat = text.translate(_TO_WORDS)
    words = flat.split()
    ids = set(earlier["item_ids"]) if earlier else set()
    ranges = [(r["first"], r["end"]) for r in earlier["words"]] if earlier else []
    if len(automaton):
        for last, (length, found) in automaton.iter("".join([letters.get(w, "\0") for w in words])):
            ids.update(found)
            ranges.append((last - length + 1, last + 1))
    ranges = merged(ranges)
    return {
        "n_words": len(words),
        "n_hit": sum(end - first for first, end in ranges),
        "item_ids": sorted(ids),
        "words": [{"first": first, "end": end} for first, end in ranges],
        "spans": characters(text, flat, ranges),
    }


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    found: str = "found",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add the column ``found`` to ``docs``: which items occur in the text, and where.

    ``found`` holds ``n_words``, ``n_hit`` (words inside any occurrence of any
    window), ``item_ids`` (as strings, in string order), ``words`` (the ranges of
    word numbers hit) and ``spans`` (the same ranges as characters of the original
    text); ends are exclusive. All rows and other columns are kept; a column
    already called ``found`` is replaced.

    An item shorter than ``window`` is one window; an item without words matches
    nothing; an item without an id marks words but is not listed. A null or empty
    text has no words. Any number of items is handled: after ``block_words``
    windows the next automaton scans the documents again and adds to what the
    earlier ones found.
    """
    stage = Stager(docs.sparkSession)
    out = docs.withColumn(found, F.lit(None).cast(FOUND))
    for number, block in enumerate(item_blocks(items, item_id, item_text, window, block_words)):
        if number:
            out = stage(out, f"scan-{number}")
        model = docs.sparkSession.sparkContext.broadcast(block)
        out = out.withColumn(found, _search(model)(F.col(text).cast("binary"), F.col(found)))
    return out


def _search(model):
    built: list = []  # the automaton, once the first batch of a task needs it

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        if not built:
            built.append(build_automaton(model.value))
        return pa.array([scan(t.as_py(), e.as_py(), *built[0]) for t, e in zip(texts, earlier)], _FOUND_ARROW)

    return search


def without_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of any item; see ``find_items``."""
    found = unused_name(docs, "found")
    return find_items(docs, items, found=found, **options).where(F.col(found).n_hit == 0).drop(found)
