"""What sets the sources of a language apart: how often each uses the language's words.

Two passes over the texts. The first finds the words to compare: those in at least
``least_docs`` documents of their language. They get perfect hashes, in shards of bounded size.
The second pass counts their occurrences in each group of language and source: tasks hold as
many shards as fit, and a plain array with a number for every group and word. Further passes
take on further shards, if there are more.

All arithmetic is in whole numbers. A word's share in a group is
``1 + floor(10**9 * (n + 1) / (N + V))`` for ``n`` of the group's ``N`` occurrences and ``V`` words, and a share ``p``
diverges from another, ``q``, by ``floor((p - q)**2 / q)``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.storage import Stager
from .flat import flat_bytes
from .perfect_hash import PerfectHashes, build, word_hashes

# Different words that a task of the first pass holds before it passes their counts on.
HELD_WORDS = 1 << 19
# The most words of a shard; and of a shard's words times its language's sources.
SHARD_WORDS = 1 << 14
SHARD_CELLS = 1 << 22
# The most words whose hashes tasks hold at once, and the most counts beside them.
PASS_WORDS = 1 << 20
HELD_COUNTS = 1 << 24
# Bytes of text that the second pass takes on at once.
STRETCH = 1 << 21
_WORD = re.compile(rb"[a-z\x80-\xff]+")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INSIDE = np.array([bool(_WORD.match(bytes([c]))) for c in _LOWER])


def document_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, docs``: in how many rows of ``lang, text`` each word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, words in seen.items():
                columns = [pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()), pa.array(words.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "docs"])
            seen.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen.setdefault(lang, Counter()).update(set(_WORD.findall(text.as_py().lower())))
                if sum(map(len, seen.values())) >= HELD_WORDS:
                    yield from flush()
        yield from flush()

    counted = texts.select("lang", F.col("text").cast("binary")).mapInArrow(count, "lang string, word binary, docs long")
    return counted.groupBy("lang", "word").agg(F.sum("docs").alias("docs"))


def hash_of(words: Column) -> Column:
    @F.arrow_udf(T.LongType())
    def hashed(batch: pa.Array) -> pa.Array:
        data, bounds = flat_bytes(batch)
        return pa.array(word_hashes(data, bounds[:-1], bounds[1:]).view(np.int64))

    return hashed(words)


def hash_shards(words: DataFrame) -> DataFrame:
    """A perfect hash for each ``lang, shard`` of ``words``; ``left_out`` has words that it can't tell apart."""

    def make(key: tuple, rows: pa.Table) -> pa.Table:
        found = rows.column("word").combine_chunks()
        sizes, taken, order = build(rows.column("hashed").to_numpy().view(np.uint64))
        left_out = np.setdiff1d(np.arange(len(found)), order)
        return pa.Table.from_pydict(
            {
                "lang": [key[0]], "shard": [key[1]], "n_words": [len(order)], "sizes": [sizes],
                "taken": [np.packbits(taken, bitorder="little").tobytes()],
                "words": [found.take(pa.array(order)).to_pylist()], "left_out": [found.take(pa.array(left_out)).to_pylist()],
            },
            schema=pa.schema(
                [("lang", pa.string()), ("shard", pa.int32()), ("n_words", pa.int64()), ("sizes", pa.list_(pa.int64())),
                 ("taken", pa.binary()), ("words", pa.list_(pa.binary())), ("left_out", pa.list_(pa.binary()))]
            ),
        )

    schema = "lang string, shard int, n_words long, sizes array<long>, taken binary, words array<binary>, left_out array<binary>"
    return words.groupBy("lang", "shard").applyInArrow(make, schema)


class WordCounts:
    """Counts of the words of some shards, in every group that a task has seen."""

    def __init__(self, shards: list[dict]) -> None:
        """``shards`` are rows of ``hash_shards`` with ``shards``, the number of their language's, in order."""
        self.shards = shards
        self.hashes = PerfectHashes([s["sizes"] for s in shards], [s["taken"] for s in shards], [w for s in shards for w in s["words"]])
        self.first = np.cumsum([0, *(s["n_words"] for s in shards)])
        # Of each language: its first shard here, and the numbers of its words.
        self.langs: dict[str, list[int]] = {}
        for i, s in enumerate(shards):
            self.langs.setdefault(s["lang"], [i, i])[1] = i + 1
        self.left_out = {(s["lang"], w): s["shard"] for s in shards for w in s["left_out"]}
        self.counts, self.used = np.zeros(1 << 16, np.int64), 0
        self.groups: dict[tuple[str, str], int] = {}
        self.others: Counter = Counter()

    def add(self, lang: str, source: str, data: np.ndarray) -> None:
        """Count the words in ``data``, lower-cased texts with a zero byte after each."""
        low, high = self.langs[lang]
        inside = np.append(_INSIDE[data], False)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        hashes = word_hashes(data, starts, ends)
        shard = (hashes >> np.uint64(33)).astype(np.int64) % self.shards[low]["shards"] - self.shards[low]["shard"]
        here = (shard >= 0) & (shard < high - low)
        starts, ends = starts[here], ends[here]
        found = self.hashes.verified(self.hashes.numbers(low + shard[here], hashes[here]), data, starts, ends)
        if self.left_out:
            for i in np.flatnonzero(found < 0):
                word = data[starts[i] : ends[i]].tobytes()
                if (lang, word) in self.left_out:
                    self.others[lang, source, self.left_out[lang, word], word] += 1
        begin = self.groups.get((lang, source))
        if begin is None:
            begin = self.groups[lang, source] = self.used
            self.used += int(self.first[high] - self.first[low])
            if self.used > len(self.counts):
                self.counts = np.append(self.counts, np.zeros(max(self.used - len(self.counts), len(self.counts)), np.int64))
        np.add.at(self.counts, begin - self.first[low] + found[found >= 0], 1)

    def flush(self) -> Iterator[pa.RecordBatch]:
        """``lang, source, shard, word_no, n, word`` of all that occurred; ``word`` only where it has no number."""
        names = ["lang", "source", "shard", "word_no", "n", "word"]
        for (lang, source), begin in self.groups.items():
            low, high = self.langs[lang]
            for s in range(low, high):
                at = begin + self.first[s] - self.first[low]
                counts = self.counts[at : at + self.shards[s]["n_words"]]
                seen = np.flatnonzero(counts)
                same = lambda value, kind: pa.repeat(pa.scalar(value, kind), len(seen))
                columns = [same(lang, pa.string()), same(source, pa.string()), same(self.shards[s]["shard"], pa.int32())]
                columns += [pa.array(seen), pa.array(counts[seen]), pa.nulls(len(seen), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)
        for (lang, source, shard, word), n in self.others.items():
            row = dict(zip(names, (lang, source, shard, None, n, word)))
            yield pa.RecordBatch.from_pylist([row], pa.schema(zip(names, (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))))
        self.counts[:] = 0
        self.used = 0
        self.groups.clear()
        self.others.clear()


def stretches(data: np.ndarray) -> Iterator[np.ndarray]:
    """``data`` in pieces of about ``STRETCH`` bytes that cut no word."""
    at = 0
    while at < len(data):
        end = min(at + STRETCH, len(data))
        while end < len(data) and _INSIDE[data[end]]:
            end += 1
        yield data[at:end]
        at = end


def count_occurrences(texts: DataFrame, shards: DataFrame) -> DataFrame:
    """``lang, source, shard, word_no, word, n``: how often each group of ``lang, source, text`` has each word of ``shards``."""
    spark = texts.sparkSession
    # One small row for each shard.
    sizes = shards.select("lang", "shard", F.expr("n_words + size(left_out)").alias("size")).orderBy("lang", "shard").collect()
    passes: list[list] = []
    held = PASS_WORDS
    for row in sizes:
        if held + row["size"] > PASS_WORDS:
            passes.append([])
            held = 0
        passes[-1].append(row)
        held += row["size"]
    counted = []
    for rows in passes:
        (first, last) = ((r["lang"], r["shard"]) for r in (rows[0], rows[-1]))
        place = F.struct("lang", "shard")
        within = place.between(*(F.struct(F.lit(lang).alias("lang"), F.lit(shard).alias("shard")) for lang, shard in (first, last)))
        # At most PASS_WORDS words.
        held_shards = spark.sparkContext.broadcast(shards.where(within).orderBy("lang", "shard").toArrow().to_pylist())

        def count(batches: Iterator[pa.RecordBatch], held_shards=held_shards) -> Iterator[pa.RecordBatch]:
            counts = WordCounts(held_shards.value)
            for batch in batches:
                rows = pa.Table.from_batches([batch]).append_column("row", pa.array(np.arange(batch.num_rows)))
                for group in rows.group_by(["lang", "source"]).aggregate([("row", "list")]).to_pylist():
                    if group["lang"] in counts.langs:
                        data, _ = flat_bytes(pc.binary_join_element_wise(batch.column("text").take(pa.array(group["row_list"])), b"", b"\0"))
                        for stretch in stretches(data):
                            counts.add(group["lang"], group["source"], _LOWER[stretch])
                if counts.used >= HELD_COUNTS:
                    yield from counts.flush()
            yield from counts.flush()

        schema = "lang string, source string, shard int, word_no long, n long, word binary"
        counted.append(texts.select("lang", "source", F.col("text").cast("binary")).mapInArrow(count, schema))
    if not counted:
        return spark.createDataFrame([], "lang string, source string, shard int, word_no long, word binary, n long")
    every = counted[0]
    for more in counted[1:]:
        every = every.unionAll(more)
    return every.groupBy("lang", "source", "shard", "word_no", "word").agg(F.sum("n").alias("n"))


def shares(n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * (n + 1) / total)``, in steps that no number outgrows."""
    share, rest = np.zeros(np.broadcast(n, total).shape, np.int64), n + 1
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // total, rest * 1000 % total
    return 1 + share


def compare_shard(counts: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """Divergences within one shard: of every two sources, and of the words that a source uses most beyond its language.

    ``groups`` has a row for each source of the language, with its total, and one for the shard's words.
    """
    of_words = pc.is_valid(groups.column("words"))
    words = pc.list_flatten(groups.filter(of_words).column("words")).combine_chunks()
    rows = groups.filter(pc.invert(of_words))
    sources, distinct = rows.column("source").combine_chunks(), int(rows.column("distinct")[0].as_py())
    totals = rows.column("total").to_numpy()
    n = np.zeros((len(sources), len(words)), np.int64)
    n[pc.index_in(counts.column("source"), sources).to_numpy(), counts.column("word_no").to_numpy()] = counts.column("n").to_numpy()
    p = shares(n, (totals + distinct)[:, None])
    q = shares(n.sum(axis=0), int(totals.sum()) + distinct)
    order = pc.rank(words, sort_keys="ascending").to_numpy() if len(words) else np.zeros(0)
    out = []
    for i, source in enumerate(sources):
        apart = ((p[i] - p) ** 2 // p).sum(axis=1)
        others = np.flatnonzero(np.arange(len(sources)) != i)
        more = np.flatnonzero((n[i] > 0) & (p[i] > q))
        value = (p[i, more] - q[more]) ** 2 // q[more]
        best = np.lexsort((order[more], -value))[:top]
        for part, items, values in (
            ("pair", sources.take(pa.array(others)), apart[others]),
            ("term", words.take(pa.array(more[best])).cast(pa.string()), value[best]),
        ):
            same = (pa.repeat(pa.scalar(v, pa.string()), len(values)) for v in (source.as_py(), part))
            out.append(pa.Table.from_arrays([*same, items, pa.array(values, pa.int64())], ["source", "part", "item", "value"]))
    return pa.concat_tables(out)


def source_divergence(
    docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_docs: int = 3, top: int = 200
) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every group of language and source in ``docs``.

    Part ``pair`` compares the source with every other one of its language: ``value`` is their divergence
    over all words. Part ``term`` lists the ``top`` words whose share in the source lies furthest above their
    share in the whole language. Ranks begin at 1 for the greatest value; equal values follow the item. Words are runs
    of letters and characters beyond ASCII, with only A to Z lower-cased. Nulls count as empty strings.
    A language without words to compare has pairs of value 0. No rows give no rows.
    """
    stage = Stager(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    groups = stage(texts.select("lang", "source").distinct(), "groups")
    kept = stage(document_counts(texts).where(F.col("docs") >= least_docs).select("lang", "word", hash_of(F.col("word")).alias("hashed")), "kept")

    langs = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(
        kept.groupBy("lang").agg(F.count("*").alias("distinct")), "lang", "left"
    ).fillna(0, ["distinct"])
    room = F.least(F.lit(SHARD_WORDS), F.greatest(F.expr(f"{SHARD_CELLS} div sources"), F.lit(1)))
    langs = stage(langs.withColumn("shards", F.greatest(F.ceil(F.col("distinct") / room), F.lit(1)).cast("int")), "langs")

    shard = F.expr("cast(shiftrightunsigned(hashed, 33) % shards as int)")
    hashes = stage(hash_shards(kept.join(langs, "lang").select("lang", shard.alias("shard"), "word", "hashed")), "hashes")
    counts = stage(count_occurrences(texts, hashes.join(langs.select("lang", "shards"), "lang")), "counts")

    # A shard's words have its numbers in order; those left out of the hash follow.
    numbered = hashes.select("lang", "shard", F.posexplode("left_out").alias("place", "word"), "n_words")
    numbered = numbered.select("lang", "shard", "word", (F.col("n_words") + F.col("place")).alias("number"))
    named = counts.where("word is not null").join(numbered, ["lang", "shard", "word"]).withColumn("word_no", F.col("number"))
    cells = counts.where("word is null").unionByName(named.select(*counts.columns)).drop("word")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    members = groups.join(totals, ["lang", "source"], "left").fillna(0, ["total"]).join(langs, "lang")
    members = members.select("lang", F.explode(F.expr("sequence(0, shards - 1)")).alias("shard"), "source", "total", "distinct")
    words = hashes.select("lang", "shard", F.concat("words", "left_out").alias("words"))
    members = members.unionByName(words, allowMissingColumns=True)

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = compare_shard(left, right, top)
        return found.add_column(0, "lang", pa.repeat(key[0].cast(pa.string()), found.num_rows))

    found = cells.groupBy("lang", "shard").cogroup(members.groupBy("lang", "shard")).applyInArrow(
        compare, "lang string, source string, part string, item string, value long"
    )
    found = stage(found, "found")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = found.where("part = 'term'")
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(
        terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    )
