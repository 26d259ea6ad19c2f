"""How probable a text is, by a lattice of subwords over an existing vocabulary.

A text is read as lower-cased words and an end. Every way to write a word in pieces of
the vocabulary is a path through a lattice; a path weighs as much as the product of its
pieces' probabilities, and the word as much as all its paths together, summed up from left
to right in logarithms. No piece crosses a blank, so the probability of a text is the product
of those of its words.

Words counted in training texts add to this: a word seen ``n`` times among ``N`` has the
probability ``(n + s * lattice) / (N + s)``, where ``s`` is the number of different words. What
is learned thus grows with the corpus, and unseen words rest on the lattice alone.

Each different word of the corpus is judged once. The most common ones, a bounded number,
travel to the tasks that read the texts; a text's other words are joined with their facts.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.storage import Stager
from .columns import unused_name

# The most words that travel to the tasks.
COMMON = 1 << 18
# Longer words are known by their digest, so that no key is long.
LONGEST = 64
# Different words that a task holds before it passes their counts on.
HELD_WORDS = 1 << 19
# How the vocabulary writes a blank, with which every word begins.
BLANK = "▁".encode()
# The end of a text is counted as a word; words are never empty.
END = b""
# The lattice expects a text to end after this many words.
WORDS_OF_TEXT = 1000
TALLY = T.StructType(
    [T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in ("base", "score", "lattice")]
    + [T.StructField("others", T.MapType(T.BinaryType(), T.LongType()))]
)


def piece_probabilities(scores: list[float]) -> list[float]:
    """Natural logarithms of the pieces' probabilities, from the scores that a vocabulary gives them.

    The scores of a unigram vocabulary are these logarithms. One made by merging pairs
    has whole numbers instead, which fall from frequent pieces to rare ones; the piece at place
    ``r`` then counts as ``1 / r``, as word frequencies do by Zipf's law.
    """
    if any(s != int(s) for s in scores):
        return scores
    order = sorted(range(len(scores)), key=lambda i: -scores[i])
    total = math.log(sum(1 / r for r in range(1, len(scores) + 1)))
    out = [0.0] * len(scores)
    for rank, i in enumerate(order, 1):
        out[i] = -math.log(rank) - total
    return out


def read_vocabulary(path: str) -> dict[bytes, float]:
    """Pieces of a SentencePiece model with their log-probabilities.

    A byte that is no piece of its own has a byte piece, the rarest of the vocabulary,
    so that every text has a path.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [
        i for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))
        and BLANK not in model.id_to_piece(i)[1:].encode()
    ]
    scores = [model.get_score(i) for i in ids]
    scores = piece_probabilities([*scores, *[min(scores) - 1] * 256])
    pieces = {bytes([b]): score for b, score in enumerate(scores[len(ids) :])}
    return pieces | {model.id_to_piece(i).encode(): score for i, score in zip(ids, scores)}


class Lattice:
    """Log10 probabilities of words over all their segmentations."""

    def __init__(self, pieces: dict[bytes, float]) -> None:
        self.pieces, self.longest = pieces, max(map(len, pieces))
        self.text, self.reached = b"", [0.0]

    def word(self, word: bytes) -> float:
        """The weight of ``word`` and the blank before it, or of a text's end.

        Words in alphabetical order are judged faster, as they share beginnings.
        """
        if word == END:
            return -math.log10(WORDS_OF_TEXT)
        return self.forward(BLANK + word) / math.log(10) + math.log10(1 - 1 / WORDS_OF_TEXT)

    def forward(self, text: bytes) -> float:
        """Sum over all segmentations: each place takes on the weight of every piece that ends there.

        Places within the beginning that ``text`` shares with the last one keep their sums.
        """
        pieces, longest, reached = self.pieces, self.longest, self.reached
        same = len(os.path.commonprefix([self.text, text]))
        del reached[same + 1 :]
        for end in range(same + 1, len(text) + 1):
            arcs = [
                reached[start] + pieces[piece]
                for start in range(max(0, end - longest), end)
                if (piece := text[start:end]) in pieces
            ]
            if len(arcs) == 1:
                reached.append(arcs[0])
            else:
                best = max(arcs)
                reached.append(best + math.log(sum([math.exp(a - best) for a in arcs])))
        self.text = text
        return reached[-1]


def words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space; only A to Z are lower-cased."""
    return (text or b"").lower().split()


def key(word: bytes) -> bytes:
    return word if len(word) <= LONGEST else b" " + hashlib.sha256(word).digest()


def count_words(texts: DataFrame, lattice: Lattice) -> DataFrame:
    """``word, n, used, lattice`` of every different word: how often training texts and all texts hold it.

    ``texts`` has a binary text and whether it is a training text. Each text adds one ``END``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["word", "n", "used", "long_word"]
        seen: tuple[Counter, Counter] = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            found = list(seen[0] | seen[1])
            columns = [
                pa.array([key(w) for w in found], pa.binary()),
                pa.array([seen[1][w] for w in found], pa.int64()),
                pa.array([seen[0][w] + seen[1][w] for w in found], pa.int64()),
                # Only its digest travels, so a long word is judged here.
                pa.array([lattice.word(w) if len(w) > LONGEST else None for w in found], pa.float64()),
            ]
            for counts in seen:
                counts.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for text, training in zip(*batch.columns):
                counts = seen[training.as_py()]
                counts.update(words(text.as_py()))
                counts[END] += 1
                if len(counts) >= HELD_WORDS:
                    yield flush()
        yield flush()

    @F.arrow_udf(T.DoubleType())
    def judge(found: pa.Array) -> pa.Array:
        return pa.array([lattice.word(word) for word in found.to_pylist()], pa.float64())

    counted = texts.mapInArrow(count, "word binary, n long, used long, long_word double").groupBy("word")
    counted = counted.agg(F.sum("n").alias("n"), F.sum("used").alias("used"), F.max("long_word").alias("long_word"))
    short = counted.where("long_word is null").sortWithinPartitions("word").withColumn("lattice", judge("word"))
    return short.unionByName(counted.where("long_word is not null").withColumn("lattice", F.col("long_word"))).drop("long_word")


def score_texts(
    docs: DataFrame, training: Column, pieces: dict[bytes, float], text: str = "text", scored: str = "scored"
) -> DataFrame:
    """All columns of ``docs`` but the text, and the struct ``scored``, learned from the rows where ``training`` holds.

    It has ``n_tokens`` (words and the end), ``n_known`` (those that occur in training texts),
    ``train_tokens`` (how many the training texts have in all), and log10 probabilities of the whole text: ``score`` by
    the model, ``lattice`` by the vocabulary alone, and ``base`` by smoothed word counts. A null text is empty and
    still has its end. All rows are kept; a column already called ``scored`` is replaced.
    """
    stage = Stager(docs.sparkSession)
    texts = docs.select(F.col(text).cast("binary"), F.coalesce(training, F.lit(False)))
    counted = stage(count_words(texts, Lattice(pieces)), "words")
    steps = [1 << i for i in range(50)]
    sizes = counted.agg(F.sum("n"), F.count_if(F.col("n") > 0), *(F.count_if(F.col("used") >= s) for s in steps)).first()
    total, distinct = sizes[0] or 0, sizes[1]
    least = next(s for s, size in zip(steps, sizes[2:]) if size <= COMMON)

    weight = max(distinct, 1)
    prior = F.col("lattice") + math.log10(weight)
    facts = counted.select(
        "word",
        "used",
        (F.col("n") > 0).cast("long").alias("known"),
        F.log10((F.col("n") + 0.5) / (total + 0.5 * (distinct + 1))).alias("base"),
        (F.when(F.col("n") > 0, F.log10(F.col("n") + F.pow(F.lit(10.0), prior))).otherwise(prior) - math.log10(total + weight)).alias("score"),
        "lattice",
    )
    values = ["known", "base", "score", "lattice"]
    common = docs.sparkSession.sparkContext.broadcast(
        facts.where(F.col("used") >= least).select("word", *values).toArrow().to_pydict()  # at most COMMON rows
    )
    table: dict[bytes, tuple] = {}

    @F.arrow_udf(TALLY)
    def tally(batch: pa.Array) -> pa.Array:
        if not table:
            columns = common.value
            table.update(zip(columns["word"], zip(*(columns[v] for v in values))))
        rows = []
        for value in batch:
            found = Counter(words(value.as_py()))
            found[END] = 1
            known, base, score, lattice, others = 0, 0.0, 0.0, 0.0, []
            for word, n in found.items():
                fact = table.get(key(word))
                if fact:
                    known += n * fact[0]
                    base += n * fact[1]
                    score += n * fact[2]
                    lattice += n * fact[3]
                else:
                    others.append((key(word), n))
            rows.append((found.total(), known, base, score, lattice, others))
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.map_(pa.binary(), pa.int64())]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], TALLY.names)

    others = [c for c in docs.columns if c.lower() not in (text.lower(), scored.lower())]
    row, part = unused_name(docs, "row"), unused_name(docs, "part")
    tallied = docs.select(*others, F.monotonically_increasing_id().alias(row), tally(F.col(text).cast("binary")).alias(part))
    tallied = stage(tallied, "tallied")
    rare = tallied.select(F.col(row).alias("of_row"), F.explode(f"{part}.others").alias("word", "times"))
    rare = rare.join(facts.where(F.col("used") < least), "word").groupBy("of_row")
    rare = rare.agg(*(F.sum(F.col("times") * F.col(v)).alias(v) for v in values))
    total_of = lambda name, found: (F.col(f"{part}.{found}") + F.coalesce(rare[name], F.lit(0))).alias(found)
    return tallied.join(rare, F.col(row) == rare["of_row"], "left").select(
        *(tallied[c] for c in others),
        F.struct(
            F.col(f"{part}.n_tokens"),
            total_of("known", "n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            *(total_of(v, v) for v in ("score", "lattice", "base")),
        ).alias(scored),
    )
