"""Secrets in texts: three patterns of known forms, and strings that look random.

Random-looking strings are found by two Markov models of characters, one of
random strings and one of ordinary identifiers, both trained from labelled
samples. A string is reported when its log-likelihood ratio outweighs how rare
random strings are. Everything is written in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns of known forms, in the order in which they are listed.
PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
# An assigned value shorter than this is not a secret.
LEAST_ASSIGNED = 6
# Strings that the models judge; digits alone are a number, not a secret.
CANDIDATE = r"(?=[0-9]*[A-Za-z_+/-])[A-Za-z0-9_+/-]{16,}"
# Printable ASCII characters; the models know the pairs of these.
CODES = 128
# How many pairs the overall frequencies count for.
BACKOFF = 10.0
SPAN = "array<struct<start: int, kind_no: int, end: int, kind: string>>"


def running(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each item of an array combined with all items before it, as in a running total.

    Every pass combines items twice as far apart as the pass before, so ``n`` items take ``n log n`` steps;
    appending to a growing array would take ``n * n``. ``combine`` gets the earlier part first.
    """
    apart = F.array(*(F.lit(1 << n) for n in range(31)))
    return F.aggregate(
        apart,
        items,
        lambda done, step: F.when(
            step < F.size(done),
            F.transform(done, lambda x, i: F.when(i >= step, combine(F.get(done, i - step), x)).otherwise(x)),
        ).otherwise(done),
    )


def spans_of(text: Column, kind: str, kind_no: int, pattern: str, kept: Column | None = None) -> Column:
    """Character spans of a pattern's matches, leftmost first and without overlap.

    What lies between matches comes from ``split``, the matches themselves from
    ``regexp_extract_all``; the lengths of both add up to positions. ``kept`` may
    drop matches: an array with a boolean for each.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(
        matches,
        between,
        lambda match, gap: F.struct(F.length(match).alias("long"), (F.length(gap) + F.length(match)).alias("end")),
    )
    ends = running(
        F.filter(steps, lambda x: x["long"].isNotNull()),  # the text after the last match has none
        lambda before, x: F.struct(x["long"].alias("long"), (before["end"] + x["end"]).alias("end")),
    )
    spans = F.transform(
        ends,
        lambda x: F.struct(
            (x["end"] - x["long"]).alias("start"), F.lit(kind_no).alias("kind_no"), x["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )
    if kept is not None:
        spans = F.transform(
            F.filter(F.arrays_zip(spans.alias("span"), kept.alias("good")), lambda x: x["good"]), lambda x: x["span"]
        )
    return F.when(text.rlike(pattern), spans).otherwise(F.array()).cast(SPAN)


def without_overlaps(spans: Column, kind_no: int) -> Column:
    """``spans``, sorted, without those of ``kind_no`` that a span of another kind overlaps.

    Such a span begins later than another one ends, and ends before the next one begins.
    """
    other = lambda span: span["kind_no"] != kind_no
    marked = lambda of, value, none: F.transform(
        of, lambda s: F.struct(s.alias("span"), F.when(other(s), value(s)).otherwise(F.lit(none)).alias("bound"))
    )
    keep_bound = lambda pick: lambda before, x: F.struct(x["span"].alias("span"), pick(before["bound"], x["bound"]).alias("bound"))
    clear = lambda x, free: F.filter(x, lambda s: other(s["span"]) | free(s))
    after = clear(running(marked(spans, lambda s: s["end"], 0), keep_bound(F.greatest)), lambda s: s["bound"] <= s["span"]["start"])
    backwards = F.reverse(F.transform(after, lambda s: s["span"]))
    before = clear(
        running(marked(backwards, lambda s: s["start"], (1 << 31) - 1), keep_bound(F.least)),
        lambda s: s["bound"] >= s["span"]["end"],
    )
    return F.reverse(F.transform(before, lambda s: s["span"]))


def known_forms(text: Column) -> Column:
    """Spans of all ``PATTERNS``, in order of start, then of kind."""
    values = F.regexp_extract_all(text, F.lit(PATTERNS["assign"]), F.lit(2))
    long_enough = F.transform(values, lambda v: F.length(v) >= LEAST_ASSIGNED)
    found = [
        spans_of(text, kind, n, pattern, long_enough if kind == "assign" else None)
        for n, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    return F.array_sort(F.concat(*found))


def labelled_samples(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample_docs: int = 20_000) -> DataFrame:
    """``string, random``: samples from about ``sample_docs`` documents, drawn by a hash of their id.

    Ordinary identifiers are the texts' own words of eight characters or more
    that hold no digit. Random strings are digests of the documents' ids, written
    in hexadecimal and in base 64.
    """
    share = min(1.0, sample_docs / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64(F.lit("sample"), doc_id), F.lit(1 << 20)) < share * (1 << 20))
    words = drawn.select(F.explode(F.regexp_extract_all(text, F.lit("[A-Za-z_]{8,}"), F.lit(0))).alias("string"))
    digest = F.sha2(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), 256)
    # 256 random bits are written as 64 hexadecimal or 43 base-64 characters.
    random = drawn.select(F.explode(F.array(digest, F.substring(F.base64(F.unhex(digest)), 1, 43))).alias("string"))
    return words.withColumn("random", F.lit(False)).unionByName(random.withColumn("random", F.lit(True)))


def pair_codes(string: Column) -> Column:
    """A number for each two neighbouring characters; characters beyond ASCII count as none."""
    code = lambda at: F.least(F.ascii(F.substring(string, at, F.lit(1))), F.lit(CODES - 1))
    return F.when(
        F.length(string) > 1,
        F.transform(F.sequence(F.lit(1), F.length(string) - 1), lambda i: code(i) * CODES + code(i + 1)),
    ).otherwise(F.array().cast("array<int>"))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair: how much likelier after its first character in a random string.

    Where few pairs begin with a character, its successors follow the overall
    frequency of characters.
    """
    pairs = samples.select("random", F.explode(pair_codes(F.col("string"))).alias("pair")).groupBy("pair").agg(
        F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("ordinary")
    )
    logs = []
    rows = pairs.collect()  # at most CODES * CODES
    for kind in ("random", "ordinary"):
        counts = np.zeros((CODES, CODES))
        for r in rows:
            counts[divmod(r["pair"], CODES)] = r[kind]
        overall = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * CODES)
        logs.append(np.log((counts + BACKOFF * overall) / (counts.sum(axis=1, keepdims=True) + BACKOFF)))
    return (logs[0] - logs[1]).ravel().tolist()


def log_likelihood_ratio(string: Column, ratios: list[float]) -> Column:
    """How much better the model of random strings explains ``string``, in nats."""
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(pair_codes(string), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text", secrets: str = "secrets", odds: float = 12.0) -> DataFrame:
    """Add the array ``secrets`` to ``docs``: spans of known forms and of random-looking strings.

    Each has ``start``, ``end`` (characters, end exclusive) and ``kind``: ``assign``,
    ``access``, ``hex`` or ``random``, sorted by start, then in this order. A random
    string is one of ``CANDIDATE`` whose log-likelihood ratio exceeds ``odds`` and
    that no known form overlaps. A null text is empty; all rows and other columns are
    kept, but a column already called ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    strings = F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0))
    unlikely = F.transform(strings, lambda s: log_likelihood_ratio(s, ratios) > odds)
    others = [c for c in docs.columns if c.lower() != secrets.lower()]
    random = spans_of(body, "random", len(PATTERNS), CANDIDATE, unlikely)
    both = F.array_sort(F.concat(known_forms(body), random))
    return docs.select(*others, without_overlaps(both, len(PATTERNS)).alias(secrets))
