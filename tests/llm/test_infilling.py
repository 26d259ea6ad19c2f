"""Fill-in-the-middle examples against a plain statement of their rules."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from benefit_audit.llm import infilling, jobs
from benefit_audit.llm.flat import flat_bytes, to_arrow


def plain_infill(doc_id, text):
    """Form, units, lengths of prefix and middle, and output, one text at a time."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", len(units), None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return "spm", len(units), len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(units), len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_the_plain_statement_and_are_restored(spark):
    texts = [
        "Plain words, and 12 numbers.\n\nNew line", "", None, "é👍ñ mixed ASCIIé", "x", "holds a <M> mark", "<P", "S> <S", "\0 nul",
        "ab " * 400_000,  # far longer than a block
        "same", "same",
    ]
    rows = [(n if n % 41 else None, texts[n % len(texts)] if n < 60 else f"{texts[n % 9]} {n}", "clash") for n in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, infilled string")
    for kept in (docs, docs.limit(0)):
        made = infilling.infill(kept, infilling.draws(F.col("doc_id")), infilled="made")
        assert made.columns == [*docs.columns, "made"]
        got = made.withColumn("back", infilling.restored_text(F.col("made.output"), F.col("made.form"))).collect()
        assert len(got) == kept.count()
        for r in got:
            m = r.made
            assert (m.form, m.n_units, m.prefix_chars, m.middle_chars, m.output) == plain_infill(r.doc_id, r.text)
            assert r.back == (r.text or "")
    assert {m[0] for m in map(lambda r: plain_infill(*r[:2]), rows)} == {"plain", "psm", "spm"}


@settings(deadline=None, max_examples=200)
@given(st.lists(st.tuples(st.text("aZ1é👍<>PSM ", max_size=12), st.integers(0, 99), st.integers(0, 99), st.booleans())))
def test_bytes_come_back_whatever_the_cuts(cases):
    cases = [c for c in cases if not re.search("<[PSM]>", c[0])]
    data, bounds = flat_bytes(pa.array([c[0] for c in cases], pa.string()))
    cuts = np.sort(np.array([[s + c[i] % (e - s + 1) for c, s, e in zip(cases, bounds, bounds[1:])] for i in (1, 2)], np.int64).reshape(2, -1), axis=0)
    suffix_first = np.array([c[3] for c in cases], bool)
    moved = np.array([c[1] % 5 > 0 for c in cases], bool)
    back = infilling.put_back(*infilling.move_middles(data, bounds, cuts, moved, suffix_first), moved, suffix_first)
    assert to_arrow(*back).to_pylist() == [c[0].encode() for c in cases]


def test_job_gives_digests_of_output_and_restored_text(spark, tmp_path):
    rows = [(n, f"Some words of text {n} – é", "en") for n in range(40)] + [(40, None, None), (41, "", "de")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in jobs.infilled_documents(spark, str(tmp_path)).collect():
        form, n, prefix, middle, output = plain_infill(r.doc_id, rows[r.doc_id][1])
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, sha(output), sha(rows[r.doc_id][1] or ""))
