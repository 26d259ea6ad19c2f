"""Text probabilities against sums over every segmentation, one text at a time."""

import math
import os
import zlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from benefit_audit.llm import jobs, likelihood

# Made-up pieces with natural logarithms of their probabilities.
PIECES = {bytes([b]): -9.0 - b / 100 for b in range(256)} | {
    p.encode(): s for p, s in {"▁": -2.0, "▁a": -2.5, "ab": -3.0, "▁ab": -4.0, "b": -3.5, "é": -5.0, "abab": -6.0}.items()
}


def weight_of_all_paths(text: bytes) -> float:
    """The sum of the products of all segmentations, each spelled out."""
    if not text:
        return 1.0
    return sum(
        math.exp(PIECES[text[:n]]) * weight_of_all_paths(text[n:]) for n in range(1, len(text) + 1) if text[:n] in PIECES
    )


def test_lattice_adds_up_every_segmentation():
    lattice = likelihood.Lattice(PIECES)
    for word in ("a", "ab", "ababab", "xéab", "👍"):
        expected = weight_of_all_paths(("▁" + word).encode())
        assert lattice.forward(("▁" + word).encode()) == pytest.approx(math.log(expected))
    assert math.isfinite(lattice.word(b"ab" * 100_000))


def test_scores_of_unigram_and_merged_vocabularies():
    logs = [math.log(p) for p in (0.5, 0.3, 0.2)]
    assert likelihood.piece_probabilities(logs) == logs
    of_ranks = [math.exp(s) for s in likelihood.piece_probabilities([-1.0, 0.0, -2.0])]
    assert of_ranks == pytest.approx([3 / 11, 6 / 11, 2 / 11])


def plain_scores(rows, pieces):
    """Counts and log10 probabilities of ``(text, training)`` rows, word by word."""
    lattice = likelihood.Lattice(pieces)
    tokens = [[*(w for w in (t or "").encode().lower().split()), b""] for t, _ in rows]
    seen = Counter(w for ws, (_, training) in zip(tokens, rows) if training for w in ws)
    total, distinct = seen.total(), len(seen)
    for ws in tokens:
        of_words = [lattice.word(w) for w in ws]
        s = max(distinct, 1)
        yield (
            len(ws),
            sum(seen[w] > 0 for w in ws),
            total,
            sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws),
            # Where a weight is too small for a number, the word is unseen and the sum is the prior alone.
            sum(
                math.log10((seen[w] + s * 10**p) / (total + s)) if seen[w] else p + math.log10(s / (total + s))
                for w, p in zip(ws, of_words)
            ),
            sum(of_words),
        )


@pytest.mark.parametrize("common", [1 << 18, 3])
def test_scores_equal_the_plain_statement(spark, monkeypatch, common):
    monkeypatch.setattr(likelihood, "COMMON", common)  # with 3, most words are joined
    long_word = "ab" * 5000
    rows = [
        ("Ab ab\x0bÉ b\n", True), ("ab AB x y", False), (None, True), ("", False), (long_word + " ab", True),
        (f"{long_word} {long_word} {long_word}x", False), ("new words only", False), ("ab ab", True), ("ab ab", True), ("q", None),
    ]
    docs = spark.createDataFrame([(n, t, k, "x", 7) for n, (t, k) in enumerate(rows)], "id long, text string, learn boolean, row string, word int")
    found = likelihood.score_texts(docs, F.col("learn"), PIECES)
    assert found.columns == ["id", "learn", "row", "word", "scored"]
    got = {r.id: r.scored for r in found.collect()}
    for n, expected in enumerate(plain_scores(rows, PIECES)):
        r = got[n]
        assert (r.n_tokens, r.n_known, r.train_tokens) == expected[:3]
        assert (r.base, r.score, r.lattice) == pytest.approx(expected[3:])
    nothing_learned = {r.id: r.scored for r in likelihood.score_texts(docs, F.lit(False), PIECES).collect()}
    for n, expected in enumerate(plain_scores([(t, False) for t, _ in rows], PIECES)):
        r = nothing_learned[n]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base, r.score, r.lattice) == pytest.approx(expected)
    assert likelihood.score_texts(docs.limit(0), F.lit(True), PIECES).count() == 0


def test_job_learns_from_training_documents_only(spark, tmp_path):
    """Also that known words make held-out texts likelier than the vocabulary alone does."""
    rows = [(n, " ".join(["the", "quiet", "river", f"w{n % 7}"] * (1 + n % 5))) for n in range(60)] + [(60, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    held_out = [zlib.crc32(str(n).encode()) % 5 == 1 for n, _ in rows]
    got = sorted(jobs.document_likelihoods(spark, str(tmp_path)).collect())
    assert [r.held_out for r in got] == held_out and any(held_out)
    seen = sum(len((t or "").split()) + 1 for (_, t), out in zip(rows, held_out) if not out)
    assert {r.train_tokens for r in got} == {seen}
    for r in got:
        assert r.score > r.lattice_score and r.n_known == r.n_tokens


def test_vocabulary_covers_every_byte():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = likelihood.read_vocabulary(path)
    assert all(bytes([b]) in pieces for b in range(256))
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1, abs=0.01)
    lattice = likelihood.Lattice(pieces)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    best = sum(pieces[p.encode()] for p in model.encode("information", out_type=str))
    assert lattice.forward("▁information".encode()) > best
