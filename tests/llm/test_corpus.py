"""Operators that compare or arrange whole corpora, against brute force and exact round trips."""

import base64
import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from benefit_audit.llm import mixing, preferences, sharding, simhash, vectors, warc


def components(ids, linked):
    """The smallest id reachable from each."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_simhash_groups(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(25)]
    for i in range(60):  # copies, some with changed words
        t = rng.choice(texts[:25]).split()
        for _ in range(i % 3):
            t[rng.randrange(len(t))] = rng.choice(words)
        texts.append(" ".join(t))
    texts += [None, "", "  \n", "One", "ONE", "two words"]

    def fingerprint(text):
        w = (text or "").lower().split()
        runs = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0

    prints = dict(enumerate(map(fingerprint, texts)))
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    least = components(prints, near)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", least[i]) for i in prints}
    split = simhash.fingerprint_links(simhash.fingerprints(docs).select("fingerprint").distinct(), part_rows=3)
    signed = {i: p - (1 << 64) if p >> 63 else p for i, p in prints.items()}
    apart = components(set(signed.values()), [(r.a, r.b) for r in split.collect()])
    assert len(set(apart.values())) == len(set(least.values()))
    repeated = docs.unionByName(docs.where("doc_id in (0, 1)")).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None)))
    kept = simhash.one_of_each(repeated)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(set(least.values()))


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(1, a), (2, a), (2, b), (None, b), (3, b), (None, c), (None, c)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (2, b), (None, c)])


def test_embedding_links(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    rows = [(i, int(i % 2), (base[i % 40] + rng.standard_normal(16) * rng.choice([0, 0.1, 0.25])).tolist()) for i in range(160)]
    rows += [(200, 0, None), (201, 0, []), (202, 0, [0.0] * 16), (203, None, base[0].tolist()), (204, 1, [float("nan")] * 16)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, l, v in rows[:160]}
    near = [(a, b) for a in unit for b in unit if a < b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    links, least = Counter(x for pair in near for x in pair), components([r[0] for r in rows], near)
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    for part_rows in (1024, 16):
        got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(frame, part_rows=part_rows).collect()}
        assert got == {r[0]: (links[r[0]], least[r[0]]) for r in rows}
    assert vectors.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 37)), [None, "a", "b", "c", "d"][i % 5 if i > 300 else 1]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed, known = mixing.mix(docs, block_words=64)
    taken = Counter()
    for r in mixed.join(known, "row").collect():
        taken[r.doc_id] += r.end_word - r.first_word
    by_source, target = Counter(), {}
    for r in known.collect():
        by_source[r.source] += taken[r.doc_id]
        target[r.source] = r.target
        assert taken[r.doc_id] <= 2 * r.size
    sizes = sum(i % 37 for i in range(900))
    assert abs(sum(target.values()) - 1.5 * sizes) < 1e-6
    assert all(abs(by_source[s] - target[s]) <= 1 for s in target)
    again = mixing.repeat_to_targets(docs)
    assert set(Counter(r.doc_id for r in again.collect()).values()) == {1, 2} and again.columns == docs.columns
    assert mixing.mix(docs.limit(0))[0].count() == 0
    # Without a least share, a document repeats as often as the schedule's slots begin it.
    begun = Counter(r.doc_id for r in mixed.where("first_word = 0").join(known, "row").collect())
    plain = mixing.repeat_to_targets(docs.where("doc_id % 37 > 0"), least=0.0)
    assert Counter(r.doc_id for r in plain.collect()) == begun


def test_repeated_documents_follow_the_schedule(spark):
    rows = [(i, "some plain words here", "a" if i < 600 else "b") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [r.source for r in mixing.repeat_to_targets(docs, block_words=16).collect()]
    share = mixed.count("a") / len(mixed)
    stretches = [mixed[i : i + 200] for i in range(0, len(mixed) - 200, 200)]
    assert all(abs(s.count("a") / 200 - share) < 0.1 for s in stretches)


def test_documents_of_a_source_without_words_stay(spark):
    rows = [(1, "some words", "a"), (2, None, "b"), (3, "", "b"), (4, " ", "b"), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id for r in mixing.repeat_to_targets(docs).collect()} == {1, 2, 3, 4, 5}


def test_shards_are_even_and_numbered_and_few_bytes_move(spark, tmp_path):
    assert sharding.cheapest_flow({0: 10, 1: 2}, [4, 4, 4]) == {(0, 0): 4, (0, 1): 2, (0, 2): 4, (1, 1): 2}
    rows = [(i, "x" * (i % 50) if i % 7 else None, i % 3) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    sharded = sharding.reshard(docs, F.col("slot"), shards=4)
    written = sharding.rewrite_shards(sharded, str(tmp_path / "shards")).collect()
    assert sorted(r.doc_id for r in written) == list(range(3000))
    sizes, slots = Counter(), defaultdict(list)
    for r in written:
        sizes[r.shard] += len(r.text or "") + 1
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) <= 100
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    stayed = sum(len(r.text or "") + 1 for r in written if r.doc_id % 3 == r.shard)
    assert stayed > 0.72 * sum(sizes.values())  # three shards keep three quarters


def test_resharding_keeps_columns_of_any_name(spark):
    names = ["place", "slice", "one", "home", "rank", "places", "piece_total", "at"]
    docs = spark.createDataFrame([(n, f"text {n}", *([f"mine {n}"] * len(names))) for n in range(50)], ["doc_id", "text", *names])
    for r in sharding.reshard(docs, F.lit(0), shards=4).collect():
        assert [r[n] for n in names] == [f"mine {r.doc_id}"] * len(names)


def test_archives_are_read_by_several_tasks(spark, tmp_path):
    pages = spark.createDataFrame([(n, "u", f"page {n} " * 200) for n in range(60)], "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"file://{tmp_path}/warc", archive_bytes=4000)
    tasks = warc.read_archives(archives).select(F.spark_partition_id().alias("task"), "page_id").collect()
    assert archives.count() > 4 and len({r.task for r in tasks}) > 4 and len(tasks) == 60


def test_archives_return_every_payload(spark, tmp_path):
    pages = [(5, "http://a b/é\n", "x" * 5000), (2, None, "x" * 5000), (3, "u", "é" * 3001), (4, "u", None), (6, "u", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(frame, f"file://{tmp_path}/warc", chunk_bytes=1000, archive_bytes=4000)
    data, ends = defaultdict(dict), {}
    for r in warc.read_archives(archives, chunk_bytes=700).collect():
        data[int(r.page_id)][r.chunk] = bytes(r.data or b"")
        if r.last:
            ends[int(r.page_id)] = (r.record_type, r.refers_to, r.bytes_so_far, r.digest_so_far)
    for page, _, html in pages:
        payload = (html or "").encode()
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = ("response", None) if first == page else ("revisit", str(first))
        assert ends[page] == (*kind, len(payload), digest)
        if first == page:
            assert b"".join(data[page][n] for n in sorted(data[page])) == payload


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    turns = [("user", "Hi"), ("assistant", "Hello"), ("user", None), ("assistant", "Good answer")]
    rows = [(1, s, n, r, t) for s in ("chosen", "rejected") for n, (r, t) in enumerate(turns)]
    rows[-1] = (1, "rejected", 3, "assistant", "Bad")
    rows += [(2, "chosen", 0, "user", "Alone"), (3, "chosen", 0, "user", "Same"), (3, "rejected", 0, "user", "Same")]
    frame = spark.createDataFrame(rows + rows[:1] + [(None, "chosen", 0, "user", "x")], "pair_id long, side string, turn int, role string, text string")
    got = {r.pair_id: r for r in preferences.preference_pairs(frame).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\n<|end|>\n"
    assert [got[1].chosen[s.start : s.end] for s in got[1].chosen_spans] == ["Good answer<|end|>\n"]
    assert [got[1].rejected[s.start : s.end] for s in got[1].rejected_spans] == ["Bad<|end|>\n"]
    assert (got[2].prompt, got[2].rejected) == ("", "") and got[2].chosen
    assert got[3].prompt_turns == 1 and got[3].chosen == got[3].rejected == ""
