"""Jobs over a folder of corpus tables: each applies one operator to a whole table.

Every job takes ``(spark, folder)``, reads ``documents``, ``benchmark``, ``pages``,
``embeddings`` or ``labels`` from the folder, and returns one row per row of its
main table unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import Stager
from ..sources.tables import read_table
from . import credentials, decontamination, divergence, infilling, licences, likelihood, mixing, sharding, simhash, toxicity, vectors, warc


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, ten words in a row or more, and which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, read_table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        F.col("found.spans").alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    mixed, docs = mixing.mix(read_table(spark, folder, "documents"), share=1.5, most=2.0, weights=(5, 2, 1))
    taken = mixed.groupBy(F.col("row").alias("taken_row")).agg(F.sum(F.expr("end_word - first_word")).alias("words"))
    return docs.join(taken, F.col("row") == F.col("taken_row"), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).cast("long").alias("taken"), "source"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=3)


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, moved as little as possible from the files they lie in."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sharded = sharding.reshard(docs, F.input_file_name(), shards=16)
    written = sharding.rewrite_shards(sharded, f"{Stager(spark).root}/shards")
    return written.select(
        "doc_id",
        sharding.text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def held_out(doc_id: str) -> Column:
    """Whether a document is kept back from training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a classifier that never saw the held-out documents' labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id"))
    score = toxicity.toxicity_score(toxicity.fit(docs, labels))("text")
    scored = docs.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each embedding to others of its label with a cosine of 0.93 or more, and the group they form."""
    found = vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"), cosine=0.93)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: size, digest, and whether it repeats another page's payload."""
    pages = read_table(spark, folder, "pages")
    archives = warc.write_archives(pages, f"{Stager(spark).root}/archives", least_bytes=0)
    page_id = dict(pages.dtypes)["page_id"]
    return warc.read_archives(archives, with_data=False).select(
        F.col("page_id").cast(page_id).alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(page_id).alias("refers_to"),
    )


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts and a digest of those in known forms, and the spans of all."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = credentials.find_secrets(docs, credentials.train(credentials.labelled_samples(docs)))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(
            F.size(F.filter("secrets", _is_kind(kind))).cast("long").alias(f"n_{kind}")
            for kind in credentials.PATTERNS
        ),
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families each document states, confirmed by a template, and those only predicted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = licences.find_licences(docs, licences.fit(docs))
    confirmed = F.col("similarity") >= licences.CONFIRMED_FROM
    stated = found.groupBy(F.col("doc_id").alias("of_doc")).agg(
        F.array_sort(F.collect_set(F.when(confirmed, F.col("family")))).alias("licences"),
        F.array_sort(F.collect_set(F.when(~confirmed, F.col("family")))).alias("unconfirmed"),
        F.min("paragraph").alias("first_paragraph"),
    )
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(stated, F.col("doc_id") == F.col("of_doc"), "left").select(
        "doc_id",
        F.coalesce("licences", none).alias("licences"),
        F.coalesce(F.array_except("unconfirmed", "licences"), none).alias("unconfirmed"),
        "first_paragraph",
    )


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as a fill-in-the-middle example, and the text rebuilt from it, by their digests."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    made = infilling.infill(docs, infilling.draws(F.col("doc_id")))
    restored = infilling.restored_text(F.col("infilled.output"), F.col("infilled.form"))
    return made.select(
        "doc_id",
        F.col("infilled.n_units").alias("n"),
        "infilled.form",
        "infilled.prefix_chars",
        "infilled.middle_chars",
        F.sha2("infilled.output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def document_likelihoods(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """How probable each document's text is, by word counts of the training documents and a lattice of subwords.

    ``vocabulary`` is a SentencePiece model, by default ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    pieces = likelihood.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept_back = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return likelihood.score_texts(docs, ~kept_back, pieces).select(
        "doc_id",
        kept_back.alias("held_out"),
        "scored.n_tokens",
        "scored.n_known",
        "scored.train_tokens",
        F.col("scored.base").alias("base_score"),
        "scored.score",
        F.col("scored.lattice").alias("lattice_score"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words each stands out."""
    return divergence.source_divergence(read_table(spark, folder, "documents"), least_docs=3, top=200)
