"""The corpus operators applied to a whole stored ``documents`` table.

Every job takes ``(spark, folder)``, where the folder holds ``documents.parquet``
(and ``labels.parquet`` for the quality classifier), and returns one row per
document or piece with figures that make results comparable: counts, checksums
and ids.  The operators' own results (texts, spans, files) come from their modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicurve.llm import (
    bpe,
    exact_dedup,
    filter_audit,
    language,
    line_dedup,
    near_vectors,
    packing,
    personal_data,
    quality,
    ranked_search,
    set_join,
    syncmers,
    token_store,
)
from epicurve.llm.common import documents, text_or_empty, tokenizer_file
from epicurve.settings import job_dir, table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as binary token files and read every document back by its key."""
    path = f"{job_dir(spark, 'token_files', base_dir)}/store"
    token_store.write_store(documents(spark, base_dir), path, tokenizer_file(BYTE_TOKENIZER))
    return token_store.read_store(spark, path, ids=False)


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every text; digests of the ids and of the decoded text."""
    return bpe.encode_documents(documents(spark, base_dir), tokenizer_file(WORD_TOKENIZER), whole=False)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the tokenized corpus into sequences of 4096 ids."""
    docs = documents(spark, base_dir)
    return packing.pack(packing.token_pieces(docs, tokenizer_file(WORD_TOKENIZER), end_id=2))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which row of each set of equal texts stays: the one with the largest id.

    The table arrives in two deliveries, the larger ids first, so the second meets
    an index that already holds texts.
    """
    docs = documents(spark, base_dir)
    path = job_dir(spark, "exact_duplicates", base_dir)
    run = spark.range(1).select(F.expr("replace(uuid(), '-', '')")).first()[0]
    index = exact_dedup.DigestIndex.open(spark, f"{path}/{run}", f"text_digests_{run}")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0] or 0
    index.add(docs.where(F.col("doc_id") >= middle))
    index.add(docs.where((F.col("doc_id") < middle) | F.col("doc_id").isNull()))
    return index.members(docs).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def shingle_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 on four-word shingles."""
    return set_join.similar_groups(documents(spark, base_dir), size=4, percent=85)


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every text; a quarter of the documents is held out from learning."""
    docs = documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(docs, language.train(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def lines_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text without the lines that ten or more sources repeat."""
    found = line_dedup.remove_boilerplate(documents(spark, base_dir))
    return found.select("doc_id", "removed_lines", "text")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every text; a fifth of the documents is held out from learning."""
    docs = documents(spark, base_dir)
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    scored = quality.score(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """All anchors of every text with their places, its fingerprint and that of an edited text, and how
    alike they are.

    The edited text has its second half replaced by the beginning of the next document.
    """
    docs = documents(spark, base_dir).select("doc_id", text_or_empty().alias("text"))
    docs = syncmers.with_anchors(syncmers.with_next(docs, "sketch"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next.text", half))
    docs = docs.select("doc_id", F.length("text").alias("n_chars"), "sketch", F.col("next.sketch").alias("following"), edited.alias("edited"), syncmers.all_anchors().alias("anchors"))
    docs = syncmers.with_sketch(docs, "edited_sketch", "edited")
    return docs.select(
        "doc_id",
        F.col("n_chars").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.as_text("sketch").alias("fingerprint"),
        syncmers.as_text("edited_sketch").alias("edited_fingerprint"),
        syncmers.likeness("sketch", "edited_sketch").alias("near_edited"),
        syncmers.likeness("sketch", "following").alias("near_next"),
        "anchors",
    )


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every text: counts per kind, and all spans as ``kind:start:end``."""
    docs = documents(spark, base_dir)
    found = personal_data.find(docs, personal_data.train(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(written("base"), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )


def filter_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five filters remove from each source, alone and in every order."""
    return filter_audit.audit(documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "labels")))


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for every item of the ``benchmark`` table."""
    items = spark.read.parquet(table_path(base_dir, "benchmark"))
    return ranked_search.Index(documents(spark, base_dir)).search(items, best=10)


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, whatever their labels."""
    return near_vectors.near_duplicates(spark.read.parquet(table_path(base_dir, "embeddings")), cosine=0.9)
