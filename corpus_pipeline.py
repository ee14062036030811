"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  All but the last return
the columns of ``documents``; ``run`` stores each result and reads it back, so a
stage never repeats the work of those before it, and a lost executor costs only tasks.

1. ``language``: documents in none of the known languages are dropped.
2. ``lines``: lines that many sources repeat are taken out of the texts.
3. ``near duplicates``: of documents that share 80 % of their five-word shingles, one stays.
4. ``personal data``: names of the kind take the place of addresses, numbers and secrets.
5. ``packing``: the texts are tokenized and packed into sequences of 4096 ids.

Nulls in any column, empty texts, repeated rows and empty tables are fine; each operator's
module says what becomes of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicurve.llm import language, line_dedup, packing, personal_data, set_join
from epicurve.llm.common import documents, tokenizer_file
from epicurve.settings import job_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that a language model learned from ``lang`` accepts."""
    return language.accepted_documents(docs, language.train(docs, F.lit(True)))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that ten or more sources repeat."""
    return _measured(line_dedup.remove_boilerplate(docs).select(*[F.col(f"`{c}`") for c in docs.columns]))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return set_join.first_of_each_group(docs, size=5, percent=80)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put ``<email>``, ``<phone>`` and so on in the place of personal data."""
    return _measured(personal_data.redact(docs, personal_data.train(docs)))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokenized texts into training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=2))


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", known_languages),
    ("lines", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = documents(spark, folder)
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{job_dir(spark, 'corpus_pipeline', folder)}/{number}_{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
