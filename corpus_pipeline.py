"""From raw documents to training tokens: the stages of the corpus pipeline, in order.

Each stage takes the documents that the one before it kept and returns documents of the same
columns; the last adds their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.lines import remove_repeated_lines
from tidemark.llm.mixing import mix_sources, take_copies
from tidemark.llm.quality import good_documents
from tidemark.llm.queries import tokenizer_file
from tidemark.llm.simhash import one_of_each
from tidemark.llm.tokens import encode
from tidemark.session import new_run_dir
from tidemark.sources.store import materialize


def _aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage works on, and all others in one, where their names clash with nothing."""
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in used]).alias("others"))


def _restored(docs: DataFrame, like: DataFrame, *used: str) -> DataFrame:
    """The columns of ``like`` again, in their order."""
    return docs.select(*[F.col(c if c in used else f"others.`{c}`").alias(c) for c in like.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; labels come from ``sf_dir``.

    Each row is judged by its own text, null and empty ones included, whatever its id.
    """
    return good_documents(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat a run of lines seen before, and documents of which nothing is left.

    Null texts stay.  Rows equal in id and text keep the same lines.
    """
    cut = remove_repeated_lines(_aside(docs, "doc_id", "text"))
    left = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    length = F.char_length("text").cast(dict(docs.dtypes)["n_chars"])
    return _restored(left, docs, "doc_id", "text").withColumn("n_chars", length)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group.

    Different texts that share an id, or have none, are documents of their own.
    """
    return one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that the sources meet their weights; a null source is one of its own."""
    used = ("doc_id", "text", "source")
    return _restored(take_copies(mix_sources(_aside(docs, *used))), docs, *used)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each document."""
    return encode(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing the result of each for the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs = materialize(spark, docs, new_run_dir(spark, "pipeline"))
    return docs
