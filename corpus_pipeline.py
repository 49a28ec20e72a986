"""Turn a table of documents into packed tokens for training, in five stages.

``STAGES`` lists them in order. Each takes ``(spark, docs, source_dir)``, where ``docs`` is what
the stage before it kept, and returns a DataFrame; all but the last return the columns of
``docs``. :func:`run` writes each stage's result to the shared folder and reads it
again, so a lost executor repeats no more than one stage.

Every row is decided for itself, also where rows repeat a ``doc_id`` or have none: of rows that are equal in
all columns one stays. Any column may be NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.llm import bpe, exact_dedup, jobs, mixing, simhash, toxicity
from vinoscope.session import run_dir


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``__row``, written once so that every later read finds the same numbers."""
    path = run_dir(spark, "rows")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _rows_of(docs: DataFrame, rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The ``rows`` whose number is in the ``__key`` of ``kept``, with the columns of ``docs``."""
    return rows.join(kept.select(F.col("__key.row").alias("__row")), "__row", "left_semi").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier, trained on the folder's labels, rejects."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = toxicity.train_toxicity(docs, labels.filter(jobs.for_training(F.col("doc_id"))))
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < jobs.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows = _numbered(spark, docs)
    key = F.struct("doc_id", F.col("__row").alias("row"))  # the largest: a NULL comes before all others
    kept = exact_dedup.group_equal_texts(rows.select(key.alias("__key"), "text"), id_col="__key", keep="largest").filter("kept")
    return _rows_of(docs, rows, kept)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    rows = _numbered(spark, docs)
    key = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", F.col("__row").alias("row"))
    groups = simhash.group_near_texts(rows.select(key.alias("__key"), "text"), id_col="__key", shingle=3, max_bits=2)
    return _rows_of(docs, rows, groups.filter(F.col("__key").eqNullSafe(F.col("component_id"))))


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source's documents as often as its share of the mix asks; documents taken twice have two rows."""
    # Not a row number: a rerun must take the same documents, however their rows are stored.
    key = F.struct("doc_id", "source", F.sha2("text", 256).alias("digest"))
    keyed = docs.select(key.alias("__key"), "text", "source")
    mixed = mixing.mix_sources(keyed, jobs.MIX_WEIGHTS, jobs.MIX_SHARE, max_repeat=2.0, id_col="__key").filter("copies > 0")
    copies = mixed.groupBy(F.col("__key").alias("__id")).agg(F.max("copies").alias("__copies"))
    taken = docs.join(copies, key.eqNullSafe(F.col("__id")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*[docs[c] for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, and their number."""
    ids = bpe.encode_text(F.col("text"), jobs.bpe_model_path()).getField("token_ids")
    return (docs.select("doc_id", "source", ids.alias("token_ids"))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_by_source),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the encoded ones."""
    docs, out = spark.read.parquet(f"{source_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{out}/{name.replace(' ', '_')}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
