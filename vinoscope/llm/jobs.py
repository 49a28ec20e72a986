"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, source_dir)``, reads whole tables and returns one row per document,
vector or page, with digests of the operators' results where those are long.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinoscope.llm import (
    alignment, archives, bpe, embeddings, exact_dedup, languages, linked_values, mixing, passages, periodic, pseudonyms, secrets, simhash, toxicity,
)
from vinoscope.session import run_dir

#: Source weights in turn, and the mix's share of all words.
MIX_WEIGHTS, MIX_SHARE = (3.0, 1.0, 2.0), 1.5
#: Scores from here on count as toxic.
TOXIC_FROM = 0.3


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def bpe_model_path() -> str:
    """The byte-level BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _utf8_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def bpe_round_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and decode it again; token counts and digests of ids and text."""
    docs = _table(spark, source_dir, "documents")
    coded = docs.select("doc_id", bpe.encode_text(F.col("text"), bpe_model_path(), also_decode=True).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("coded.token_ids", 256).alias("ids_sha256"), _utf8_sha256(F.col("coded.decoded")).alias("decoded_sha256"))


def near_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    grouped = simhash.group_near_texts(_table(spark, source_dir, "documents"), shingle=3, max_bits=2)
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def for_training(doc_id: Column) -> Column:
    """Whether a document's label may be learnt from; the others are held out to measure accuracy."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) != 2


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = toxicity.train_toxicity(docs, labels.filter(for_training(F.col("doc_id"))))
    scored = docs.select("doc_id", (~for_training(F.col("doc_id"))).alias("held_out"),
                         toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def source_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    mixed = mixing.mix_sources(_table(spark, source_dir, "documents"), MIX_WEIGHTS, MIX_SHARE, max_repeat=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def equal_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by identical text; the largest identifier stays."""
    return exact_dedup.group_equal_texts(_table(spark, source_dir, "documents"), keep="largest")


def near_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label at a cosine of 0.93 or more."""
    return embeddings.link_vectors(_table(spark, source_dir, "embeddings"), least_cosine=0.93)


def web_archive_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record by what was read."""
    packages = archives.write_archives(_table(spark, source_dir, "pages"), run_dir(spark, "archives"))
    records = archives.read_archives(packages)
    digest = F.coalesce(F.sha2("payload", 256), F.col("payload_digest"))
    size = F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes"))
    return records.select("page_id", size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to")


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the 13-word passages that an earlier document has."""
    left = passages.remove_repeated_passages(_table(spark, source_dir, "documents"), window=13)
    return left.select("doc_id", "n_words", "n_removed", _utf8_sha256(F.col("kept_text")).alias("kept_sha256"))


def secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts by strong kind, and all spans."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*secrets.STRONG))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secrets.STRONG]
    return found.select("doc_id", *counts, _utf8_sha256(secrets.spans_text(strong)).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"))


def pseudonym_key(key: str | None = None) -> str:
    """The secret key that the caller gives, or PSEUDONYM_KEY, or a random one that serves this run only."""
    return key or os.environ.get("PSEUDONYM_KEY") or token_hex(32)


def pseudonymised_documents_job(spark: SparkSession, source_dir: str, key: str | None = None, values_path: str | None = None) -> DataFrame:
    """Every document with personal values replaced; the values go to a table of their own at ``values_path``."""
    return linked_values.replace_values(_table(spark, source_dir, "documents"), pseudonym_key(key), values_path or run_dir(spark, "personal-values"))


def pseudonyms_job(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced, and the kinds and pseudonyms of what was found, never the values.

    The secret key comes from the caller or from PSEUDONYM_KEY. Without either, a random key links equal values
    within this result only, and nobody can undo it.
    """
    replaced = pseudonyms.pseudonymise(_table(spark, source_dir, "documents"), pseudonym_key(key))
    kinds = F.transform("found", lambda f: f["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pseudonyms.KINDS]
    shown = F.transform("found", lambda f: F.struct(f["kind"].alias("kind"), f["pseudonym"].alias("pseudonym")))
    return replaced.select("doc_id", *counts, "text", shown.alias("found"))


def tokenizer_alignment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the tokens of two vocabularies end together in every document, and how common its links are."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = alignment.align_tokens(_table(spark, source_dir, "documents"), bpe_model_path(), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = alignment.count_links(aligned.select(*aligned.columns, digest).drop("groups"), alignment.size_of(pieces))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from the documents that are not held out."""
    docs = _table(spark, source_dir, "documents")
    model = languages.train_languages(docs.filter(for_training(F.col("doc_id"))))
    found = docs.select("doc_id", (~for_training(F.col("doc_id"))).alias("held_out"), languages.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.coalesce("found.language", F.lit("und")).alias("lang_pred"), "found.score")


def periodic_runs_report(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, the run with most periods, and digests of all runs and of the text without repeats."""
    found = docs.select("doc_id", periodic.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # length / period of two runs compared exactly; runs are in order of start and period already
    most = F.array_sort("runs", lambda a, b: F.coalesce(
        *(F.when(x != y, F.when(x < y, -1).otherwise(1)) for x, y in (
            (b["length"] * a["period"], a["length"] * b["period"]), (a["start"], b["start"]), (a["period"], b["period"]))),
        F.lit(0)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.try_element_at(most, F.lit(1)).alias("best")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best, "runs", "collapsed", lines.alias("lines")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), _utf8_sha256(F.col("collapsed")).alias("collapsed_sha256"))
