"""Corpus jobs: each applies one operator to the whole ``documents`` table of a folder."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govflow.llm import (
    alignment, fingerprints, license_scan, line_dedup, manifest, near_duplicates, ngram_join, packing, passage_dedup,
    piece_codec, quality_model, quality_rules, token_files,
)
from govflow.llm.common import small_batches, stored
from govflow.session import checkpoint_dir


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select(*columns or ("doc_id", "text"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text they decode to."""
    tokens = piece_codec.decode_documents(piece_codec.encode_documents(documents(spark, root)))
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def rule_quality(spark: SparkSession, root: str) -> DataFrame:
    """Surface counts of every document, its probability of quality, and whether to keep it."""
    counted = stored(quality_rules.with_stats(documents(spark, root)).select("doc_id", "stats"))
    judged = quality_rules.judge(counted)
    counts = [f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "kept", "quality", "votes")


def common_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Every document's line counts and the digest of its text without lines that many documents share."""
    out = line_dedup.drop_common_lines(documents(spark, root))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that have 80 % of their two-word shingles in common, one row per document."""
    out = near_duplicates.near_duplicates(documents(spark, root), shingle=2)
    return out.select("doc_id", "n_shingles", "component_id", "kept")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document stands in sequences of at most 4096 ids."""
    return packing.pack_documents(documents(spark, root)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to compressed token files and report what the files hold."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(documents(spark, root), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def license_references(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and other licence references of every document."""
    return license_scan.scan_licenses(documents(spark, root)).drop("text", "references")


def repeated_passages_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that a document with a smaller id has too."""
    return passage_dedup.drop_repeated_passages(documents(spark, root))


def fingerprint_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy and to the next document's.

    The copy has its second half replaced by the start of the next document
    in descending order of ids.
    """
    placed = fingerprints.with_next_text(documents(spark, root))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = placed.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)))
    facts = edited.select("block", "rank", "doc_id", "next_block", "next_rank", F.length("text").cast("long").alias("n_chars"),
                          F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    versions = edited.select("block", "rank", F.explode(F.array(
        F.struct(F.lit(False).alias("changed"), "text"), F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text")))).alias("v")) \
        .select("block", "rank", "v.*")
    prints = fingerprints.fingerprints(versions, "block", "rank", "changed")
    pairs = prints.groupBy("block", "rank").agg(
        F.max(F.when(~F.col("changed"), F.col("samples"))).alias("own"), F.max(F.when(F.col("changed"), F.col("samples"))).alias("copy"))
    known = stored(facts.join(pairs, ["block", "rank"]))
    following = known.select(F.col("block").alias("next_block"), F.col("rank").alias("next_rank"), F.col("own").alias("following"))
    return known.join(following, ["next_block", "next_rank"]).select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.printed(F.col("own")).alias("fingerprint"),
        fingerprints.printed(F.col("copy")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("copy")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("following")).alias("near_next"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones outside a held-out fifth."""
    texts = documents(spark, root)
    model = quality_model.learn_quality(texts, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    return quality_model.score_quality(texts, model).select(
        "doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut every document, and how usual its pairs of ids are."""
    found = alignment.align_documents(documents(spark, root)).withColumn("row", F.monotonically_increasing_id())
    slim = stored(found.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", F.when(F.col("n_a") == 0, "").otherwise(
        F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256"), "pairs", "times"))
    return alignment.count_links(slim).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """A digest for the whole corpus with a proof for each document, and which documents fail it after a change.

    A third of the documents, chosen by id, is lower-cased before the proofs are checked.
    """
    docs = documents(spark, root, "doc_id", "source", "lang", "n_chars", "text")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = manifest.digest(*fields, F.col("text"))
    lowered = manifest.digest(*fields, F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(changed, lowered).otherwise(leaf).alias("found_leaf"))
    proofs = manifest.manifest(leaves, "lang", ["doc_id"])
    return proofs.withColumn("folded_root", manifest.folded(F.col("found_leaf"), F.col("path"))).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")).cast("binary"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents connected by links of 80 % common five-word shingles, every link found."""
    out = ngram_join.similarity_join(documents(spark, root))
    return out.select("doc_id", "n_shingles", "component_id")
