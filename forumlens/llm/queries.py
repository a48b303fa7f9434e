"""Corpus jobs over the stored tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.byte_pairs import decode_column, encode_column
from forumlens.llm.decontaminate import find_passages
from forumlens.llm.host_trust import judge_pages
from forumlens.llm.licenses import find_licences, licence_word_weights
from forumlens.llm.line_templates import drop_recurring_lines
from forumlens.llm.merkle import ALONE, dataset_manifest, fold_witness, row_digest
from forumlens.llm.near_duplicates import near_duplicate_groups
from forumlens.llm.personal_data import KINDS, find_personal_data
from forumlens.llm.quality import MEASURES, judge_quality
from forumlens.llm.secret_scan import BASE_RULES, find_secrets
from forumlens.llm.spans import span_names
from forumlens.llm.toxicity import fit_toxicity, score_toxicity
from forumlens.llm.web_archive import find_captures, read_records, write_archive
from forumlens.llm.whitening import whiten
from forumlens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in ten-word passages of the benchmark, and of which items."""
    found = find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids, chosen by checksum, never serves for training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "spans")


def rank_file(folder: str | None = None) -> bytes:
    """The BPE ranks of ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode its tokens, and return digests of both."""
    ranks = rank_file()
    encoded = _table(spark, data_dir, "documents").select("doc_id", encode_column(F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("bytes", decode_column(F.col("ids"), ranks))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes, and where the naming phrases stand."""
    docs = _table(spark, data_dir, "documents")
    found = find_licences(docs, licence_word_weights(docs))
    phrases = F.filter("matches", lambda m: m["is_phrase"])
    starts = F.transform(phrases, lambda m: m["start"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = judge_quality(_table(spark, data_dir, "documents"), measures=True)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *MEASURES, failed.alias("base_failed"), "kept", "failed_rule")


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs in unrelated documents."""
    return drop_recurring_lines(_table(spark, data_dir, "documents")).select("doc_id", "n_dropped", "text")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page, by URL rules and by the trust of its host."""
    return judge_pages(_table(spark, data_dir, "pages"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    return near_duplicate_groups(_table(spark, data_dir, "documents")).select("doc_id", "group_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    base = F.concat(*KINDS)
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(span_names(base), 256).alias("base_sha256"),
                        span_names(F.concat(base, "number")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    found = find_secrets(_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    everything = F.array_sort(F.transform(F.concat("base", "more"), lambda s: F.struct(s["start"], s.alias("span"))))
    return found.select("doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
                        F.sha2(span_names(F.col("base")), 256).alias("base_sha256"),
                        F.when(F.size("more") > 0, span_names(F.transform(everything, lambda x: x["span"])))
                        .otherwise(span_names(F.col("base"))).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, look all of them up in the index by url, and read their records back."""
    pages = _table(spark, data_dir, "pages")
    archive, folder = write_archive(pages)
    records = read_records(folder, find_captures(archive, folder, pages))
    stored_payload = F.col("payload").isNotNull()
    return records.select("page_id", F.when(stored_payload, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
                          F.when(stored_payload, F.sha2("payload", 256)).otherwise(F.col("digest")).alias("payload_digest"),
                          "record_type", "refers_to")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle proof of every document, checked after tampering with a seventh of them."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed = row_digest("doc_id", "source", "lang", F.col("n_chars") + F.when(tampered, 1).otherwise(0), "text")
    found = dataset_manifest(_table(spark, data_dir, "documents"), fields, carried={"claimed": claimed})
    siblings = F.transform(F.filter("witness", lambda s: s != ALONE), lambda s: F.substring(s, 2, 64))
    folded = fold_witness(F.col("claimed"), F.col("witness"))
    return (found.withColumn("folded_root", folded)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the eight leading components, scaled to variance 1."""
    return whiten(_table(spark, data_dir, "embeddings"))
