"""The operators applied to the tables of a folder, with production parameters.

Every job takes (spark, folder) and reads its tables whole.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.llm.chat_format import INSTRUCTION_TEMPLATE, ChatTemplate, format_conversations
from yearcast.llm.embedding_dedup import near_duplicate_vectors
from yearcast.llm.exact_dedup import deduplicate_exact
from yearcast.llm.licences import find_licences
from yearcast.llm.line_dedup import deduplicate_lines
from yearcast.llm.mixing import mix_documents
from yearcast.llm.packing import pack_documents
from yearcast.llm.quality_rules import judge_quality
from yearcast.llm.revisits import resolve_revisits
from yearcast.llm.runs import periodic_runs
from yearcast.llm.simhash import simhash_groups
from yearcast.llm.toxicity import fit_toxicity, toxicity_score
from yearcast.sources.tables import table_path

#: Wanted shares of tokens: good text by language, and text of low quality.
TARGET_WEIGHTS = {"en": 0.54, "de": 0.14, "fr": 0.135, "es": 0.095, "low quality": 0.09}
#: Domains whose share is an upper limit where documents are kept or dropped.
LIMITED_DOMAINS = frozenset({"low quality"})


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links at cosine 0.93 within its label, and its component."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"), cosine=0.93)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = pack_documents(read(spark, folder, "documents"), vocabulary_path(), capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def resolved_revisits(captures: DataFrame) -> DataFrame:
    """Not-modified captures with the page that they stand for."""
    return resolve_revisits(captures)


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of labelled documents: the language, or ``low quality``."""
    known = labels.where("quality is not null").select("doc_id", "quality")
    domain = F.when(F.col("quality") == 1, F.col("lang")).otherwise("low quality")
    return docs.select("doc_id", "lang").join(known, "doc_id").select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's domain memberships and the rate at which to use it."""
    docs = read(spark, folder, "documents")
    return mix_documents(docs, labelled_domains(docs, read(spark, folder, "labels")), TARGET_WEIGHTS)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's 64-bit fingerprint and its component at two bits or fewer."""
    return simhash_groups(read(spark, folder, "documents"), shingle_words=3)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all paragraphs of all documents."""
    return find_licences(read(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that are equal but for white space."""
    return deduplicate_exact(read(spark, folder, "documents"))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, from whose labels nothing is learned."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from the labels that are not held out."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    machine = fit_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def conversation_digests(conversations: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text.

    One row per conversation: conv_id, n_turns, turns_sha256 (of role, line
    feed, text, line feed per turn), loss_chars and loss_sha256 (of the text
    that a model is trained on), formatted_chars and wrong_turn.
    """

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "wrong_turn"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ended() -> tuple:
            return conv_id, n_turns, said.hexdigest(), loss_chars, loss.hexdigest(), chars, wrong

        said = None
        for batch in batches:
            rows = []
            for now, position, segments, allowed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 0:
                    if said is not None:
                        rows.append(ended())
                    conv_id, n_turns, loss_chars, chars, wrong = now, 0, 0, 0, None
                    said, loss = hashlib.sha256(), hashlib.sha256()
                if wrong is None and not allowed:
                    wrong = position
                whole = "".join(s["text"] for s in segments)
                chars += len(whole)
                for role, text in template.read(whole):
                    n_turns += 1
                    said.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                for text in (template.unescape(s["text"]) for s in segments if s["trained"]):
                    loss_chars += len(text)
                    loss.update(text.encode("utf-8", "replace"))
            if rows:
                yield table(rows)
        if said is not None:
            yield table([ended()])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, wrong_turn int"
    return format_conversations(conversations, template).mapInArrow(digests, schema)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with lines that nearly repeat an earlier one taken out."""
    return deduplicate_lines(read(spark, folder, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs each text has, its longest one, and digests of all runs and of the collapsed text.

    Of runs with the greatest length, the first counts, then that with the smallest period.
    """
    found = periodic_runs(docs, texts=False)
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period")))
    longest = F.array_min(order)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), "collapsed").select(
        "doc_id",
        "n_runs",
        F.col("longest.start").alias("start"),
        (-F.col("longest.n")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.n div longest.period").alias("exponent_milli"),
        "runs_sha256",
        F.col("collapsed").alias("collapsed_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's statistics and whether to keep it.

    Documents of fewer than 50 words, or with more than half of them in
    repeated windows, go at once; of the others those stay whose votes make them
    good rather than bad.
    """
    judged = judge_quality(read(spark, folder, "documents"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
