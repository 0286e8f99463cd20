"""Corpus jobs over a folder of tables: each reads its tables whole and returns one DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from carelake.llm import (html_text, mixing, near_duplicates, neighbours, packing, quality_classifier, quality_rules, substring_dedup,
                          toxicity, turn_repair, warc)
from carelake.llm.words import SPACE_RUN
from carelake.session import new_work_dir, ship_code


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, sources weighing 5, 2 and 1 in turn."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"), weights=(5, 2, 1), most_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(table(spark, folder, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words and more that occur elsewhere."""
    kept = substring_dedup.remove_repeated_passages(table(spark, folder, "documents"), window_words=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_RUN, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether it is usual for its language and source."""
    return quality_rules.judged_documents(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to, by its pairs of words."""
    groups = near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=2, similarity_percent=80)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a lexicon learned from four fifths of the labelled documents."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lexicon = toxicity.fit_lexicon(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return toxicity.toxicity_scores(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_terms")


def grade_labels(labels: DataFrame) -> DataFrame:
    """Ratings from 0 to 2: poor text, sound but toxic text, sound text."""
    grade = F.when(F.col("quality") == 0, 0).when((F.col("quality") == 1) & F.col("toxic").isNotNull(), 2 - F.col("toxic"))
    return labels.select("doc_id", grade.alias("label"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The expected quality grade of each document, and whether it is probably sound text."""
    docs = table(spark, folder, "documents")
    model = quality_classifier.train_grades(docs, grade_labels(table(spark, folder, "labels")), n_grades=3)
    graded = quality_classifier.graded_documents(docs, model, least_grade=1)
    return graded.select("doc_id", "expected_grade", "p_good", F.coalesce(F.col("p_good") >= 0.5, F.lit(True)).alias("kept"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as a web archive, and returns its records as read back."""
    archive = new_work_dir(spark, "archive")
    warc.write_warc(table(spark, folder, "pages"), archive)
    return warc.read_warc(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.main_texts(table(spark, folder, "pages"), html_text.default_model())
    return pages.select("page_id", "url", "text", "n_chars")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def repair_digests(edited: DataFrame) -> DataFrame:
    """(conv_id, cost, audit, repaired_sha256) of each repaired conversation.

    A hash has to see a conversation's texts in order, so one task reads each; it holds
    one batch of messages and a letter for each edit.
    """
    ship_code()
    kind = edited.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def done():
            conv, cost, audit, sha, _ = now
            return pa.RecordBatch.from_arrays([pa.array([conv], id_type), pa.array([cost]), pa.array(["".join(audit)]), pa.array([sha.hexdigest()])],
                                              names=["conv_id", "cost", "audit", "repaired_sha256"])

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv, edit, cost, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "cost", "role", "text"))):
                if now is None or conv != now[0]:
                    if now:
                        yield done()
                    now = [conv, 0, [], hashlib.sha256(), ""]
                now[1] += cost
                now[2].append(edit)
                if edit != "D":
                    now[3].update(f"{now[4]}{role}:{text}".encode())
                    now[4] = "\n"
        if now:
            yield done()

    return (edited.repartition("conv_id").sortWithinPartitions("conv_id", "start", "step")
            .mapInArrow(run, f"conv_id {kind}, cost long, audit string, repaired_sha256 string"))


def structure_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of each conversation, and its cheapest repair. ``conversations`` lists every conv_id, also those without messages."""
    spark, work = messages.sparkSession, new_work_dir(messages.sparkSession, "structure")
    turns = turn_repair.sorted_messages(messages)
    turn_repair.judged_messages(turns).write.parquet(f"{work}/judged")
    judged = spark.read.parquet(f"{work}/judged")
    faults = judged.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")))
    before = F.lag(F.substring("initials", -1, 1)).over(Window.partitionBy("conv_id").orderBy("start"))
    spoken = F.concat(F.coalesce(before, F.lit("")), "initials")
    pairs = F.transform(F.sequence(F.lit(1), F.length("spoken")), lambda i: F.substr("spoken", i, F.lit(2)))
    wrong = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au")))
    illegal = turn_repair.chunks_of(judged).withColumn("spoken", spoken).groupBy("conv_id").agg(F.sum(wrong).alias("illegal"))
    repaired = repair_digests(turn_repair.edited_messages(turns, turn_repair.edits_of(judged)))

    out = conversations.select("conv_id").distinct()
    for part in (faults, illegal, repaired):
        out = out.join(part.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return out.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
