"""Spelling variants: words of a corpus that differ by one character from a much more common word.

Every word gets an end mark and is turned to start at each of its places (a permuterm
index). A character that was edited then stands last, so that the rest of the turned
word is the same for all words that differ there: words with another character in its
place share that beginning, and the word without the character is the beginning itself.
Sorted by beginnings, near words lie together in groups no larger than the alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from carelake.session import new_work_dir

#: Letters of Western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Behind the last character of a word; no word holds it.
END = "\n"


def document_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word), one row per occurrence: runs of letters, with A to Z in lower case. A null text has none."""
    text = F.translate("text", CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def turned_words(words: DataFrame) -> DataFrame:
    """(beginning, word, n, shorter, first): each word in all groups where a near word can be.

    With ``shorter`` the beginning is the whole word, which others have one character more than.
    ``first`` is false where the edited character equals the one before it: taking out
    either gives the same word, and only the first shall count.
    """
    marked, length = F.concat("word", F.lit(END)), F.length("word")

    def turned(upto: Column, leave_out: int) -> Column:
        """The word from behind its first ``upto`` characters around to the last of these, or the one before."""
        return F.concat(F.substr(marked, upto + 1), F.substr(marked, F.lit(1), upto - leave_out))

    def character(at: Column) -> Column:
        return F.substr("word", at, F.lit(1))

    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        turned(i, 0).alias("beginning"), F.lit(True).alias("shorter"), F.lit(False).alias("first")))
    edited = F.transform(F.sequence(F.lit(1), length), lambda i: F.struct(
        turned(i, 1).alias("beginning"), F.lit(False).alias("shorter"),
        ((i == 1) | (character(i) != character(i - 1))).alias("first")))
    return words.select("word", "n", F.inline(F.concat(whole, edited)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): how many words are one edit away, and {-n, word} of the most common one.

    ``words`` has distinct words with their number n. Of equally common words the first in code-point order counts.
    """
    group = Window.partitionBy("beginning")
    in_order = group.orderBy("shorter", "rank")
    longer = ~F.col("shorter")
    members = (turned_words(words).withColumn("rank", F.struct((-F.col("n")).alias("less"), F.col("word").alias("form")))
               .withColumns({
                   "n_longer": F.count_if(longer).over(group),
                   "n_first": F.count_if(F.col("first")).over(group),
                   "best_longer": F.min(F.when(longer, F.col("rank"))).over(group),
                   "best_first": F.min(F.when(F.col("first"), F.col("rank"))).over(group),
                   "whole": F.min(F.when(F.col("shorter"), F.col("rank"))).over(group),
                   "next": F.lead(F.when(longer, F.col("rank"))).over(in_order)}))
    replaced = F.when(F.col("rank") == F.col("best_longer"), F.col("next")).otherwise(F.col("best_longer"))
    without = F.when(F.col("first"), F.col("whole"))
    n_near = F.when(F.col("shorter"), F.col("n_first")).otherwise(F.col("n_longer") - 1 + without.isNotNull().cast("long"))
    best = F.when(F.col("shorter"), F.col("best_first")).otherwise(F.least(replaced, without))
    return (members.select("word", n_near.alias("n_near"), best.alias("best")).where("n_near > 0")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, least_ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word that is long and common enough.

    ``words`` has a row per occurrence. Two words are near if one inserted, deleted or
    replaced character turns one into the other. ``form`` is the most common near word,
    if it occurs ``least_ratio`` times as often (2 or more); else it is null. ``root`` is
    where following forms ends, the word itself without a form. Null words don't count.
    """
    spark, work = words.sparkSession, new_work_dir(words.sparkSession, "spelling")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    counts = kept(words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= least_count), "counts")
    common = -F.col("best.less") >= least_ratio * F.col("n")
    found = kept(counts.join(near_words(counts), "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    # Counts double with each form, so chains are short; every turn halves them.
    roots, turn = found.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = kept(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"roots-{turn}")
        if roots.where("moved").isEmpty():
            break
        turn += 1
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
