"""Note categories: keyword rules, agreement with expected categories, a learned
classifier and labelling with a caller-supplied function."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import sqltext as S
from carelake.functions.codes import NOTE_LABELS, note_category_rule
from carelake.functions.text import clean_text, trim_ws
from carelake.operators.snapshots import distinct_rows, latest


def normalized_title(c="note_category"):
    """Lower-cased, trimmed title; empty becomes null."""
    t = F.lower(trim_ws(c))
    return F.when(t != "", t)


def note_category_labels(notes: DataFrame) -> DataFrame:
    """Each distinct normalized title once, with its rule label and row count."""
    titles = notes.groupBy(normalized_title().alias("note_category")).agg(F.count(F.lit(1)).alias("row_count"))
    return titles.select("note_category", note_category_rule("note_category").alias("standard_category"),
                         "row_count")


def note_category_agreement(notes: DataFrame) -> DataFrame:
    n = distinct_rows(latest(notes)).select(
        normalized_title().alias("title"), F.lower(clean_text("expected_category")).alias("expected"))
    titles = n.groupBy("title", "expected").agg(F.count(F.lit(1)).alias("notes"))
    labelled = titles.withColumn("rule_category", note_category_rule("title"))
    out = labelled.groupBy("rule_category", "expected").agg(F.sum("notes").alias("notes"))
    return out.select("rule_category", "expected", F.col("notes").cast("long").alias("notes"),
                      F.coalesce(F.col("rule_category") == F.col("expected"), F.lit(False)).alias("agrees"))


def standardize_note_category(notes: DataFrame, labeller: Callable[[str], str] | None = None,
                              dictionary_dir: str | None = None) -> DataFrame:
    """Adds ``standard_category``.

    Each distinct title is labelled once.  With a ``labeller`` the titles are
    labelled in parallel Arrow batches; an answer outside the eight labels, an
    empty answer or an exception falls back to the keyword rules.  The
    dictionary is written to ``dictionary_dir`` before use so task retries do
    not call the labeller again for the rows already joined.
    """
    titles = notes.select(normalized_title().alias("_title")).distinct()
    if labeller is None:
        mapping = titles.select("_title", note_category_rule("_title").alias("standard_category"))
    else:
        vocab = set(NOTE_LABELS)

        def label_batches(batches):
            for pdf in batches:
                out = []
                for t in pdf["_title"]:
                    try:
                        ans = labeller(t) if t is not None else None
                    except Exception:
                        ans = None
                    ans = ans.strip().lower() if isinstance(ans, str) else None
                    out.append(ans if ans in vocab else None)
                pdf = pdf.assign(_answer=out)
                yield pdf

        from carelake.session import ship_code
        ship_code()
        answered = titles.mapInPandas(label_batches, "_title string, _answer string")
        mapping = answered.select("_title", F.coalesce("_answer", note_category_rule("_title"))
                                  .alias("standard_category"))
        if dictionary_dir:
            mapping.write.mode("overwrite").parquet(dictionary_dir)
            mapping = notes.sparkSession.read.parquet(dictionary_dir)
    keyed = notes.withColumn("_title", normalized_title())
    return _join_mapping(keyed, mapping)


def _join_mapping(keyed: DataFrame, mapping: DataFrame) -> DataFrame:
    m = mapping.withColumnRenamed("_title", "_mt")
    out = keyed.join(m, F.col("_title").eqNullSafe(F.col("_mt")), "left")
    return out.drop("_title", "_mt")


# Model ---------------------------------------------------------------------

def _model_frame(notes: DataFrame) -> DataFrame:
    n = latest(notes).select("note_id", F.coalesce(normalized_title(), F.lit("")).alias("text"),
                             F.lower(clean_text("expected_category")).alias("label_text"))
    one = n.groupBy("note_id").agg(F.min("text").alias("text"), F.min("label_text").alias("label_text"))
    return one.withColumn("label_text", F.when(F.col("label_text").isin(*NOTE_LABELS), F.col("label_text"))) \
        .withColumn("held_out", F.substring("note_id", -1, 1).isin("0", "1"))


def fit_note_category_model(notes: DataFrame):
    """Fit word and word-pair features with multinomial logistic regression on
    the labelled rows that are not held out."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer, StringIndexer

    frame = _model_frame(notes)
    train = frame.where(~F.col("held_out") & F.col("label_text").isNotNull())
    stages = [
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip",
                      stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^a-z0-9/&+]+", toLowercase=True,
                       minTokenLength=1),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0, family="multinomial"),
    ]
    return Pipeline(stages=stages).fit(train)


def predict_note_categories(model, notes: DataFrame) -> DataFrame:
    frame = _model_frame(notes)
    labels = model.stages[0].labels
    scored = model.transform(frame.withColumn("label_text", F.lit(labels[0])))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select("note_id", F.element_at(names, F.col("prediction").cast("int") + 1)
                         .alias("predicted_category"), "held_out")


def evaluate_note_model(model, notes: DataFrame) -> dict:
    pred = predict_note_categories(model, notes)
    truth = _model_frame(notes).select("note_id", "label_text")
    ev = pred.where("held_out").join(truth, "note_id").where(F.col("label_text").isNotNull())
    row = ev.agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("label_text") == F.col("predicted_category")).alias("hits")).first()
    n = row["n"] or 0
    return {"evaluated": n, "accuracy": (row["hits"] / n) if n else None}


def note_category_model(notes: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Predicted label per note id of the newest snapshot; saves the model and
    its held-out accuracy under ``model_dir`` when given."""
    model = fit_note_category_model(notes)
    if model_dir:
        model.write().overwrite().save(os.path.join(model_dir, "model"))
        metrics = evaluate_note_model(model, notes)
        spark = notes.sparkSession
        spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(os.path.join(model_dir, "metrics"))
    return predict_note_categories(model, notes).select("note_id", "predicted_category")


# Expected results in DuckDB SQL.
def _rule(x: str) -> str:
    from carelake.functions.codes import NOTE_RULES
    t = f"lower({S.trim(x)})"
    cases = " ".join("WHEN " + " OR ".join(f"contains({t}, '{w}')" for w in words) + f" THEN '{label}'"
                     for label, words in NOTE_RULES)
    return f"coalesce(CASE {cases} END, 'other')"


NOTE_CATEGORY_LABELS_SQL = f"""
SELECT c AS note_category, {_rule('c')} AS standard_category, count(*) AS row_count
FROM (SELECT CASE WHEN lower({S.trim('note_category')}) <> '' THEN lower({S.trim('note_category')}) END AS c
      FROM clinical_notes) GROUP BY c
"""

NOTE_CATEGORY_AGREEMENT_SQL = f"""
SELECT {_rule('c')} AS rule_category, e AS expected, count(*) AS notes,
       coalesce({_rule('c')} = e, false) AS agrees
FROM (SELECT CASE WHEN lower({S.trim('note_category')}) <> '' THEN lower({S.trim('note_category')}) END AS c,
             lower({S.clean('expected_category')}) AS e
      FROM (SELECT DISTINCT * FROM {S.latest('clinical_notes')}))
GROUP BY 1, 2
"""
