"""Which messages get answered: features, a classifier and its scores.

A message is described only by itself and by mail sent before it, so a score
could have been given when the message was sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.operators.ingest import all_entries
from missive.operators.responses import matchable_edges

CUTOFF = dt.datetime(2001, 10, 1, tzinfo=dt.timezone.utc)
FEATURE_COLUMNS = ["path", "recipient", "sender", "sent_at", "n_entries", "subject_length", "body_words",
                   "n_prior_sent", "n_prior_received", "answered"]
INPUTS = ["n_entries", "subject_length", "body_words", "n_prior_sent", "n_prior_received", "answered_before", "is_reply"]


def with_prior_mail(edges: DataFrame) -> DataFrame:
    """``edges`` with the number of strictly earlier ones each way.

    Whole days are summed first and a day's own mail is counted within the
    day, so two people who write much never land in one task.
    """
    day = F.to_date("sent_at")
    people = ["user1", "user2"]
    keyed = edges.select("*", F.least("sender", "recipient").alias("user1"), F.greatest("sender", "recipient").alias("user2"),
                         day.alias("day"), F.unix_micros("sent_at").alias("at"))
    ways = {"forward": F.col("sender") == F.col("user1"), "backward": F.col("sender") == F.col("user2")}
    keyed = keyed.select("*", *(way.cast("long").alias(name) for name, way in ways.items()))
    days_before = Window.partitionBy(*people).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (keyed.groupBy(*people, "day").agg(*(F.sum(name).alias(name) for name in ways))
            .select(*people, "day", *(F.coalesce(F.sum(name).over(days_before), F.lit(0)).alias(f"{name}_days") for name in ways)))
    same_day = Window.partitionBy(*people, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    counted = keyed.select("*", *(F.coalesce(F.sum(name).over(same_day), F.lit(0)).alias(f"{name}_day") for name in ways))
    forward, backward = (F.col(f"{name}_days") + F.col(f"{name}_day") for name in ways)
    first = F.col("sender") == F.col("user1")
    return counted.join(days, [*people, "day"]).select(
        *edges.columns, F.when(first, forward).otherwise(backward).alias("n_prior_sent"),
        F.when(first, backward).otherwise(forward).alias("n_prior_received"))


def response_features(messages: DataFrame, body_words: DataFrame, edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """What was known about each dated edge with a subject when it was sent,
    whether it was ever ``answered``, and when first (``answered_at``).

    ``body_words`` has (path, n_words) of each message.
    """
    sizes = (messages.select("path", F.size(all_entries(messages)).alias("n_entries"))
             .join(body_words.select("path", F.col("n_words").cast("long").alias("body_words")), "path"))
    answers = (pairs.groupBy(F.col("initial_path").alias("path"), "recipient")
               .agg(F.min("response_sent_at").alias("answered_at")))
    sent = matchable_edges(edges).select("path", "sent_at", "sender", "recipient", F.length("subject").alias("subject_length"),
                                         F.lower("subject").startswith("re:").alias("is_reply"))
    return (with_prior_mail(sent).join(sizes, "path").join(answers, ["path", "recipient"], "left")
            .withColumn("answered", F.col("answered_at").isNotNull()).select(*FEATURE_COLUMNS, "answered_at", "is_reply"))


def response_classifier(features: DataFrame, model_path: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """(path, recipient, probability, answered) of each edge sent at or after
    ``cutoff``, by boosted trees that learn from the mail before it.

    An answer may carry an earlier time than its original; one that was there
    when the message was sent is known to the model. The trained model is saved
    under ``model_path``. Where no earlier mail exists, or none or all of it was
    answered, there is nothing to learn and everyone gets that share (0 for none).
    """
    rows = features.withColumn("answered_before", F.coalesce(F.col("answered_at") < F.col("sent_at"), F.lit(False)).cast("int"))
    rows = rows.withColumn("is_reply", F.col("is_reply").cast("int"))
    known = F.coalesce(F.col("answered_at") < F.lit(cutoff), F.lit(False)).cast("double")
    past = rows.filter(F.col("sent_at") < F.lit(cutoff)).withColumn("label", known)
    new = rows.filter(F.col("sent_at") >= F.lit(cutoff))
    share = past.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return new.select("path", "recipient", F.lit(share).alias("probability"), "answered")
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=5)
    model = Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="features"), trees]).fit(past)
    model.write().overwrite().save(model_path)
    return model.transform(new).select("path", "recipient", vector_to_array("probability")[1].alias("probability"), "answered")
