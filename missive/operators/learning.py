"""Learning from message text: a topic-label classifier and a topic model.

Both use Spark ML pipelines, so tokenizing, feature hashing and training
are distributed; the trained pipelines are saved so that new messages can
be scored later without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, HashingTF, IndexToString, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.functions.headers import body_text, normalize_newlines
from missive.operators.ingest import latest_by_path, message_files
from missive.operators.search import words_of

TOPIC_CATEGORY = 3
NUM_FEATURES = 1 << 18


def message_text(messages: DataFrame, listing: DataFrame) -> DataFrame:
    """(path, message_key, text): subject and body of each current message."""
    body = body_text(normalize_newlines(F.col("content")))
    bodies = listing.select("path", body.alias("body"))
    return (messages.select("path", "message_key", "subject").join(bodies, "path", "left")
            .select("path", "message_key",
                    F.concat_ws("\n", F.coalesce("subject", F.lit("")), F.coalesce("body", F.lit(""))).alias("text")))


def topic_targets(labels: DataFrame, category: int = TOPIC_CATEGORY) -> DataFrame:
    """(message_key, target): the subcategory of ``category`` with the highest
    frequency on the message, ties to the smallest subcategory."""
    best = F.min(F.struct((-F.col("frequency")).alias("nf"), F.col("subcategory")))
    return (labels.filter(F.col("category") == category).groupBy("message_key")
            .agg(best.alias("b")).select("message_key", F.col("b.subcategory").alias("target")))


def held_out(path_col) -> F.Column:
    """Messages whose numeric file id is divisible by 5 are kept for evaluation.

    Divisibility by 5 depends only on the last digit, so ids of any length work.
    """
    digits = F.regexp_extract(path_col, r"(\d+)\.[^./]*$", 1)
    return digits.rlike("[05]$")


def label_classifier(messages: DataFrame, listing: DataFrame, labels: DataFrame,
                     model_path: str | None = None) -> tuple[DataFrame, dict]:
    """Predict the topic subcategory of every message from its text.

    Trains a multinomial naive Bayes model on hashed word counts of the
    labeled, non-held-out messages; the classes are the topic
    subcategories seen in training, which are legend entries because
    label lines are validated against ``label_codes`` on ingest. Returns
    one row per message and a report with held-out accuracy and the
    majority-class baseline.
    """
    text = message_text(messages, listing)
    targets = topic_targets(labels)
    rows = (text.join(targets, "message_key", "left")
            .withColumn("held_out", held_out(F.col("path")))
            .withColumn("true_subcategory", F.col("target").cast("int")))
    train = rows.filter(F.col("target").isNotNull() & ~F.col("held_out")).withColumn(
        "target_str", F.col("target").cast("string"))
    tokenizer = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False,
                               toLowercase=True)
    stop = StopWordsRemover(inputCol="words", outputCol="terms")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES)
    indexer = StringIndexer(inputCol="target_str", outputCol="label", handleInvalid="keep")
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial",
                    probabilityCol="probability")
    model = Pipeline(stages=[tokenizer, stop, tf, indexer, nb]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    classes = model.stages[3].labels
    to_sub = IndexToString(inputCol="prediction", outputCol="predicted_str", labels=classes)
    scored = to_sub.transform(model.transform(rows.withColumn("target_str", F.lit(None).cast("string"))))
    result = scored.select(
        "path", F.col("predicted_str").cast("int").alias("predicted_subcategory"),
        F.array_max(vector_to_array("probability")).alias("confidence"), "held_out", "true_subcategory")
    evaluation = result.filter(F.col("held_out") & F.col("true_subcategory").isNotNull())
    majority = (train.groupBy("target").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.desc("n"), "target").limit(1).first())
    stats = evaluation.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_subcategory") == F.col("true_subcategory")).cast("double")).alias("accuracy"),
        F.avg((F.col("true_subcategory") == F.lit(majority["target"] if majority else -1)).cast("double"))
        .alias("baseline")).first()
    report = {"held_out_rows": stats["n"], "accuracy": stats["accuracy"], "baseline_accuracy": stats["baseline"],
              "majority_subcategory": majority["target"] if majority else None}
    return result, report


def label_classifier_evaluation(classified: DataFrame) -> DataFrame:
    """Held-out accuracy of the topic classifier next to always guessing the
    commonest label, from the rows that ``label_classifier`` returns."""
    known = classified.filter("true_subcategory is not null")
    most = (known.filter("not held_out").groupBy("true_subcategory").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.min_by("true_subcategory", F.struct(-F.col("n"), "true_subcategory")).alias("majority_subcategory")))
    right = lambda guess: F.avg(F.when(F.col("held_out"), (F.col("true_subcategory") == F.col(guess)).cast("double")))
    return known.crossJoin(F.broadcast(most)).agg(
        F.count_if(~F.col("held_out")).alias("n_training"), F.count_if("held_out").alias("n_held_out"),
        F.max("majority_subcategory").alias("majority_subcategory"), right("majority_subcategory").alias("baseline_accuracy"),
        right("predicted_subcategory").alias("accuracy"))


def load_classifier(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def message_terms(files: DataFrame) -> DataFrame:
    """(path, terms): the words of each message's current body, without stop words.

    Bodies are split into words where they are read and shuffled once.
    """
    body = body_text(normalize_newlines(F.col("content")))
    words = message_files(files).select("path", "modified_at", words_of(body).alias("words"))
    terms = StopWordsRemover(inputCol="words", outputCol="terms").transform(words)
    return latest_by_path(terms.select("path", "modified_at", "terms"), ["path", "terms"])


def topic_model(texts: DataFrame, k: int = 10, max_iter: int = 60, seed: int = 7) -> PipelineModel:
    """Learn ``k`` latent topics (LDA) from ``texts`` (path, terms).

    Every word of the texts counts, whatever the size of the vocabulary.
    """
    words = texts.select(F.explode("terms")).distinct().count()
    counts = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=max(words, 1), minDF=1.0)
    lda = LDA(k=k, maxIter=max_iter, optimizer="online", subsamplingRate=0.2, seed=seed, featuresCol="features",
              topicDistributionCol="mixture")
    return Pipeline(stages=[counts, lda]).fit(texts)


def topic_mixtures(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """(path, topic_mixture, top_topic) of each text. One without words has
    no mixture and no topic."""
    mixture = vector_to_array("mixture")
    some = F.size("terms") > 0
    return model.transform(texts).select(
        "path", F.when(some, mixture).alias("topic_mixture"),
        F.when(some, F.array_position(mixture, F.array_max(mixture)) - 1).cast("int").alias("top_topic"))


def topic_terms(model: PipelineModel, n_terms: int = 10) -> DataFrame:
    """(topic, rank, term, weight): the likeliest words of each topic."""
    vocabulary = model.stages[0].vocabulary
    topics = model.stages[1].describeTopics(n_terms).collect()  # n_terms rows for each topic
    rows = [(t.topic, rank, vocabulary[i], float(w))
            for t in topics for rank, (i, w) in enumerate(zip(t.termIndices, t.termWeights), 1)]
    return SparkSession.active().createDataFrame(rows, "topic int, rank int, term string, weight double")
