"""Learning tasks on stored posts with Spark ML: community classification, rising posts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.numbers import integer_text

# Posts whose id ends in one of these characters are held out from training.
HELD_OUT_ENDINGS = "0123456"


def is_held_out(id_col):
    return F.substring(id_col, -1, 1).isin(list(HELD_OUT_ENDINGS)) & (F.length(id_col) > 0)


def community_classifier(posts: DataFrame, num_features: int = 1 << 16, smoothing: float = 0.3) -> DataFrame:
    """Predict each held-out post's upper-cased community from its title and body.

    Tokens (lower-cased runs of letters and digits) of title and body are hashed into
    term frequencies, weighted by idf, and a complement naive Bayes model (suited to
    uneven class sizes) is fitted on the training posts in one distributed pass.  The model
    holds classes x ``num_features`` weights.  Returns (id, predicted).
    """
    # Fitting reads the documents several times (idf, then the model); materialize them once.
    data = posts.select(
        "id", F.upper("community").alias("label_text"),
        F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("text", F.lit(""))).alias("doc")
    ).checkpoint()
    train = data.where(~is_held_out(F.col("id")))
    held = data.where(is_held_out(F.col("id")))
    if train.isEmpty():  # nothing to learn from: no prediction can name a seen community
        return held.select("id", F.lit(None).cast("string").alias("predicted"))
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep")
    stages = [
        RegexTokenizer(inputCol="doc", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        indexer,
        NaiveBayes(featuresCol="features", labelCol="label", modelType="complement", smoothing=smoothing),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[3].labels
    scored = model.transform(held)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return back.transform(scored).select("id", "predicted")


def rising_post_prediction(accepted: DataFrame, early: int = 2) -> DataFrame:
    """Flag posts whose score will keep rising, judged from their first ``early`` versions.

    Versions are ordered by log position.  Features of the early versions: first and last
    early score, their change, time between them, hour of day and title length.  A post
    "kept rising" when its final score is above its last early score.  A logistic model is
    fitted on posts not held out and applied to every post with ``early`` versions or more;
    ``rose`` is NULL for posts that have no later one yet, which are those to flag.  The early versions are found by repeated minimum aggregates rather than a
    window per post, so a post with very many versions never lands whole in one task.
    Returns (id, versions, early_score, final_score, rose, probability, predicted_rising).
    """
    pos = F.struct(F.col("offset"), F.col("partition"))
    v = accepted.select("id", pos.alias("pos"), "log_time", F.length("title").alias("title_len"),
                        integer_text(F.col("score"), "int").alias("s"))
    per_post = v.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by("s", "pos").alias("final_score"),
        F.min(F.struct("pos", "s", "log_time", "title_len")).alias("v1"))
    last = per_post.select("id", F.col("v1.pos").alias("p"), F.col("v1.s").alias("early_score"),
                           F.col("v1.log_time").alias("early_time"))
    for _ in range(early - 1):
        nxt = (v.join(last.select("id", "p"), "id").where(F.col("pos") > F.col("p"))
               .groupBy("id").agg(F.min(F.struct("pos", "s", "log_time")).alias("n")))
        last = nxt.select("id", F.col("n.pos").alias("p"), F.col("n.s").alias("early_score"),
                          F.col("n.log_time").alias("early_time"))
    t1 = F.unix_micros(F.col("v1.log_time"))
    ready = (per_post.join(last, "id")
             .select("id", "versions", "final_score", "early_score",
                     F.col("v1.s").alias("first_score"), F.col("v1.title_len").alias("title_len"),
                     ((F.unix_micros("early_time") - t1) / 3.6e9).alias("gap_hours"),
                     F.pmod(F.floor(t1 / 3.6e9), F.lit(24)).cast("double").alias("hour"))
             .where((F.col("versions") >= early) & F.col("first_score").isNotNull()
                    & F.col("early_score").isNotNull() & F.col("final_score").isNotNull())
             .withColumn("delta", (F.col("early_score") - F.col("first_score")).cast("double"))
             .withColumn("rose", F.when(F.col("versions") > early, F.col("final_score") > F.col("early_score")))
             .withColumn("label", F.col("rose").cast("double")))
    # The optimizer makes many passes over the training rows; materialize them once.
    ready = ready.checkpoint()
    features = VectorAssembler(
        inputCols=["first_score", "early_score", "delta", "gap_hours", "hour", "title_len"],
        outputCol="features", handleInvalid="keep")
    train = ready.where(~is_held_out(F.col("id")) & F.col("rose").isNotNull())
    if train.isEmpty():  # nothing to learn from
        return ready.select("id", "versions", "early_score", "final_score", "rose",
                            F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("boolean").alias("predicted_rising"))
    model = Pipeline(stages=[features, LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    out = model.transform(ready)
    return out.select("id", "versions", "early_score", "final_score", "rose",
                      vector_to_array(F.col("probability"))[1].alias("probability"),
                      (F.col("prediction") == 1.0).alias("predicted_rising"))
