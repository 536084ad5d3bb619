"""Post sentiment from human labels: a Spark ML text classifier, and the
agreement between lexicon polarity and the labels.

Features come only from the post itself: its words (hashed term
frequencies weighted by IDF). Labelled posts whose id
is a multiple of five are held out of training for evaluation.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import strip_whitespace
from postpulse.operators.sentiment import POLARITY_CLASSES, POST_SCORES_CTE
from postpulse.sources.store import stored


def clean_labels(labels: DataFrame) -> DataFrame:
    """Label rows trimmed and lower-cased, keeping the three known classes."""
    norm = labels.select("id", F.lower(strip_whitespace(F.col("label"))).alias("label"))
    return norm.filter(F.col("label").isin(POLARITY_CLASSES) & F.col("id").isNotNull())


def consistent_labels(labels: DataFrame) -> DataFrame:
    """One label per id; ids whose annotators disagree are left out."""
    per_id = clean_labels(labels).groupBy("id").agg(
        F.min("label").alias("label"), F.count_distinct("label").alias("_k")
    )
    return per_id.filter(F.col("_k") == 1).select("id", "label")


def is_held_out(id_col) -> F.Column:
    """Labelled ids whose id is a multiple of five are kept out of training."""
    return F.pmod(id_col, F.lit(5)) == 0


def build_pipeline(num_features: int = 1 << 15) -> Pipeline:
    """Tokenise, hash term frequencies, weight by IDF, fit multinomial logistic regression."""
    tokenizer = RegexTokenizer(inputCol="text", outputCol="_tokens", pattern="[^\\p{L}\\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol="features", minDocFreq=2)
    index = StringIndexer(inputCol="label", outputCol="_y", stringOrderType="alphabetAsc")
    model = LogisticRegression(featuresCol="features", labelCol="_y", family="multinomial",
                               regParam=0.02, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[tokenizer, tf, idf, index, model])


def train_and_predict(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on labelled, non-held-out clean posts; predict every clean post: (id, label)."""
    posts = clean.filter(F.col("id").isNotNull()).select("id", F.coalesce("text", F.lit("")).alias("text"))
    feats = stored(posts, "classifier_posts")
    train_ids = consistent_labels(labels).filter(~is_held_out(F.col("id")))
    train = feats.join(train_ids, "id").dropDuplicates(["id"])
    model = build_pipeline().fit(train)
    index_stage = model.stages[-2]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=index_stage.labels)
    scored = to_label.transform(model.transform(feats.withColumn("label", F.lit(POLARITY_CLASSES[0]))))
    return scored.select("id", F.col("predicted").alias("label"))


def held_out_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """(n, accuracy) over held-out labelled ids present in the predictions."""
    truth = consistent_labels(labels).filter(is_held_out(F.col("id")))
    pred = predictions.dropDuplicates(["id"]).withColumnRenamed("label", "predicted")
    joined = truth.join(pred, "id")
    return joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"),
    )


def lexicon_label_agreement(post_scores: DataFrame, labels: DataFrame) -> DataFrame:
    """(label, predicted, n) pairing every clean label row with every post row of its id."""
    predicted = (
        F.when(F.col("score_sum") > 0, F.lit("positive"))
        .when(F.col("score_sum") < 0, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )
    posts = post_scores.select("id", predicted.alias("predicted"))
    return clean_labels(labels).join(posts, "id").groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))


# Reference SQL (DuckDB) for the agreement table.
LEXICON_LABEL_AGREEMENT_SQL = "WITH " + POST_SCORES_CTE + """,
lab AS (SELECT id, lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) AS label FROM post_labels),
ok AS (SELECT * FROM lab WHERE label IN ('positive', 'negative', 'neutral'))
SELECT ok.label, CASE WHEN ps.score_sum > 0 THEN 'positive' WHEN ps.score_sum < 0 THEN 'negative' ELSE 'neutral' END AS predicted,
       CAST(count(*) AS BIGINT) AS n
FROM ok JOIN ps ON ok.id = ps.id GROUP BY ALL"""
