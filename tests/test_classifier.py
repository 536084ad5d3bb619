"""The label classifier on the largest tables, judged on held-out ids."""

from pyspark.sql import functions as F

from conftest import sf_dir
from postpulse.operators import classifier
from postpulse.plans import jobs
from postpulse.sources import tables


def test_held_out_accuracy_and_coverage(spark):
    tables_dir = sf_dir("sf0.1")
    predictions = jobs.post_sentiment_classifier(spark, tables_dir).cache()
    clean_rows = jobs._clean(spark, tables_dir).filter(F.col("id").isNotNull()).count()
    assert predictions.count() == clean_rows
    assert {r.label for r in predictions.select("label").distinct().collect()} <= {"positive", "negative", "neutral"}
    quality = classifier.held_out_accuracy(predictions, tables.read_labels(spark, tables_dir)).collect()[0]
    assert quality.n >= 200
    assert quality.accuracy >= 0.55
