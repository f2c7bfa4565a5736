"""Failure risk of export batches, learned from the ledger with Spark MLlib.

Each batch is described only by what is known when it is planned: its table, offset and limit, the
position of its run among all runs, and the hour and weekday of its first ledger version. Status,
error and later versions never enter the features. A logistic regression with an intercept and no
regularisation is fitted on all batches and scores them all; at convergence its mean predicted
probability equals the observed share of failed batches.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vocabulary import FAILED, has_status, is_export_stage

NUMERIC = ["batch_offset", "batch_limit", "run_position", "hour", "weekday"]


def batch_features(stats: DataFrame) -> DataFrame:
    """One row per export batch id: its label (any version failed) and its planning-time features."""
    exports = stats.where(is_export_stage("stage"))
    per_id = exports.groupBy("id").agg(
        F.min_by(F.struct("source_table", "batch_offset", "batch_limit", "process_id", "written_at"), "version").alias("_f"),
        F.max(has_status("status", FAILED).cast("int")).alias("_failed"))
    # Runs are few (one per load); their order is a window over the distinct run ids only.
    runs = exports.select("process_id").distinct().withColumn(
        "run_position", F.dense_rank().over(Window.orderBy("process_id")).cast("double"))
    feats = per_id.select(
        "id", (F.col("_failed") == 1).alias("failed"), F.col("_failed").cast("double").alias("label"),
        F.coalesce(F.col("_f.source_table"), F.lit("")).alias("source_table"),
        F.coalesce(F.col("_f.batch_offset"), F.lit(0)).cast("double").alias("batch_offset"),
        F.coalesce(F.col("_f.batch_limit"), F.lit(0)).cast("double").alias("batch_limit"),
        F.col("_f.process_id").alias("process_id"),
        F.hour("_f.written_at").cast("double").alias("hour"),
        F.dayofweek("_f.written_at").cast("double").alias("weekday"))
    return feats.join(runs, "process_id", "left").fillna(0.0, ["run_position"])


def score_failure_risk(stats: DataFrame) -> DataFrame:
    """Every export batch with its failure label and a learned failure probability in [0, 1]."""
    feats = batch_features(stats)
    counts = feats.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("failed"), 1)).alias("p")).first()
    positives, total = counts["p"], counts["n"]
    if positives == 0 or positives == total:
        base = 1.0 if positives else 0.0
        out = feats.select("id", "failed", F.lit(base).alias("failure_probability"))
        return out
    model = Pipeline(stages=[
        StringIndexer(inputCol="source_table", outputCol="_table_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_table_ix"], outputCols=["_table_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_table_vec", *NUMERIC], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=200, tol=1e-10),
    ]).fit(feats)
    # Score with the fitted weights as a column expression: the feature stages, then a dot product
    # and the logistic function. The weights are a few numbers; the fitted classifier object itself
    # is never shipped to the tasks.
    lr = model.stages[-1]
    weights = F.array(*[F.lit(float(w)) for w in lr.coefficients.toArray()])
    featured = feats
    for stage in model.stages[:-1]:
        featured = stage.transform(featured)
    x = vector_to_array("features")
    margin = F.aggregate(F.zip_with(x, weights, lambda a, w: a * w), F.lit(float(lr.intercept)), lambda acc, v: acc + v)
    return featured.select("id", "failed", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("failure_probability"))
