"""A model of the language model's verdicts, learned from paragraph text.

It scores every topic paragraph, also those never sent to the language model.
Naive Bayes over hashed words only adds up whole numbers, so the same input
gives the same model under any partitioning, and its size is fixed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.operators.evaluation import classification_metrics
from presswatch.plans.label import paragraph_verdicts

WORD_FEATURES = 1 << 18


def predict_verdicts(topic: DataFrame, replies: DataFrame, out_dir: str) -> DataFrame:
    """``id_paragraph``, the stored ``verdict``, ``held_out``, ``score`` (the
    chance of verdict 1) and ``predicted`` of every topic paragraph.

    A fifth of the paragraphs with a verdict, chosen by a hash of the text, take
    no part in learning. The model and its metrics on them are written below
    ``out_dir``. If all verdicts to learn from are equal, that verdict is the
    score; without any, score and prediction are NULL.
    """
    chosen = F.pmod(F.xxhash64(F.lit("held out"), "article"), F.lit(5)) == 0
    marked = paragraph_verdicts(topic, replies).select("id_paragraph", "article", F.col("conflict").alias("verdict"))
    marked = marked.withColumn("held_out", F.col("verdict").isNotNull() & chosen)
    learning = marked.where("verdict is not null and not held_out")
    verdicts = [r.verdict for r in learning.select("verdict").distinct().collect()]
    if len(verdicts) == 2:
        words = RegexTokenizer(inputCol="article", outputCol="words", pattern=r"[^\p{L}\p{N}]+")
        features = HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_FEATURES, binary=True)
        model = Pipeline(stages=[words, features, NaiveBayes(labelCol="verdict")]).fit(learning)
        model.save(f"{out_dir}/model")
        scored = model.transform(marked).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = marked.withColumn("score", F.lit(float(verdicts[0]) if verdicts else None).cast("double"))
    scored = scored.select("id_paragraph", "verdict", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
    classification_metrics(scored.where("held_out"), pred="predicted", truth="verdict").write.parquet(f"{out_dir}/metrics")
    return scored
