"""The whole analysis from raw shards, stored model replies, hand codes and
reviews to final article verdicts.

Every stage is saved below one stage folder; a rerun after a stop (a lost
driver, a killed job) reads the complete stages back and computes only what
is missing, and gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from presswatch.plans.clean import clean_articles
from presswatch.plans.evaluate import evaluate_classifier
from presswatch.plans.gold import build_gold_set
from presswatch.plans.label import label_articles
from presswatch.plans.segment import segment_paragraphs
from presswatch.plans.stages import StageStore


def attack_reports(raw: DataFrame, replies: DataFrame, handcodes: DataFrame, reviews: DataFrame,
                   store: StageStore) -> DataFrame:
    """Clean, segment, build the gold set, label, evaluate; returns the final
    article table."""
    articles = clean_articles(raw, store)
    _, topic = segment_paragraphs(articles, store=store)
    build_gold_set(topic, handcodes, store)
    final = label_articles(articles, topic, replies, reviews, store=store)
    evaluate_classifier(topic, replies, handcodes, store)
    return final
