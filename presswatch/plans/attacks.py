"""What sets attack paragraphs apart, and how far they spread.

All functions take ``verdicts``: topic paragraphs with the model's verdict in
``conflict`` (1 attack, 0 none, NULL no answer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch import constants as K
from presswatch.operators.textjoin import text_join
from presswatch.plans.stages import StageStore, save


def attack_vocabulary(verdicts: DataFrame) -> DataFrame:
    """Per word, the paragraphs with an attack and the ``others`` that contain it, and
    the smoothed log-odds of an attack. A word is a run of letters, in lower case."""
    answered, attack = verdicts.where("conflict is not null").select("conflict", "article_small"), F.col("conflict") == 1
    n_attacks, n_others = answered.agg(F.count_if(attack), F.count_if(~attack)).first()
    words = F.array_distinct(F.regexp_extract_all("article_small", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    counts = answered.select("conflict", F.explode(words).alias("word")).groupBy("word").agg(F.count_if(attack).alias("attacks"), F.count_if(~attack).alias("others"))

    def odds(found: str, of: int):
        return F.ln((F.col(found) + 0.5) / (of - F.col(found) + 0.5))

    return counts.withColumn("log_odds", odds("attacks", n_attacks) - odds("others", n_others))


def topic_stem_yield(verdicts: DataFrame, stems: tuple[str, ...] = K.TOPIC_STEMS) -> DataFrame:
    """Per stem of the topic filter, the paragraphs that contain it, those that only it
    finds, those with a verdict, and the attacks among the first two."""
    found = F.filter(F.array(*map(F.lit, stems)), lambda stem: F.col("article_small").contains(stem))
    verdicts = verdicts.select("conflict", found.alias("stems"))

    def counts(stem: str):
        has, only = F.array_contains("stems", stem), F.array_contains("stems", stem) & (F.size("stems") == 1)
        attack = F.coalesce(F.col("conflict") == 1, F.lit(False))
        return F.struct(
            F.lit(stem).alias("stem"), F.count_if(has).alias("paragraphs"), F.count_if(only).alias("only_here"), F.count_if(has & F.col("conflict").isNotNull()).alias("answered"),
            F.count_if(has & attack).alias("attacks"), F.count_if(only & attack).alias("attacks_only_here"))

    return verdicts.agg(F.array(*map(counts, stems)).alias("all")).select(F.inline("all"))


def reprinted_attacks(verdicts: DataFrame, lines: DataFrame, articles: DataFrame, store: StageStore | None = None) -> DataFrame:
    """Per attack paragraph, the articles that print it, the first and last date of
    these, and how many of them have no attack of their own, as a repeated paragraph
    counts for its first article only. ``lines`` are all squished lines of the articles
    (``article_id``, ``text``). With a store the missed articles are saved."""
    attacks = verdicts.where("conflict = 1").select("id_paragraph", "article_id", "article")
    texts = attacks.select("id_paragraph", F.col("article").alias("_attack"))
    printed = text_join(lines.select("article_id", "text"), "text", texts, "_attack", "inner").select("id_paragraph", "article_id").distinct()
    own = attacks.select("article_id", F.lit(True).alias("own")).distinct()
    dated = printed.join(articles.select("article_id", "date"), "article_id").join(own, "article_id", "left")
    dated = save(store, "attack_printings", dated)
    save(store, "missed_articles", dated.where("own is null").select("article_id").distinct())
    spread = dated.groupBy("id_paragraph").agg(
        F.count("*").alias("articles"), F.count_if(F.col("own").isNull()).alias("missed"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return attacks.join(spread, "id_paragraph").select("id_paragraph", "article_id", "article", "articles", "missed", "first_date", "last_date")
