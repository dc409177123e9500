"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``raw_articles``, ``crawl_pages``, ``search_specs``, ``handcodes``,
``model_replies``, ``reviews`` as Parquet) and returns a DataFrame.

Jobs named after a whole stage of the analysis (cleaning, segmentation, gold
set, labelling, evaluation, harvest, end to end) save their stages below the
shared work folder (``spark.checkpoint.dir``), keyed by a fingerprint of the
inputs, and resume from complete saved stages. The other jobs expose one
operator each over the same inputs and stay lazy, so Catalyst prunes and
pushes down across the whole chain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch import constants as K
from presswatch.functions.labels import answer_pattern
from presswatch.functions.labels import answer_to_question as answer_to_question_col
from presswatch.functions.labels import binarize_handcode as binarize_handcode_col
from presswatch.functions.labels import binarize_review as binarize_review_col
from presswatch.functions.labels import extract_response_text as response_text_col
from presswatch.functions.labels import parse_verdict as parse_verdict_col
from presswatch.functions.markup import Place
from presswatch.functions.text import normalize_month as normalize_month_col
from presswatch.functions.text import parse_comment_count as parse_comment_count_col
from presswatch.functions.text import parse_timestamp as parse_timestamp_col
from presswatch.functions.text import strip_image_placeholder as strip_placeholder_col
from presswatch.functions.text import strip_photo_credits as strip_credits_col
from presswatch.operators import annotation, evaluation, extraction, harvest, labelling, sampling
from presswatch.operators import segment as seg
from presswatch.operators.inference import Client
from presswatch.operators.inference import build_chat_requests as chat_requests
from presswatch.operators.inference import classify_paragraphs as classify
from presswatch.operators.inference import require_answers
from presswatch.operators.ordering import number_paragraphs as number_paragraphs_op
from presswatch.plans import archive as archive_plan
from presswatch.plans import attacks as attacks_plan
from presswatch.plans import clean as clean_plan
from presswatch.plans import evaluate as evaluate_plan
from presswatch.plans import gold as gold_plan
from presswatch.plans import harvest as harvest_plan
from presswatch.plans import label as label_plan
from presswatch.plans import predict as predict_plan
from presswatch.plans import segment as segment_plan
from presswatch.plans.clean import CLEAN_ARTICLES_CTE, CLEAN_ARTICLES_SQL, parsed_fields_cte
from presswatch.plans.end_to_end import attack_reports
from presswatch.plans.evaluate import CELLS_CTE, METRICS_SELECT
from presswatch.plans.gold import GOLD_SET_CTE
from presswatch.plans.label import LABEL_ARTICLES_CTE
from presswatch.plans.segment import SEGMENT_PARAGRAPHS_CTE
from presswatch.plans.stages import StageStore
from presswatch.session import code_digest, run_dir, work_dir
from presswatch.sources import crawl as crawl_src
from presswatch.sources import shards
from presswatch.sources.tables import read_table, validate_schema

# ---------------------------------------------------------------- inputs


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _raw(spark, folder):
    return _table(spark, folder, "raw_articles")


def _crawl(spark, folder):
    return _table(spark, folder, "crawl_pages")


def _specs(spark, folder):
    return _table(spark, folder, "search_specs")


def _replies(spark, folder):
    return _table(spark, folder, "model_replies")


def _handcodes(spark, folder):
    return _table(spark, folder, "handcodes")


def _reviews(spark, folder):
    return _table(spark, folder, "reviews")


# Session setting naming the stage scope: runs in one scope share and resume
# saved stages; a new scope (an experiment, a rerun from scratch) starts clean
# without deleting anything.
STAGE_SCOPE_CONF = "presswatch.stage.scope"


def _store(spark: SparkSession) -> StageStore:
    """The stages that all jobs share: each is saved once for the same inputs,
    parameters and code."""
    return StageStore(f"{work_dir(spark)}/presswatch-stages/{spark.conf.get(STAGE_SCOPE_CONF, 'shared')}")


def _quarantine(df: DataFrame, spark: SparkSession, name: str) -> None:
    """Set rejected rows aside in the work folder for inspection."""
    df.write.mode("errorifexists").parquet(f"{run_dir(spark, 'quarantine')}/{name}")


# `_articles`, `_topic` and `_final` go through the jobs that save these
# stages, so the corpus is cleaned, split and labelled once for all jobs.

def _articles(spark, folder) -> DataFrame:
    return clean_articles(spark, folder)


def _topic(spark, folder) -> DataFrame:
    return segment_paragraphs(spark, folder)


def _lines(spark, folder) -> DataFrame:
    return seg.split_paragraphs(_articles(spark, folder).select("article_id", "article"))


def _squished(spark, folder) -> DataFrame:
    lines = seg.min_length_filter(seg.drop_headlines(seg.drop_noise_lines(_lines(spark, folder))))
    return seg.squish(lines)


def _numbered(spark, folder) -> DataFrame:
    unique = seg.dedup_paragraphs(_squished(spark, folder).drop("line"))
    return number_paragraphs_op(unique)


def _verdicts(spark, folder) -> DataFrame:
    return label_plan.paragraph_verdicts(_topic(spark, folder), _replies(spark, folder))


def _flagged(spark, folder) -> DataFrame:
    return label_plan.flag_articles(_articles(spark, folder), _verdicts(spark, folder))


def _queue(spark, folder) -> DataFrame:
    return labelling.review_queue(_flagged(spark, folder))


def _reviewed_articles(spark, folder) -> DataFrame:
    reviewed = labelling.join_review_by_text(_reviews(spark, folder), _queue(spark, folder))
    return labelling.join_review_by_id(_flagged(spark, folder), reviewed)


def _final_plan(spark, folder) -> DataFrame:
    """The final article table as one lazy plan (nothing written)."""
    articles = clean_plan.clean_articles(_raw(spark, folder))
    topic = segment_plan.segment_paragraphs(articles)[1]
    return label_plan.label_articles(articles, topic, _replies(spark, folder), _reviews(spark, folder))


def _final(spark, folder) -> DataFrame:
    """The final article table for the analyses built on it: the saved
    stages of ``label_articles`` for these inputs, computed and saved once
    when missing, so each analysis reads one table instead of re-running the
    chain in several branches, and a lost executor costs one stage."""
    return label_articles(spark, folder)


def _pairs(spark, folder) -> DataFrame:
    return evaluate_plan.scored_pairs(_topic(spark, folder), _replies(spark, folder), _handcodes(spark, folder))


def _result_links(spark, folder) -> DataFrame:
    return harvest_plan.result_links(_specs(spark, folder), _crawl(spark, folder))


def _ordinary_links(spark, folder) -> DataFrame:
    return harvest_plan.ordinary_links(_result_links(spark, folder))


def _article_pages(spark, folder) -> DataFrame:
    crawl = _crawl(spark, folder)
    return crawl.where(F.col("url").contains("/story/"))


# ---------------------------------------------------------------- cleaning


def clean_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Raw shards to deduplicated, numbered, typed articles (saved stage)."""
    store = _store(spark)
    return clean_plan.clean_articles(_raw(spark, folder), store)


def _archive(spark: SparkSession, folder: str, name: str) -> archive_plan.Archive:
    """The growing tables of the raw shards in a folder, for this package's code."""
    source = hashlib.sha256(f"{folder}:{code_digest()}".encode()).hexdigest()[:12]
    return archive_plan.Archive.below(spark, _store(spark).path(f"{name}-{source}"))


def merge_new_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The saved article table with the newest shard added: known articles keep
    their ids, new ones get the next free ids."""
    merged = archive_plan.merge_newest(_archive(spark, folder, "archive"), _raw(spark, folder))
    return merged.select("id", "article_id", "article", "title", "links", "date", "comments", "is_new", "batch_rows")


def extend_study(spark: SparkSession, folder: str) -> DataFrame:
    """The new topic paragraphs of a harvest, which joins the saved articles and
    paragraphs of the raw shards without moving an id."""
    return archive_plan.extend_study(_archive(spark, folder, "study"), _raw(spark, folder), harvest_articles(spark, folder), store=_store(spark))


def clean_shard_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Clean articles of the scraper's own Feather files, given in shard order,
    with the place of each article's first row."""
    cleaned = clean_plan.clean_articles(shards.read_shard_files(spark, paths), _store(spark), keep=("shard", "shard_row"))
    return cleaned.select("id", "article_id", "shard", "shard_row", "article", "title", "links", "date", "comments")


def scan_raw_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows checked against the declared schema; rows without a unique
    position are quarantined."""
    validate_schema(spark, folder, "raw_articles")
    rows, rejected = shards.scan_raw_shards(_raw(spark, folder))
    _quarantine(rejected, spark, "raw_shards")
    return rows


def write_raw_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows written as Feather shard files; returns the manifest."""
    return shards.write_raw_shards(_raw(spark, folder), run_dir(spark, "raw_shards"))


def union_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All raw shard rows as one table, by column name, repeats kept."""
    return shards.union_shards([_raw(spark, folder)])


def dedup_articles(spark: SparkSession, folder: str) -> DataFrame:
    """First raw row per exact body."""
    return clean_plan.dedup_articles(_raw(spark, folder))


def number_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free article numbers in shard order."""
    return clean_plan.numbered_articles(_raw(spark, folder)).select("shard", "shard_row", "id", "article_id")


def normalize_month(spark: SparkSession, folder: str) -> DataFrame:
    """Time text with the first 'Jänner' spelled 'Januar'."""
    return _raw(spark, folder).select("shard", "shard_row", normalize_month_col("time").alias("time_norm"))


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Publication time text parsed to a zone-free timestamp."""
    return _raw(spark, folder).select("shard", "shard_row", parse_timestamp_col("time").alias("date"))


def parse_comment_count(spark: SparkSession, folder: str) -> DataFrame:
    """Comment count text parsed to an integer."""
    return _raw(spark, folder).select("shard", "shard_row", parse_comment_count_col("commentno").alias("comments"))


def strip_image_placeholder(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies without 'image no longer available' notices."""
    return _raw(spark, folder).select("shard", "shard_row", strip_placeholder_col("article").alias("article"))


def strip_photo_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies without notices and photo credits."""
    body = strip_credits_col(strip_placeholder_col("article"))
    return _raw(spark, folder).select("shard", "shard_row", body.alias("article"))


def checkpoint_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Clean articles saved once and read back on later runs."""
    store = _store(spark)
    stage = _articles(spark, folder).select("id", "article_id", "article")
    return store.save("article_texts", stage)


def project_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Clean articles reduced to ``id`` and ``texts``."""
    return clean_plan.article_texts(_articles(spark, folder))


# ---------------------------------------------------------------- segmentation


def segment_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered, deduplicated topic paragraphs (saved stages)."""
    store = _store(spark)
    articles = clean_plan.clean_articles(_raw(spark, folder), store)
    return segment_plan.segment_paragraphs(articles, store=store)[1]


def split_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of each clean article."""
    return _lines(spark, folder).select("article_id", "pos", "line")


def drop_noise_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines without empty, gallery or separator lines."""
    return seg.drop_noise_lines(_lines(spark, folder)).select("article_id", "pos", "line")


def drop_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that hold a sentence mark."""
    return seg.drop_headlines(seg.drop_noise_lines(_lines(spark, folder))).select("article_id", "pos", "line")


def min_length_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lines longer than 50 characters."""
    lines = seg.min_length_filter(seg.drop_headlines(seg.drop_noise_lines(_lines(spark, folder))))
    return lines.select("article_id", "pos", "line", "length_par")


def squish_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines with squished text."""
    return _squished(spark, folder).select("article_id", "pos", "line", "text")


def paragraph_length(spark: SparkSession, folder: str) -> DataFrame:
    """Character length of every raw line."""
    from presswatch.functions.text import paragraph_length as length_col

    return _lines(spark, folder).select("article_id", "pos", length_col("line").alias("length_par"))


def dedup_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """First occurrence of every paragraph text in the corpus."""
    return seg.dedup_paragraphs(_squished(spark, folder).select("article_id", "pos", "line", "text"))


def number_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free paragraph ids before the topic filter."""
    return _numbered(spark, folder).select("article_id", "pos", "id_paragraph")


def keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs holding a topic stem."""
    return seg.keyword_filter(_numbered(spark, folder)).select("id_paragraph", "text", "article_small")


def lowercase_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case copy of every numbered paragraph."""
    from presswatch.functions.text import lowercase_text as lower_col

    return _numbered(spark, folder).select("id_paragraph", lower_col("text").alias("article_small"))


def cue_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Topic paragraphs with an attack cue."""
    return seg.cue_filter(_topic(spark, folder)).select("id_paragraph", "article")


# ---------------------------------------------------------------- gold set


def build_gold_set(spark: SparkSession, folder: str) -> DataFrame:
    """Coding tasks and gold table saved; topic paragraphs with gold labels."""
    store = _store(spark)
    articles = clean_plan.clean_articles(_raw(spark, folder), store)
    topic = segment_plan.segment_paragraphs(articles, store=store)[1]
    return gold_plan.build_gold_set(topic, _handcodes(spark, folder), store)


def sample_n(spark: SparkSession, folder: str, n: int = K.N_REST, seed: int = K.SAMPLE_SEED) -> DataFrame:
    """A reproducible sample of n topic paragraphs."""
    return sampling.sample_n(_topic(spark, folder).select("id_paragraph", "article"), n, "id_paragraph", seed)


def enriched_sample(spark: SparkSession, folder: str) -> DataFrame:
    """500 cue paragraphs plus 1,500 from the rest."""
    return sampling.enriched_sample(_topic(spark, folder).select("id_paragraph", "article"))


def exclude_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Topic paragraphs not in the cue draw."""
    topic = _topic(spark, folder).select("id_paragraph", "article")
    return sampling.exclude_sampled(topic, sampling.draw_cue(topic))


def gold_task_table(spark: SparkSession, folder: str) -> DataFrame:
    """Coding tasks for the enriched sample."""
    return gold_plan.coding_tasks(_topic(spark, folder).select("id_paragraph", "article"))


def annotation_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Returned hand codes marked coded, blank or invalid; invalid ones are
    quarantined."""
    answers = _handcodes(spark, folder).select("task_id", "texts", "conflict_handcode")
    checked, rejected = annotation.annotation_exchange(answers)
    _quarantine(rejected, spark, "handcodes")
    return checked


def coding_status(spark: SparkSession, folder: str) -> DataFrame:
    """What is left to code: the state of each topic paragraph's hand coding.
    Answers that match no task are set aside."""
    ledger, unmatched = annotation.coding_status(_topic(spark, folder), _handcodes(spark, folder))
    _quarantine(unmatched, spark, "handcodes_without_task")
    return ledger


def binarize_handcode(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-coded class as 0/1."""
    return _handcodes(spark, folder).select(
        "task_id", "conflict_handcode", binarize_handcode_col("conflict_handcode").alias("conflict")
    )


def join_annotations_by_text(spark: SparkSession, folder: str) -> DataFrame:
    """Hand codes with the ids of the paragraphs they code."""
    handcodes = _handcodes(spark, folder).select("task_id", "texts", "conflict_handcode")
    return annotation.join_annotations_by_text(handcodes, _topic(spark, folder))


def join_gold_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic paragraph with its gold label."""
    topic = _topic(spark, folder)
    gold = gold_plan.gold_table(topic, _handcodes(spark, folder))
    return gold_plan.attach_gold(topic, gold).select("id_paragraph", "conflict_correct")


def join_gold_by_text(spark: SparkSession, folder: str) -> DataFrame:
    """Re-split final paragraphs with gold labels by text."""
    paragraphs = evaluate_plan.resplit_paragraphs(_final(spark, folder))
    return annotation.join_gold_by_text(paragraphs, _handcodes(spark, folder)).select(
        "article_id", "pos", "text", "conflict_correct"
    )


def review_answer_check(spark: SparkSession, folder: str) -> DataFrame:
    """Returned reviews marked coded, blank or invalid; invalid ones are
    quarantined."""
    reviews = _reviews(spark, folder).select("review_id", "texts", "conflict")
    checked, rejected = annotation.review_answer_check(reviews)
    _quarantine(rejected, spark, "reviews")
    return checked


# ---------------------------------------------------------------- labelling


def build_chat_requests(spark: SparkSession, folder: str) -> DataFrame:
    """A chat request per topic paragraph."""
    return chat_requests(_topic(spark, folder))


def attach_model_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Answer text of each topic paragraph's stored reply."""
    attached = labelling.attach_model_replies(_topic(spark, folder), _replies(spark, folder))
    return attached.select("id_paragraph", "reply_id", "response_gpt")


def extract_response_text(spark: SparkSession, folder: str) -> DataFrame:
    """Answer text of every stored reply."""
    return _replies(spark, folder).select("reply_id", response_text_col("response").alias("content"))


def parse_verdict(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Verdict of every stored reply."""
    content = response_text_col("response")
    return _replies(spark, folder).select("reply_id", parse_verdict_col(content, strict).alias("conflict"))


def verdict_by_question(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reply's answer to each prompt question as 1, 0 or NULL.

    The article flag only reads answers 2) and 3); the prompt also asks
    whether politicians consider not recognising a decision (4) and whether a
    past attack is discussed (5). Scoring each answer on its own shows which
    question drives the flag. One narrow pass over the replies, no shuffle.
    """
    content = response_text_col("response")
    answers = [answer_to_question_col(content, q).alias(name) for q, name in K.QUESTIONS]
    return _replies(spark, folder).select("reply_id", *answers)


def rollup_article_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Article flag from paragraph verdicts."""
    return labelling.rollup_article_flag(_verdicts(spark, folder).select("id", "conflict"))


def join_flags_to_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean article with its flag."""
    return _flagged(spark, folder).select("id", "article_id", "conflict")


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Positive articles inside the review window."""
    return _queue(spark, folder).select("id", "article_id", "article", "date")


def binarize_review(spark: SparkSession, folder: str) -> DataFrame:
    """Review answer as 0/1."""
    return _reviews(spark, folder).select("review_id", binarize_review_col("conflict").alias("conflict_improved"))


def join_review_by_text(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with the queued article they review."""
    return labelling.join_review_by_text(_reviews(spark, folder), _queue(spark, folder))


def join_review_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every article with its human verdict."""
    return _reviewed_articles(spark, folder).select("id", "article_id", "conflict", "conflict_improved")


def apply_corrections(spark: SparkSession, folder: str, mode: str = "literal") -> DataFrame:
    """Model verdicts corrected by human reviews."""
    corrected = labelling.correct(_reviewed_articles(spark, folder), mode)
    return corrected.select("id", "article_id", "conflict", "conflict_improved")


def label_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The final article table (saved stages)."""
    store = _store(spark)
    articles = clean_plan.clean_articles(_raw(spark, folder), store)
    topic = segment_plan.segment_paragraphs(articles, store=store)[1]
    return label_plan.label_articles(articles, topic, _replies(spark, folder), _reviews(spark, folder), store=store)


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per final label value."""
    return evaluation.label_counts(_final(spark, folder))


def attacks_by_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Which institutions of the judiciary are reported as attacked, per year."""
    return label_plan.attacks_by_institution(_verdicts(spark, folder), _final(spark, folder))


def attack_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Words that set attack paragraphs apart from other topic paragraphs."""
    return attacks_plan.attack_vocabulary(_verdicts(spark, folder))


def topic_stem_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs and attacks that each stem of the topic filter brings in."""
    return attacks_plan.topic_stem_yield(_verdicts(spark, folder))


def reprinted_attacks(spark: SparkSession, folder: str) -> DataFrame:
    """How far each attack paragraph spread, and the articles missed for it."""
    return attacks_plan.reprinted_attacks(_verdicts(spark, folder), _squished(spark, folder), _articles(spark, folder), _store(spark))


def paragraph_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final article labels counted over the re-split paragraphs."""
    return evaluate_plan.paragraph_label_counts(_articles(spark, folder), _topic(spark, folder), _replies(spark, folder), _reviews(spark, folder),
                                                _handcodes(spark, folder), _store(spark))


def pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Model requests still to send, with failed attempts and the last error."""
    return label_plan.pending_requests(_topic(spark, folder), _replies(spark, folder), _store(spark))


def predict_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts learned from text, for every topic paragraph; model and metrics are saved."""
    return predict_plan.predict_verdicts(_topic(spark, folder), _replies(spark, folder), run_dir(spark, "verdict_model"))


def attack_reports_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The whole analysis with every stage saved and resumable."""
    store = _store(spark)
    return attack_reports(_raw(spark, folder), _replies(spark, folder), _handcodes(spark, folder),
                          _reviews(spark, folder), store)


# ---------------------------------------------------------------- evaluation


def evaluate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts scored against gold labels (saved report)."""
    store = _store(spark)
    articles = clean_plan.clean_articles(_raw(spark, folder), store)
    topic = segment_plan.segment_paragraphs(articles, store=store)[1]
    return evaluate_plan.evaluate_classifier(topic, _replies(spark, folder), _handcodes(spark, folder), store)


def complete_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs with both a verdict and a gold label."""
    return evaluation.complete_pairs(_pairs(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction by truth counts."""
    return evaluation.confusion_matrix(_pairs(spark, folder))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, kappa and class metrics of the verdicts."""
    return evaluation.classification_metrics(_pairs(spark, folder))


def accuracy_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy interval and p-values of the verdicts."""
    return evaluation.accuracy_significance(_pairs(spark, folder))


def corpus_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Classifier quality over all answered topic paragraphs, without the gold
    set's surplus of paragraphs with attack cues."""
    return evaluate_plan.corpus_accuracy(_topic(spark, folder), _replies(spark, folder), _handcodes(spark, folder))


def classify_replay_accuracy(spark: SparkSession, folder: str, client_factory: Callable[[], Client] | None = None) -> DataFrame:
    """Agreement of fresh model answers with the stored ones. With a client, its
    model is asked again; else the table ``rerun_replies`` holds the answers."""
    stored = _replies(spark, folder)
    if client_factory is None:
        return evaluate_plan.replay_accuracy(stored, _table(spark, folder, "rerun_replies").withColumnRenamed("rerun_id", "reply_id"))
    texts, replay = stored.select("paragraph").distinct(), run_dir(spark, "replay")
    requests = chat_requests(texts, text_col="paragraph", key="paragraph")
    classify(requests, client_factory, f"{replay}/journal", key="paragraph").write.parquet(f"{replay}/answers")
    fresh = require_answers(spark.read.parquet(f"{replay}/answers")).select("paragraph", "response", F.lit(0).alias("reply_id"), F.lit(0).alias("requested_at"))
    return evaluate_plan.replay_accuracy(stored, fresh)


def question_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Each prompt question's answers scored against the gold labels.

    The article flag reads answers 2) and 3) together; scoring every
    question on its own shows which one agrees with the human codes.
    """
    return evaluate_plan.question_metrics(_topic(spark, folder), _replies(spark, folder), _handcodes(spark, folder))


def detection_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Model detection rate per hand-coded target of the criticism.

    The coders name which part of the judiciary is attacked (courts,
    prosecutors, the constitutional court, judges, ...); the share of those
    paragraphs the model flags shows which targets it misses.
    """
    return evaluate_plan.detection_by_target(_topic(spark, folder), _replies(spark, folder), _handcodes(spark, folder))


def coder_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Reliability of the hand coding: Fleiss' kappa over tasks coded more
    than once, for the chosen target class (``scheme`` = ``class``) and for
    the attack / no attack label the gold set uses (``attack``). Blank
    classes count as a class; NULL codes are left out. A coder who saved a
    task again counts once, with the latest code."""
    latest = _handcodes(spark, folder).groupBy("task_id", "coder").agg(F.max_by("conflict_handcode", F.struct("coded_at", "conflict_handcode")).alias("cls"))
    codes = latest.select("task_id", "cls", binarize_handcode_col("cls").alias("attack"))
    by_class = evaluation.fleiss_kappa(codes, "task_id", "cls").select(F.lit("class").alias("scheme"), "*")
    by_attack = evaluation.fleiss_kappa(codes, "task_id", "attack").select(F.lit("attack").alias("scheme"), "*")
    return by_class.unionByName(by_attack)


def attacks_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of articles reporting an attack on the judiciary, per year.

    The study's time series: per publication year, the clean articles, those
    with a model verdict, those flagged after review and correction, and the
    flagged share among articles with a verdict. A human verdict replaces the
    model's inside the review window; articles without a review keep the model's.
    """
    store = _store(spark)
    final = label_plan.label_articles(_articles(spark, folder), _topic(spark, folder), _replies(spark, folder), _reviews(spark, folder),
                                      mode="override", store=store)
    return evaluation.yearly_attack_share(final)


def reevaluate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected article verdicts scored on re-split paragraphs."""
    return evaluate_plan.reevaluate_articles(_final(spark, folder), _handcodes(spark, folder))


def _funnel(spark: SparkSession, folder: str, year: bool = False) -> dict[str, DataFrame]:
    """The stages counted by the funnel jobs, in chain order.

    After cleaning, the chain runs on digests: its later steps only compare
    texts, and no text is needed to count rows. Its stages are saved (and
    resumed when already complete), and both funnel jobs share the saves; the
    two line stages are split again from the saved articles. With ``year``
    every stage carries the publication ``year`` of its article (NULL when
    the date is missing).
    """
    store = _store(spark)
    raw = _raw(spark, folder)
    articles = clean_plan.clean_articles(raw, store)
    paragraphs, topic = segment_plan.segment_paragraphs(articles, store=store, texts=False)
    counted = StageStore(store.path("counted"))
    final = label_plan.label_articles(
        articles.withColumn("article", seg.text_digest("article")),
        topic.select("id_paragraph", "id", F.col("digest").alias("article")),
        _replies(spark, folder).withColumn("paragraph", seg.text_digest("paragraph")),
        _reviews(spark, folder).withColumn("texts", seg.text_digest("texts")), store=counted)
    queue = counted.saved("review_queue")
    keep = ["article_id", "article"]
    if year:
        raw = raw.select(F.year(parse_timestamp_col("time")).alias("year"))
        articles, paragraphs, topic, queue, final = (
            df.withColumn("year", F.year("date")) for df in (articles, paragraphs, topic, queue, final))
        keep.append("year")
    lines = seg.split_paragraphs(articles.select(*keep))
    kept = seg.min_length_filter(seg.drop_headlines(seg.drop_noise_lines(lines)))
    return {
        "raw_rows": raw,
        "articles": articles,
        "lines": lines,
        "filtered_lines": kept,
        "paragraphs": paragraphs,
        "topic_paragraphs": topic,
        "cue_paragraphs": seg.cue_filter(topic, mark="has_cue"),
        "queued": queue,
        "final_rows": final,
    }


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at every stage of the chain."""
    return evaluation.stage_counts(_funnel(spark, folder))


def stage_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel of ``stage_counts`` split by publication year.

    Searches and the review window are bounded by year, so a stage losing
    most rows of one year points at a gap in the crawl or the replies rather
    than at the filters. Raw rows take the year of their parsed time text.
    """
    return evaluation.stage_counts_by(_funnel(spark, folder, year=True), "year")


# ---------------------------------------------------------------- harvest


def harvest_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Search specs to one raw field row per article link (saved stages)."""
    store = _store(spark)
    return harvest_plan.harvest_articles(_specs(spark, folder), _crawl(spark, folder), store)


def recrawl_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that the harvest needs and the stored crawl lacks, with the reason."""
    return harvest_plan.recrawl_queue(_specs(spark, folder), _crawl(spark, folder), _store(spark))


def search_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The dates that each search reached beside those it asked for."""
    return harvest_plan.search_coverage(_specs(spark, folder), _crawl(spark, folder), _store(spark))


def read_other_site(spark: SparkSession, folder: str, places: dict[str, Place] = harvest_plan.USUAL_PLACES) -> DataFrame:
    """Stored pages of another site (table ``pages``) as raw article rows;
    ``places`` says where each field stands on them."""
    return harvest_plan.read_other_site(spark.read.parquet(f"{folder}/pages.parquet"), places, _store(spark))


def search_term_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What each search term adds to the harvest."""
    return harvest_plan.search_term_overlap(_specs(spark, folder), _crawl(spark, folder), _store(spark))


def search_url_grid(spark: SparkSession, folder: str) -> DataFrame:
    """One search URL per spec and result page."""
    return harvest.search_url_grid(_specs(spark, folder))


def page_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stored HTML of every grid URL."""
    return harvest_plan.result_pages(_specs(spark, folder), _crawl(spark, folder)).select(
        "spec_id", "page", "url", "page_id", "html"
    )


def latest_fetch_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """One stored page per URL."""
    return crawl_src.latest_fetch_per_url(_crawl(spark, folder))


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every teaser link of every result page."""
    return _result_links(spark, folder)


def route_live_links(spark: SparkSession, folder: str) -> DataFrame:
    """Result links flagged live ticker or ordinary."""
    return harvest.route_live_links(_result_links(spark, folder))


def flatten_result_links(spark: SparkSession, folder: str) -> DataFrame:
    """All result links as one ordered list."""
    pages = harvest_plan.result_pages(_specs(spark, folder), _crawl(spark, folder))
    return harvest.flatten_result_links(extraction.page_links(pages, keys=["spec_id", "page"]))


def slice_rows(spark: SparkSession, folder: str, start: int = 0, stop: int | None = None) -> DataFrame:
    """A batch of the ordinary link list."""
    links = _ordinary_links(spark, folder).select("link_pos", "link")
    return sampling.slice_rows(links, "link_pos", start, stop)


def head_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first links of the list, as a preview."""
    return sampling.head_rows(slice_rows(spark, folder), "link_pos", n)


def join_fields_to_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordinary link with the fields of its page."""
    return harvest_plan.link_fields(_specs(spark, folder), _crawl(spark, folder)).select(
        "link_pos", "links", "article", "title", "commentno", "time"
    )


def extract_article_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of every stored article page."""
    return extraction.extract_article_fields(_article_pages(spark, folder), keys=["page_id", "url"])


def fill_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Article page fields with 'NA' for absent ones."""
    fields = extraction.extract_article_fields(_article_pages(spark, folder), keys=["page_id", "url"])
    return harvest.fill_missing_fields(fields).select("page_id", "commentno", "time", "article", "title")


def extract_body_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Every body paragraph of every stored page."""
    return extraction.extract_body_paragraphs(_crawl(spark, folder), keys=["page_id"])


def extract_page_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Title, author and date of every stored page."""
    return extraction.extract_page_metadata(_crawl(spark, folder), keys=["page_id"])


def extract_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Elements of the default classes on every stored page."""
    return extraction.extract_by_class(_crawl(spark, folder), keys=["page_id"])


# ---------------------------------------------------------------- reference SQL
#
# DuckDB SQL over the input tables (as views under their table names) stating
# what some jobs return; the tests compare the jobs with it.

_RAW_PARSED = f"WITH {parsed_fields_cte('raw_articles', 'raw_parsed')} "
_CHAIN = f"WITH {CLEAN_ARTICLES_CTE}, {SEGMENT_PARAGRAPHS_CTE}"
_LABELLED = f"{_CHAIN}, {LABEL_ARTICLES_CTE}"
_GOLDEN = f"{_LABELLED}, {GOLD_SET_CTE}"
_NOISE_FREE = "line <> '' AND NOT contains(line, 'Galerie') AND NOT contains(line, '****')"
_SENTENCE = "(contains(line, '.') OR contains(line, ':') OR contains(line, '!'))"
_PAIRS = "pairs AS (SELECT c.conflict AS pred, g.conflict AS truth FROM classified c JOIN gold g ON c.id_paragraph = g.id_paragraph)"


def _cue(expr: str) -> str:
    return "(" + " OR ".join(f"contains({expr}, '{c}')" for c in K.CUE_STEMS) + ")"


def _sample_order(salt: str) -> str:
    return f"md5(concat_ws(':', '{salt}', CAST(id_paragraph AS VARCHAR))), id_paragraph"


_CUE_DRAW = (f"cue_draw AS (SELECT id_paragraph, article FROM topic WHERE {_cue('article')} "
             f"ORDER BY {_sample_order(f'{K.SAMPLE_SEED}:cue')} LIMIT {K.N_CUE})")
_REST_DRAW = (f"rest_draw AS (SELECT id_paragraph, article FROM topic "
              f"WHERE id_paragraph NOT IN (SELECT id_paragraph FROM cue_draw) "
              f"ORDER BY {_sample_order(f'{K.SAMPLE_SEED}:rest')} LIMIT {K.N_REST})")
_ENRICHED = (f"{_CUE_DRAW}, {_REST_DRAW}, enriched AS (SELECT *, 'cue' AS stratum FROM cue_draw "
             f"UNION ALL SELECT *, 'rest' AS stratum FROM rest_draw)")
_CLASS_LIST = "[" + ", ".join(f"'{c}'" for c in K.HANDCODE_CLASSES) + "]"
_RESPLIT = (
    "resplit AS (SELECT * EXCLUDE (rn) FROM (SELECT article_id, pos, text, conflict_improved, "
    "row_number() OVER (PARTITION BY text ORDER BY article_id, pos, conflict_improved) AS rn FROM ("
    "SELECT article_id, pos, line, length(line) AS length_par, "
    "trim(regexp_replace(line, '[\\s\\p{Z}\\x{0B}\\x{85}]+', ' ', 'g')) AS text, conflict_improved FROM ("
    "SELECT article_id, conflict_improved, unnest(range(len(parts))) AS pos, unnest(parts) AS line FROM ("
    "SELECT article_id, conflict_improved, coalesce(string_split(article, chr(10)), [NULL]) AS parts FROM final))"
    f" WHERE {_NOISE_FREE} AND {_SENTENCE}) WHERE length_par > 50) WHERE rn = 1),"
    " resplit_gold AS (SELECT r.*, CASE WHEN h.conflict_handcode IS NULL THEN NULL "
    "WHEN h.conflict_handcode IN ('', 'Keine') THEN 0 ELSE 1 END AS conflict_correct "
    "FROM resplit r LEFT JOIN handcodes h ON r.text = h.texts)"
)

ORACLE_SQL = {
    "clean_articles": CLEAN_ARTICLES_SQL,
    "union_shards": "SELECT shard, shard_row, article, title, commentno, time, links FROM raw_articles",
    "dedup_articles": f"WITH {CLEAN_ARTICLES_CTE} SELECT shard, shard_row, article, title, commentno, time, links FROM dedup",
    "number_articles": f"WITH {CLEAN_ARTICLES_CTE} SELECT shard, shard_row, CAST(article_id AS VARCHAR) AS id, article_id FROM numbered",
    "normalize_month": _RAW_PARSED + "SELECT shard, shard_row, time_norm FROM raw_parsed",
    "parse_timestamp": _RAW_PARSED + "SELECT shard, shard_row, date FROM raw_parsed",
    "parse_comment_count": _RAW_PARSED + "SELECT shard, shard_row, comments FROM raw_parsed",
    "strip_image_placeholder": _RAW_PARSED + "SELECT shard, shard_row, no_placeholder AS article FROM raw_parsed",
    "strip_photo_credits": _RAW_PARSED + "SELECT shard, shard_row, clean_article AS article FROM raw_parsed",
    "project_articles": f"WITH {CLEAN_ARTICLES_CTE} SELECT id, article AS texts FROM articles",
    "checkpoint_stage": f"WITH {CLEAN_ARTICLES_CTE} SELECT id, article_id, article FROM articles",
    "segment_paragraphs": f"{_CHAIN} SELECT * FROM topic",
    "split_paragraphs": f"{_CHAIN} SELECT article_id, pos, line FROM lines",
    "paragraph_length": f"{_CHAIN} SELECT article_id, pos, length(line) AS length_par FROM lines",
    "drop_noise_lines": f"{_CHAIN} SELECT article_id, pos, line FROM lines WHERE {_NOISE_FREE}",
    "drop_headlines": f"{_CHAIN} SELECT article_id, pos, line FROM lines WHERE {_NOISE_FREE} AND {_SENTENCE}",
    "min_length_filter": f"{_CHAIN} SELECT article_id, pos, line, length_par FROM kept",
    "squish_whitespace": f"{_CHAIN} SELECT article_id, pos, line, text FROM kept",
    "dedup_paragraphs": f"{_CHAIN} SELECT article_id, pos, line, text FROM uniq",
    "number_paragraphs": f"{_CHAIN} SELECT article_id, pos, id_paragraph FROM paragraphs",
    "lowercase_text": f"{_CHAIN} SELECT id_paragraph, lower(article) AS article_small FROM paragraphs",
    "keyword_filter": f"{_CHAIN} SELECT id_paragraph, article AS text, article_small FROM topic",
    "cue_filter": f"{_CHAIN} SELECT id_paragraph, article FROM topic WHERE {_cue('article')}",
    "sample_n": (f"{_CHAIN} SELECT id_paragraph, article FROM topic "
                 f"ORDER BY {_sample_order(str(K.SAMPLE_SEED))} LIMIT {K.N_REST}"),
    "enriched_sample": f"{_CHAIN}, {_ENRICHED} SELECT id_paragraph, article, stratum FROM enriched",
    "exclude_sampled": (f"{_CHAIN}, {_CUE_DRAW} SELECT id_paragraph, article FROM topic "
                        f"WHERE id_paragraph NOT IN (SELECT id_paragraph FROM cue_draw)"),
    "gold_task_table": f"{_CHAIN}, {_ENRICHED} SELECT id_paragraph, article AS texts, {_CLASS_LIST} AS classes FROM enriched",
    "attach_model_replies": f"{_LABELLED} SELECT id_paragraph, reply_id, response_gpt FROM attached",
    "rollup_article_flag": f"{_LABELLED} SELECT id, conflict FROM flags",
    "join_flags_to_articles": f"{_LABELLED} SELECT id, article_id, conflict FROM flagged",
    "review_queue": f"{_LABELLED} SELECT id, article_id, article, date FROM queue",
    "join_review_by_text": f"{_LABELLED} SELECT review_id, id, article_id, conflict_improved FROM reviewed",
    "join_review_by_id": f"{_LABELLED} SELECT id, article_id, conflict, conflict_improved FROM joined",
    "apply_corrections": f"{_LABELLED} SELECT id, article_id, conflict, conflict_improved FROM final",
    "label_articles": f"{_LABELLED} SELECT * FROM final",
    "attack_reports_end_to_end": f"{_LABELLED} SELECT * FROM final",
    "label_counts": f"{_LABELLED} SELECT conflict, count(*) AS n FROM final GROUP BY conflict",
    "join_annotations_by_text": (
        f"{_CHAIN} SELECT h.task_id, h.texts, h.conflict_handcode, t.id_paragraph, t.article_id "
        f"FROM handcodes h LEFT JOIN topic t ON h.texts = t.article"),
    "join_gold_by_id": f"{_GOLDEN} SELECT id_paragraph, conflict_correct FROM gold_set",
    "build_gold_set": f"{_GOLDEN} SELECT id_paragraph, article, conflict_handcode, conflict_correct FROM gold_set",
    "complete_pairs": (
        f"{_GOLDEN} SELECT c.id_paragraph, c.conflict, g.conflict AS conflict_correct "
        f"FROM classified c JOIN gold g ON c.id_paragraph = g.id_paragraph "
        f"WHERE c.conflict IS NOT NULL AND g.conflict IS NOT NULL"),
    "confusion_matrix": (
        f"{_GOLDEN}, {_PAIRS}, {CELLS_CTE} SELECT * FROM (VALUES (1, 1), (1, 0), (0, 1), (0, 0)) AS g(prediction, truth), "
        "LATERAL (SELECT CASE WHEN g.prediction = 1 AND g.truth = 1 THEN tp WHEN g.prediction = 1 THEN fp "
        "WHEN g.truth = 1 THEN fn ELSE tn END AS n FROM cells)"),
    "classification_metrics": f"{_GOLDEN}, {_PAIRS}, {CELLS_CTE} {METRICS_SELECT}",
    "reevaluate_articles": (
        f"{_GOLDEN}, {_RESPLIT}, pairs AS (SELECT conflict_improved AS pred, conflict_correct AS truth FROM resplit_gold), "
        f"{CELLS_CTE} {METRICS_SELECT}"),
    "join_gold_by_text": f"{_GOLDEN}, {_RESPLIT} SELECT article_id, pos, text, conflict_correct FROM resplit_gold",
    "binarize_review": "SELECT review_id, CAST(conflict = 'yes' AS INTEGER) AS conflict_improved FROM reviews",
    "binarize_handcode": (
        "SELECT task_id, conflict_handcode, CASE WHEN conflict_handcode IS NULL THEN NULL "
        "WHEN conflict_handcode IN ('', 'Keine') THEN 0 ELSE 1 END AS conflict FROM handcodes"),
    "annotation_exchange": (
        f"SELECT task_id, texts, conflict_handcode, CASE WHEN conflict_handcode IS NULL OR conflict_handcode = '' "
        f"THEN 'blank' WHEN list_contains({_CLASS_LIST}, conflict_handcode) THEN 'coded' ELSE 'invalid' END AS status "
        f"FROM handcodes"),
    "review_answer_check": (
        "SELECT review_id, texts, conflict, CASE WHEN conflict IS NULL OR conflict = '' THEN 'blank' "
        "WHEN conflict = 'yes' THEN 'coded' ELSE 'invalid' END AS status FROM reviews"),
    "extract_response_text": (
        "SELECT reply_id, CASE WHEN json_valid(response) THEN CASE WHEN json_type(response, "
        "'$.choices[0].message.content') = 'VARCHAR' THEN json_extract_string(response, "
        "'$.choices[0].message.content') END END AS content FROM model_replies"),
    "latest_fetch_per_url": (
        "SELECT url, page_id, fetched_at, http_status, html, fetches FROM (SELECT *, "
        "row_number() OVER (PARTITION BY url ORDER BY html IS NOT NULL DESC, fetched_at DESC, page_id DESC) AS rn, "
        "count(*) OVER (PARTITION BY url) AS fetches FROM crawl_pages) WHERE rn = 1"),
    "search_url_grid": (
        f"SELECT spec_id, page, '{K.SEARCH_BASE_URL}' || '?query=' || query || "
        "coalesce('&n=' || section, '') || '&fd=' || strftime(from_date, '%Y-%m-%d') || '&td=' || "
        "strftime(to_date, '%Y-%m-%d') || '&s=date&p=' || CAST(page AS VARCHAR) AS url "
        "FROM (SELECT *, unnest(range(1, n_pages + 1)) AS page FROM search_specs WHERE n_pages >= 1)"),
}
ORACLE_SQL["parse_verdict"] = (
    "SELECT reply_id, CAST(regexp_matches(content, '[23]\\)\\s?[yY]es|[jJ]a') AS INTEGER) AS conflict FROM ("
    + ORACLE_SQL["extract_response_text"] + ")"
)
def _answer_sql(text: str, question: int) -> str:
    word = f"lower(regexp_extract({text}, '{answer_pattern(question)}', 1))"
    return (f"CASE WHEN {word} IN ({', '.join(repr(w) for w in K.ANSWER_YES)}) THEN 1 "
            f"WHEN {word} IN ({', '.join(repr(w) for w in K.ANSWER_NO)}) THEN 0 END")


ORACLE_SQL["verdict_by_question"] = (
    "SELECT reply_id, "
    + ", ".join(f"{_answer_sql('content', q)} AS {name}" for q, name in K.QUESTIONS)
    + " FROM (" + ORACLE_SQL["extract_response_text"] + ")"
)
ORACLE_SQL["question_metrics"] = (
    f"{_GOLDEN}, qpairs AS ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS question, {_answer_sql('a.response_gpt', q)} AS pred, g.conflict AS truth "
        "FROM attached a LEFT JOIN gold g ON a.id_paragraph = g.id_paragraph"
        for q, name in K.QUESTIONS)
    + "), cells AS (SELECT question, count(*) FILTER (WHERE pred = 1 AND truth = 1) AS tp, "
    "count(*) FILTER (WHERE pred = 1 AND truth <> 1) AS fp, count(*) FILTER (WHERE pred <> 1 AND truth = 1) AS fn, "
    "count(*) FILTER (WHERE pred <> 1 AND truth <> 1) AS tn FROM qpairs GROUP BY question) "
    + METRICS_SELECT.replace("SELECT tp,", "SELECT question, tp,", 1)
)
ORACLE_SQL["page_lookup"] = (
    "WITH grid AS (" + ORACLE_SQL["search_url_grid"] + "), ok AS (SELECT url, page_id, html FROM ("
    "SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn "
    "FROM crawl_pages WHERE html IS NOT NULL) WHERE rn = 1) "
    "SELECT g.spec_id, g.page, g.url, ok.page_id, ok.html FROM grid g LEFT JOIN ok ON g.url = ok.url"
)

# Result-page links by regular expressions over the stored HTML: comments,
# scripts and styles removed, exact teaser blocks cut out, hrefs resolved
# against the page's host. Valid for the crawl's result pages, whose teaser
# blocks hold no nested div.
_LINKS_CTE = (
    "pl AS (" + ORACLE_SQL["page_lookup"] + "), "
    "cleaned AS (SELECT spec_id, page, url, regexp_replace(regexp_replace(regexp_replace(html, "
    "'<!--.*?-->', '', 'gs'), '<script[^>]*>.*?</script>', '', 'gs'), '<style[^>]*>.*?</style>', '', 'gs') AS h "
    "FROM pl WHERE html IS NOT NULL), "
    "blocks AS (SELECT spec_id, page, url, "
    "unnest(regexp_extract_all(h, '<div class=\"teaser-inner\">(.*?)</div>', 1)) AS block, "
    "generate_subscripts(regexp_extract_all(h, '<div class=\"teaser-inner\">(.*?)</div>', 1), 1) AS b "
    "FROM cleaned), "
    "hrefs AS (SELECT spec_id, page, url, b, unnest(regexp_extract_all(block, '<a [^>]*href=\"([^\"]*)\"', 1)) AS href, "
    "generate_subscripts(regexp_extract_all(block, '<a [^>]*href=\"([^\"]*)\"', 1), 1) AS k FROM blocks), "
    "links AS (SELECT spec_id, page, "
    "CAST(row_number() OVER (PARTITION BY spec_id, page ORDER BY b, k) - 1 AS INTEGER) AS pos, "
    "CASE WHEN starts_with(replace(href, '&amp;', '&'), 'http') THEN replace(href, '&amp;', '&') "
    "ELSE regexp_extract(url, '^(https?://[^/]+)', 1) || replace(href, '&amp;', '&') END AS link FROM hrefs), "
    "ordinary AS (SELECT row_number() OVER (ORDER BY spec_id, page, pos) - 1 AS link_pos, link FROM links "
    f"WHERE NOT contains(link, '{K.LIVE_MARKER}'))"
)
ORACLE_SQL["extract_links"] = f"WITH {_LINKS_CTE} SELECT spec_id, page, pos, link FROM links"
ORACLE_SQL["route_live_links"] = (
    f"WITH {_LINKS_CTE} SELECT spec_id, page, pos, link, contains(link, '{K.LIVE_MARKER}') AS is_live FROM links")
ORACLE_SQL["flatten_result_links"] = (
    f"WITH {_LINKS_CTE} SELECT row_number() OVER (ORDER BY spec_id, page, pos) - 1 AS link_pos, spec_id, page, link "
    "FROM links")
ORACLE_SQL["slice_rows"] = f"WITH {_LINKS_CTE} SELECT link_pos, link FROM ordinary"
ORACLE_SQL["head_rows"] = f"WITH {_LINKS_CTE} SELECT link_pos, link FROM ordinary ORDER BY link_pos LIMIT 5"

# Body paragraphs and page metadata by regular expressions: markup removed
# from the element text and the entities the crawl uses decoded. Valid for
# the crawl's article pages, whose body and metadata blocks hold no nested
# div.
_CLEAN_HTML = (
    "regexp_replace(regexp_replace(regexp_replace(html, '<!--.*?-->', '', 'gs'), "
    "'<script[^>]*>.*?</script>', '', 'gs'), '<style[^>]*>.*?</style>', '', 'gs')"
)
_ENTITIES = (
    ("&quot;", "'\"'"), ("&copy;", "'©'"), ("&middot;", "'·'"), ("&lt;", "'<'"), ("&gt;", "'>'"),
    ("&#39;", "chr(39)"), ("&nbsp;", "chr(160)"), ("&amp;", "'&'"),
)


def _decoded_text(expr: str) -> str:
    text = f"regexp_replace({expr}, '<[^>]*>', '', 'g')"
    for entity, char in _ENTITIES:
        text = f"replace({text}, '{entity}', {char})"
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(160))"


def _first_text(tag: str, cls: str) -> str:
    opening = f'<{tag} class="{cls}">'
    inner = _decoded_text(f"regexp_extract(h, '{opening}(.*?)</{tag}>', 1)")
    return f"CASE WHEN regexp_matches(h, '{opening}') THEN {inner} ELSE 'N/A' END"


_PIECE_TEXT = _decoded_text("regexp_replace(piece, '</p>.*', '', 's')")
ORACLE_SQL["extract_body_paragraphs"] = (
    f"WITH c AS (SELECT page_id, {_CLEAN_HTML} AS h FROM crawl_pages WHERE html IS NOT NULL), "
    "b AS (SELECT page_id, regexp_extract(h, '<div class=\"article-body\">(.*?)</div>', 1) AS block FROM c "
    "WHERE regexp_matches(h, '<div class=\"article-body\">')), "
    "p AS (SELECT page_id, unnest(string_split(block, '<p>')[2:]) AS piece, "
    "generate_subscripts(string_split(block, '<p>')[2:], 1) - 1 AS pos FROM b) "
    f"SELECT page_id, CAST(pos AS INTEGER) AS pos, {_PIECE_TEXT} AS text FROM p"
)
ORACLE_SQL["extract_page_metadata"] = (
    f"WITH c AS (SELECT page_id, CASE WHEN html IS NULL THEN '' ELSE {_CLEAN_HTML} END AS h FROM crawl_pages) "
    f"SELECT page_id, {_first_text('h1', 'article-title')} AS title, "
    f"{_first_text('div', 'article-origins')} AS author, {_first_text('div', 'article-pubdate')} AS pubdate FROM c"
)


def _rendered(expr: str) -> str:
    """Element text with one line per block element, as the extraction jobs
    render it (pages without ``br``)."""
    collapsed = f"regexp_replace({expr}, '[ \\t\\n\\r\\f]+', ' ', 'g')"
    marked = f"regexp_replace({collapsed}, '</?(p|div|h[1-6]|li|figure|figcaption)(\\s[^>]*)?>', chr(1), 'g')"
    text = f"regexp_replace({marked}, '<[^>]*>', '', 'g')"
    for entity, char in _ENTITIES:
        text = f"replace({text}, '{entity}', {char})"
    lines = f"list_filter(list_transform(string_split({text}, chr(1)), lambda x: trim(x, ' ')), lambda x: x <> '')"
    return f"array_to_string({lines}, chr(10))"


def _nth_rendered(pattern: str, index: int) -> str:
    found = f"regexp_extract_all(h, '{pattern}', 1)"
    return f"CASE WHEN len({found}) > 0 THEN {_rendered(f'{found}[{index}]')} END"


_ARTICLE_FIELDS_CTE = (
    f"fc AS (SELECT page_id, url, CASE WHEN html IS NULL THEN NULL ELSE {_CLEAN_HTML} END AS h "
    "FROM crawl_pages WHERE contains(url, '/story/')), "
    "fields AS (SELECT page_id, url, "
    f"{_nth_rendered('<div class=\"article-postingcount\">(.*?)</div>', 1)} AS commentno, "
    f"{_nth_rendered('<time[^>]*>(.*?)</time>', 1)} AS time, "
    f"{_nth_rendered('<div class=\"article-body\">(.*?)</div>', -1)} AS article, "
    f"{_nth_rendered('<h1 class=\"article-title\">(.*?)</h1>', -1)} AS title FROM fc)"
)
ORACLE_SQL["extract_article_fields"] = (
    f"WITH {_ARTICLE_FIELDS_CTE} SELECT page_id, url, commentno, time, article, title FROM fields")
ORACLE_SQL["fill_missing_fields"] = (
    f"WITH {_ARTICLE_FIELDS_CTE} SELECT page_id, coalesce(commentno, 'NA') AS commentno, "
    "coalesce(time, 'NA') AS time, coalesce(article, 'NA') AS article, coalesce(title, 'NA') AS title FROM fields")

_LINK_FIELDS_CTE = (
    f"{_LINKS_CTE}, {_ARTICLE_FIELDS_CTE}, "
    "latest_ok AS (SELECT url, page_id FROM (SELECT *, row_number() OVER (PARTITION BY url "
    "ORDER BY fetched_at DESC, page_id DESC) AS rn FROM crawl_pages WHERE html IS NOT NULL) WHERE rn = 1), "
    "by_url AS (SELECT f.* FROM fields f JOIN latest_ok l ON f.page_id = l.page_id), "
    "link_fields AS (SELECT o.link_pos, o.link AS links, b.article, b.title, b.commentno, b.time "
    "FROM ordinary o LEFT JOIN by_url b ON o.link = b.url)"
)
ORACLE_SQL["join_fields_to_links"] = f"WITH {_LINK_FIELDS_CTE} SELECT * FROM link_fields"
ORACLE_SQL["harvest_articles"] = (
    f"WITH {_LINK_FIELDS_CTE} SELECT link_pos, links, coalesce(article, 'NA') AS article, "
    "coalesce(title, 'NA') AS title, coalesce(commentno, 'NA') AS commentno, coalesce(time, 'NA') AS time "
    "FROM link_fields")

ORACLE_SQL["stage_counts"] = (
    f"{_LABELLED} SELECT 'raw_rows' AS stage, count(*) AS n FROM raw_articles "
    "UNION ALL SELECT 'articles', count(*) FROM articles "
    "UNION ALL SELECT 'lines', count(*) FROM lines "
    "UNION ALL SELECT 'filtered_lines', count(*) FROM kept "
    "UNION ALL SELECT 'paragraphs', count(*) FROM paragraphs "
    "UNION ALL SELECT 'topic_paragraphs', count(*) FROM topic "
    f"UNION ALL SELECT 'cue_paragraphs', count(*) FROM topic WHERE {_cue('article')} "
    "UNION ALL SELECT 'queued', count(*) FROM queue "
    "UNION ALL SELECT 'final_rows', count(*) FROM final"
)
ORACLE_SQL["stage_counts_by_year"] = (
    f"{_LABELLED}, {parsed_fields_cte('raw_articles', 'raw_years')} "
    "SELECT 'raw_rows' AS stage, CAST(year(date) AS INTEGER) AS year, count(*) AS n FROM raw_years GROUP BY 2 "
    + " ".join(
        f"UNION ALL SELECT '{stage}', CAST(year(date) AS INTEGER), count(*) FROM {table} GROUP BY 2"
        for stage, table in (("articles", "articles"), ("lines", "lines"), ("filtered_lines", "kept"),
                             ("paragraphs", "paragraphs"), ("topic_paragraphs", "topic")))
    + f" UNION ALL SELECT 'cue_paragraphs', CAST(year(date) AS INTEGER), count(*) FROM topic WHERE {_cue('article')} GROUP BY 2"
    + " UNION ALL SELECT 'queued', CAST(year(date) AS INTEGER), count(*) FROM queue GROUP BY 2"
    + " UNION ALL SELECT 'final_rows', CAST(year(date) AS INTEGER), count(*) FROM final GROUP BY 2"
)
ORACLE_SQL["detection_by_target"] = (
    f"{_LABELLED} SELECT h.conflict_handcode AS target, count(*) AS codes, count(c.conflict) AS with_verdict, "
    "count(*) FILTER (WHERE c.conflict = 1) AS flagged, "
    "CASE WHEN count(c.conflict) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE c.conflict = 1) AS DOUBLE) "
    "/ count(c.conflict) END AS share "
    "FROM handcodes h LEFT JOIN classified c ON h.texts = c.article GROUP BY h.conflict_handcode"
)
def _fleiss_sql(scheme: str, label: str) -> str:
    return (
        f"SELECT '{scheme}' AS scheme, count(*) AS items, coalesce(sum(ni), 0) AS ratings, "
        "avg(CAST(sq - ni AS DOUBLE) / (ni * (ni - 1))) AS observed, "
        "(SELECT CAST(sum(nj * nj) AS DOUBLE) FROM (SELECT sum(c.nij) AS nj FROM cells_" + scheme
        + " c JOIN items_" + scheme + " USING (task_id) GROUP BY c.lbl)) / (sum(ni) * sum(ni)) AS expected "
        f"FROM items_{scheme}"
    )


ORACLE_SQL["coder_agreement"] = (
    "WITH latest AS (SELECT * FROM handcodes QUALIFY row_number() OVER "
    "(PARTITION BY task_id, coder ORDER BY coded_at DESC, conflict_handcode DESC NULLS LAST) = 1), "
    "coded AS (SELECT task_id, conflict_handcode AS cls, CASE WHEN conflict_handcode IS NULL THEN NULL "
    "WHEN conflict_handcode IN ('', 'Keine') THEN 0 ELSE 1 END AS attack FROM latest), "
    + ", ".join(
        f"cells_{scheme} AS (SELECT task_id, {label} AS lbl, count(*) AS nij FROM coded WHERE {label} IS NOT NULL "
        f"GROUP BY task_id, {label}), items_{scheme} AS (SELECT task_id, sum(nij) AS ni, sum(nij * nij) AS sq "
        f"FROM cells_{scheme} GROUP BY task_id HAVING sum(nij) >= 2), k_{scheme} AS ({_fleiss_sql(scheme, label)})"
        for scheme, label in (("class", "cls"), ("attack", "attack")))
    + " SELECT scheme, items, ratings, observed, expected, "
    "CASE WHEN expected = 1 THEN NULL ELSE (observed - expected) / (1 - expected) END AS kappa "
    "FROM (SELECT * FROM k_class UNION ALL SELECT * FROM k_attack)"
)
ORACLE_SQL["attacks_by_year"] = (
    f"{_LABELLED}, overridden AS (SELECT article_id, date, conflict_improved, CASE WHEN date IS NULL OR "
    "(date > TIMESTAMP '2015-01-01 00:00:00' AND date < TIMESTAMP '2022-01-01 00:00:00') "
    "THEN coalesce(conflict_improved, conflict) ELSE conflict END AS conflict FROM joined), "
    "per_article AS (SELECT article_id, max(CAST(year(date) AS INTEGER)) AS year, "
    "max(CASE WHEN conflict IS NOT NULL THEN 1 ELSE 0 END) AS has, max(CASE WHEN conflict = 1 THEN 1 ELSE 0 END) AS flag, "
    "max(CASE WHEN conflict_improved IS NOT NULL THEN 1 ELSE 0 END) AS rev FROM overridden GROUP BY article_id) "
    "SELECT year, count(*) AS articles, sum(has) AS with_verdict, sum(flag) AS flagged, sum(rev) AS reviewed, "
    "CASE WHEN sum(has) = 0 THEN NULL ELSE CAST(sum(flag) AS DOUBLE) / sum(has) END AS share "
    "FROM per_article GROUP BY year"
)
ORACLE_SQL["scan_raw_shards"] = (
    "WITH d AS (SELECT DISTINCT * FROM raw_articles), "
    "single AS (SELECT shard, shard_row FROM d WHERE shard IS NOT NULL AND shard_row IS NOT NULL "
    "GROUP BY shard, shard_row HAVING count(*) = 1) "
    "SELECT d.shard, d.shard_row, d.article, d.title, d.commentno, d.time, d.links "
    "FROM d JOIN single s ON d.shard = s.shard AND d.shard_row = s.shard_row"
)
