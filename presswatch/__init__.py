"""presswatch: content analysis of news archives on Spark.

Turns stored crawls and scraped shards into clean articles and paragraphs,
selects paragraphs by topic, draws reproducible samples for human coding,
labels paragraphs through a pluggable language-model client or stored
replies, scores the labels against human codes and rolls them up to
reviewed article verdicts. Every step is a DataFrame -> DataFrame (or
Column -> Column) function; :mod:`presswatch.jobs` runs them over tables.
"""
