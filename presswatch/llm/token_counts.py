"""Token counts of documents under a unigram vocabulary.

A pre-token is a word with the vocabulary's word-start mark before it. Its best
segmentation ends each of its prefixes in the best way, whatever follows, so
pre-tokens that start alike share this work: the distinct ones of a batch form a
trie, and a walk over it scores every shared prefix once. Only the token count
at the end of each pre-token is remembered.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from presswatch.llm.support import python_ready, word_blocks

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
#: Words whose counts a worker remembers, and new ones that share a trie.
REMEMBERED_WORDS, TOGETHER = 600_000, 200_000
_COUNTERS: dict[str, "TokenCounter"] = {}


def unigram_scores(vocabulary: str) -> dict[str, float]:
    """Log-probability of each piece of a sentencepiece file. The file lists
    pieces by falling frequency; Zipf's law gives the probabilities."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=vocabulary)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    total = math.log(sum(1 / (i + 1) for i in range(len(names))))
    return {name: -math.log(i + 1) - total for i, name in enumerate(names)}


class TokenCounter:
    """Counts the tokens of pre-tokens. A character outside the vocabulary costs
    a token for each of its bytes."""

    def __init__(self, scores: dict[str, float]):
        # Ends of pieces that aren't pieces themselves are listed too, with no chance.
        self.scores = {piece[i:]: -math.inf for piece in scores for i in range(len(piece))} | scores
        self.known = {}
        self.byte_score = min(scores.values(), default=0.0) - math.log(256)

    def counts(self, texts: list[bytes]) -> list[tuple[int, int]]:
        """Words and tokens of each text. New words of all texts are learned
        together, as one trie shares more than many."""
        new: set[bytes] = set()
        for text in texts:
            for words in word_blocks(text):
                new |= set(words).difference(self.known)
                if len(new) > TOGETHER:
                    self.learn(new)
                    new = set()
        self.learn(new)
        return [self.count(text) for text in texts]

    def count(self, text: bytes) -> tuple[int, int]:
        """Words and tokens of a text."""
        n_words = n_tokens = 0
        for words in word_blocks(text):
            self.learn(words)
            n_words += len(words)
            n_tokens += sum(map(self.known.__getitem__, words))
        return n_words, n_tokens

    def learn(self, words: Iterable[bytes]) -> None:
        """Token counts of the new words, by a depth-first walk over their trie:
        in sorted order, each word keeps the scores of what it shares with the
        one before."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = sorted((WORD_START + w.decode("utf8", "replace"), w) for w in set(words).difference(self.known))
        scores, byte_score, before = self.scores, self.byte_score, ""
        best, tokens = [0.0], [0]
        for word, key in new:
            shared = len(os.path.commonprefix((before, word)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end, char in enumerate(word[shared:], shared + 1):
                size = 1 if char < "\x80" else len(char.encode("utf8"))
                top, n = best[-1] + size * byte_score, tokens[-1] + size
                for start in range(end - 1, -1, -1):
                    score = scores.get(word[start:end])
                    if score is None:  # no longer piece ends here either
                        break
                    if best[start] + score >= top:
                        top, n = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(n)
            self.known[key] = tokens[len(word)]
            before = word


def token_counts(docs: DataFrame, vocabulary: str, text: str = "text") -> Column:
    """``struct<n_words, n_tokens>`` of a text column; zeros for null and empty
    texts. ``vocabulary`` is a sentencepiece file that the process starting the
    job can read."""
    shared = python_ready(docs).sparkSession.sparkContext.broadcast(unigram_scores(vocabulary))

    @arrow_udf("struct<n_words long, n_tokens long>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if vocabulary not in _COUNTERS:
            _COUNTERS[vocabulary] = TokenCounter(shared.value)
        counter = _COUNTERS[vocabulary]
        for batch in batches:
            found = counter.counts([x.as_py() or b"" for x in batch.cast(pa.binary())])
            yield pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["n_words", "n_tokens"])

    return count(F.col(text))


def token_counts_of_documents(spark, folder: str) -> DataFrame:
    """Words and tokens of every document of the ``documents`` table. The
    vocabulary is read from the folder that the environment variable
    ``TOKENIZER_DIR`` names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return docs.select("doc_id", counts.alias("found")).select("doc_id", "found.*")
