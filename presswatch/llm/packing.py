"""Packing of token sequences for training: bounded-space online best-fit.

Every task packs the documents that it reads, in one pass: a fixed number of
sequences is open at a time, found by their free space through a bitset. A piece
goes to the open sequence that it fills best; when none may be opened any more,
the fullest one closes. No document moves between tasks, and a task holds one
batch of tokens and the open sequences' numbers only.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import compress, repeat
from operator import is_
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from presswatch.llm.support import python_ready, word_blocks

SEQUENCE_TOKENS, OPEN_SEQUENCES, END_OF_TEXT = 2048, 8192, 0
VOCABULARY = "word_bpe_49k.json"
#: Words whose tokens a worker remembers.
REMEMBERED_WORDS = 600_000
PIECE = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "checksum": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
_TOKENS: dict[str, "WordTokens"] = {}
#: First byte of the combining marks that join a Latin letter.
_COMBINING = b"\xcc"
_STOPS = frozenset((b".", b","))


class WordTokens:
    """Tokens of texts, word by word: the vocabulary's tokens never reach over
    white space, so each distinct word is tokenized once and remembered."""

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_buffer(vocabulary), {}
        by_id = sorted((number, token) for token, number in self.tokenizer.get_vocab().items())
        #: Whether a token ends a run of letters or signs.
        self.is_last = np.array([token.endswith("</w>") for _, token in by_id])

    def encode(self, text: bytes) -> np.ndarray:
        # The vocabulary ignores case. Before a combining mark a small letter may join it where a capital doesn't.
        if _COMBINING not in text:
            text = text.lower()
        parts = [np.zeros(0, np.int32)]
        for words in word_blocks(text):
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            if new := set(compress(words, map(is_, map(self.known.get, words), repeat(None)))):
                self._learn(new)
            parts.append(np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32))
        return np.concatenate(parts)

    def _learn(self, new: set[bytes]) -> None:
        """Tokenize new words: those of letters only in one go, as each is one run. A
        stop or comma after a letter at a word's end is a token of its own."""
        stopped = {w: w[:-1] for w in new if w[-1:] in _STOPS and w[-2:-1].isalpha()}
        new = new.difference(stopped).union(_STOPS).union(stopped.values()).difference(self.known)
        letters = [w for w in new if w.isalpha() or w.decode("utf8", "replace").lower().isalpha()]
        ids = np.array(self._ids([b" ".join(letters)])[0], np.int32)
        ends = (np.flatnonzero(self.is_last[ids]) + 1) * ids.itemsize
        if len(ends) == len(letters):
            start, coded = 0, ids.tobytes()
            for word, end in zip(letters, ends.tolist()):
                self.known[word], start = coded[start:end], end
            new = new.difference(letters)
        for word, tokens in zip(new, self._ids(new)):
            self.known[word] = np.array(tokens, np.int32).tobytes()
        for word, stem in stopped.items():
            self.known[word] = self.known[stem] + self.known[word[-1:]]

    def _ids(self, texts: Iterable[bytes]) -> list[list[int]]:
        return [coded.ids for coded in self.tokenizer.encode_batch_fast([t.decode("utf8", "replace") for t in texts], add_special_tokens=False)]


class OpenSequences:
    """The open sequences by free space; bit ``f`` of ``free`` is set while one
    with ``f`` free places is open."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.free, self.open, self.count, self.made = size, most, 0, {}, 0, 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: the fullest open one that holds it,
        else a new one, after closing the fullest if too many are open."""
        if fitting := self.free >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count >= self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            space, sequence, self.made = self.size, self.made, self.made + 1
        if left := space - length:
            self.open.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.size - space

    def _take(self, space: int) -> int:
        same = self.open[space]
        sequence = same.pop()
        self.count -= 1
        if not same:
            self.free &= ~(1 << space)
        return sequence


def pack_documents(docs: DataFrame, vocabulary: str, text: str = "text", doc_id: str = "doc_id",
                   size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES, with_tokens: bool = True) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens.

    A document is its tokens and an end-of-text token; only one longer than
    ``size`` is cut, into pieces of ``size`` tokens and a rest. One row per
    piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``checksum`` (CRC-32 of its tokens as little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset`` in it, and its
    ``tokens`` unless only their places are wanted.
    Null and empty texts are an end-of-text token alone. Repeated rows and null
    ids are packed like others. ``vocabulary`` is a tokenizer file that the
    process starting the job can read.
    """
    with open(vocabulary, "rb") as f:
        shared = python_ready(docs).sparkSession.sparkContext.broadcast(f.read())
    schema = pa.schema(PIECE | ({"tokens": pa.list_(pa.int32())} if with_tokens else {}))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _TOKENS:
            _TOKENS[vocabulary] = WordTokens(shared.value)
        words, bins = _TOKENS[vocabulary], OpenSequences(size, open_sequences)
        first = TaskContext.get().partitionId() << 32
        for batch in batches:
            pieces = []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                tokens = np.append(words.encode(value.as_py() or b""), np.int32(END_OF_TEXT))
                pieces += [(key, k, at, tokens[at : at + size]) for k, at in enumerate(range(0, len(tokens), size))]
            pieces.sort(key=lambda p: -len(p[3]))  # the largest of a batch first: small ones then fill the gaps
            for i in range(0, len(pieces), 2000):
                ids, numbers, starts, tokens = zip(*pieces[i : i + 2000])
                lengths = list(map(len, tokens))
                sequences, offsets = zip(*map(bins.place, lengths))
                columns = [ids, numbers, starts, lengths, [crc32(t.astype("<u4", copy=False)) for t in tokens], [first + s for s in sequences], offsets]
                arrays = [pa.array(c, kind) for c, kind in zip(columns, PIECE.values())]
                if with_tokens:
                    arrays.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(np.concatenate(tokens))))
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(pack, from_arrow_schema(schema))


def packed_documents(spark, folder: str) -> DataFrame:
    """Where every piece of the ``documents`` table lies in its training
    sequence, with a checksum of its tokens. The vocabulary is read from the
    folder that the environment variable ``TOKENIZER_DIR`` names."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), with_tokens=False)
    return packed.select("doc_id", "piece", "start", "length", F.col("checksum").alias("ids_crc32"), "sequence_id", "offset")
