"""Byte-pair encoding with a minimal acyclic transducer of frequent words, and decoding.

The words of all documents are counted, and the most frequent ones are compiled into an automaton
that shares common beginnings and endings. Each transition carries a number; their sum along a word
is the word's place in a table of token ids. The automaton is a file of flat arrays that every
executor gets once and maps into memory. Words that it doesn't hold are merged pair by pair as the
vocabulary's ranked merges say, so ids equal those of the tokenizer's own library for every text.

Rules for odd rows: a null text encodes as an empty one, which has no ids; strings of special tokens
inside a text become those tokens; repeated rows are encoded alike.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.frames import read
from txnrisk.llm.words import PLAIN, byte_table, distinct_pieces, gather, lower_words, runs, tokenizer

LEXICON_WORDS = 100_000
#: Distinct words that a worker counts before it passes them on, and merged words that it remembers.
COUNTED = 150_000
REMEMBERED = 100_000
#: Characters beyond which a piece is not remembered: it may be a whole text.
LONG_PIECE = 100


class Vocabulary:
    """Merges, ids and special tokens of a tokenizer file."""

    def __init__(self, path: str):
        self.path = path
        self.model = tokenizer(path).model
        self.special = {token.content: i for i, token in tokenizer(path).get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def merge(self, word: str) -> list[int]:
        """Ids of one word by the file's ranked merges."""
        letters = word.encode(errors="surrogateescape").decode("latin-1").translate(byte_table())
        return [t.id for t in self.model.tokenize(letters)]

    def tokens(self) -> pa.Array:
        """The string of each id."""
        own = tokenizer(self.path)
        return pa.array([own.id_to_token(i) for i in range(own.get_vocab_size())])


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class Lexicon:
    """Minimal acyclic transducer from words to lists of ids, held in one memory-mapped file."""

    def __init__(self, path: str):
        fields = np.load(path, mmap_mode="r")
        sizes = fields[:4]
        bounds = np.cumsum([4, *sizes])
        self.next, self.output, self.offsets, self.ids = (fields[a:b] for a, b in zip(bounds, bounds[1:]))

    @staticmethod
    def build(words: Iterable[str], vocabulary: Vocabulary, path: str) -> None:
        """Compile distinct words. They are added in byte order; the part of the last word that the
        next one doesn't share is final, and is replaced by an equal state if there is one."""
        entries = sorted(word.encode(errors="surrogateescape") for word in words)
        known: dict[tuple, int] = {}
        states: list[tuple] = []
        path_states: list[list] = [[False, {}]]

        def settle(depth: int) -> None:
            while len(path_states) > depth + 1:
                final, arcs = path_states.pop()
                state = (final, *arcs.items())
                if state not in known:
                    known[state] = len(states)
                    states.append(state)
                above = path_states[-1][1]
                above[next(reversed(above))] = known[state]

        last = b""
        for entry in entries:
            shared = len(os.path.commonprefix([last, entry]))
            settle(shared)
            for byte in entry[shared:]:
                path_states[-1][1][byte] = -1
                path_states.append([False, {}])
            path_states[-1][0] = True
            last = entry
        settle(0)
        states.append((path_states[0][0], *path_states[0][1].items()))

        # Row 0 is the dead end, row 1 the start; column 0 is a word's end.
        row = {state: len(states) - state for state in range(len(states))}
        following = np.zeros((len(states) + 1, 257), np.int32)
        output = np.zeros((len(states) + 1, 257), np.int32)
        sizes = []
        for state, (final, *arcs) in enumerate(states):
            following[row[state], 0] = final
            before = int(final)
            for byte, target in arcs:
                following[row[state], byte + 1] = row[target]
                output[row[state], byte + 1] = before
                before += sizes[target]
            sizes.append(before)
        ids = [vocabulary.merge(entry.decode(errors="surrogateescape")) for entry in entries]
        offsets = np.cumsum([0, *map(len, ids)])
        arrays = [following.ravel(), output.ravel(), offsets, np.array([i for each in ids for i in each])]
        np.save(path, np.concatenate([[len(a) for a in arrays], *arrays]).astype(np.int32))

    def places(self, words: list[str]) -> np.ndarray:
        """Place of each word in the id table, or -1. All words advance together, byte by byte."""
        encoded = [word.encode(errors="surrogateescape") for word in words]
        lengths = np.array([len(e) for e in encoded])
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(encoded), np.uint8)
        state, place = np.ones(len(words), np.int64), np.zeros(len(words), np.int64)
        active, step = np.arange(len(words)), 0
        while len(active := active[(lengths[active] > step) & (state[active] > 0)]):
            cell = state[active] * 257 + text[starts[active] + step] + 1
            place[active] += self.output[cell]
            state[active] = self.next[cell]
            step += 1
        return np.where(self.next[state * 257] == 1, place, -1)


@cache
def lexicon(path: str) -> Lexicon:
    return Lexicon(path)


def _count_words(path: str):
    special = vocabulary(path).special

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for start, end in runs(batch.column(0)):
                texts = batch.column(0).slice(start, end - start).fill_null("")
                codes, distinct, _ = distinct_pieces(texts, special, spaced=False)
                for piece, n in zip(distinct, np.bincount(codes, minlength=len(distinct)).tolist()):
                    if len(piece) <= LONG_PIECE:
                        seen[piece] += n
                    else:
                        for word in lower_words(piece, path):
                            seen[word] += n
                if len(seen) > COUNTED:
                    yield flush(seen)
        yield flush(seen)

    def flush(seen: Counter[str]) -> pa.RecordBatch:
        words: Counter[str] = Counter()
        for piece, n in seen.items():
            for word in lower_words(piece, path):
                words[word] += n
        seen.clear()
        readable = {w: n for w, n in words.items() if w.isprintable()}
        return pa.RecordBatch.from_arrays(
            [pa.array(readable, pa.string()), pa.array(readable.values(), pa.int64())], ["word", "count"]
        )

    return count


def frequent_words(docs: DataFrame, path: str, words: int = LEXICON_WORDS) -> list[str]:
    """The ``words`` most frequent words over all documents, a bounded list; ties by spelling."""
    counts = docs.select("text").mapInArrow(_count_words(path), "word string, count long")
    totals = counts.groupBy("word").agg(F.sum("count").alias("count")).where("count > 1")
    return [r["word"] for r in totals.orderBy(F.desc("count"), "word").limit(words).toLocalIterator()]


def share_lexicon(docs: DataFrame, path: str, words: int = LEXICON_WORDS) -> str:
    """Compile the lexicon for ``docs`` and send it to all executors, later ones included."""
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    served = f"{SparkFiles.getRootDirectory()}/{name}"
    Lexicon.build(frequent_words(docs, path, words), vocabulary(path), served)
    docs.sparkSession.sparkContext.addFile(served)
    return name


class Encoder:
    """Encodes batches of texts: distinct words once, through the lexicon or by merging."""

    def __init__(self, path: str, lexicon_path: str):
        self.vocabulary, self.lexicon = vocabulary(path), lexicon(lexicon_path)
        self.merged: dict[str, list[int]] = {}

    def _merge(self, piece: str) -> list[int]:
        """Ids of a piece that isn't in the lexicon: a word, white space, or a whole text."""
        path, special = self.vocabulary.path, self.vocabulary.special
        return [
            i for part in self.vocabulary.special_pattern.split(piece)
            for i in ([special[part]] if part in special
                      else chain.from_iterable(map(self.vocabulary.merge, lower_words(part, path))))
        ]

    def _unseen(self, piece: str) -> list[int]:
        if len(piece) > LONG_PIECE:
            return self._merge(piece)
        ids = self.merged.get(piece)
        if ids is None:
            if len(self.merged) >= REMEMBERED:
                self.merged.clear()
            ids = self.merged[piece] = self._merge(piece)
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text."""
        codes, distinct, counts = distinct_pieces(texts, self.vocabulary.special, spaced=False)
        # Only plain pieces are surely spelled in the lexicon as they are in lower case.
        places = self.lexicon.places([p.strip(" ").lower() if PLAIN.fullmatch(p) else "" for p in distinct])
        unseen = [self._unseen(distinct[i]) for i in np.flatnonzero(places < 0)]
        # One table of ids: those of the lexicon, then those of this batch's other words.
        starts, table = self.lexicon.offsets, self.lexicon.ids
        more = np.cumsum([0, *map(len, unseen)])
        begin, length = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        known = places >= 0
        begin[known], length[known] = starts[places[known]], np.diff(starts)[places[known]]
        begin[~known], length[~known] = more[:-1] + len(table), np.diff(more)
        table = np.concatenate([table, np.array([i for ids in unseen for i in ids], np.int32)])
        bounds = np.r_[0, np.cumsum(length[codes])][np.r_[0, np.cumsum(counts)]]
        ids = gather(table, begin[codes], length[codes])
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))


def encode(docs: DataFrame, path: str, words: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, ids): token ids of every whole text under the tokenizer file at ``path``."""
    name = share_lexicon(docs, path, words)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path, SparkFiles.get(name))
        for batch in batches:
            for start, end in runs(batch.column(1)):
                rows = batch.slice(start, end - start)
                ids = encoder.encode(rows.column(1).fill_null(""))
                yield pa.RecordBatch.from_arrays([rows.column(0), ids], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded`` to (doc_id, ids): the tokens' own strings, joined by one space, which is how a
    tokenizer file without a decoder reads."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(path).tokens()
        for batch in batches:
            for start, end in runs(batch.column(1)):
                rows = batch.slice(start, end - start)
                ids = rows.column(1)
                offsets = pa.array(ids.offsets.to_numpy() - ids.offsets[0].as_py())
                texts = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(ids.flatten())), " ")
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, ids array<int>, decoded string")


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Digests of the round trip: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return decode(encode(docs, path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return encode_documents(read(spark, data_dir, "documents"))
