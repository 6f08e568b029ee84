"""Token files compressed by Re-Pair grammars, with random access.

Documents are encoded in ascending order of their ids and cut into blocks. In each block the most
frequent pairs of neighbouring ids are replaced by new symbols, again and again, until no pair pays
for its rule. A block stores its rules, the length that each symbol expands to, and what is left of
the sequence. The lengths tell which symbols hold a wanted range, so only those are expanded.

Files are Parquet: one row per block, with numbers as little-endian 32-bit integers.

Rules for odd rows: a null text is an empty one and holds the end id alone; rows repeating an id are
documents of their own; an empty table gives no blocks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.bpe import vocabulary
from txnrisk.llm.frames import read, running_total
from txnrisk.llm.words import PLAIN, distinct_pieces, gather, runs, tokenizer
from txnrisk.sources.tables import scratch_dir

END_ID = 2
#: Ids after which a block ends, and pairs replaced in one pass over it.
BLOCK_IDS = 1 << 21
PAIRS_PER_PASS = 2048
PASSES = 6
LEAST_COUNT = 16
#: Ids of distinct pieces that a worker remembers. Beyond that it keeps half of them, those used most.
REMEMBERED = 2_000_000
#: Characters that are cut into pieces at a time.
RUN_CHARACTERS = 1 << 22


class PieceEncoder:
    """Ids under the tokenizer file at ``path``. Each distinct piece is merged once while remembered."""

    def __init__(self, path: str):
        self.vocabulary = vocabulary(path)
        # The row of each piece, in ascending order. Row i of the flat table of ids starts at ``starts[i]``.
        self.known: dict[str, int] = {}
        self.table, self.starts, self.uses = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def forget_rare(self) -> None:
        """Forget the least used pieces, so that half the room is free."""
        lengths = np.diff(self.starts)
        order = np.argsort(-self.uses, kind="stable")
        kept = np.sort(order[np.cumsum(lengths[order]) <= REMEMBERED // 2])
        pieces = list(self.known)
        self.known = {pieces[row]: place for place, row in enumerate(kept.tolist())}
        self.table, self.uses = gather(self.table, self.starts[kept], lengths[kept]), self.uses[kept]
        self.starts = np.r_[0, np.cumsum(lengths[kept])]

    def _ids(self, piece: str) -> list[int]:
        if PLAIN.fullmatch(piece) and not self.vocabulary.special_pattern.search(piece):
            return self.vocabulary.merge(piece)
        return tokenizer(self.vocabulary.path).encode(piece, add_special_tokens=False).ids

    def _learn(self, new: list[str]) -> None:
        ids = list(map(self._ids, new))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum([len(i) for i in ids], dtype=np.int64)]
        self.table = np.r_[self.table, np.fromiter(chain.from_iterable(ids), np.int32)]
        self.uses = np.r_[self.uses, np.zeros(len(ids), np.int64)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many each text has."""
        codes, distinct, counts = distinct_pieces(texts, self.vocabulary.special, spaced=True)
        if len(self.table) > REMEMBERED:
            self.forget_rare()
        if new := [piece for piece in distinct if piece not in self.known]:
            self._learn(new)
        rows = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        self.uses[rows] += np.bincount(codes, minlength=len(distinct))
        rows = rows[codes]
        lengths = np.diff(self.starts)[rows]
        bounds = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(counts)]]
        return gather(self.table, self.starts[rows], lengths), np.diff(bounds)


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this process, which keeps what it learned for later tasks."""
    return PieceEncoder(path)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Re-Pair ``ids``: the rules as (n, 2) pairs, each symbol's expansion length, the sequence, and the
    number of the first new symbol.

    Pairs are replaced many at a time. Where chosen pairs overlap, every other one from the left of the
    overlap is replaced."""
    first = int(ids.max(initial=0)) + 1
    # Pairs of short symbols fit into half the room, and are sorted faster.
    bits, kind = (16, np.uint32) if first + PASSES * PAIRS_PER_PASS <= 1 << 16 else (32, np.int64)
    sequence, rules, lengths = ids.astype(kind), [], [np.ones(first, np.int64)]
    for _ in range(PASSES):
        pairs = sequence[:-1] << bits | sequence[1:]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
        counts = np.diff(np.r_[starts, len(ordered)])
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(frequent):
            break
        best = frequent[np.argsort(-counts[frequent], kind="stable")[:PAIRS_PER_PASS]]
        chosen = np.sort(ordered[starts[best]])
        rule = np.c_[chosen >> bits, chosen & (1 << bits) - 1].astype(np.int64)
        # Most places are ruled out by their left or right id alone.
        expansion = np.concatenate(lengths)
        symbol = len(expansion)
        left, right = np.zeros((2, symbol), bool)
        left[rule[:, 0]], right[rule[:, 1]] = True, True
        likely = np.flatnonzero(left[sequence[:-1]] & right[sequence[1:]])
        place = np.minimum(np.searchsorted(chosen, pairs[likely]), len(chosen) - 1)
        found = chosen[place] == pairs[likely]
        at, place = likely[found], place[found]
        place_in_run = np.arange(len(at))
        run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place_in_run, 0))
        every_other = (place_in_run - run_start) % 2 == 0
        at, place = at[every_other], place[every_other]
        rules.append(rule)
        lengths.append(expansion[rule].sum(1))
        sequence[at] = symbol + place
        sequence = np.delete(sequence, at + 1)
    rules = np.concatenate(rules) if rules else np.zeros((0, 2), np.int64)
    return rules, np.concatenate(lengths)[first:], sequence.astype(np.int64), first


def expand(rules: np.ndarray, lengths: np.ndarray, sequence: np.ndarray, first: int) -> np.ndarray:
    """Undo ``compress`` for any part of the sequence. The symbols are spelled out once, by replacing
    all of them by their pairs until only ids are left, and then looked up."""
    spelled = np.arange(first, first + len(rules))
    while (symbols := spelled >= first).any():
        sizes = np.where(symbols, 2, 1)
        ends = np.cumsum(sizes)
        pairs = rules[spelled[symbols] - first]
        spelled = np.repeat(spelled, sizes)
        spelled[ends[symbols] - 2], spelled[ends[symbols] - 1] = pairs[:, 0], pairs[:, 1]
    sizes = np.r_[np.ones(first, np.int64), lengths]
    table = np.r_[np.arange(first), spelled].astype(np.int32)
    return gather(table, (np.cumsum(sizes) - sizes)[sequence], sizes[sequence])


def read_range(rules, lengths, sequence, first: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, from the symbols that hold them alone."""
    sizes = np.where(sequence >= first, lengths[np.maximum(sequence - first, 0)] if len(lengths) else 1, 1)
    ends = np.cumsum(sizes)
    left, right = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    part = expand(rules, lengths, sequence[left:right], first)
    skipped = start - int(ends[left] - sizes[left]) if left < len(ends) else 0
    return part[skipped:skipped + stop - start]


def _binary(values: np.ndarray) -> bytes:
    return values.astype("<i4").tobytes()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` in ascending doc_id order, with ``end_id`` after each, into files in ``folder``."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, sizes, names = piece_encoder(tokenizer_path), [], [], []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            rules, lengths, sequence, first = compress(ids)
            row = {
                "first_id": names[0], "doc_ids": names, "sizes": sizes, "n_tokens": len(ids), "first_symbol": first,
                "rules": _binary(rules), "lengths": _binary(lengths), "sequence": _binary(sequence),
            }
            return pa.RecordBatch.from_pylist([row], BLOCKS)

        for batch in batches:
            for start, end in runs(batch.column(1), RUN_CHARACTERS):
                part = batch.slice(start, end - start)
                ids, counts = encoder.encode(part.column(1).fill_null(""))
                held.append(np.insert(ids, np.cumsum(counts), end_id))
                sizes.extend((counts + 1).tolist())
                names.extend(part.column(0).to_pylist())
                if sum(map(len, held)) >= BLOCK_IDS:
                    yield block()
                    held, sizes, names = [], [], []
        if names:
            yield block()

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(ranges, "doc_id")
    ordered = ordered.sortWithinPartitions("doc_id").mapInArrow(blocks, BLOCK_COLUMNS)
    ordered.write.option("compression", "zstd").parquet(folder)


BLOCKS = pa.schema([
    ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("n_tokens", pa.int64()), ("first_symbol", pa.int32()), ("rules", pa.binary()), ("lengths", pa.binary()),
    ("sequence", pa.binary()),
])
BLOCK_COLUMNS = (
    "first_id long, doc_ids array<long>, sizes array<long>, n_tokens long, first_symbol int, rules binary, "
    "lengths binary, sequence binary"
)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document in token files; ``start`` counts the ids before it, and
    ``ids`` are little-endian 32-bit integers."""
    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(folder)
    last = F.element_at("doc_ids", -1)
    places = running_total(
        blocks.select("first_id", last.alias("last_id"), F.xxhash64("sequence").alias("print"), "n_tokens"),
        [F.col("first_id"), F.col("last_id"), F.col("print")], "n_tokens", "reached",
    ).withColumn("before", F.col("reached") - F.col("n_tokens")).select("first_id", "last_id", "print", "before")
    placed = blocks.withColumns({"last_id": last, "print": F.xxhash64("sequence")}).join(
        places.withColumnsRenamed({"first_id": "f", "last_id": "l", "print": "p"}),
        F.col("first_id").eqNullSafe(F.col("f")) & F.col("last_id").eqNullSafe(F.col("l")) & (F.col("print") == F.col("p")),
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, lengths, sequence = (np.frombuffer(row[c], "<i4") for c in ("rules", "lengths", "sequence"))
                ids = expand(rules.reshape(-1, 2), lengths, sequence, row["first_symbol"]).astype("<i4")
                ends = np.cumsum(row["sizes"])
                parts = [ids[end - size:end].tobytes() for end, size in zip(ends, row["sizes"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends - row["sizes"]),
                     pa.array(parts, pa.binary())], ["doc_id", "start", "ids"],
                )

    return placed.select("doc_ids", "sizes", "first_symbol", "rules", "lengths", "sequence", "before").mapInArrow(
        documents, "doc_id long, start long, ids binary"
    )


def token_file_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write token files, read them back: doc_id, start, n_tokens, ids_crc32."""
    folder = scratch_dir(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_path, folder)
    return read_token_files(docs.sparkSession, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, read back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_file_digests(read(spark, data_dir, "documents"), path)
