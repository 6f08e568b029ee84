"""Splitting texts into the pieces that a byte-pair tokenizer encodes one by one."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: Texts of these characters alone need no normalising but for case, and every library splits them alike.
PLAIN = re.compile(r"[\t\n\r\x20-\x7e\xa1-įı-ž]*")
#: Contractions, letters, single digits and runs of other signs; white space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
LETTER, DIGIT, SPACE, SIGN = range(4)
APOSTROPHE = ord("'")


@cache
def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: the byte's own
    where that is printable, else the next one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@cache
def byte_table() -> dict[int, str]:
    """``byte_letters`` for ``str.translate``."""
    return dict(enumerate(byte_letters()))


@cache
def tokenizer(path: str) -> Tokenizer:
    # Spark runs a worker for each core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


@cache
def _letter_bytes() -> dict[str, int]:
    return {letter: byte for byte, letter in enumerate(byte_letters())}


def lower_words(text: str, path: str) -> list[str]:
    """Words of ``text`` in the order and spelling in which the tokenizer at ``path`` encodes them."""
    if PLAIN.fullmatch(text):
        return WORDS.findall(text.lower())
    own = tokenizer(path)
    pieces = own.pre_tokenizer.pre_tokenize_str(own.normalizer.normalize_str(text))
    letters = _letter_bytes()
    return [bytes(letters[c] for c in piece).decode(errors="surrogateescape") for piece, _ in pieces]


@cache
def _kinds() -> np.ndarray:
    """Kind of each character of up to two bytes."""
    tests = [regex.compile(p) for p in (r"\p{L}", r"\p{N}", r"\s", "(?s).")]
    return np.array([next(k for k, t in enumerate(tests) if t.match(chr(c))) for c in range(1 << 11)], np.uint8)


@cache
def _plain_characters() -> np.ndarray:
    return np.array([bool(PLAIN.fullmatch(chr(c))) for c in range(1 << 11)])


def _is_contraction(data: np.ndarray, edge: np.ndarray, at: np.ndarray, endings: Iterable[bytes]) -> np.ndarray:
    """Whether the apostrophes ``at`` are followed by one of ``endings`` within the same text."""
    found = np.zeros(len(at), bool)
    for ending in endings:
        same = np.ones(len(at), bool)
        for place, letter in enumerate(ending, 1):
            same &= (data[at + place] == letter) & ~edge[at + place]
        found |= same
    return found


def pieces(texts: pa.Array, special: Iterable[str], spaced: bool) -> tuple[pa.Array, np.ndarray]:
    """Cut texts without nulls into pieces that a tokenizer encodes one by one, and count them by text.

    The pieces of a text make up the whole of it. A word takes the one space before it along. If
    ``spaced``, pieces are those of byte-level tokenizers; otherwise those of ``WORDS``, but for the
    spaces and the case. A text with a special token's string, or with other than plain characters,
    is one piece.
    """
    texts = pa.concat_arrays([texts.cast(pa.string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else [0]
    low, high = int(offsets[0]), int(offsets[-1])
    if low == high:
        return pa.array([], pa.string()), np.zeros(len(texts), np.int64)
    data, offsets = np.frombuffer(texts.buffers()[2], np.uint8)[low:high], offsets - low

    # Characters of several bytes have their kind at each byte, so no cut falls inside them.
    kind, odd = _kinds()[data], ~_plain_characters()[data]
    lead = np.flatnonzero(data >= 0xC0)
    code = (data[lead] & 0x1F).astype(np.int64) << 6 | data[lead + 1] & 0x3F
    kind[lead] = kind[lead + 1] = _kinds()[code]
    odd[lead] = odd[lead + 1] = ~_plain_characters()[code] | (data[lead] >= 0xE0)

    edge = np.zeros(len(data) + 4, bool)
    edge[offsets], edge[len(data):] = True, True
    changed = edge[:len(data) + 1].copy()
    changed[1:-1] |= kind[1:] != kind[:-1]
    cut = changed.copy()
    space = kind == SPACE
    # White space before a word is a piece but for its last character, which a word takes if it is a space.
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1:len(data)])
    cut[last] = True
    cut[last + 1] = data[last] != ord(" ")
    if not spaced:
        cut[:-1] |= (kind == DIGIT) & (data < 0x80) & ~changed[:-1]
    at = np.flatnonzero(data == APOSTROPHE)
    at = at[cut[at] if spaced else changed[at]]
    padded = np.r_[data, np.zeros(3, np.uint8)]
    if not spaced:
        padded |= 0x20
    for size, endings in ((2, (b"s", b"t", b"m", b"d")), (3, (b"re", b"ve", b"ll"))):
        found = at[_is_contraction(padded, edge, at, endings)]
        cut[found + 1] = False
        cut[found + size] = True

    whole = np.zeros(len(texts), bool)
    whole[np.searchsorted(offsets, np.flatnonzero(odd), "right") - 1] = True
    for token in special:
        whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
    for text in np.flatnonzero(whole):
        cut[offsets[text] + 1:offsets[text + 1]] = False
    cuts = np.flatnonzero(cut)
    found = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))
    return found, np.diff(np.searchsorted(cuts, offsets))


def distinct_pieces(texts: pa.Array, special: Iterable[str], spaced: bool) -> tuple[np.ndarray, list[str], np.ndarray]:
    """``pieces`` as numbers into a list of distinct ones, and their count by text."""
    found, counts = pieces(texts, special, spaced)
    coded = found.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist(), counts


def runs(values: pa.Array, characters: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Bounds of slices of a batch that hold about so many characters or ids, one row at least."""
    sizes = np.cumsum(np.diff(values.offsets.to_numpy()) if pa.types.is_list(values.type)
                      else pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        reached = (sizes[start - 1] if start else 0) + characters
        end = max(start + 1, int(np.searchsorted(sizes, reached, "right")))
        yield start, end
        start = end


def gather(table: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``table`` with these starts and lengths, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return table[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]
