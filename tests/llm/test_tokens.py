import hashlib
import os
import zlib
from itertools import chain, islice, product

import numpy as np
import pyarrow as pa
import pytest
import regex
from tokenizers import Tokenizer

from txnrisk.llm import bpe, token_files, words


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


# Made-up texts with contractions, special tokens, rare scripts, control characters and long words.
TEXTS = [
    None, "", "   ", "<|endoftext|>hello  \n\n <|startoftext|> Wörld ", "IT'S don't ΣΑΣ", "İstanbul \x1c\x85 中文 ½² 123",
    "ß" * 50, "a" * 3000, "x\x00y", "'S 'll 'ſ a_b", "the cat and the dog and the cat",
]


def own(folder, name):
    loaded = Tokenizer.from_file(os.path.join(folder, name))
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_equals_the_library(spark, folder):
    library = own(folder, "word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in bpe.encode_documents(docs, folder).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(decoded))


def test_lexicon_finds_its_words_alone(folder, tmp_path):
    vocabulary = bpe.vocabulary(os.path.join(folder, "word_bpe_49k.json"))
    known = ["tap", "taps", "top", "tops", "stop", "é", "t"]
    bpe.Lexicon.build(known, vocabulary, f"{tmp_path}/words.npy")
    lexicon = bpe.Lexicon(f"{tmp_path}/words.npy")
    places = lexicon.places([*known, "ta", "tapss", "", "è"])
    assert (places[7:] == -1).all()
    ids = [lexicon.ids[lexicon.offsets[p]:lexicon.offsets[p + 1]].tolist() for p in places[:7]]
    assert ids == [vocabulary.merge(w) for w in known]
    # "tap" and "top" end alike, with and without an s, so they share those states.
    assert len(lexicon.next) // 257 < 12


def test_encoding_of_odd_rows(odd_docs, no_docs, folder):
    assert bpe.encode_documents(odd_docs, folder).count() == 10
    assert bpe.encode_documents(no_docs, folder).count() == 0


def test_token_files_equal_the_library(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(4)
    start = 0
    library = own(folder, "byte_bpe_50k.json")
    for row in sorted(token_files.token_file_digests(docs, path).collect()):
        ids = np.array([*library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_encoder_keeps_the_pieces_used_most(folder, monkeypatch):
    """Made-up texts, each with words of its own beside a common one."""
    monkeypatch.setattr(token_files, "REMEMBERED", 40)
    path = os.path.join(folder, "byte_bpe_50k.json")
    encoder, library, merged = token_files.PieceEncoder(path), own(folder, "byte_bpe_50k.json"), []
    merge = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda piece: merged.append(piece) or merge(piece))
    for last in "abcdefghijklmnopqrst":
        text = "".join(f" common qz{first}x{last}" for first in "abcde")
        ids, counts = encoder.encode(pa.array([text, ""]))
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected and counts.tolist() == [len(expected), 0]
    assert merged.count(" common") == 1 and len(encoder.known) < len(set(merged)) == 101


def test_token_files_of_odd_rows(odd_docs, no_docs, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    assert token_files.token_file_digests(odd_docs, path).count() == 10
    assert token_files.token_file_digests(no_docs, path).count() == 0


@pytest.mark.parametrize("ids", [
    np.zeros(0, np.int32), np.full(999, 7), np.tile([1, 2, 3, 1, 2], 400), np.random.default_rng(1).integers(0, 9, 5000),
])
def test_grammar_gives_back_any_range(ids):
    rules, lengths, sequence, first = token_files.compress(ids)
    assert (token_files.expand(rules, lengths, sequence, first) == ids).all()
    assert len(sequence) <= len(ids) and (len(ids) < 100 or len(sequence) < 0.7 * len(ids))
    for start, stop in ((0, len(ids)), (3, 4), (len(ids) // 2, len(ids) // 2 + 20)):
        assert token_files.read_range(rules, lengths, sequence, first, start, stop).tolist() == ids[start:stop].tolist()


def test_pieces_are_those_of_the_pattern():
    """All short texts over a few telling characters, made up, several to a batch."""
    pattern = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    texts = ["".join(letters) for n in range(5) for letters in product("s'l \n1é.S", repeat=n)]
    # The first row is cut off, so that the others don't start at the array's first byte.
    batch = pa.array(["cut off", *texts, "<|end|> s", "中 s", ""])[1:]
    spaced, counts = words.pieces(batch, ["<|end|>"], spaced=True)
    expected = [*map(pattern.findall, texts), ["<|end|> s"], ["中 s"], []]
    assert spaced.to_pylist() == list(chain.from_iterable(expected))
    assert counts.tolist() == list(map(len, expected))
    found, counts = words.pieces(batch, ["<|end|>"], spaced=False)
    found = iter(found.to_pylist())
    for text, count in zip(texts, counts):
        parts = list(islice(found, int(count)))
        assert "".join(parts) == text
        assert [p.strip().lower() for p in parts if p.strip()] == words.WORDS.findall(text.lower())
