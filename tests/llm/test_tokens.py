"""Token ids, token files, byte-pair encoding and packing against the tokenizer libraries and round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.bpe import SPLIT_PATTERN, BytePairEncoder, PerfectHash, decode_ids, encode_texts, read_ranks
from shelfcast.llm.packing import evolve, pack_pieces, sequence_ids, token_pieces
from shelfcast.llm.token_files import decode_blocks, encode_blocks, read_token_files, write_token_files
from shelfcast.llm.tokens import TextEncoder, read_definition

FOLDER = os.environ["TOKENIZER_DIR"]

# Made-up texts with the white space, scripts and control strings that splitting can get wrong.
ODD_TEXTS = [
    "", " ", "  ", "a", " a", "a ", "a  ", "a   b", "a\n b", "a \n b", "a \n  \n b\n", "\n\n", "\n a", "don't we'll 'tis",
    "x\u00a0 y", "x \u00a0y", "\u2003 \u2003z", "日本語 テキスト", "<|endoftext|> and <|endoftext|>", "é\u0301 naïve", "\t\tif x:\n\t\t    y = 1\n",
    "1234 5,678.90 $$$!! ", "a\x00b \x1c c", "word " * 50, "🙂 🙃  🙂", "İstanbul \x85 x",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return read_definition(os.path.join(FOLDER, "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ranks() -> list[bytes]:
    return read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library_ids(definition):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ranks_library(ranks):
    import tiktoken

    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})


def split(ids: np.ndarray, counts: np.ndarray) -> list[list[int]]:
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] if len(counts) else []


white = st.text(st.sampled_from(" \n\t\u00a0\u2003ab'1!é日"), max_size=30)


def test_word_table_equals_whole_texts(ranks, ranks_library):
    encoder = BytePairEncoder(ranks)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.one_of(white, st.text(max_size=40)), min_size=1, max_size=5))
    def same(texts):
        assert split(*encoder.encode(texts)) == [ranks_library.encode_ordinary(t) for t in texts]

    same()


def test_text_encoder_equals_library(definition, library_ids):
    encoder = TextEncoder(definition)
    for texts in (ODD_TEXTS, ODD_TEXTS[::-1], [t + u for t in ODD_TEXTS for u in ODD_TEXTS]):
        assert split(*encoder.encode(texts)) == [library_ids(t) for t in texts]


def test_perfect_hash_is_minimal(ranks):
    hashed = PerfectHash(ranks)
    assert sorted(hashed.slots.tolist()) == list(range(len(ranks)))
    assert hashed.lookup(ranks) == hashed.slots.tolist()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 60), st.integers(0, 2**32 - 1)), max_size=700))
def test_blocks_round_trip(values):
    ids = np.array(values, np.uint32)
    assert decode_blocks(encode_blocks(ids)).tolist() == values


def test_token_files_round_trip(spark, tmp_path, definition, library_ids):
    rows = [(i * 7 % 101, text) for i, text in enumerate(ODD_TEXTS)] + [(500, None), (400, "x y " * 3000)]
    path = str(tmp_path / "ids")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("a clashing column")), definition, path)
    found = read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(found, sorted(rows), strict=True):
        ids = library_ids(text or "") + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_encode_and_decode(spark, ranks, ranks_library):
    rows = list(enumerate([*ODD_TEXTS, None]))
    found = decode_ids(encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), ranks), ranks).collect()
    assert len(found) == len(rows)
    for row in found:
        text = rows[row.doc_id][1] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == ranks_library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_evolve_uses_each_piece_once_and_few_bins():
    lengths = [600, 400, 500, 500, 334, 333, 333, 1000, 999, 1] * 20
    bins = evolve(lengths, 1000, seed=3)
    assert sorted(p for b in bins for p in b) == list(range(len(lengths)))
    assert all(sum(lengths[p] for p in b) <= 1000 for b in bins)
    assert len(bins) <= 101  # the total length allows 100
    assert evolve([], 10, seed=1) == []


@pytest.mark.parametrize("island_pieces", [5, 10_000])
def test_packed_sequences(spark, definition, library_ids, island_pieces):
    texts = [*ODD_TEXTS, None, "one two three " * 200, "tail " * 64]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_pieces(token_pieces(docs, definition, capacity=64, with_ids=True), 64, island_pieces)
    found = sorted(rows.collect(), key=lambda r: (r.doc_id, r.piece))
    ids: dict[int, list[int]] = {}
    for row in found:
        own = ids.setdefault(row.doc_id, [])
        assert row.start == len(own) and row.length <= 64
        assert row.ids_crc32 == zlib.crc32(row.ids)
        own += np.frombuffer(row.ids, "<u4").tolist()
    assert ids == {i: library_ids(t or "") + [0] for i, t in enumerate(texts)}
    assert all((r.piece == 0 and r.length == len(ids[r.doc_id])) or len(ids[r.doc_id]) > 64 for r in found)
    filled: dict[int, int] = {}
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 64
    whole = {r.sequence_id: len(r.ids) // 4 for r in sequence_ids(rows).collect()}
    assert whole == filled


def test_empty_input(spark, tmp_path, definition, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(token_pieces(docs, definition)).collect() == []
    assert decode_ids(encode_texts(docs, ranks), ranks).collect() == []
    write_token_files(docs, definition, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
