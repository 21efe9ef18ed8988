"""Token ids against the tokenizer libraries, and exact round trips through files and decoding."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from monthline.llm import byte_bpe, token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_byte_bpe_equals_the_library_and_decodes_exactly(documents, odd_rows):
    ranks = byte_bpe.multilingual_ranks()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(odd_rows), ranks), ranks).collect()
    assert len(rows) == len(odd_rows)
    texts = dict(odd_rows)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    assert sorted(byte_bpe.encode_and_decode(documents(odd_rows), ranks).collect()) == sorted(rows)


def test_white_space_before_a_word_is_cut_as_in_the_whole_text(documents, odd_rows):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert b"\n\n" in ranks
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*odd_rows, *enumerate(["end.\n\nNext", "\n\n\nNext", "a\n\n b", "a  \tb\n\n", "\n\n"], 100)]
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in byte_bpe.encode_texts(documents(rows), ranks).collect()}
    assert found == {i: library.encode_ordinary(text or "") for i, text in rows}


def test_token_files_hold_the_library_ids_in_id_order(spark, documents, odd_rows, scratch, monkeypatch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        definition = f.read()
    library, path = Tokenizer.from_file(file), f"{scratch}/tokens"
    # Made-up texts with every kind of neighbour that a letter, digit, mark or apostrophe can have.
    signs = ["a", "Z", "é", "À", "ß", "×", "7", "½", "'", "'s", "'LL", ".", "»", "-", "\u0301", "日", "<|", "|>", "e", " "]
    rng = random.Random(13)
    odd_rows = [*odd_rows, *((100 + i, "".join(rng.choices(signs[: 16 if i % 4 else 20], k=60))) for i in range(400))]
    monkeypatch.setattr(token_files, "ROWS_PER_FILE", 100)
    token_files.write_token_files(documents(odd_rows[::-1]), path, definition, end_id=2)
    found = {r.doc_id: r for r in token_files.token_file_digests(spark, path).collect()}
    start = 0
    for i, text in odd_rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(documents([]), f"{scratch}/none", definition, end_id=2)
    assert token_files.token_file_digests(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("counts", [[5], [1, 1], [1, 2, 4, 8, 16, 32, 64, 128, 256], list(range(1, 200))])
def test_code_lengths_are_limited_and_complete(counts):
    limit = 8
    lengths = token_files.code_lengths(np.array(counts), limit).astype(int)
    assert lengths.max() <= limit
    if len(counts) > 1:
        assert sum(2.0 ** -n for n in lengths) == 1
        assert all(a >= b for a, b in zip(lengths, lengths[1:]))


def test_coded_sequences_decode_to_themselves():
    rng = np.random.default_rng(1)
    lengths = np.array([0, 1, 511, 512, 513, 2000])
    ids = rng.zipf(1.3, lengths.sum()).clip(max=3000).astype(np.uint32)
    symbols, counts = np.unique(ids, return_counts=True)
    code = token_files.Code(symbols, token_files.code_lengths(counts))
    data, ends, offsets, _ = code.encode(ids, np.cumsum(lengths))
    assert (code.decode(data, np.concatenate([[0], ends[:-1]]), lengths, offsets) == ids).all()


def test_long_unbroken_pieces_equal_tiktoken():
    ranks = byte_bpe.multilingual_ranks()
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    texts = ["".join(rng.choices(letters, k=n)) for letters in ("abcdefghijklmnopqrstuvwxyz", "ab", ["inter", "nation", "al", "e"], ["é", "ß", "n"])
             for n in (100, 101, 700)]
    texts += ["a" * 777, "".join(rng.choices("etaoinshrdlu", k=20_000))]
    found = byte_bpe.Codec(ranks)._encode_pieces([t.encode() for t in texts])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [library.encode_ordinary(t) for t in texts]
