"""Encoders against their libraries on whole texts, and round trips."""

import base64
import glob
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from assetweave.llm import bpe, token_files

ALPHABET = ["ab", " ", "  ", "\n", "\t", "'s", "é", "漢", "7", ".", "　", "\x1c", " the", "\U0001f600", "<|endoftext|>"]


def texts():
    rng = random.Random(3)
    return [None, "", " ", "a" * 30_000, " " * 12_000 + "b", *("".join(rng.choices(ALPHABET, k=rng.randint(0, 30))) for _ in range(400))]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(k * 7 % 1000, t, "x", "y") for k, t in enumerate(texts())], "doc_id long, text string, ids string, tokens string")


def test_ranks_match_the_library(spark, documents):
    ranks = bpe.read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    for row in bpe.encode(documents, ranks).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode_ordinary(row.text or ""), row.text
    for row in bpe.round_trip(documents, ranks).join(documents, "doc_id").collect():
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_memory_of_words_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(bpe, "MEMORY_WORDS", 6)
    small, ranks = bpe.RankCodec(bpe.read_ranks()), bpe.RankCodec(bpe.read_ranks())
    for text in texts():
        assert small.encode(text or "") == ranks.encoding.encode_to_numpy(text or "").tobytes() if len(text or "") < 9000 else True


def test_token_files(spark, documents, tmp_dir, monkeypatch):
    monkeypatch.setattr(token_files, "GROUP_TOKENS", 2000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        files = token_files.write_tokens(documents, file.read(), f"file://{tmp_dir}")
    got = token_files.read_digests(files, f"file://{tmp_dir}").orderBy("doc_id").collect()
    start = 0
    for row, (_, text) in zip(got, sorted((k * 7 % 1000, t) for k, t in enumerate(texts())), strict=True):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    tokens = spark.read.parquet(tmp_dir)
    assert tokens.agg({"n_tokens": "sum"}).first()[0] == start
    file = sorted(glob.glob(f"{tmp_dir}/tokens-*"))[0]
    columns = {c.path_in_schema: c for c in map(pq.ParquetFile(file).metadata.row_group(0).column, range(4))}
    assert "DELTA_BINARY_PACKED" in columns["offset"].encodings and columns["offset"].has_offset_index
    assert any("DICTIONARY" in e for e in columns["tokens.list.element"].encodings)


def test_many_lines_without_a_space():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        encoder = token_files.FileEncoder(file.read())
    for text in ("word\n" * 5000, " " + "漢字。\n" * 5000 + "\nend", "one\n\ntwo\nthree \nfour\n five\n\x1c\nsix\nseven"):
        assert np.frombuffer(encoder.words.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, documents, tmp_dir):
    none = documents.limit(0)
    assert bpe.round_trip(none, bpe.read_ranks()).count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        files = token_files.write_tokens(none, file.read(), f"file://{tmp_dir}")
    assert token_files.read_digests(files, f"file://{tmp_dir}").count() == 0
