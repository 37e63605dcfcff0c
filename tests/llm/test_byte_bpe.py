"""Ids against those of the library. All texts are made up for the test."""

import os
import random
from hashlib import sha256

import pytest
import tiktoken

from kinora.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_ids_of_every_character(tokens, library):
    """In runs of neighbours, with other signs between them."""
    rng, encoder = random.Random(1), byte_bpe.Encoder(tokens)
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 5000):
        text = "".join(c + rng.choice(["", "a", " ", "1", "!", "\n"]) for c in characters[start:start + 5000])
        assert list(memoryview(encoder.encode(text)).cast("I")) == library.encode_ordinary(text)


def test_ids_and_round_trip(spark, tokens, library):
    rng = random.Random(2)
    parts = ["a", "Word", " ", "\n", "'s", "'re", "é", "\xa0", "\t", "<|endoftext|>", "12345", "😀", "ab" * 40, "ß́", "՘", "..."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " ", "\n" * 3000, "x" * 30000, "long words " * 150000, "a  " * 400000 + "\n", texts[0]]
    rows = spark.createDataFrame([(i // 2 or None, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids string, key string")
    ids = byte_bpe.encode_documents(rows.repartition(3), tokens)
    assert ids.columns == ["doc_id", "text", "key", "ids"]
    found = byte_bpe.decode_documents(ids, tokens).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r["ids"] == library.encode_ordinary(r["text"] or "") and r["decoded"] == (r["text"] or "").encode()


def test_digests(spark, tokens, library):
    rows = spark.createDataFrame([(1, "Some words, two words.\n"), (None, None)], "doc_id long, text string")
    ids = library.encode_ordinary("Some words, two words.\n")
    got = {r[0]: tuple(r[1:]) for r in byte_bpe.token_digests(rows, tokens).collect()}
    assert got == {1: (len(ids), sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest(), sha256(b"Some words, two words.\n").hexdigest()),
                   None: (0, sha256(b"").hexdigest(), sha256(b"").hexdigest())}
    assert byte_bpe.token_digests(rows.limit(0), tokens).count() == 0
