"""Byte-level BPE ids of whole texts, and back: each merge is found by a segment tree of pair ranks."""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kinora.functions.workers import key_of, once_per_worker
from kinora.llm.spans import slices

#: Letters and numbers since Unicode 17. Published vocabularies were made with older tables, which
#: take them for signs.
NEWER = (r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
         r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
         r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
         r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
         r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
         r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
         r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
         r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F")
#: Cuts a text into segments that are encoded one by one: endings after an apostrophe, letters,
#: numbers and other signs, each with the blank before it, and white space.
SEGMENTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{sign}+|\s+(?!\S)|\s+"
PLAIN = SEGMENTS.format(letter=r"\p{L}", number=r"\p{N}", sign=r"[^\s\p{L}\p{N}]")
#: The same for texts that hold newer letters; it takes four times as long.
EXACT = "(?V1)" + SEGMENTS.format(letter=rf"[\p{{L}}--[{NEWER}]]", number=rf"[\p{{N}}--[{NEWER}]]",
                                  sign=rf"[[^\s\p{{L}}\p{{N}}]||[{NEWER}]]")

#: Segments that a worker remembers, and the longest of these in characters.
REMEMBERED, SHORT = 1 << 19, 64
#: Characters of a long text that are cut into segments at once.
STRETCH = 1 << 20
NONE = 1 << 62


def load_ranks(path: str) -> list[bytes]:
    """The tokens of a vocabulary file in the order of their ids. Lines hold a token in base 64 and its id."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def merged(segment: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a segment after all merges, the pair of lowest rank first and the leftmost among equals.

    Leaf ``i`` of the tree is the pair of the piece that starts at byte ``i`` and the piece behind
    it: its rank and ``i`` in one number. Each node holds the least number below it, so the root is
    the next merge. A merge changes two pairs and drops one, each a walk up the tree.
    """
    length, known = len(segment), ranks.get
    width = 1 << (length - 1).bit_length()
    tree = [NONE] * (2 * width)
    after, before = [*range(1, length + 1)], [*range(-1, length - 1)]
    for i in range(length - 1):
        rank = known(segment[i:i + 2])
        if rank is not None:
            tree[width + i] = rank << 32 | i
    for node in range(width - 1, 0, -1):
        one, other = tree[2 * node], tree[2 * node + 1]
        tree[node] = one if one < other else other

    while (best := tree[1]) != NONE:
        start = best & 0xFFFFFFFF
        gone = after[start]
        end = after[start] = after[gone]
        changed = [(gone, None), (start, None)]
        if end < length:
            before[end] = start
            changed[1] = start, known(segment[start:after[end]])
        if (left := before[start]) >= 0:
            changed.append((left, known(segment[left:end])))
        for leaf, rank in changed:
            node, value = width + leaf, NONE if rank is None else rank << 32 | leaf
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                if (beside := tree[node ^ 1]) < value:
                    value = beside
                node >>= 1
    ids, start = [], 0
    while start < length:
        ids.append(ranks[segment[start:after[start]]])
        start = after[start]
    return ids


class Encoder(dict):
    """Ids of each segment of text as bytes, worked out when a segment is first met."""

    def __init__(self, tokens: list[bytes]):
        self.ranks = {token: i for i, token in enumerate(tokens) if token}
        self.plain, self.exact = regex.compile(PLAIN).findall, regex.compile(EXACT).findall
        self.far, self.newer = re.compile("[\u0558-\U0010FFFF]").search, re.compile(f"[{NEWER}]").search
        self.word_end = re.compile(r"\S(?=\s)").search

    def __missing__(self, segment: str) -> bytes:
        data = segment.encode()
        whole = self.ranks.get(data)
        out = array("I", merged(data, self.ranks) if whole is None else [whole]).tobytes()
        if len(segment) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[segment] = out
        return out

    def stretches(self, text: str) -> Iterator[str]:
        """Parts of a long text. A segment always ends where white space begins, so none is cut."""
        start = 0
        while len(text) - start > STRETCH:
            end = self.word_end(text, start + STRETCH)
            if not end:
                break
            yield text[start:end.end()]
            start = end.end()
        yield text[start:] if start else text

    def encode(self, text: str) -> bytes:
        """The ids of a text as unsigned 32-bit integers."""
        far = self.far(text)  # most texts lie below the newer letters, which one range tells at once
        cut = self.exact if far and self.newer(text, far.start()) else self.plain
        return b"".join(b"".join(map(self.__getitem__, cut(part))) for part in self.stretches(text))


def encoded(batches: Iterable[pa.RecordBatch], encoder: Encoder) -> Iterator[pa.Table]:
    """Add ``ids`` to tables of texts."""
    for table in slices(batches):
        parts = [encoder.encode(text or "") for text in table["text"].to_pylist()]
        bounds = np.concatenate(([0], np.cumsum([len(part) // 4 for part in parts]))).astype(np.int32)
        ids = pa.array(np.frombuffer(b"".join(parts), np.int32))
        yield table.append_column("ids", pa.ListArray.from_arrays(pa.array(bounds), ids))


def encode_documents(documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``ids``, the byte-level BPE ids of ``text``, by the ``tokens`` of a vocabulary.

    Texts are cut into segments, and each segment is merged by itself; one that is a token as a
    whole gets its id at once. Special tokens are ordinary text. Every text can be encoded as long
    as all single bytes are tokens. Long texts are cut stretch by stretch, and a segment of any
    length takes time in proportion to its length and the logarithm of it.

    A null or empty text has no ids. A column ``ids`` is replaced. An empty table stays empty.
    """
    rest = documents.drop("ids")
    shared, key = rest.sparkSession.sparkContext.broadcast(tokens), key_of(tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker's later tasks, of any job, go on with the segments that it knows.
        for table in encoded(batches, once_per_worker(key, lambda: Encoder(shared.value))):
            yield from table.to_batches()

    return rest.mapInArrow(run, T.StructType([*rest.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_documents(documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of each row stand for; null ids give no bytes.

    An id outside the vocabulary fails the job. A column ``decoded`` is replaced.
    """
    rest = documents.drop("decoded")
    shared = rest.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            back = pa.array([decode(ids.values.to_numpy() if ids.is_valid else [], shared.value) for ids in batch["ids"]], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, back], [*batch.schema.names, "decoded"])

    return rest.mapInArrow(run, T.StructType([*rest.schema, T.StructField("decoded", T.BinaryType())]))


def decode(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    return b"".join([tokens[i] for i in ids])


def token_digests(documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of the ids (as little-endian 32-bit integers) and of what they decode to."""
    shared, key = documents.sparkSession.sparkContext.broadcast(tokens), key_of(tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in encoded(batches, once_per_worker(key, lambda: Encoder(shared.value))):
            ids = [x.values.to_numpy().astype("<u4") for x in table["ids"]]
            yield from pa.table({
                "doc_id": table["doc_id"], "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": pa.array([sha256(x).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": pa.array([sha256(decode(x, shared.value)).hexdigest() for x in ids], pa.string())}).to_batches()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
