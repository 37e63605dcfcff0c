"""Encode texts to the ids of a SentencePiece vocabulary and decode them again."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kinora.functions.workers import key_of, once_per_worker
from kinora.llm.spans import slices

#: ASCII characters that are neither letters, digits nor the blank.
MARKS = {c for c in map(chr, range(1, 128)) if not c.isalnum() and c != " "}
#: Segments whose ids a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Characters of a segment that is worked out along with others, and texts whose new segments are worked out together.
SHORT, TOGETHER = 64, 512


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and scores. A blank stands for SentencePiece's visible space mark."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    texts: list[bytes]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a BPE model with byte fallback from a local file, once, where the job is started."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, scores, byte_ids, texts = {}, {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ")
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            ids[piece], scores[piece] = i, model.get_score(i)
            texts.append(piece.encode())
    if not any(byte_ids):
        raise ValueError(f"{model_file} has no byte pieces, so it can't hold every text")
    return Vocabulary(ids, scores, byte_ids, texts)


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """Byte-pair encoding by its definition: join the best-scored neighbours, leftmost first."""
    parts, none = list(text), float("-inf")
    joins = [scores.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while joins and (best := max(joins)) > none:
        i = joins.index(best)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del joins[i]
        for j in range(max(i - 1, 0), min(i + 1, len(joins))):
            joins[j] = scores.get(parts[j] + parts[j + 1], none)
    return parts


class Fits(dict):
    """Whether two pieces, in this order, are the encoding of their joined text; worked out when first asked."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = fit = merged("".join(pair), self.scores) == list(pair)
        return fit


class Endings(dict):
    """What a text ends in, by the beginning of a piece that it ended in before, and one more character.

    A value holds the longest beginning of a piece that the text ends in now, from which the next character
    goes on, and all pieces that it ends in, the longest first. Each is worked out when first asked.
    """

    def __init__(self, pieces: Iterable[str]):
        self.whole = {piece: piece for piece in pieces}  # one string for all pairs in ``fits``
        self.beginnings = {piece[:i] for piece in self.whole for i in range(1, len(piece) + 1)}

    def __missing__(self, text: str) -> tuple[str, tuple[str, ...]]:
        if len(self) >= REMEMBERED:
            self.clear()
        tails = [text[i:] for i in range(len(text))]
        longest = next((tail for tail in tails if tail in self.beginnings), "")
        self[text] = out = longest, tuple(self.whole[tail] for tail in tails if tail in self.whole)
        return out


class Paths:
    """Splits a stream of characters into pieces as byte-pair encoding would, from left to right.

    Pieces are an encoding exactly if each two neighbours are one. So every boundary has a single
    surviving path: the one whose last piece gets on with the last piece of the path it extends.
    """

    def __init__(self, scores: dict[str, float]):
        self.longest = max(map(len, scores), default=1)
        self.endings, self.fits = Endings(scores), Fits(scores)

    def extend(self, characters: str, last: list[str], ends: list[str]) -> None:
        """Go on with a text: ``last`` holds the last piece of the path to each boundary, ``ends`` the beginning of a piece there."""
        endings, fits, end = self.endings, self.fits, ends[-1]
        for character in characters:
            end, pieces = endings[end + character]
            for piece in pieces:
                before = last[-len(piece)]
                if not before or fits[before, piece]:
                    break
            else:
                piece = character
            last.append(piece)
            ends.append(end)

    def splits(self, texts: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each short text with its pieces, in ascending order.

        The path to a boundary depends on what lies before it alone, so texts go on with the paths
        of the beginning that they share with the text before them.
        """
        known, last, ends = "", [""], [""]
        for text in sorted(texts):
            shared = 0
            for a, b in zip(text, known):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], ends[shared + 1:]
            self.extend(text[shared:], last, ends)
            known = text
            yield text, self.path(last, len(text))

    def pieces(self, stream: Iterable[str]) -> Iterator[str]:
        """Yield pieces as soon as they are settled.

        A later piece can start at the last ``longest`` boundaries alone. Once the surviving paths
        to all of these run through one boundary, what lies before it is yielded and forgotten, so
        the window held stays within a few times the longest piece, however long the text is.
        """
        last, ends, check = [""], [""], 4 * self.longest
        for character in stream:
            self.extend(character, last, ends)
            end = len(last) - 1
            if end >= check:
                paths = [self.boundaries(last, i) for i in range(end - self.longest + 1, end + 1)]
                settled = max(set(paths[0]).intersection(*paths))
                if settled:
                    yield from self.path(last, settled)
                    # The last settled piece stays in front, as the next one must get on with it.
                    last, ends = last[settled:], ends[-1:]
                check = len(last) + 4 * self.longest
        yield from self.path(last, len(last) - 1)

    @staticmethod
    def boundaries(last: list[str], end: int) -> list[int]:
        out = [end]
        while out[-1] > 0:
            out.append(out[-1] - len(last[out[-1]]))
        return out

    def path(self, last: list[str], end: int) -> list[str]:
        return [last[i] for i in self.boundaries(last, end)[-2::-1]]


class Encoder(dict):
    """Ids of each segment of text as int32 bytes, worked out when a segment is first met.

    Segments are cut where no piece can reach across: before blanks that follow another
    character, if no piece has a blank there, around characters that only occur alone, and between
    letters and those marks that no piece joins to a letter.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.codes, self.paths = Codes(vocabulary), Paths(vocabulary.scores)
        self.texts = pa.array(vocabulary.texts, pa.large_binary())
        joined = {pair for piece in vocabulary.ids for pair in zip(piece, piece[1:])}
        beside = {c for pair in joined for c in pair}
        group = lambda characters: "".join(map(re.escape, sorted(characters)))
        alone, marks = group(MARKS - beside), group(MARKS & beside)
        # Few other characters share a piece with a mark; next to these, only blanks cut.
        sticky = group({c for pair in joined if MARKS & {*pair} for c in pair} - MARKS - {" "})
        kinds = [f"[{alone}]"] if alone else []
        if any(b == " " != a for a, b in joined):
            kinds.append(f"[^{alone}]+" if alone else ".+")
        else:
            end = f"(?![{sticky}])" if sticky else ""
            kinds += [f" *[{marks}]++{end}"] if marks else []
            kinds += [f" *[^ {alone}{marks}{sticky}]++{end}", f" *[^ {alone}]+", " +"]
        self.segments = re.compile("|".join(kinds), re.S).findall

    def learn(self, segments: Iterable[str]) -> None:
        """Work out the ids of new segments, the short ones together."""
        new = {segment for segment in segments if segment not in self}
        long = {segment for segment in new if len(segment) > SHORT}
        for group in (self.paths.splits(new - long), ((segment, self.paths.pieces(segment)) for segment in long)):
            for segment, pieces in group:
                self[segment] = b"".join(map(self.codes.__getitem__, pieces))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as int32 bytes."""
        for some in batched(texts, TOGETHER):
            cut = [self.segments(" " + text) if text else [] for text in some]
            if len(self) >= REMEMBERED:
                self.clear()
            self.learn(chain.from_iterable(cut))
            for segments in cut:
                yield b"".join(map(self.__getitem__, segments))


class Codes(dict):
    """Ids of each piece as int32 bytes; a character that is no piece has those of its UTF-8 bytes."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__((piece, array("i", [i]).tobytes()) for piece, i in vocabulary.ids.items())
        self.byte_ids = vocabulary.byte_ids

    def __missing__(self, character: str) -> bytes:
        return array("i", [self.byte_ids[b] for b in character.encode()]).tobytes()


def decode(ids: np.ndarray, bounds: np.ndarray, texts: pa.Array) -> list[str]:
    """The text that each range of ids stands for; bytes that form no character become U+FFFD."""
    joined = texts.take(pa.array(ids))
    ends = np.frombuffer(joined.buffers()[1], np.int64)[bounds].tolist()
    data = memoryview(joined.buffers()[2] or b"")
    return [str(data[a:b], "utf-8", "replace")[1:] for a, b in zip(ends, ends[1:])]


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add the columns ``ids``, ``n_ids`` and ``decoded``, the text that the ids give back.

    Ids are those that the SentencePiece library gives; characters without a piece become their
    UTF-8 bytes, as does the space mark itself, so every text comes back unchanged. A null or empty text has no ids and
    decodes to the empty text. Columns of these names are replaced. An empty table stays empty.
    """
    added = {"ids": T.ArrayType(T.IntegerType()), "n_ids": T.LongType(), "decoded": T.StringType()}
    rest = documents.drop(*added)
    renamed = rest if text == "text" else rest.withColumn("text", rest[text])

    key = key_of(vocabulary)  # a worker's later tasks, of any job, go on with the segments it knows

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(key, lambda: Encoder(vocabulary))
        for table in slices(batches):
            parts = list(encoder.encode(x or "" for x in table["text"].to_pylist()))
            bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in parts]))).astype(np.int32)
            ids = np.frombuffer(b"".join(parts), np.int32)
            back = decode(ids, bounds, encoder.texts)
            table = table.append_column("ids", pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids)))
            table = table.append_column("n_ids", pa.array(np.diff(bounds).astype(np.int64)))
            yield from table.append_column("decoded", pa.array(back, pa.string())).to_batches()

    schema = T.StructType([*renamed.schema, *(T.StructField(k, v) for k, v in added.items())])
    return renamed.mapInArrow(encoded, schema)
