"""Find phrases whose words keep company: sets of occurrences that grow by a word at a time.

A relation holds the occurrences of all frequent phrases of one length, sorted by place: the block
of the corpus, the piece of text and the position in it. Phrases one word longer come from a merge
join of the relation with itself at neighbouring positions. Their counts are added up over all
blocks, and only occurrences of frequent ones go on to the next length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from kinora.llm import blocks
from kinora.llm.spans import LOWER, mix, slices, utf8, word_hashes, word_spans
from kinora.plans.common import store
from kinora.session import work_dir

#: Bytes that end a piece of text, and those that separate words within one.
ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
WORDS = ~ENDS & ~np.isin(np.arange(256), [0x20, 0x09])
#: Words in the longest phrases.
LONGEST = 3
#: Bytes of text for each bucket in which phrases are counted.
BUCKET = 1 << 21

OCCURRENCES = "lang string, words array<string>, word array<int>, pieces array<int>"
ASKED = f"{blocks.ASKED}, n array<int>"
COUNTED = "block long, keys array<bigint>, n array<bigint>, first array<boolean>"
PHRASES = {"lang": pa.string(), "phrase": pa.string(), "length": pa.int32(), **dict.fromkeys(("a", "l", "r", "l2", "r2"), pa.int64())}


@dataclass(frozen=True)
class Relation:
    """Occurrences in ascending order of ``places``: the key of each phrase, its count in the
    corpus, and whether this block is the first that holds it."""

    places: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    first: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Which occurrences have another one right behind them, and which are these others."""
        at = np.searchsorted(self.places, self.places + 1)
        one = np.flatnonzero(np.append(self.places, -1)[at] == self.places + 1)
        return one, at[one]

    def extended(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and keys of all phrases one word longer whose two parts are frequent."""
        one, other = self.pairs()
        return self.places[one], mix(self.keys[one] * np.uint64(3) + self.keys[other])


def frequent(places: np.ndarray, keys: np.ndarray, answers: pa.Table) -> Relation:
    """The occurrences whose phrase is among the answers."""
    known = blocks.flat(answers)
    order = np.argsort(known)
    known = np.append(known[order], np.uint64(0))
    at = np.searchsorted(known[:-1], keys)
    kept = (at < len(order)) & (known[at] == keys)
    places, keys, at = places[kept], keys[kept], order[at[kept]]
    return Relation(places, keys, blocks.flat(answers, "n")[at], blocks.flat(answers, "first")[at])


def occurrences(batches: Iterable[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """The words of each language in a block: distinct words, their sequence, and the words in each piece."""
    for table in slices(batches, block_bytes):
        for lang in pc.unique(table["lang"]):
            data, bounds = utf8(table.filter(pc.equal(table["lang"], lang))["text"])
            data = LOWER[data]
            starts, ends, texts = word_spans(data, bounds, WORDS)
            _, example, word = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
            names = [data[a:b].tobytes().decode() for a, b in zip(starts[example], ends[example], strict=True)]
            piece = np.searchsorted(np.flatnonzero(ENDS[data]), starts) + np.repeat(np.arange(len(texts) - 1), np.diff(texts))
            pieces = np.unique(piece, return_counts=True)[1]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang.as_py()]), "words": pa.array([names], pa.list_(pa.string())),
                "word": pa.array([word.astype(np.int32)]), "pieces": pa.array([pieces.astype(np.int32)])})


def words_of(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places and keys of all words of a stored block. Between two pieces, one place is free."""
    data, bounds = utf8(pa.concat_arrays([block["lang"].combine_chunks(), block["words"].combine_chunks().flatten()]))
    hashes = word_hashes(data, bounds[:-1], bounds[1:])
    keys = mix(hashes[0] + hashes[1:])[blocks.flat(block, "word")]
    pieces = blocks.flat(block, "pieces")
    return np.arange(len(keys)) + np.repeat(np.arange(len(pieces)), pieces), keys


def add_up(asked: pa.Table, least: int) -> pa.Table:
    """Answer each block with those of its phrases that occur ``least`` times or more in all blocks."""
    asked = asked.sort_by("block")
    keys, place = np.unique(blocks.flat(asked), return_inverse=True)
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, place, blocks.flat(asked, "n"))
    chosen = counts[place] >= least
    out = blocks.answer(asked, chosen)
    bounds = pa.array(np.concatenate(([0], np.cumsum(pc.list_value_length(out["keys"]).to_numpy()))), pa.int32())
    for name, values in (("n", counts[place]), ("first", ~blocks.holders(asked)[0])):
        out = out.append_column(name, pa.ListArray.from_arrays(bounds, pa.array(values[chosen])))
    return out


def frequent_phrases(documents: DataFrame, least: int = 10, block_bytes: int = 1 << 23) -> tuple[DataFrame, DataFrame]:
    """All phrases of two and three words that occur ``least`` times in a language, and each language's words.

    Columns of the first: lang, phrase, length, its count ``a``, the counts ``l`` and ``r`` of what
    is before and behind the cut after the first word, and ``l2`` and ``r2`` for the cut after the
    second one. The second has lang and ``n``, the number of its words. Occurrences are kept in blocks of
    about ``block_bytes`` of text; a longer text is a block of its own.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "collocations")
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    # Many small blocks would each send a few phrases to every bucket.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts, buckets = texts.coalesce(1 + size // block_bytes), 1 + size // BUCKET
    words = texts.mapInArrow(lambda batches: occurrences(batches, block_bytes), OCCURRENCES).withColumn("block", F.monotonically_increasing_id())
    # Writers and readers hold a row group in memory: here one block, not all those of a task.
    words.write.option("parquet.block.row.count.limit", 1).parquet(f"{folder}/words")
    stored = spark.read.parquet(f"{folder}/words")

    def ask(block: pa.Table, keys: np.ndarray) -> pa.Table:
        keys, n = np.unique(keys, return_counts=True)
        return blocks.asked(blocks.block_of(block), keys, buckets, n=n.astype(np.int32))

    def ask_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = pa.Table.from_batches([batch.slice(i, 1)])
                yield from ask(block, words_of(block)[1]).to_batches()

    def relations(block: pa.Table, answers: pa.Table, longest: int) -> list[Relation]:
        """The relations of all lengths up to ``longest``, each from the one before."""
        (places, keys), out = words_of(block), []
        for length in range(1, longest + 1):
            out.append(frequent(places, keys, answers.filter(pc.equal(answers["length"], length))))
            places, keys = out[-1].extended()
        return out

    def ask_longer(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda block, answers: ask(block, relations(block, answers, length - 1)[-1].extended()[1])

    def counted(asked: DataFrame, length: int) -> DataFrame:
        known = asked.groupBy("bucket").applyInArrow(lambda table: add_up(table, least), COUNTED)
        return store(known.withColumn("length", F.lit(length)), f"{folder}/frequent-{length}")

    def name(block: pa.Table, answers: pa.Table) -> pa.Table:
        """Spell out the phrases that this block is the first to hold."""
        known, (places, _) = relations(block, answers, LONGEST), words_of(block)
        spelled, word = block["words"].combine_chunks().flatten(), blocks.flat(block, "word")
        count = lambda relation, at: relation.counts[np.searchsorted(relation.places, at)]
        out = []
        for length, (shorter, found) in enumerate(zip(known, known[1:]), 2):
            _, example = np.unique(found.keys, return_index=True)
            example = example[found.first[example]]
            start = found.places[example]
            at, none = np.searchsorted(places, start), pa.nulls(len(start), pa.int64())
            columns = [pa.array([block["lang"][0].as_py()] * len(start), pa.string()),
                       pc.binary_join_element_wise(*(spelled.take(pa.array(word[at + i])) for i in range(length)), " "),
                       pa.array(np.full(len(start), length, np.int32)), found.counts[example],
                       count(known[0], start), count(shorter, start + 1),
                       none if length == 2 else count(shorter, start), none if length == 2 else count(known[0], start + 2)]
            out.append(pa.table(columns, list(PHRASES)))
        return pa.concat_tables(out)

    by_block = stored.groupBy("block")
    known = counted(stored.mapInArrow(ask_words, ASKED), 1)
    for length in range(2, LONGEST + 1):
        longer = by_block.cogroup(known.groupBy("block")).applyInArrow(ask_longer(length), ASKED)
        known = known.unionByName(counted(longer, length))
    schema = T.StructType([T.StructField(k, from_arrow_type(v)) for k, v in PHRASES.items()])
    phrases = store(by_block.cogroup(known.groupBy("block")).applyInArrow(name, schema), f"{folder}/phrases")
    return phrases, stored.groupBy("lang").agg(F.sum(F.size("word")).alias("n"))


def best_phrases(phrases: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """Score what ``frequent_phrases`` returns and keep each language's ``most`` best."""
    # Counts are below 10^16, so these products stay exact.
    exact = phrases.select("*", *(F.col(c).cast("decimal(16,0)").alias(f"_{c}") for c in ("a", "l", "r", "l2", "r2")))
    cut = "cast(1000000 * (_a * _a) as decimal(38,0)) div cast({} * {} as decimal(38,0))"
    scored = exact.withColumns({"score": F.expr(cut.format("_l", "_r")), "other": F.expr(cut.format("_l2", "_r2"))})
    second = F.coalesce(F.col("other") < F.col("score"), F.lit(False))
    scored = scored.select("lang", "phrase", "length", "a", *(F.when(second, F.col(b)).otherwise(F.col(a)).alias(a)
                                                              for a, b in (("l", "l2"), ("r", "r2"), ("score", "other"))))
    words = F.split("phrase", " ")
    parts = F.explode(F.array(*(F.array_join(F.slice(words, i, 2), " ") for i in (1, 2)))).alias("phrase")
    longer = scored.where("length = 3").select("lang", parts, "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer.withColumn("length", F.lit(2)), ["lang", "phrase", "length"], "left").where("longer is null or 100 * longer < 50 * a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return top.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(documents: DataFrame, most: int = 2000, least: int = 10) -> DataFrame:
    """The phrases of each language whose words occur together most often for how often they occur.

    Texts are lower-cased (A to Z) and cut into pieces at ``. , ; : ! ?`` and line breaks, and pieces
    into words at blanks and tabs. Cutting a phrase in two, whose parts occur l and r times, gives
    1,000,000 a^2 / (l r), rounded down, where a counts the phrase; its lowest cut is its ``score``.
    A pair of words goes if half its occurrences or more lie in one frequent phrase of three.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score of the
    ``most`` best ones. Equal scores are ordered by a, then by the phrase. A null text has no words; a
    null language counts as ``und``. An empty table gives an empty result. Phrases are counted by
    64-bit hashes, so two of them could be taken for one with a chance of their number squared over 2**65.
    """
    return best_phrases(*frequent_phrases(documents, least), most)
