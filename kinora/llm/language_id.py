"""Tell the language of texts: first its family, then the language among its relatives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinora.llm.folds import at_random
from kinora.llm.spans import slices, utf8
from kinora.plans.common import store
from kinora.session import work_dir

#: Families of languages by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}

#: Cells that letter triples are hashed into, and texts whose vectors are held at once.
CELLS, TEXTS = 2048, 512
_BYTE = np.arange(256)
LETTERS = ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80)


def triples(table: pa.Table) -> np.ndarray:
    """A unit vector for each text: square roots of the shares of its hashed letter triples.

    Letters are lower-cased and read as bytes; all else is a blank, so triples also mark where
    words begin and end. A text without letters is the zero vector.
    """
    lower = pc.utf8_lower(pc.fill_null(table["text"].combine_chunks(), ""))
    data, bounds = utf8(lower)
    data = np.concatenate(([0x20], np.where(LETTERS[data], data, 0x20), [0x20])).astype(np.uint32)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    seen = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(21)
    middle = data[1:-1] != 0x20
    counts = np.bincount(text[middle] * CELLS + seen[middle], minlength=(len(bounds) - 1) * CELLS).reshape(-1, CELLS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


class Duels:
    """Linear classifiers between each two of several classes; the class with most wins is chosen."""

    def __init__(self, classes: list[str], weights: dict[tuple[str, str], tuple[np.ndarray, float]]):
        self.classes, self.weights = classes, weights

    @classmethod
    def fit(cls, rows: DataFrame, column: str, classes: list[str]) -> Duels:
        weights = {}
        for one, other in combinations(classes, 2):
            pair = rows.where(F.col(column).isin(one, other)).withColumn("label", (F.col(column) == one).cast("double"))
            model = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(pair)
            weights[one, other] = model.coefficients.toArray(), model.intercept
        return cls(classes, weights)

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner's number, and how sure its closest duel was, from 0.5 to 1 unless wins tie."""
        wins, sure = np.zeros((len(x), len(self.classes))), np.ones((len(x), len(self.classes)))
        for (one, other), (weight, intercept) in self.weights.items():
            chance = 1 / (1 + np.exp(-2 * np.clip(x @ weight + intercept, -300, 300)))
            for name, p in ((one, chance), (other, 1 - chance)):
                i = self.classes.index(name)
                wins[:, i] += p + (p > 0.5) * len(self.classes)
                sure[:, i] = np.minimum(sure[:, i], p)
        best = wins.argmax(axis=1)
        return best, sure[np.arange(len(x)), best]


def identify_languages(documents: DataFrame, taught: DataFrame, families: dict[str, tuple[str, ...]] | None = None,
                       rows_each: int = 1500) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``documents``.

    Learns from the texts and ``lang`` values of ``taught``, of which about ``rows_each`` a
    language are used, chosen by a hash of their id. Linear support vector machines first choose
    the family, then, one against one, the language within it. A family's or language's score is
    that of its closest duel; the lower of both counts.

    ``und`` with score 0 is given to texts that are null or hold no letter, and to all if nothing
    was taught. Texts of equal letters get equal answers. Columns of these names are replaced. An
    empty table stays empty.
    """
    family_of = {lang: family for family, langs in (families or FAMILIES).items() for lang in langs}
    usable = taught.where("lang is not null and text is not null and doc_id is not null")
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    groups: dict[str, list[str]] = {}
    for lang in sorted(sizes):
        groups.setdefault(family_of.get(lang, lang), []).append(lang)

    documents = documents.drop("lang_pred", "score")
    schema = T.StructType([*documents.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    if not sizes:
        return documents.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slices(batches, rows=TEXTS):
            values = pa.FixedSizeListArray.from_arrays(pa.array(triples(table).astype(np.float32).ravel()), CELLS)
            yield from table.select(["lang"]).append_column("x", values.cast(pa.list_(pa.float32()))).to_batches()

    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, rows_each / n)))
    sample = usable.where(at_random() < share[F.col("lang")]).select("lang", "text")
    family = F.create_map(*(F.lit(x) for name, langs in groups.items() for lang in langs for x in (lang, name)))
    rows = store(sample.mapInArrow(vectors, "lang string, x array<float>").withColumn("family", family[F.col("lang")]),
                 f"{work_dir(documents.sparkSession, 'language-id')}/sample")
    rows = rows.select("lang", "family", array_to_vector(F.col("x").cast("array<double>")).alias("features")).coalesce(8).persist()
    first = Duels.fit(rows, "family", list(groups))
    within = [Duels.fit(rows, "lang", langs) for langs in groups.values()]
    rows.unpersist()

    def told(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slices(batches, 1 << 21, TEXTS):
            x = triples(table)
            chosen, score = first.choose(x)
            names = np.empty(len(x), object)
            for i, duels in enumerate(within):
                at = np.flatnonzero(chosen == i)
                best, sure = duels.choose(x[at])
                names[at], score[at] = np.array(duels.classes, object)[best], np.minimum(score[at], sure)
            letters = pc.fill_null(pc.match_substring_regex(table["text"], r"\p{L}"), False).to_numpy()
            table = table.append_column("lang_pred", pa.array(np.where(letters, names, "und"), pa.string()))
            yield from table.append_column("score", pa.array(np.where(letters, score, 0.0))).to_batches()

    return documents.mapInArrow(told, schema)
