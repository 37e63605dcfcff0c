"""How hard items are and how able models, from which models answered what (a Rasch model)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.operators.evaluation import current_hits
from kinora.plans.common import store


def difficulties(abilities: np.ndarray, answered: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The difficulty d of each item that fits best: right answers = sum of chances - d.

    ``answered`` has a row for each item and a column for each model. Newton steps are bounded by 1,
    and the slope is never flatter than 1, so they close in from any start.
    """
    d = np.zeros(len(answered))
    for _ in range(200):
        chance = answered / (1 + np.exp(np.clip(d[:, None] - abilities, -500, 500)))
        gap = right - chance.sum(axis=1) + d
        step = gap / (1 + (chance * (1 - chance)).sum(axis=1))
        d -= np.clip(step, -1, 1)
        if np.abs(step).max(initial=0) < 1e-13:
            break
    return d


def _answers(table: pa.Table | pa.RecordBatch, models: int) -> np.ndarray:
    lists = table["answered"]
    out = np.zeros((table.num_rows, models))
    out[np.repeat(np.arange(table.num_rows), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()] = 1
    return out


def fit_abilities(patterns: DataFrame, right: np.ndarray) -> np.ndarray:
    """Abilities that fit best, by Newton's method with the difficulties solved for at each step.

    ``patterns`` has (answered, n_right, items): how many items were answered by the same models and
    as often right, which is all that counts about an item. ``right`` is each model's number of hits.
    Each task adds up its patterns' part of the gradient and of the second derivatives, a matrix of
    models by models.
    """
    models = len(right)
    abilities = np.zeros(models)
    for _ in range(100):
        def part(batches: Iterable[pa.RecordBatch], a: np.ndarray = abilities) -> Iterator[pa.RecordBatch]:
            total = np.zeros((models + 1, models))
            for batch in batches:
                for start in range(0, batch.num_rows, 1024):
                    rows = batch.slice(start, 1024)
                    answered, items = _answers(rows, models), rows["items"].to_numpy()
                    d = difficulties(a, answered, rows["n_right"].to_numpy())
                    chance = answered / (1 + np.exp(np.clip(d[:, None] - a, -500, 500)))
                    weight = chance * (1 - chance)
                    total[0] += items @ chance
                    total[1:] += np.diag(items @ weight) - (weight * (items / (1 + weight.sum(axis=1)))[:, None]).T @ weight
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "x": total.ravel()})

        sums = patterns.mapInArrow(part, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).toPandas()
        total = np.zeros((models + 1) * models)
        total[sums["at"].to_numpy(np.int64)] = sums["x"]
        total = total.reshape(models + 1, models)
        step = np.linalg.solve(np.eye(models) + total[1:], total[0] - right + abilities)
        abilities = abilities - step * min(1, 2 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < 1e-11:
            break
    return abilities


def question_difficulty(predictions: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(task, item_id, n_models, n_right, difficulty) of each answered item, and (task, model, ability).

    The chance of a hit is 1 / (1 + exp(difficulty - ability)). Both are drawn towards 0 by half their
    square, so items that all or no models got right have a finite difficulty. Each task is fitted by itself.
    """
    spark = predictions.sparkSession
    hits = store(current_hits(predictions), f"{folder}/hits")
    totals = hits.groupBy("task", "model").agg(F.sum("hit").alias("right")).orderBy("task", "model").collect()
    models: dict[str, list] = {}
    for row in totals:
        models.setdefault(row["task"], []).append(row)
    numbers = spark.createDataFrame([(task, row["model"], i) for task, rows in models.items() for i, row in enumerate(rows)],
                                    "task string, model string, number int")
    items = hits.join(F.broadcast(numbers), ["task", "model"]).groupBy("task", "item_id").agg(
        F.array_sort(F.collect_list("number")).alias("answered"), F.sum("hit").alias("n_right"))
    items = store(items, f"{folder}/items")
    patterns = store(items.groupBy("task", "answered", "n_right").agg(F.count(F.lit(1)).alias("items")), f"{folder}/patterns")
    fitted = {task: fit_abilities(patterns.where(F.col("task") == task), np.array([row["right"] for row in rows], float))
              for task, rows in models.items()}

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in set(batch["task"].to_pylist()):
                rows = pa.Table.from_batches([batch]).filter(pa.compute.equal(batch["task"], task)).combine_chunks()
                for part in rows.to_batches(max_chunksize=1024):
                    d = difficulties(fitted[task], _answers(part, len(fitted[task])), part["n_right"].to_numpy())
                    yield pa.RecordBatch.from_pydict({
                        "task": part["task"], "item_id": part["item_id"], "n_models": np.diff(part["answered"].offsets.to_numpy()).astype(np.int64),
                        "n_right": part["n_right"], "difficulty": np.round(d, 9)})

    abilities = [(task, row["model"], float(a)) for task, rows in models.items() for row, a in zip(rows, fitted[task], strict=True)]
    return (items.mapInArrow(solve, "task string, item_id bigint, n_models bigint, n_right bigint, difficulty double"),
            spark.createDataFrame(abilities, "task string, model string, ability double"))
