"""Running answer models over benchmark items in batches and logging their answers.

A model is a loader: called once per Python worker, it returns a function from a pandas
DataFrame of items (task, item_id, question, options) to a sequence of answers. Items
travel to the workers in Arrow batches; the log keeps one row per model, task and item.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinora.functions.workers import once_per_worker
from kinora.operators.evaluation import CHOICE_TASK, OPEN_TASK

ITEM_COLUMNS = ["task", "item_id", "question", "options", "answer"]


def benchmark_items(qa_items: DataFrame, choice_items: DataFrame) -> DataFrame:
    """Both item sets in one frame: open questions have null options."""
    qa = qa_items.select(F.lit(OPEN_TASK).alias("task"), "item_id", "question",
                         F.lit(None).cast("array<string>").alias("options"), "answer")
    ch = choice_items.select(F.lit(CHOICE_TASK).alias("task"), "item_id", "question", "options", "answer")
    return qa.unionByName(ch)


def answer_items(items: DataFrame, model: str, load_model, run_id: str) -> DataFrame:
    """One log row per item with the model's answer, run id and logging time."""
    key = uuid.uuid4().hex
    schema = T.StructType([T.StructField("task", T.StringType()), T.StructField("item_id", T.LongType()),
                           T.StructField("prediction", T.StringType()), T.StructField("answer", T.StringType())])

    def run(batches):
        predict = once_per_worker(key, load_model)
        for pdf in batches:
            answers = list(predict(pdf[["task", "item_id", "question", "options"]]))
            yield pd.DataFrame({"task": pdf["task"], "item_id": pdf["item_id"],
                                "prediction": pd.Series(answers, dtype="object"), "answer": pdf["answer"]})

    out = items.select(*ITEM_COLUMNS).mapInPandas(run, schema)
    return out.select(F.lit(model).alias("model"), "task", "item_id", "prediction", "answer",
                      F.lit(run_id).alias("run_id"), F.current_timestamp().alias("logged_at"))


def run_models(items: DataFrame, models: dict, stamp: str) -> DataFrame:
    """The answer log of every model over every item, run id ``<model>/<stamp>``."""
    logs = [answer_items(items, name, loader, f"{name}/{stamp}") for name, loader in models.items()]
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out
