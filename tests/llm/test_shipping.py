"""Test that task closures and broadcast values deserialize on executors without this package."""

from __future__ import annotations

import pickle
import subprocess
import sys

from pyspark import SparkContext, cloudpickle
from pyspark.sql.classic.dataframe import DataFrame

from starcensus.llm.conversation_repair import repair_conversations, repair_report
from starcensus.llm.lexical_search import search
from starcensus.llm.licenses import scan_licenses
from starcensus.llm.quality_classifier import score_quality, train_classifier
from tests.llm.corpus import make_documents, table

STANDALONE_UNPICKLE_SCRIPT = """
import pickle, sys
from pyspark.core import broadcast
broadcast._from_id = int  # only a real worker can look up a broadcast by its id
sys.modules["starcensus"] = None
for payload in pickle.load(sys.stdin.buffer):
    pickle.loads(payload)
"""


def test_tasks_and_broadcasts_deserialize_without_package(spark, monkeypatch):
    payloads = []
    original_map_in_arrow = DataFrame.mapInArrow
    original_broadcast = SparkContext.broadcast

    def spy_map_in_arrow(df, func, schema):
        payloads.append(cloudpickle.dumps(func))
        return original_map_in_arrow(df, func, schema)

    def spy_broadcast(sc, value):
        payloads.append(pickle.dumps(value))
        return original_broadcast(sc, value)

    monkeypatch.setattr(DataFrame, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(SparkContext, "broadcast", spy_broadcast)
    docs = make_documents(spark, [(1, "some words"), (2, "others")])
    search(docs, table(spark, [(1, "words")], "item_id long, text string"))
    score_quality(
        docs, train_classifier(docs, table(spark, [(1, 1)], "doc_id long, quality int"))
    )
    turns = docs.selectExpr("1 AS conv_id", "doc_id AS turn", "'user' AS role", "text")
    repair_report(repair_conversations(turns))
    scan_licenses(docs)

    assert len(payloads) >= 10
    command = [sys.executable, "-c", STANDALONE_UNPICKLE_SCRIPT]
    subprocess.run(command, input=pickle.dumps(payloads), check=True)
