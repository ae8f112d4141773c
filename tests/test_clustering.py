"""Similarity pairs and greedy leader clustering against sequential models."""

import difflib
import random

import numpy as np
from pyspark.sql import functions as F
from logsieve.operators import clustering as C


def seq_clusters(counts, t=0.5):
    order = sorted(counts, key=lambda x: (-x[1], x[0]))
    absorbed, groups = set(), {}
    for s, _ in order:
        if s in absorbed:
            continue
        groups.setdefault(s, [s])
        for b, _ in order:
            if b != s and b not in absorbed and difflib.SequenceMatcher(None, s, b).ratio() >= t:
                absorbed.add(b)
                groups[s] += groups.pop(b, [b])
    return {k: sorted(v) for k, v in groups.items()}


def spark_clusters(spark, counts, block=3):
    df = spark.createDataFrame(counts, "signature string, n bigint")
    got = C.clusters(C.greedy_leaders(df, "signature", 0.5, block=block), "signature").collect()
    return {r.leader: list(r.members) for r in got}, {r.leader: r.n for r in got}


def test_examples(spark):
    a, b, c = "aaaabbbb", "bbbbcccc", "ccccdddd"
    got, _ = spark_clusters(spark, [(a, 1), (b, 1), (c, 1)])
    assert got == {a: [a, b], c: [c]}
    got, _ = spark_clusters(spark, [(a, 1), (b, 5), (c, 1)])
    assert got == {b: [a, b, c]}
    got, _ = spark_clusters(spark, [("tide", 5), ("diet", 1)])
    assert got == {"diet": ["diet", "tide"]}


def test_random_against_sequential(spark):
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcde") for _ in range(rnd.randint(3, 9))) for _ in range(60)]
    counts = [(w, rnd.randint(1, 4)) for w in sorted(set(words))]
    for block in (1, 4, 64):
        got, ns = spark_clusters(spark, counts, block)
        assert got == seq_clusters(counts)
        assert sum(ns.values()) == sum(n for _, n in counts)
