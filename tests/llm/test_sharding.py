"""The uniform shuffle into shards: exact sizes, the law of its draws, and odd rows."""

from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsieve.llm import sharding


def test_draws_follow_the_hypergeometric_law(spark):
    pool, marked, drawn, n = 40, 13, 17, 60_000
    k = sharding.hypergeometric(F.lit(pool), F.lit(marked), F.lit(drawn), (F.col("id") + 0.5) / n)
    got = {r.k: r["count"] for r in spark.range(n).select(k.alias("k")).groupBy("k").count().collect()}
    for k in range(marked + 1):
        assert got.get(k, 0) == pytest.approx(n * comb(marked, k) * comb(pool - marked, drawn - k) / comb(pool, drawn), abs=1.01)


def test_matrix_adds_up_in_both_directions(spark):
    blocks = spark.range(37).select(F.col("id").alias("block"), (F.col("id") % 5 * 100).alias("n"))
    rows = sharding.communication_matrix(blocks, [3000, 0, 4099, 1]).collect()
    assert {r.block: sum(r.counts) for r in rows} == {b: b % 5 * 100 for b in range(37)}
    assert [sum(r.counts[s] for r in rows) for s in range(4)] == [3000, 0, 4099, 1]
    assert all(n >= 0 for r in rows for n in r.counts)


@pytest.mark.parametrize("n, bits", [(0, 16), (3, 16), (1000, 4)])
def test_every_row_gets_a_slot_of_its_own(spark, n, bits):
    # Repeated, null and clashing values, over several partitions.
    rows = spark.range(n).repartition(3).select(F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("doc_id"), F.lit("x").alias("shard"),
                                                F.lit(None).cast("string").alias("row"), F.col("id").alias("at"))
    got = sharding.shuffle_into_shards(rows, 16, block_bits=bits).collect()
    assert sorted(r["at"] for r in got) == list(range(n))
    for s in range(16):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(n // 16 + (s < n % 16)))
    assert all(r.doc_id == (r["at"] % 7 if r["at"] % 3 else None) for r in got)


def test_places_tell_nothing_of_the_old_order(spark):
    got = sorted(sharding.shuffle_into_shards(spark.range(4000).coalesce(1), 2, block_bits=6).collect())
    together = sum(a.shard == b.shard for a, b in zip(got[::2], got[1::2]))
    assert abs(together - 1000) < 110       # five standard deviations
    for s in (0, 1):
        own = [(r.id, r.slot) for r in got if r.shard == s]
        assert abs(np.corrcoef(np.array(own).T)[0, 1]) < 0.11
        assert len({r.slot - b.slot for r, b in zip(got, got[1:])}) > 1000


def test_written_shards_keep_the_order_of_slots(spark, tmp_path):
    rows = spark.createDataFrame([(i, "é" * i) for i in range(50)], "id long, text string")
    sharding.write_shards(rows, str(tmp_path / "out"), shards=3)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((r.id, r.text) for r in back.collect()) == [(i, "é" * i) for i in range(50)]
    for folder in (tmp_path / "out").glob("shard=*"):
        slots = [r.slot for f in sorted(folder.glob("*.parquet")) for r in spark.read.parquet(str(f)).collect()]
        assert slots == sorted(slots)
