"""Slots, their shards and positions on records made up for the tests."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from slotwise.llm import sharding
from slotwise.llm.queries import balanced_shards
from slotwise.session import new_work_folder


def records(spark, n: int):
    """Sizes from 1 to some thousand bytes, a few very large; ids and sizes with nulls and copies."""
    size = F.when(F.col("id") % 500 == 7, 20_000).otherwise(1 + F.col("id") % 97 * (F.col("id") % 31))
    made = spark.range(n).select(
        F.when(F.col("id") % 11 != 3, F.col("id")).alias("key"), F.col("id").alias("content"), size.alias("size"), F.lit(1).alias("slot"), F.lit("x").alias("shard"))
    return made.withColumn("home", sharding.slot_of("key", "content")).repartition(5)


def shard_sizes(rows, slot_map, loads) -> dict[int, int]:
    out = defaultdict(int)
    for row in slot_map.join(loads, "slot").collect():
        out[row["shard"]] += row["bytes"]
    return out


def test_shards_stay_near_the_mean_and_few_bytes_move(spark):
    rows = records(spark, 20_000).cache()
    loads = sharding.slot_loads(rows, "home", "size").cache()
    assert loads.agg(F.sum("rows")).first()[0] == 20_000
    total = rows.agg(F.sum("size")).first()[0]
    stored = sharding.SlotMap(spark, new_work_folder(spark, "slot-map"))
    before = {}
    for version, shards in enumerate([6, 6, 7, 5]):
        assert (stored.create(shards) if version == 0 else stored.rebalance(loads, shards)) == version
        now = {r["slot"]: r["shard"] for r in stored.read().collect()}
        assert sorted(now) == list(range(sharding.SLOTS))
        if version:
            sizes = shard_sizes(rows, stored.read(), loads)
            assert set(sizes) == set(range(shards)) and max(sizes.values()) - min(sizes.values()) < total / shards * 0.01
            bytes_of = {r["slot"]: r["bytes"] for r in loads.collect()}
            moved = sum(bytes_of.get(slot, 0) for slot in now if now[slot] != before[slot])
            assert moved < total * {1: 0.1, 2: 0.2, 3: 0.35}[version]
        before = now


def test_positions_have_no_gaps(spark):
    rows = records(spark, 3_000).unionByName(records(spark, 100))
    loads = sharding.slot_loads(rows, "home", "size")
    stored = sharding.SlotMap(spark, new_work_folder(spark, "slot-map"))
    stored.create(4)
    placed = sharding.place_records(rows, stored.read(), loads, "home", ["key", "content"])
    assert placed.columns == [*rows.columns, "place"]
    positions = defaultdict(list)
    for row in placed.collect():
        positions[row["place"]["shard"]].append(row["place"]["position"])
    assert sum(map(len, positions.values())) == 3_100
    assert all(sorted(x) == list(range(len(x))) for x in positions.values())


def test_no_records(spark):
    rows = records(spark, 0)
    loads = sharding.slot_loads(rows, "home", "size")
    stored = sharding.SlotMap(spark, new_work_folder(spark, "slot-map"), slots=50)
    stored.create(3)
    stored.rebalance(loads, 4)
    assert stored.read().count() == 50
    assert sharding.place_records(rows, stored.read(), loads, "home", ["key"]).collect() == []


def test_documents_in_shards(spark, small, odd):
    import zlib

    for folder in (small, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        texts = sorted((-1 if r["doc_id"] is None else r["doc_id"], len((r["text"] or "").encode()) + 8, zlib.crc32((r["text"] or "").encode())) for r in docs)
        found = balanced_shards(spark, folder).collect()
        assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["size"], r["text_crc32"]) for r in found) == texts
        shards = defaultdict(list)
        for row in found:
            shards[row["shard"]].append(row)
        assert sorted(shards) == list(range(24))
        assert all(sorted(r["slot"] for r in rows) == list(range(len(rows))) for rows in shards.values())
        sizes = [sum(r["size"] for r in rows) for rows in shards.values()]
        assert max(sizes) - min(sizes) < 0.01 * sum(sizes) / 24 or max(sizes) == max(t[1] for t in texts)
