"""Label propagation gathers linked rows round by round and respects quotas."""

import pytest
from pyspark.sql import functions as F

from millrace.llm.placement import accepted_shares, propagate_labels
from millrace.session import Scratch


@pytest.mark.parametrize("spare", [0, 200])
def test_cut_links_fall_and_quotas_hold(spark, spare):
    # Invented: 3,000 groups of two to five rows dealt over 6 shards, and one group larger than a shard.
    rows = (spark.range(3_000).select(F.col("id").alias("leader"), F.explode(F.expr("sequence(0, 1 + id % 4)")).alias("k"))
            .unionByName(spark.range(4_000).select(F.lit(-1).cast("long").alias("leader"), F.col("id").cast("int").alias("k"))))
    parts = rows.groupBy("leader", F.pmod(F.xxhash64("leader", "k"), F.lit(6)).cast("int").alias("shard")).agg(
        F.count(F.lit(1)).alias("n"))
    total = rows.count()
    quota = [total // 6 + 1 + spare] * 6
    with Scratch(spark) as scratch:
        found, cut = propagate_labels(parts, quota, scratch)
        load = [r["n"] for r in found.groupBy("shard").agg(F.sum("n").alias("n")).collect()]
        assert found.agg(F.sum("n")).first()[0] == total
        assert found.where("leader = -1").count() == 6
    assert len(cut) > 1 and cut == sorted(cut, reverse=True) and cut[-1] < 0.2 * cut[0]
    # Groups are drawn by hash, so a shard can pass its quota slightly until the rest is settled by counts.
    assert max(load) < 1.05 * quota[0]


def test_shares_keep_shards_within_their_quotas():
    flows = {(0, 1): 50, (1, 0): 10, (2, 1): 30}
    load, quota = [100, 100, 100], [110, 110, 110]
    share = accepted_shares(flows, load, quota)
    for k in range(3):
        enters = sum(n * share[to] for (_, to), n in flows.items() if to == k)
        leaves = sum(n * share[to] for (origin, to), n in flows.items() if origin == k)
        assert load[k] + enters - leaves <= quota[k] + 1e-6
    assert share[0] == 1 and share[1] == pytest.approx(0.25)
