"""Many equally hot keys: each of them is split, and none loses its value."""

from keyflow.operators.asof import asof_join
from keyflow.operators.skew import SplitPolicy, hot_key_ranges


def test_equally_hot_keys_keep_their_value(spark):
    changes = spark.createDataFrame([(f"k{k}", f"r{k}", k) for k in range(40)], "key string, region string, seq long")
    events = spark.createDataFrame([(f"k{k}", 100 + 40 * i + k) for k in range(40) for i in range(12)], "key string, seq long")
    policy = SplitPolicy(rows_per_split=5)
    assert hot_key_ranges(events, ["key"], "seq", policy).count() == 40
    found = asof_join(events, changes, ["key"], "seq", ["region"], policy=policy).collect()
    assert len(found) == 480 and all(r.region == "r" + r.key[1:] for r in found)


def test_small_groups_of_users_are_counted_closely(spark):
    from keyflow.plans.enrich import approx_users

    flagged = spark.range(20_000).selectExpr("concat('u', id) user_key", "concat('r', id % 2000) region", "cast(null as string) violation")
    assert all(abs(r.approx_users - 10) <= 0.5 for r in approx_users(flagged).collect())
