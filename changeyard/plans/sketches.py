"""Approximate answers from mergeable sketches.

All three are single aggregations whose partial state per group is a small,
fixed-size sketch built on the map side, so a feed or day holding a third of
the records costs one sketch per task, never a list of its keys.

* distinct keys: HyperLogLog (``hll_sketch_agg``, lgK 16, about 0.4% relative
  standard error; below a few thousand keys the sketch keeps exact coupons, so
  small counts come out exact);
* heavy hitters: a frequent-items sketch (``approx_top_k``) tracking 10,000
  items, whose count error is far below the 0.5% of a feed's records allowed;
* lag quantiles: ``percentile_approx`` with accuracy 10,000 (rank error at most
  1/10,000 of the records).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.plans.audits import commit_time
from changeyard.plans.sqltext import ALIGNED_KEY_TEXT, VALID_CHANGE_RECORDS
from changeyard.sources import landing as ld

HLL_LG_K = 16
TOP_ITEMS_TRACKED = 10_000
# At most 1 / 0.005 = 200 keys can hold 0.5% of a feed, so the sketch is asked for 200.
TOP_ITEMS = 200
HEAVY_SHARE = 0.01
ALLOWED_SHARE = 0.005
QUANTILE_ACCURACY = 10_000


def _keyed(t: ld.LandingTables) -> DataFrame:
    return ld.valid_change_records(t).select("feed_id", "commit_ts", "landed_at", ld.aligned_key_text().alias("key_text"))


def approx_distinct_keys_per_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct key texts per feed and commit day (first ten characters of the commit time)."""
    t = ld.LandingTables.load(spark, folder)
    recs = _keyed(t).select("feed_id", F.substring("commit_ts", 1, 10).alias("day"), "key_text")
    return recs.groupBy("feed_id", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("key_text", HLL_LG_K)).alias("approx_keys")
    )


# Exact counterparts of the estimates (DuckDB), to check them within their stated error.
EXACT_DISTINCT_KEYS_PER_FEED_SQL = (
    f"SELECT feed_id, left(commit_ts, 10) AS day, count(DISTINCT {ALIGNED_KEY_TEXT}) AS approx_keys "
    f"FROM {VALID_CHANGE_RECORDS} GROUP BY ALL"
)


def approx_heavy_hitter_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys holding at least 1% of a feed's valid records, with approximate counts.

    The sketch's count error is bounded well below 0.25% of the feed, so the
    cut at 0.75% keeps every key of at least 1% and no key under 0.5%.
    """
    t = ld.LandingTables.load(spark, folder)
    cut = (HEAVY_SHARE + ALLOWED_SHARE) / 2
    top = _keyed(t).groupBy("feed_id").agg(
        F.count("*").alias("n"),
        F.call_function("approx_top_k", F.col("key_text"), F.lit(TOP_ITEMS), F.lit(TOP_ITEMS_TRACKED)).alias("top"),
    )
    items = top.select("feed_id", "n", F.explode("top").alias("it"))
    return items.select(
        "feed_id", F.col("it.item").alias("key_text"), F.col("it.count").cast("long").alias("approx_changes"), "n"
    ).filter(F.col("approx_changes") >= F.col("n") * F.lit(cut)).drop("n")


EXACT_HEAVY_HITTER_KEYS_SQL = (
    "SELECT feed_id, key_text, approx_changes FROM (SELECT feed_id, kt AS key_text, count(*) AS approx_changes, "
    f"sum(count(*)) OVER (PARTITION BY feed_id) AS n FROM (SELECT *, {ALIGNED_KEY_TEXT} AS kt FROM {VALID_CHANGE_RECORDS}) "
    "GROUP BY 1, 2) WHERE approx_changes >= 0.01 * n"
)


def approx_landing_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per change feed: p50, p90 and p99 of landing time minus commit time, in seconds."""
    t = ld.LandingTables.load(spark, folder)
    ts = commit_time(F.col("commit_ts"))
    lag = ((F.unix_micros("landed_at") - F.unix_micros(ts)) / F.lit(1_000_000.0)).alias("lag")
    recs = _keyed(t).select("feed_id", lag).filter(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return recs.groupBy("feed_id").agg(q.alias("q")).select(
        "feed_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
