"""Laws of the approximate answers and the models, checked against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lakeshift.plans import stone, words


def test_quartiles_within_rank_error(spark, sf001):
    got = {r.color: r for r in stone.approx_price_quantiles(spark, sf001).collect()}
    prices = {}
    for r in stone.stones(spark, sf001).where(F.col("price").isNotNull()).select("color", "price").collect():
        prices.setdefault(r.color, []).append(r.price)
    for color, values in prices.items():
        values.sort()
        row = got[color]
        assert row.n == len(values)
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            rank = sum(1 for x in values if x <= v) / len(values)
            assert v in values and abs(rank - q) <= 0.01 + 1.0 / len(values)


def test_distinct_words_close_to_exact(spark, sf001):
    est = {r.user_name: r.distinct_words for r in words.approx_distinct_words(spark, sf001).collect()}
    exact = {r.user_name: r.n for r in words.update_log(spark, sf001).where("user_name IS NOT NULL AND word IS NOT NULL")
             .groupBy("user_name").agg(F.countDistinct("word").alias("n")).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[u] - exact[u]) / exact[u] for u in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.15


def test_top_words_bounds(spark, sf001):
    got = words.approx_top_words(spark, sf001, 20).collect()
    counts = {r.word: r.n for r in words.update_dedup(spark, sf001).where("word IS NOT NULL")
              .groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[19]
    listed = {r.word for r in got}
    assert [r.rank for r in got] == list(range(1, 21))
    assert all(abs(r.est_updates - counts[r.word]) <= 0.001 * total for r in got)
    assert all(w in listed for w, c in counts.items() if c > kth + 0.001 * total)


def test_stratified_sample(spark, sf001):
    a = stone.stratified_stock_sample(spark, sf001, 0.1, seed=11)
    b = stone.stratified_stock_sample(spark, sf001, 0.1, seed=11)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        split = stone.stratified_stock_sample(spark, sf001, 0.1, seed=11)
        assert split.exceptAll(a).count() == a.exceptAll(split).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert a.exceptAll(stone.stones(spark, sf001)).count() == 0
    kept = {r.color: r["count"] for r in a.groupBy("color").count().collect()}
    for r in stone.stones(spark, sf001).groupBy("color").count().collect():
        n = r["count"]
        assert abs(kept.get(r.color, 0) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_sampled_mean_interval(spark, sf001):
    from lakeshift.operators import estimates

    exact = {r.color: (r.n, r.m) for r in stone.stones(spark, sf001).groupBy("color")
             .agg(F.count("price").alias("n"), F.avg("price").alias("m")).collect()}
    for r in stone.approx_mean_price(spark, sf001).collect():
        n, m = exact[r.color]
        assert r.n == n
        if n >= 1000:
            assert abs(r.est_price - m) <= 0.02 * m
        assert r.low - 1e-6 <= m <= r.high + 1e-6
    small = estimates.sampled_mean(stone.stones(spark, sf001), "color", "price", seed=5, precision_rows=800)
    for r in small.collect():
        n, _ = exact[r.color]
        assert r.n == n and r.low - 1e-9 <= r.est_price <= r.high + 1e-9
        if n > 800:
            assert r.high > r.low


def test_price_regression(spark, sf001):
    r = stone.price_regression(spark, sf001).first()
    usable = stone.stones(spark, sf001).dropna().count()
    assert r.n_train + r.n_test == usable and r.r2_log_price >= 0.95


def test_cut_classifier(spark, sf001):
    r = stone.cut_classifier(spark, sf001).first()
    assert r.accuracy >= 0.55 and 0 < r.majority_share <= 1


def test_kmeans_fixed_point(spark, sf001):
    clusters = stone.price_kmeans(spark, sf001).orderBy("cluster").collect()
    points = stone.stones(spark, sf001).where("price IS NOT NULL").select("carat", "price").collect()
    assert sum(c.n for c in clusters) == len(points)
    sc = (sum((p.carat - sum(q.carat for q in points) / len(points)) ** 2 for p in points) / (len(points) - 1)) ** 0.5
    mean_p = sum(q.price for q in points) / len(points)
    sp = (sum((p.price - mean_p) ** 2 for p in points) / (len(points) - 1)) ** 0.5
    sums = [[0.0, 0.0, 0] for _ in clusters]
    for p in points:
        d = [((p.carat - c.center_carat) / sc) ** 2 + ((p.price - c.center_price) / sp) ** 2 for c in clusters]
        best = d.index(min(d))
        sums[best][0] += p.carat
        sums[best][1] += p.price
        sums[best][2] += 1
    for c, (s_c, s_p, k) in zip(clusters, sums):
        assert k == c.n
        assert abs(s_c / k - c.center_carat) <= 1e-6 * abs(c.center_carat)
        assert abs(s_p / k - c.center_price) <= 1e-6 * abs(c.center_price)
