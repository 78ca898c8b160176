"""Vector searches against all pairs, with odd rows. All vectors are made up for the tests."""

import numpy as np

from merchantlake.llm import adaptive_scan, blocked_search, kd_search

SCHEMA = "vec_id long, embedding array<float>"
ODD = [(9001, None), (9002, []), (9003, [float("nan")] * 8), (9004, [None] + [1.0] * 7), (None, [1.0] * 8)]


def made_up(count):
    vectors = np.random.default_rng(2).normal(size=(count, 8)).astype(np.float32)
    vectors[10:40] = vectors[10]
    return vectors


def expected(vectors, query, k):
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query]
    return [(i, scores[i]) for i in order[:k]]


def test_exact_search_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(blocked_search, "SHARD_ROWS", 300)
    vectors = made_up(1200)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + ODD, SCHEMA)
    found = kd_search.exact_neighbours(rows, rows.where("vec_id % 100 = 0 OR vec_id = 12"), 10).collect()
    whole = np.floor(1024 * vectors.astype(np.float64))
    for query in {r["query_id"] for r in found}:
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [(r["vec_id"], r["score"]) for r in own] == expected(whole, query, 10)
    assert len(found) == 130


def test_approximate_search_finds_nine_in_ten(spark):
    vectors = made_up(1500)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + ODD + [(9005, [0.0] * 8)], SCHEMA)
    found = adaptive_scan.approximate_neighbours(rows, rows.where("vec_id % 50 = 0"), 20).collect()
    hits = sum(r["vec_id"] in dict(expected(vectors.astype(np.float64), r["query_id"], 20)) for r in found)
    assert len(found) == 600 and hits >= 540
    assert adaptive_scan.approximate_neighbours(rows.limit(0), rows.limit(0)).count() == 0
    assert kd_search.exact_neighbours(rows.limit(0), rows.limit(0)).count() == 0


def test_repeated_rows_take_one_place(spark, monkeypatch):
    monkeypatch.setattr(blocked_search, "SHARD_ROWS", 300)
    vectors = made_up(600)
    once = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], SCHEMA)
    thrice = once.unionAll(once).unionAll(once.where("vec_id < 50"))
    for search in (kd_search.exact_neighbours, adaptive_scan.approximate_neighbours):
        found, plain = (sorted(search(rows, rows.where("vec_id % 100 = 0"), 10).select("query_id", "rank", "vec_id").collect())
                        for rows in (thrice, once))
        assert len(plain) == 60
        if search is kd_search.exact_neighbours:
            assert found == plain
        assert len(found) == len({(r["query_id"], r["vec_id"]) for r in found}) == 60


def test_several_vectors_of_one_id_count_with_their_best_score(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [3.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 2.0]),
                                  (4, [1.0, 0.0])], SCHEMA)
    found = kd_search.exact_neighbours(rows, rows.where("vec_id = 1"), 2).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(2, 3 << 20), (3, 2 << 20)]


def test_queries_whose_lists_hold_too_few_rows_look_into_all(spark, monkeypatch):
    monkeypatch.setattr(adaptive_scan, "TARGET_RECALL", 0.1)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(made_up(900))], SCHEMA)
    found = adaptive_scan.approximate_neighbours(rows, rows.where("vec_id % 30 = 0"), 20).collect()
    assert sorted((r["query_id"], r["rank"]) for r in found) == [(q, n) for q in range(0, 900, 30) for n in range(1, 21)]


def test_equal_vectors_rank_by_id_whatever_lies_around_them(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 33)).astype(np.float32)
    same = np.arange(1, 3000, 5)
    vectors[same] = vectors[1]
    vectors[::100] = vectors[1] + vectors[::100] / 10
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], SCHEMA)
    found = adaptive_scan.approximate_neighbours(rows, rows.where("vec_id % 100 = 0"), 20).collect()
    for query in range(0, 3000, 100):
        ids = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])]
        of_same = [i for i in ids if i in set(same)]
        assert of_same == same[:len(of_same)].tolist()
