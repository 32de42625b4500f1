"""URL rules and vector codes against plain Python."""

import hashlib
import os
import random
import re

import numpy as np

from tallyspark.llm import queries, url_rules, vector_codes


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if host and ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_urls_get_the_longest_rule(spark):
    rng = random.Random(2)
    hosts = ["a.com", "b.a.com", "c.b.a.com", "com", "aa.com", "net", "x.net", "É.net"]
    paths = ["", "/", "/en", "/en/", "/english/x", "/de/1", "/en/a/b"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts[:6] for p in rng.sample(paths, 3)]
    rules += [(f"site{i}.org", f"/{i}/", "block") for i in range(3000)]
    urls = [f"{s}://{h}{p}{end}" for s in ("http", "HTTPS") for h in [*hosts, "A.Com", "site7.org", "www.site8.org", "", ".net"] for p in [*paths, "/7/", "/8/9"]
            for end in ("", "?q=://", "#/en/")]
    urls += [None, "", "no scheme/en/", "x://", "x://net", "http://a.com/en/\nnext", "." * 3000, "x://" + "." * 3000 + "net/en/"]
    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, host string")
    listed = spark.createDataFrame(rules + [(None, "/", "block"), ("com", "/", None)], "host string, path string, verdict string")
    got = [(r["url"], *r["judged"]) for r in url_rules.judge_urls(pages, listed).collect()]
    assert sorted(got, key=repr) == sorted([(u, *plain_verdict(u, rules)) for u in urls], key=repr)
    none = url_rules.judge_urls(pages, listed.limit(0)).collect()
    assert len(none) == len(urls) and {r["judged"]["verdict"] for r in none} == {"allow"}
    assert url_rules.judge_urls(pages.limit(0), listed).count() == 0


def test_filter_keeps_listed_keys_and_few_others(spark):
    rules = spark.range(20_000).selectExpr("concat('site', id, '.org/') as key")
    keys = spark.range(100_000).selectExpr("concat('site', id, '.org/') as key", "id")
    passed = url_rules.maybe_listed(keys, rules)
    assert passed.where("id < 20000").count() == 20_000
    assert passed.count() < 21_000


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Lloyd's rounds with every distance computed every time."""
    kept = sorted((i, e, label) for i, e, label in rows if e and all(x is not None and np.isfinite(x) for x in e))
    v = np.floor(np.array([e for _, e, _ in kept], np.float64) * 4096).astype(np.int64).reshape(len(kept), parts, -1)
    books = v[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        d = ((v[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes, error = d.argmin(axis=2), d.min(axis=2).sum(axis=1)
        for p in range(parts if turn < rounds else 0):
            for k in range(books.shape[1]):
                mine = v[codes[:, p] == k, p]
                if len(mine):
                    books[p, k] = mine.sum(axis=0) // len(mine)
    labels = {}
    for (_, _, label), e in zip(kept, error.tolist()):
        labels[label] = labels.get(label, 0) + e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return [(i, bytes(c.tolist()).hex(), e, labels[label], digest) for (i, _, label), c, e in zip(kept, codes, error.tolist())]


def test_vector_codes_equal_plain_rounds(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
        assert sorted(tuple(r) for r in queries.compressed_vectors(spark, root).collect()) == plain_codes(rows)


def test_unusable_vectors_and_small_tables(spark):
    schema = "vec_id bigint, embedding array<float>, label int, codes string"
    good = [(i, [float(i % 3)] * 8, None, "kept") for i in range(5)]
    bad = [(9, None, 1, ""), (10, [], 1, ""), (11, [1.0] * 7 + [None], 1, ""), (12, [float("nan")] * 8, 1, ""), (13, [float("-inf")] * 8, 1, ""), (14, [1.0], 1, "")]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(good + bad, schema))
    got = {r["vec_id"]: (bytes(r["codes"]).hex(), r["error"]) for r in codes.collect()}
    assert got == {i: (f"{i % 3:02x}" * 8, 0) for i in range(5)} and books.shape == (8, 5, 1)
    assert vector_codes.compress_vectors(spark.createDataFrame(bad[:2], schema))[0].count() == 0


def test_fixed_parts_meet_only_moved_entries():
    rng = np.random.default_rng(1)
    part, entries = rng.integers(-3, 4, (500, 2)), rng.integers(-3, 4, (16, 2))
    codes, distances = np.zeros(500, np.int64), np.zeros(500, np.int64)
    assert vector_codes.reassign(part, codes, distances, entries, np.ones(16, bool)) == 500 * 16
    moved = np.zeros(16, bool)
    moved[[3, 8]] = True
    entries[moved] = rng.integers(-3, 4, (2, 2))
    assert vector_codes.reassign(part, codes, distances, entries, moved) < 500 * 6
    every = ((part[:, None] - entries) ** 2).sum(axis=2)
    assert (codes == every.argmin(axis=1)).all() and (distances == every.min(axis=1)).all()
