"""Phrase mining against plain counting on made-up texts."""

import collections
import os
import random
import re

import pytest

from tallyspark.llm import phrases, queries

DOCS = "doc_id bigint, text string, lang string, n bigint"


def plain_collocations(docs, least, inside, top):
    """The same rules, one phrase at a time."""
    total, counts = collections.Counter(), collections.defaultdict(collections.Counter)
    for _, text, lang, _ in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in chosen.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= inside * f[p[i:j]]}
        rows = []
        for p, a in chosen.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "naïve", "漢字", "x", "\x1c", "long-word", "a'b"]
    weights = [30, 5, 20, 6, 6, 3, 2, 9, 1, 2, 1]
    parts = [" ".join(rng.choices(words, weights, k=rng.randint(0, 30))) for _ in range(300)]
    rows = [(i, rng.choice([". ", "\n", ",", " \t ", "!?"]).join(rng.sample(parts, 3)), rng.choice(["en", "en", "de", None]), i) for i in range(200)]
    odd = [None, "", "   ", "...", "of", "word " * 5000, "new york city hall " * 40, "new york city hall " * 40]
    return rows + [(None, t, "en", 0) for t in odd]


@pytest.mark.parametrize("budget", [phrases.BUDGET, 2000, 100])
def test_collocations_equal_plain_counting(spark, texts, budget):
    docs = spark.createDataFrame(texts, DOCS).repartition(3)
    got = phrases.collocations(docs, least=8, top=60, budget=budget).collect()
    assert sorted(tuple(r) for r in got) == plain_collocations(texts, 8, 80, 60)


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, None, None, 1)], DOCS)).count() == 0


def test_query_equals_plain_counting(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        rows = [(r["doc_id"], r["text"], r["lang"], 0) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
        got = queries.phrase_collocations(spark, root).collect()
        assert sorted(tuple(r) for r in got) == plain_collocations(rows, 30, 80, 2000)
