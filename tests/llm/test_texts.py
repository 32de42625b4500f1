"""Operators on document texts, against plain Python on small made-up rows."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyspark.llm import bpe, classifier, decontaminate, outliers, pii, secrets

DOCS = "doc_id bigint, text string, lang string, source string"
# Invented texts: blanks of all kinds, contractions, long runs, control characters, other scripts.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "don't they'll  we've\t'sx 's's", "naïve ﬁ 漢字 ١٢٣ 😀\xa0x　 y", "\0\x1f <|endoftext|>",
             "x" * 50_000, "word " * 3000, "word " * 3000, "Tail \r\n"]


def rows_of(texts):
    return [(i, t, "en" if i % 2 else None, "web" if i % 3 else None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tokens_equal_the_plain_encoder_and_decode_to_the_text(spark, ranks):
    random.seed(3)
    parts = ["'s", "'ll", " ", "  ", "\n", "\xa0", "a", "É", "7", "$", "'", "don't", "\x1c"]
    texts = ODD_TEXTS + ["".join(random.choices(parts, k=12)) for _ in range(500)]
    docs = spark.createDataFrame(rows_of(texts), DOCS).withColumn("n_tokens", F.lit("kept"))
    got = bpe.encode_texts(docs, ranks, ["doc_id", "n_tokens"]).select(
        "kept.*", F.col("n_tokens").alias("n"), "token_ids", bpe.decode_tokens(F.col("token_ids"), ranks, spark).alias("back")).collect()
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(got) == len(texts)
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == plain.encode_ordinary(text)
        assert r["back"].decode() == text and r["n_tokens"] == "kept"
    assert bpe.encode_texts(docs.limit(0), ranks, ["doc_id"]).count() == 0


def test_benchmark_passages_are_found_and_cut(spark):
    passage = " ".join(f"w{i}" for i in range(14))
    items = spark.createDataFrame([(1, passage), (2, "Short ITEM"), (3, None), (4, "..."), (None, "lost words"), (1, passage)],
                                  "item_id bigint, text string")
    texts = [None, "", "nothing here", f"Before, {passage.upper()}! after", "a short-item; b", "w0 w1 w2 w3 w4 w5 w6 w7 w8", passage]
    docs = spark.createDataFrame(rows_of(texts), DOCS)
    for most in (250_000, 2):  # one pass, and several
        found = decontaminate.find_contamination(docs, items, max_windows=most)
        got = {r["doc_id"]: r for r in found.withColumn("cut", decontaminate.cut_spans(F.col("text"), F.col("found.spans"))).collect()}
        spans = {i: [tuple(s) for s in r["found"]["spans"]] for i, r in got.items()}
        assert spans == {0: [], 1: [], 2: [], 3: [(1, 14)], 4: [(1, 2)], 5: [], 6: [(0, 13)]}
        assert got[3]["found"]["item_ids"] == ["1"] and got[4]["found"]["item_ids"] == ["2"]
        assert got[3]["cut"] == "Before, ! after" and got[2]["cut"] == "nothing here" and got[0]["cut"] is None
    assert decontaminate.find_contamination(docs, items.limit(0)).where("size(found.spans) > 0").count() == 0


def test_outlier_statistics_equal_plain_counts_and_junk_is_rejected(spark):
    random.seed(5)
    words = ["".join(random.choices("abcdefghij", k=random.randrange(2, 9))) for _ in range(400)]
    prose = [" ".join(random.choices(words, k=random.randrange(30, 200))) for _ in range(600)]
    junk = [" ".join(w + "$$%%" for w in random.choices(words, k=60)) for _ in range(10)]
    repeated = "\n".join(["one two three four five six seven eight nine"] * 3 + ["", "tail"])
    texts = prose + junk + ODD_TEXTS + [repeated]
    docs = spark.createDataFrame([(i, t, "en", "web", "x") for i, t in enumerate(texts)], DOCS + ", stats string")
    got = {r["doc_id"]: r for r in outliers.judge_texts(docs, ["doc_id", "text"]).collect()}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(own[k:k + 8]) for k in range(len(own) - 7)]
        counts = collections.Counter(windows)
        covered = {j for k, w in enumerate(windows) if counts[w] > 1 for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        s = got[i]["stats"]
        assert (s["n_words"], s["word_chars"], s["n_dup_lines"], s["n_repeat_words"]) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(covered))
    assert all(got[i]["verdict"]["kept"] for i in range(len(prose)))
    assert not any(got[i]["verdict"]["kept"] for i in range(len(prose), len(prose) + len(junk)))
    assert outliers.judge_texts(docs.limit(0), ["doc_id"]).count() == 0


def test_each_repeat_feature_rejects_alone(spark):
    random.seed(6)
    words = ["".join(random.choices("abcdefghij", k=random.randrange(2, 9))) for _ in range(400)]
    line = lambda n: " ".join(random.choices(words, k=n))
    usual = ["\n".join(line(6) for _ in range(20)) for _ in range(400)]
    twice, run = line(5), line(12)
    half = "\n".join(x for _ in range(10) for x in (line(7), twice))  # half of the lines, none long enough for a repeated run
    runs = " ".join([run, line(60), run])  # a quarter of the words
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate([*usual, half, runs])], DOCS)
    verdicts = [r["verdict"] for r in outliers.judge_texts(docs, ["doc_id"]).orderBy("doc_id").collect()]
    assert not any(v["base_failed"] for v in verdicts) and [v["kept"] for v in verdicts[-2:]] == [False, False]
    assert sum(v["kept"] for v in verdicts[:-2]) >= 396


def test_small_groups_judge_by_their_own_centre(spark):
    rng = random.Random(4)
    text = lambda letters: "".join("x" * rng.randint(letters - 1, letters + 1) + chr(rng.randint(97, 122)) + " " for _ in range(200))
    rows = [(i, text(5), "en", "a") for i in range(300)] + [(1000 + i, text(14), "xx", "b") for i in range(40)] + [(2000, text(14), "en", "a")]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"stats": F.lit(1), "cell": F.lit(2)})
    got = {r["doc_id"]: r for r in outliers.judge_texts(docs, ["doc_id"]).collect()}
    assert not got[2000]["verdict"]["kept"] and sum(r["verdict"]["kept"] for r in got.values()) == 340
    assert outliers.judge_texts(docs, ["doc_id", "text"]).columns == ["doc_id", "text", "stats", "verdict"]


def test_secret_formats_are_learned_from_examples(spark):
    digest = lambda x: hashlib.sha1(str(x).encode()).hexdigest()
    # Invented credentials: none belongs to any service.
    texts = [f'api_key = "{digest(i)}"' for i in range(60)] + [
        None, "", f"see {digest('loose')[:30]} here", "password: short", "PASSWD=longenough1", "AKIA" + "X7" * 8, "plain-words-in-a-row-2024"]
    docs = spark.createDataFrame(rows_of(texts), DOCS)
    automata = secrets.learn_formats(docs)
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["s"]]
           for r in docs.select("doc_id", secrets.find_secrets(F.col("text"), automata).alias("s")).collect()}
    assert got[0] == [("assign", 0, 51), ("hex", 11, 51)]
    assert [got[i] for i in range(60, 67)] == [[], [], [("format", 4, 34)], [], [("assign", 0, 18)], [("access", 0, 20)], []]
    assert secrets.learn_formats(docs.limit(0)) == []


def test_short_secret_formats_are_found_outside_assignments():
    # Invented credentials of 8 and 10 characters.
    random.seed(4)
    for n in (4, 6):
        key = lambda: "qx" + "".join(random.choices("0123456789", k=n)) + "zk"
        automata = [secrets.Automaton([key() for _ in range(200)])]
        text = f"use {key()} or chapter12 of covid2019 with version-2"
        assert [(s["kind"], s["start"], s["end"]) for s in secrets._spans(pa.array([text]), automata, 0.7).to_pylist()[0]] == [("format", 4, 8 + n)]


def test_surrogates_keep_type_identity_and_distinctness(spark):
    # Invented persons and numbers.
    texts = [None, "", "Nothing personal in 2024.", "Mail ann.lee7@mail.example.org or +1 (212) 555-0187.", "Again: ann.lee7@mail.example.org, 10.20.30.40",
             "Frau Muster met Mr John Doe; Mrs Doe did not.", "Card 4111 1111 1111 1111, IBAN GB82 WEST 1234 5698 7654 32"]
    docs = spark.createDataFrame(rows_of(texts), DOCS)
    got = {r["doc_id"]: r["text"] for r in pii.replace_entities(docs, key="k").collect()}
    assert [got[i] for i in range(3)] == texts[:3]
    for old in ("ann.lee7", "555-0187", "10.20.30.40", "Muster", "John", "Doe", "4111 1111", "WEST"):
        assert not any(old in (t or "") for t in got.values())
    mail = re.search(r"[a-z]{3}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.org", got[3])[0]
    assert mail in got[4]
    assert re.fullmatch(r"Frau [A-Z]\w+a met Mr [A-Z]\w+n [A-Z]\w+n; Mrs [A-Z]\w+a did not\.", got[5])
    assert re.match(r"Card \d{4} \d{4} \d{4} \d{4}, IBAN GB\d\d [A-Z]{4} ", got[6])
    codes = {pii._same_pattern(f"{i:03d}", b"k", "x") for i in range(1000)}
    assert len(codes) == 1000  # a permutation: nothing is hit twice
    assert pii.replace_entities(docs.limit(0), key="k").count() == 0


def test_every_mention_of_a_name_gets_the_same_surrogate(spark):
    # Invented persons.
    texts = ["Doe was late. Mr John Doe called. Doe said DOE's dog ran.", "Dr. Miller and Prof Weber came; Mrs Miller left.", "Dear Zorblax,\nmy name is Quentin Varga. Varga!",
             "We met Sarah Plumb there. Plumb paid.", "Dear Customer, the White House is in Washington."]
    got = [r["text"] for r in pii.replace_entities(spark.createDataFrame(rows_of(texts), DOCS), key="k").orderBy("doc_id").collect()]
    doe = re.fullmatch(r"(\w+n) was late\. Mr (\w+n) (\w+) called\. (\w+) said (\w+)'s dog ran\.", got[0])
    assert doe[1] == doe[3] == doe[4] == doe[5].capitalize() != "Doe" and doe[5].isupper() and doe[2] != "John"
    miller = re.fullmatch(r"Dr\. (\w+a) and Prof (\w+r) came; Mrs (\w+) left\.", got[1])
    assert miller[1] == miller[3] != "Miller" and miller[2] != "Weber"
    for text, names in zip(got[2:4], (("Zorblax", "Quentin", "Varga"), ("Sarah", "Plumb"))):
        assert not any(name in text for name in names)
    assert got[4] == texts[4]


def test_surrogates_end_on_odd_values(spark):
    # Invented addresses and numbers: one without a letter to change, all values of a short pattern, and very long runs.
    every = " ".join(f"{i}@{k}.com" for i in range(10) for k in range(10))
    texts = ["write to _@-.com now", every, "x" * 1_000_000, "7" * 1_000_000, "Mr 王小明 called. 王小明 paid.", "a@" + "b." * 200_000]
    got = [r["text"] for r in pii.replace_entities(spark.createDataFrame(rows_of(texts), DOCS), key="k").orderBy("doc_id").collect()]
    assert re.fullmatch(r"write to _@-\w+\.com now", got[0])
    assert len(set(got[1].split())) == 100 and not set(got[1].split()) & set(every.split())
    assert got[2:4] == texts[2:4] and got[5] == texts[5]
    name = re.fullmatch(r"Mr (\w+伟) called\. (\w+) paid\.", got[4])
    assert name[1] == name[2] != "王小明"


def test_colliding_names_are_drawn_again(spark):
    names = spark.createDataFrame([("name:latin:f", f"Name{i}") for i in range(400)], "kind string, value string")
    again = {r["value"]: r["attempt"] for r in pii.find_exceptions(names, b"k", 2).collect()}
    drawn = [pii.surrogate("name:latin:f", f"Name{i}", b"k", 2, again.get(f"Name{i}", 0)) for i in range(400)]
    assert again and len(set(drawn)) == 400


def test_classifier_learns_style_and_scores_every_text(spark):
    random.seed(9)
    words = ["".join(random.choices("abcdefghij", k=random.randrange(2, 9))) for _ in range(300)]
    good = [" ".join(random.choices(words, k=60)).capitalize() + "." for _ in range(150)]
    bad = [" | ".join(random.choices(words, k=60)) for _ in range(60)]
    texts = [t for pair in zip(good, bad) for t in pair] + good[60:] + ODD_TEXTS
    docs = spark.createDataFrame(rows_of(texts), DOCS)
    labels = spark.createDataFrame([(i, int("|" not in texts[i])) for i in range(0, 160, 1) if i % 4 < 2] + [(None, 1), (5000, None)], "doc_id bigint, label int")
    model = classifier.fit(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", classifier.score_texts(F.col("text"), model, spark).alias("s")).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    held = [i for i in range(120) if i % 4 >= 2]
    assert sum((scores[i] >= 0.7) == ("|" not in texts[i]) for i in held) >= 0.95 * len(held)
    empty = classifier.fit(docs, labels.limit(0))
    assert docs.limit(3).select(classifier.score_texts(F.col("text"), empty, spark).alias("s")).distinct().collect()[0]["s"] == 0.5
