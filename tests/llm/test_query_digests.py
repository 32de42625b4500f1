"""The corpus queries against plain Python over whole tables, digests and column names included."""

import base64
import collections
import hashlib
import os
import re
import struct
import zlib

import pytest
import tiktoken

from tallyspark.llm import queries

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns.split()).collect())


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_tokens(spark, folder, documents):
    with open(queries.ranks_path(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for doc_id, text in documents:
        ids = plain.encode_ordinary(text)
        expected.append((doc_id, len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(text)))
    assert rows(queries.token_digests(spark, folder), "doc_id n_tokens ids_sha256 decoded_sha256") == sorted(expected)


def test_archive(spark, folder):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    newest = {}
    for page_id, payload in pages:
        newest[payload] = max(page_id, newest.get(payload, page_id))
    expected = {page_id: (len(payload), hashlib.sha1(payload).hexdigest(), *(("response", None) if len(payload) < 1000 or newest[payload] == page_id
                                                                            else ("revisit", newest[payload]))) for page_id, payload in pages}
    got = queries.archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(got) == len(pages) and {r[0]: tuple(r)[1:] for r in got} == expected


def test_benchmark_overlap(spark, folder, documents):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda text: word.findall((text or "").translate(LOWER))
    windows = collections.defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        item = words(r["text"])
        size = min(10, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            windows[tuple(item[i:i + size])].add(r["item_id"])
    sizes = {len(w) for w in windows}
    expected = []
    for doc_id, text in documents:
        doc, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(doc) - size + 1):
                found = windows.get(tuple(doc[i:i + size]))
                if found:
                    hit.update(range(i, i + size))
                    items |= found
        names = sorted(str(i) for i in items if i is not None)
        expected.append((doc_id, len(doc), len(hit), len(names), sha(",".join(names)), bool(hit)))
    assert rows(queries.benchmark_overlap(spark, folder), "doc_id n_words n_hit n_items items_sha256 contaminated") == sorted(expected)


def test_text_statistics(spark, folder, documents):
    expected = []
    for doc_id, text in documents:
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        places = collections.defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        repeated = len({i + k for starts in places.values() if len(starts) > 1 for i in starts for k in range(8)})
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
                         len(words) < 20 or 100 * repeated > 30 * len(words)))
    judged = queries.text_outliers(spark, folder)
    assert rows(judged, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed") == sorted(expected)
    assert not judged.filter("base_failed and kept").count() and judged.filter("kept").count() > len(documents) / 2


def test_secret_spans(spark, folder, documents):
    kinds = {"assign": (re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
                                   r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
             "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16), "hex": (re.compile("[0-9a-f]+"), 0, 32)}
    expected = {}
    for doc_id, text in documents:
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, group, least)) in enumerate(kinds.items())
                 for m in pattern.finditer(text) if len(m[group]) >= least]
        expected[doc_id] = (*(sum(s[1] == order for s in spans) for order in range(3)), sha(",".join(s[2] for s in sorted(spans))))
    got = queries.secret_spans(spark, folder).collect()
    assert {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for r in got} == expected


def test_quality_scores(spark, folder, documents):
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = queries.quality_scores(spark, folder).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(d for d, _ in documents)
    for r in got:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7)
    unseen = [r["predicted"] == quality[r["doc_id"]] for r in got if r["held_out"] and quality.get(r["doc_id"]) is not None]
    assert sum(unseen) >= 0.9 * len(unseen)


def test_chats(spark, folder):
    messages = spark.read.parquet(f"{folder}/conversations.parquet")
    chats = collections.defaultdict(list)
    for r in messages.collect():
        chats[r["conv_id"]].append((r["turn"], r["role"], r["text"] or ""))
    expected = {}
    for conv_id, turns in chats.items():
        if len({t[0] for t in turns}) == len(turns) and all(None not in t for t in turns):
            turns.sort()
            learned = "".join(text for _, role, text in turns if role == "assistant")
            expected[conv_id] = (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(learned), sha(learned))
    got = {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in queries.chat_digests(messages).collect()}
    assert expected and got.keys() == chats.keys() and {c: got[c] for c in expected} == expected
