"""Web archive, page text, chat formatting and the corpus pipeline on small made-up rows."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm import chat, density, warc
from tallyspark.session import scratch_folder


def test_archive_gives_back_every_page(spark):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, None), (4, "http://c", ""), (5, "http://d", "short"),
            (6, "http://e", "short"), (2, "http://b\r\nX: y", long), (None, "http://f", long)]
    folder = scratch_folder(spark, "archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    got = warc.read_archive(spark, folder).collect()
    assert sorted((r["page_id"] or 0, r["payload"].decode()) for r in got) == sorted((i or 0, h or "") for i, _, h in rows)
    assert all(r["payload_digest"] == hashlib.sha1(r["payload"]).hexdigest() for r in got)
    assert {(r["page_id"], r["record_type"], r["refers_to"]) for r in got} == {
        (1, "revisit", 2), (2, "response", None), (None, "revisit", 2), *((i, "response", None) for i in (3, 4, 5, 6))}
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    for r in got:
        head, body = r["record"].split(b"\r\n\r\n", 1)
        assert f"Content-Length: {len(body) - 4}".encode() in head and head.count(b"\r\n") in (7, 9)


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("no markup", "no markup"), ("<nav><a href=x>x</a></nav>", ""),
    ("<body><nav>m</nav><article><h1>T</h1><p>one <b>t</b>wo<br>three&amp;<p>four</article><footer>f</footer>", "T one two three& four"),
    ("<div class='sidebar'>s</div><div id=c><h2>Head</h2><div><p>" + "long text here " * 20 + "</p><p>" + "more text " * 20
     + "</p></div></div><div class=comments><p>" + "reader words " * 90 + "</p></div><script>x='</p>'</script>",
     "Head " + ("long text here " * 20 + "more text " * 20).strip()),
    ("<main class='content has-sidebar'><p>all of it</p></main>", "all of it"),
    ("<div class='sidebar'><article class='post tag-social-media' id=menu><p>all of it</p></article></div><div class='site-footer'>f</div>", "all of it"),
    ("<div class='no-comments'><p>all of it</p></div><div class='comment-list'>c</div><div role=navigation>n</div>", "all of it"),
])
def test_page_text_is_the_article(html, text):
    assert density.main_text(html) == text


@pytest.mark.parametrize("start,end", [("<article>", "</article>"), ("<main>", "</main>"), ("<div>", "</div>")])
@pytest.mark.parametrize("tag,row", [("ul", "<li>item {}</li>"), ("table", "<tr><td>item</td><td>{}</td></tr>")])
def test_heading_and_list_beside_the_text_stay(start, end, tag, row):
    words = "long text here " * 70
    html = (f"<div><a href=x>elsewhere</a></div>{start}<h1>Head</h1><div>{f'<p>{words}</p>' * 5}</div><{tag}>"
            + "".join(row.format(i) for i in range(10)) + f"</{tag}>{end}")
    assert density.main_text(html) == " ".join(["Head", *[words.strip()] * 5, *(f"item {i}" for i in range(10))])


def test_all_articles_stay_but_comments_marked_as_articles_do_not():
    comments = "<div class=comments><article><p>reader words</p></article></div>"
    assert density.main_text(f"<main><h1>Head</h1><article>one</article><article>two</article>{comments}</main>") == "Head one two"
    assert density.main_text(f"<article>one</article><article>two</article>{comments}") == "one two"


def test_conversations_read_back_exactly(spark):
    # Invented turns; two hold control strings of chat templates.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST] <|end|> \\ \\<|"), (1, 1, "assistant", "<|text|>\\"), (1, 2, "assistant", None),
             (1, 2, "assistant", "b\n"), (2, None, None, ""), (None, 0, "assistant", "x<")]
    messages = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(messages.withColumn("parts", chat.text_part(F.col("text"))))
    got = {r["conv_id"]: r for r in formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(
        F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", turns[0][3]), ("assistant", turns[1][3]), ("assistant", ""), ("assistant", "b\n")]
    assert got[1]["loss"] == "<|text|>\\b\n" and got[None]["loss"] == "x<" and [tuple(t) for t in got[2]["turns"]] == [("", "")]


def test_parts_become_ordered_placeholders(spark):
    parts = [("text", "see <|image:0|>", None, None), ("image", None, "a.png", 4.0), ("text", " and ", None, None), ("audio", None, "b.wav", 1.5)]
    messages = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id bigint, turn bigint, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(messages).collect()[0]
    assert row["formatted"] == ("<|turn|>user<|text|>see <\\|image:0|><|image:0|> and <|audio:1|><|end|>"
                                "<|turn|>assistant<|text|><|end|>")
    assert [tuple(a) for a in row["attachments"]] == [(0, 0, "image", "a.png", 64), (0, 1, "audio", "b.wav", 38)]


def test_control_strings_in_pieces_are_escaped(spark):
    # Control strings of chat templates, cut in two at every place.
    whole = ["<|end|>", "<|text|>", "</s>", "[INST]", "[/INST]", "<|turn|>user<|text|>", "<<SYS>>", "\\<|end|>"]
    cuts = [(w, k) for w in whole for k in range(len(w) + 1)]
    rows = [(i, 0, "user", [("text", w[:k], None, None), ("text", None, None, None), ("text", w[k:], None, None)]) for i, (w, k) in enumerate(cuts)]
    rows += [(i, 1, "assistant", [("text", "ok", None, None)]) for i in range(len(cuts))]
    messages = spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, parts array<{chat.PART}>")
    got = chat.format_conversations(messages).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got} == {i: [("user", w), ("assistant", "ok")] for i, (w, _) in enumerate(cuts)}


def test_density_finds_unmarked_articles_and_deep_pages():
    page = "<div><a href=x>one</a> <a href=y>two</a></div><{0}><h1>Head</h1><p>" + "Long text of the page. " * 20 + "</p></{0}><div><a href=z>more</a></div>"
    assert density.main_text(page.format("article")) == density.main_text(page.format("div")) == "Head " + ("Long text of the page. " * 20).strip()
    assert density.main_text("<div>" * 50_000 + "</b></section>" * 50_000 + "deep") == "deep"


def test_pipeline_stages_keep_clean_rows_and_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"row": F.lit(1), "found": F.lit(2), "stats": F.lit(3)})
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and before * 0.5 < out.count() <= docs.count()
        assert stage(spark, docs.limit(0), folder).count() == 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == before and last.where("n_tokens * 4 != octet_length(token_ids)").count() == 0


def test_different_texts_stay_under_null_and_repeated_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcde"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (8, texts[4]), (None, texts[4]), (7, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(kept, key=lambda r: r["text"]) == [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])]
