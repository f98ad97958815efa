"""Tokens, chats, pages and toxicity on made-up rows and the small tables."""

import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from contrail.llm.chat import format_conversations, read_conversations, token_count
from contrail.llm.pages import extract_pages, main_text
from contrail.llm.queries import document_toxicity
from contrail.llm.sentencepieces import decode_tokens, encode_texts
from tests.conftest import data_dir


def test_tokens_equal_the_library_and_decode_exactly(spark):
    texts = [None, "", " ", "  two  spaces ", "line\n\ttab\r\n", "日本語 😀 ½", "x" * 500, " " * 300, "unlikelihood unlike un", "<s> <0x41>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(
        spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select(F.col("doc_id") + 100, "text").toDF("doc_id", "text")
    )
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    original = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in decode_tokens(encode_texts(docs)).collect():
        assert r.text == original[r.doc_id] and r.tokens == library.encode(r.text)


def test_a_literal_mark_comes_back(spark):
    docs = spark.createDataFrame([(1, "a▁b ▁ \0▁\0")], "doc_id long, text string")
    assert decode_tokens(encode_texts(docs)).first().text == "a▁b ▁ \0▁\0"


def test_conversations_come_back(spark):
    # Invented turns, some of which imitate the marks of the template.
    turns = [(1, 0, "system", "be <|end|> kind"), *[(1, i, ("user", "assistant")[i % 2], f"<\\|turn|> {i} " * i) for i in range(1, 90)]]
    turns += [(2, 0, None, None), (2, 1, "a\nb", "x\ny"), (None, 3, "assistant", "no id")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_conversations(df, budget=600, history=100)
    assert windows.where(token_count(F.col("text")) > 1200).isEmpty()
    back, targets = {}, {}
    for r in read_conversations(windows).orderBy("window_start").collect():
        back.setdefault(r.conv_id, []).extend((t.role, t.text) for t in r.turns)
        targets.setdefault(r.conv_id, []).extend(r.targets)
    for conv in (1, 2, None):
        rows = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert back[conv] == rows and targets[conv] == [t for r, t in rows if r == "assistant"]
    later = windows.where("conv_id = 1 and window_start > 0")
    assert later.where(~F.col("text").startswith("<|turn|>system\n") | (F.col("n_repeated") == 0)).isEmpty()


PARAGRAPHS = "<p>First   para with a <a href=x>link</a> &amp; more words.<p>Second para, which is long as well."


@pytest.mark.parametrize("page", [
    f"<body><nav><a>Home</a></nav><article>{PARAGRAPHS}</article><aside>Popular posts of the week</aside></body>",
    f"<body><div class='site-header'>Site</div><div class=content>{PARAGRAPHS}</div><div id=comments><p>Great post, I liked it a lot</div>",
    f"<script>var a = '</p>';</script><div><!-- <p>no --><section>{PARAGRAPHS}</section></div><form>Mail <input></form><footer>(c)</footer>",
])
def test_main_text(page):
    assert main_text(page) == "First para with a link & more words.\n\nSecond para, which is long as well."


@pytest.mark.parametrize("html, text", [(None, ""), ("", ""), ("plain", "plain"), ("<p>a<", "a<"), ("<b>" * 3000 + "x", "x")])
def test_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("tag", ["<svg-icon name=x></svg-icon>", "<title-bar>", '<svg class="i" />', "<svg/>", "<svg><text>x</text></svg>"])
def test_text_after_icons(tag):
    assert main_text(f"<article><p>Before the icon.</p>{tag}<p>After the icon.</p></article>") == "Before the icon.\n\nAfter the icon."


@pytest.mark.parametrize("opening", [
    '<div class="container no-sidebar">', '<div class="content-sidebar-wrap">', "<div class=sidebar>", "<form id=page>", '<section id="discussion">',
])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_main_text_in_elements_named_after_others(opening, inner):
    page = f"<body><div class=site-footer>Imprint</div>{opening}<{inner}>{PARAGRAPHS}</{inner}>"
    assert main_text(page) == "First para with a link & more words.\n\nSecond para, which is long as well."


def test_density_finds_the_text_without_article_elements(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
    renamed = pages.withColumn("html", F.regexp_replace("html", "<(/?)article", "<$1div"))
    texts = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert any(texts.values()) and {r.page_id: r.text for r in extract_pages(renamed).collect()} == texts


def test_text_beside_the_densest_part():
    page = (
        f"<body><div><div><h1>Title</h1></div><div><p>{'An opening paragraph of some length. ' * 3}</div><div>{PARAGRAPHS}<p>{'Long text. ' * 30}</div></div>"
        "<div><a href=1>More</a> <a href=2>Older</a></div>"
    )
    found = main_text(page)
    assert found.startswith("Title\n\nAn opening") and found.endswith("Long text.")


def test_pages_without_rows_or_html(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (1, "u", "<p>a</p>", "y")], "page_id long, url string, html string, text string")
    assert sorted((r.text, r.n_chars) for r in extract_pages(pages).collect()) == [("", 0), ("a", 1)]
    assert extract_pages(pages.limit(0)).isEmpty()


def test_a_section_keeps_its_place_in_an_article():
    page = f"<article>{PARAGRAPHS}<section id=discussion><h2 id=search>Search</h2>Third.</section><div class='comments-area'>Nice!</div></article>"
    assert main_text(page).endswith("as well.\n\nSearch\n\nThird.")


def test_toxicity_of_held_out_documents(spark):
    tables = data_dir("sf0.1")
    scores = document_toxicity(spark, tables).where("held_out")
    rows = scores.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    right = lambda label: [r.predicted == label for r in rows if r.toxic == label]
    assert sum(right(1)) >= 0.85 * len(right(1)) and sum(right(0)) >= 0.98 * len(right(0))
