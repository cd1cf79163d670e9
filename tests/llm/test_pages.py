import re
import time
from html import unescape

from eventide.llm import jobs
from eventide.llm.pages import read_blocks


def text(html):
    return " ".join(" ".join(piece for block in read_blocks(html) for _, piece in sorted(block.pieces, key=lambda x: x[0])).split())


def test_omitted_head_and_body_tags_lose_nothing():
    pages = [
        "<html><head><title>T</title><p>one</p><p>two</p>", "<title>T</title><p>one<p>two", "<head><meta charset=utf-8>one <b>two</b>",
        "<head><script>x</script><a>one</a> two", "<html><head><style>x</style></head><body><div>one two</div></body></html>",
        "<head><template><p>x</p></template><noscript><img></noscript><br>one two",
    ]
    assert [text(page) for page in pages] == ["one two"] * len(pages)


def test_deep_pages_are_read_fast():
    began = time.monotonic()
    assert text("<div>" * 20_000 + "deep" + "</div></span>" * 20_000) == "deep"
    assert time.monotonic() - began < 5


def test_pages_of_the_table_give_their_article(spark, sf001):
    """On the given pages the main text is all of the article element; read here with patterns alone."""
    found = {r["page_id"]: r["text"] for r in jobs.page_texts(spark, sf001).collect()}
    articles = 0
    for row in jobs.read(spark, sf001, "pages").collect():
        if part := re.search(r"<article.*?</article>", row["html"] or "", re.S):
            articles += 1
            spaced = re.sub(r"</?(?:article|h\d|p|br|ul|ol|li|div|section|blockquote|table|tr|td|pre)\b[^>]*>", " ", part[0])
            assert found[row["page_id"]] == " ".join(unescape(re.sub(r"<!--.*?-->|<[^>]*>", "", spaced)).split())
    assert articles > 100
