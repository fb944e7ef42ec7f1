"""HTML text, link counts and span styles against Python's own HTML parser.

The jobs use JVM regular expressions; here every description is also parsed with
``html.parser`` (a full tokenizer that treats script and style content as raw
text), and the two must agree row for row.
"""

import os
from collections import Counter
from html.parser import HTMLParser

import pytest

from helpers import DATA_ROOT
from riskloom.functions import html
from riskloom.plans import listings


class _Visible(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.text, self.links, self.styles, self.hidden = [], 0, [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.hidden += 1
        if tag == "a" and any(k == "href" for k, _ in attrs):
            self.links += 1
        if tag == "span":
            style = next((v for k, v in attrs if k == "style"), None)
            if style is not None:
                self.styles.append(style)

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.hidden:
            self.hidden -= 1

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)


def parse(markup):
    p = _Visible()
    p.feed(markup or "")
    p.close()
    counts = Counter(p.styles)
    font = next((s for s in p.styles if counts[s] == max(counts.values())), "")
    return "".join(p.text), p.links, font


SAMPLES = [
    None,
    "",
    "<p>Plain &amp; simple&nbsp;text</p>",
    '<a href="">x</a><a name="n">y</a><A HREF=z>w</A>',
    "<div>before<!-- <a href='hidden'>no</a> -->after</div>",
    "<script>var s = '<a href=\"x\">not a link</a>';</script><b>shown</b>",
    "<STYLE>p { color: red }</STYLE><P>Café crème</P>",
    '<span style="color:red">a</span><span style="font-size:12px">b</span><span style="color:red">c</span>',
    '<span style="a">1</span><span style="b">2</span><span>3</span>',
    "<a title='x > y' href='/go'>arrow in a quoted value</a>",
    "caf&eacute; &#8217;quoted&#x2019; &mdash; &amp;lt; &hellip;&nbsp;&unknown; &#150; AT&T a & b &#0; &copy 2012",
    "<script>if (a <!-- b) { x() }</script>kept <b>after</b> the script<!-- </script> --> and the comment",
    "<style>a:before{content:'<!--'}</style><a href=x>one</a><!-- <a href=y>two</a> -->",
    '<span style="color:red;\nfont-size:12px">a</span><span title="style=no" STYLE=\'b\'>b</span>',
    '<a title="href=x">none</a><a data-href="y">none</a><a\nhref=\'z\'\n>one</a><a href>two</a>',
    "<p " + "a='b' " * 20_000 + ">" + "long tag",
    "line one\n  <br/>line two\t<a href=/x>link</a>",
]


@pytest.fixture(scope="module")
def sample_frame(spark):
    rows = [(i, s) for i, s in enumerate(SAMPLES)]
    return spark.createDataFrame(rows, "object_id bigint, description string")


def test_samples_match_parser(sample_frame):
    got = sample_frame.select(
        "object_id",
        html.html_to_text("description").alias("text"),
        html.link_count("description").alias("links"),
        html.most_common_first_seen(html.span_styles("description")).alias("font"),
    ).collect()
    for r in got:
        assert (r.text, r.links, r.font) == parse(SAMPLES[r.object_id]), SAMPLES[r.object_id]


def test_very_long_unclosed_tag_ends_quickly(spark):
    start = "shown <a href='x'>link</a> "
    rows = spark.createDataFrame([(start + "<p " + filler * 100_000,) for filler in ("x", "x ", "'", "<b ")], "html string")
    got = rows.select(html.html_to_text("html").alias("text"), html.link_count("html").alias("links")).collect()
    assert all(r.text.startswith("shown link") and r.links == 1 for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_descriptions_match_parser(spark, folder):
    data_dir = os.path.join(DATA_ROOT, folder)
    text = {r.object_id: r for r in listings.description_text(spark, data_dir).collect()}
    links = {r.object_id: r.desc_link_count for r in listings.description_link_count(spark, data_dir).collect()}
    fonts = {r.object_id: r.font for r in listings.dominant_span_style(spark, data_dir).collect()}
    raw = (spark.read.parquet(f"{data_dir}/listings.parquet").select("object_id", "description", "org_desc")
           .dropDuplicates(["object_id"]).collect())
    assert len(raw) == len(text)
    for r in raw:
        want_text, want_links, want_font = parse(r.description)
        assert text[r.object_id].description_text == want_text
        assert text[r.object_id].org_desc_text == parse(r.org_desc)[0]
        assert links[r.object_id] == want_links
        assert fonts[r.object_id] == want_font
