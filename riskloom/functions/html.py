"""HTML text extraction, link counts and span styles as JVM regex expressions.

Everything here stays inside Spark's expression engine (no Python per row). One pattern
reads comments, ``script`` and ``style`` blocks and tags from left to right, so tag-like text
inside any of them is skipped. Its loops are possessive: they neither recurse nor
backtrack, whatever the length of the markup.
"""

from __future__ import annotations

import html as entities
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# What may follow a tag's name up to its ">", which counts only outside quotes.
REST = r"""(?:[^'">]++|"[^"]*+"|'[^']*+')*+>"""
# A tag that never ends is text. It is read once, to the end, instead of again from every "<" in it.
UNENDED = r"""(<[a-z/!?](?:[^'">]++|"[^"]*+(?:"|\z)|'[^']*+(?:'|\z))*+\z)"""
HIDDEN = rf"<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]){REST}.*?(?:</\1\s*+>|\z)"
MARKUP = rf"(?is){HIDDEN}|<[a-z/!?]{REST}|{UNENDED}"
# One attribute with its value.
ATTRIBUTE = r"""[^\s=>"'/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?+"""

# Character references: named, or decimal and hexadecimal code points.
REFERENCE = r"&(?:#[0-9]{1,7}+;?+|#[xX][0-9A-Fa-f]{1,6}+;?+|[A-Za-z][A-Za-z0-9]{1,31}+;?+)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_entities(text: Column) -> Column:
    """Replace every character reference once, so ``&amp;lt;`` becomes ``&lt;``; unknown names stay."""
    # Named ones, and the numbers 128 to 159, which stand for Windows-1252 characters.
    known = html5 | {f"#{n};": entities.unescape(f"&#{n};") for n in range(128, 160)}
    names = F.from_json(F.lit(json.dumps(known)), "map<string,string>")

    def decode(reference: Column) -> Column:
        name = F.substring(reference, 2, 40)
        code = F.when(reference.rlike("^&#[xX]"), F.conv(F.regexp_extract(reference, "([0-9A-Fa-f]+);?$", 1), 16, 10)).otherwise(
            F.regexp_extract(reference, "([0-9]+)", 1)).cast("bigint")
        valid = (code > 0) & (code < 0x110000) & ~code.between(0xD800, 0xDFFF)
        character = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise("\ufffd")
        numbered = F.coalesce(names[F.concat(F.lit("#"), code.cast("string"), F.lit(";"))], character)
        return F.when(reference.startswith("&#"), numbered).otherwise(F.coalesce(names[name], reference))

    found = F.regexp_extract_all(text, F.lit(REFERENCE), F.lit(0))
    decoded = F.array_join(F.zip_with(F.split(text, REFERENCE, -1), F.transform(found, decode),
                                      lambda gap, character: F.concat(gap, F.coalesce(character, F.lit("")))), "")
    return F.when(F.contains(text, F.lit("&")), decoded).otherwise(text)


def html_to_text(html) -> Column:
    """Visible text: text nodes in order, joined with no separator; null gives ``""``."""
    return decode_entities(F.regexp_replace(F.coalesce(_c(html), F.lit("")), MARKUP, "$2"))


def clean_text(text: Column) -> Column:
    """NBSP as space, runs of white space collapsed to one space, trimmed."""
    t = F.replace(text, F.lit("\u00a0"), F.lit(" "))
    return F.trim(F.regexp_replace(t, r"(?U)\s+", " "))


def _tags_with(html, tag: str, attribute: str) -> tuple[Column, str]:
    """Tags named ``tag`` that carry ``attribute``, and the pattern that leads up to the attribute."""
    before = rf"(?is)^<{tag}[\s/]++(?:(?!{attribute}[\s=/>]){ATTRIBUTE}[\s/]*+)*+{attribute}"
    tags = F.regexp_extract_all(F.coalesce(_c(html), F.lit("")), F.lit(MARKUP), F.lit(0))
    ended = rf"(?is)^<{tag}{REST}$"
    return F.filter(tags, lambda t: t.rlike(before + r"(?=[\s=/>])") & t.rlike(ended)), before


def link_count(html) -> Column:
    """Number of ``<a>`` elements with an ``href`` attribute outside comments and scripts; null gives 0."""
    return F.size(_tags_with(html, "a", "href")[0])


def span_styles(html) -> Column:
    """Style strings of ``span`` elements in document order (quotes removed, references decoded)."""
    tags, before = _tags_with(html, "span", "style")
    value = before + r"""\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++)"""
    styled = F.filter(tags, lambda t: t.rlike(value))
    return F.transform(styled, lambda t: decode_entities(F.regexp_replace(
        F.regexp_extract(t, value, 1), r"""(?s)^(["'])(.*)\1$""", "$2")))


def most_common_first_seen(values: Column) -> Column:
    """The most frequent element of an array column, first seen on ties; ``""`` if empty.

    ``values`` must be a column reference (not a computed expression), so the
    lambdas read it instead of recomputing it. ``array_distinct`` keeps first-seen
    order, and the max of ``(count, -position)`` picks the winner.
    """
    scored = F.transform(
        F.array_distinct(values),
        lambda v, i: F.struct(F.size(F.filter(values, lambda x: x == v)).alias("n"), (-i).alias("pos"), v.alias("v")),
    )
    return F.coalesce(F.array_max(scored)["v"], F.lit(""))


def letters_only(text) -> Column:
    """Lower-case, then every character other than a-z becomes one space (length kept)."""
    return F.regexp_replace(F.lower(_c(text)), r"[^a-z]", " ")
