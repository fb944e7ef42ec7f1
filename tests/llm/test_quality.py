import re
from collections import Counter

from riskloom.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    seen, lines = set(), 0
    for line in text.split("\n"):
        lines += bool(WORD.search(line)) and line in seen
        seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)}
    n = len(words)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated), n < 20 or 100 * len(repeated) > 30 * n


PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", "\n\n", "one two", PROSE, PROSE + "\n" + PROSE, "a b c d e f g h " * 9, PROSE + " " + PROSE[:70] + " end",
         "line one é🙂\nline one é🙂\n \n \nline two", "x# " * 30 + PROSE, "na " * 9, "\x0b".join("abcdefghij" * 3), "ab\r\n" * 4000, PROSE * 40]


def test_measures_equal_a_plain_computation(spark):
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, kept boolean")
    rows = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text), i
        assert not (r.kept and r.base_failed)
    assert rows[4].kept and not rows[9].kept


def test_order_does_not_change_what_is_kept(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id bigint, text string")
    order = quality.order_rules(docs)
    kept = [{r.doc_id for r in docs.filter(quality.rejected_by(F.coalesce("text", F.lit("")), o).isNull()).collect()}
            for o in (order, order[::-1])]
    assert kept[0] == kept[1] == {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert quality.judge_documents(docs.limit(0)).count() == 0
