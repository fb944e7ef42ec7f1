from riskloom.llm import url_filter

RULES = {"org/": "allow", "bad.org/": "block", "bad.org/ok": "allow", "com/x/": "block"}
URLS = {
    "http://a.org/p?q#r": ("a.org", "/p", "org/"), "x://B.BAD.Org/ok/1": ("b.bad.org", "/ok/1", "bad.org/ok"),
    "x://bad.org/no": ("bad.org", "/no", "bad.org/"), "x://notbad.org/": ("notbad.org", "/", "org/"),
    "x://a.com/x": ("a.com", "/x", None), "x://a.com/x/": ("a.com", "/x/", "com/x/"), "x://org?u=://z": ("org", "", None),
    "no address": ("", "", None), None: ("", "", None), "": ("", "", None), "://": ("", "", None), "x://É.org/\né": ("É.org", "/\né", "org/"),
}


def test_host_path_and_longest_rule(spark):
    pages = spark.createDataFrame([(u, i, 1) for i, u in enumerate(URLS)], "url string, page_id bigint, score int")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}
    for i, (url, expected) in enumerate(URLS.items()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == expected, url
        assert rows[i].verdict == RULES[expected[2]] if expected[2] else rows[i].verdict in ("allow", "block")
    assert rows[8].verdict == rows[9].verdict == "block"
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_models_tell_unlabelled_addresses_apart(spark):
    good = [f"http://{s}.example/news/{w}-report" for s in ("g1", "g2", "free") for w in ("garden", "river", "mountain", "harbour", "valley", "forest", "meadow")]
    bad = [f"http://{s}.example/win/{w}xxx-bets" for s in ("b1", "b2", "other") for w in ("casino", "lotto", "jackpot", "poker", "slots", "spins", "bonus")]
    pages = spark.createDataFrame(list(enumerate(good + bad)), "page_id bigint, url string")
    rules = {"g1.example/": "allow", "g2.example/": "allow", "b1.example/": "block", "b2.example/": "block"}
    rows = [r for r in url_filter.judge_urls(pages, rules).collect() if r.rule is None]
    right = sum(r.verdict == ("allow" if r.page_id < len(good) else "block") for r in rows)
    assert len(rows) == 14 and right >= 13
