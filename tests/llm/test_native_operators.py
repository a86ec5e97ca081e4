"""URL decisions and shards of equal size.  All urls are made up."""

from collections import defaultdict

from partsmith.llm.histogram_sort import shard_by_bytes
from partsmith.llm.url_filter import Rule, judge_urls, page_links

RULES = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x"), Rule("block", "com", "/de/")]


def test_rules(spark):
    want = {
        "http://A.Bad.org/xy?q": ("a.bad.org", "/xy", "bad.org/x", "block"),
        "http://notbad.org/x": ("notbad.org", "/x", "org/", "allow"),
        "https://s.com/de/1#/fr/": ("s.com", "/de/1", "com/de/", "block"),
        "https://s.com?u=http://t.org/": ("s.com", "", None, "allow"),
        "s.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, None, "x") for url in [*want, None]], "url string, html string, rule string")
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == 7
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == want
    assert judge_urls(pages.limit(0), RULES).collect() == []


def test_aliases_take_the_decision(spark):
    pages = [
        ("http://alias.net/1", '<link href="https://s.com/de/1" rel="canonical">'),
        ("http://alias.net/2", '<META http-equiv=refresh content="0; url=/1">'),
        ("http://alias.net/3", '<link rel=canonical href="http://alias.net/2"><link rel="canonical" href="http://good.org/">'),
        ("http://alias.net/4", '<a href="https://s.com/de/1" rel="nofollow">'),
        ("http://alias.net/5", None),
        ("http://alias.net/5#top", None),
    ]
    table = spark.createDataFrame(pages, "url string, html string")
    verdicts = lambda pages, links=None: {r.url[-1]: r.verdict for r in judge_urls(pages, RULES, links).collect()}
    links = spark.createDataFrame([("http://alias.net/5", "http://s.com/de/")], "source string, target string")
    assert verdicts(table.where("url not like '%3'"), links) == {"1": "block", "2": "block", "4": "allow", "5": "block", "p": "block"}
    assert verdicts(table) == {"1": "allow", "2": "allow", "3": "allow", "4": "allow", "5": "allow", "p": "allow"}


def test_relative_and_escaped_links(spark):
    page = "http://a.net/x/y/page?q=1#top"
    want = {
        "b.html": "http://a.net/x/y/b.html",
        "b?u=http://c.net/": "http://a.net/x/y/b?u=http://c.net/",
        "../b": "http://a.net/x/b",
        "../../../b/./c/..": "http://a.net/b/",
        "/b/../c?d=/../e": "http://a.net/c?d=/../e",
        "?id=1&amp;n=2&#38;m=&#x2F;&amp;lt;&copy=&": "http://a.net/x/y/page?id=1&n=2&m=/&lt;&copy=&",
        "//b.net/c": "http://b.net/c",
        "https://b.net/a..b/.c": "https://b.net/a..b/.c",
        "mailto:a@b.net": None,
    }
    rows = [(page, f'<link rel="canonical" href="{place}">') for place in want]
    rows += [("http://a.net", "<meta http-equiv=refresh content='0; url=b'>"), (page, '<base href="../z/"><link rel=canonical href=b>')]
    found = page_links(spark.createDataFrame(rows, "url string, html string"))
    assert sorted(r.target for r in found.collect()) == sorted([*filter(None, want.values()), "http://a.net/b", "http://a.net/x/z/b"])

    linked = [("http://alias.net/p/1", '<link rel=canonical href="../de/b?x=1&amp;y=2">'), ("http://alias.net/de/b?x=1&y=2", "<meta http-equiv=refresh content='0; url=http://s.com/de/1'>")]
    verdicts = judge_urls(spark.createDataFrame(linked, "url string, html string"), RULES).collect()
    assert [r.verdict for r in verdicts] == ["block", "block"]


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    texts = ["", None, "é" * 50, "x" * 700]
    docs = spark.createDataFrame([(i, texts[i % 4], i) for i in range(6000)], "doc_id long, text string, slot int").repartition(5)
    rows = shard_by_bytes(docs, 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(6000))
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        assert r["size"] == len((texts[r.doc_id % 4] or "").encode()) + 8
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 708
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_few_rows_and_one_shard(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b" * 1000)], "doc_id long, text string")
    assert len(shard_by_bytes(docs, 24).collect()) == 3
    assert {(r.shard, r.slot) for r in shard_by_bytes(docs, 1).collect()} == {(0, 0), (0, 1), (0, 2)}
    assert shard_by_bytes(docs.limit(0), 3).collect() == []
