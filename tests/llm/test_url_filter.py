"""URL verdicts against regular expressions, rule by rule."""

from __future__ import annotations

import random
import re

from tabulon.llm import url_filter as uf

#: Made-up URLs with odd parts.
URLS = [
    None, "", "no url", "http://", "HTTP://A.ORG", "http://org/", "http://ORG/x?y", "http://xorg/", "http://a.example.org/es/1",
    "http://example.org/en/12#q", "http://evil.net/x.example.org/es/", "http://a.com/fr/\n/b", "://org/", "http://É.ORG/É", "http://a://org/",
    "http://a.com:80/fr/", "http://org", "https://x.net/casino/1", "https://x.org/casino", "http://a.com/de/" + "x" * 50_000,
]


def parts(url):
    if not url or "://" not in url:
        return "", ""
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return "".join(c.lower() if c.isascii() else c for c in host), path


def test_rules_one_by_one(spark):
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate([*URLS, URLS[5]])], "page_id long, url string, host string, rule string")
    rows = {row.page_id: row for row in uf.judge_urls(pages).collect()}
    assert len(rows) == len(URLS) + 1
    for i, url in enumerate(URLS):
        host, path = parts(url)
        fits = [r for r in uf.SITE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.text), default=None)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule and rule.text)
        assert rows[i].verdict == (rule.verdict if rule else "block" if "casino" in path else "allow")
    assert uf.judge_urls(pages.where("page_id > 99")).count() == 0


def test_automaton_against_regular_expressions():
    rng = random.Random(4)
    for _ in range(300):
        globs = [re.sub(r"\*+", "*", "".join(rng.choices("ab/*", k=rng.randint(0, 7)))) for _ in range(rng.randint(1, 40))]
        in_host = [rng.random() < 0.5 for _ in globs]
        texts = ["".join(rng.choices("ab/c", k=rng.randint(0, 9))) for _ in range(6)]
        matched = uf.WildcardAutomaton(globs, in_host).match(texts)
        for j, (glob, host) in enumerate(zip(globs, in_host)):
            pattern = re.escape(glob).replace(r"\*", "[^/]*" if host else ".*", 1).replace(r"\*", ".*")
            assert [bool(re.fullmatch(pattern, text)) for text in texts] == matched[:, j].tolist()


def test_words_against_regular_expressions():
    rng = random.Random(5)
    for _ in range(300):
        bodies = ["".join(rng.choices("ab-", k=rng.randint(1, 3))) for _ in range(rng.randint(1, 40))]
        globs = [rng.choice(["", "*"]) + f"^{body}^" + rng.choice(["", "*"]) for body in bodies]
        texts = ["".join(rng.choices("ab/-.é1", k=rng.randint(0, 9))) for _ in range(8)]
        matched = uf.WildcardAutomaton(globs, [False] * len(globs)).match(texts)
        for j, glob in enumerate(globs):
            pattern = "".join({"*": ".*", "^": r"(?:[^a-z0-9é]|\A|\Z)"}.get(c, re.escape(c)) for c in glob)
            assert [bool(re.fullmatch(pattern, text)) for text in texts] == matched[:, j].tolist()


def test_blocked_words_stand_alone(spark):
    urls = ["http://a.net/adult", "http://adult.net/", "http://a.net/x-adult/1", "http://a.net/adulthood", "http://a.net/cartoon", "http://a.net/cart?x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = [row.verdict for row in uf.judge_urls(pages).orderBy("page_id").collect()]
    assert verdicts == ["block", "block", "block", "allow", "allow", "block"]


def test_many_rules_from_tables(spark):
    """Ten thousand rules: fewer URLs are read at once, and the verdicts are those of each rule alone."""
    sites = [(("allow", "block")[i % 2], f"site{i}.com", f"/{i % 7}") for i in range(10_000)]
    rules = uf.site_rules(spark.createDataFrame([*sites, sites[0], (None, "x.com", "/")], "verdict string, host string, path string"))
    globs = uf.blocked_globs(spark.createDataFrame([("*^spam^*",), (None,)], "glob string"))
    assert len(rules) == 10_000 and globs == ["*^spam^*"]
    automaton = uf.WildcardAutomaton([f"{r.host}{r.path}*" for r in rules], [False] * len(rules))
    assert automaton.texts_at_once * automaton.words * 8 <= uf.STATE_BYTES
    pages = spark.range(0, 20_000, 37).selectExpr("id AS page_id", "concat('http://www.site', id, '.com/', id % 5, '/spam') AS url")
    for row in uf.judge_urls(pages, rules, globs).collect():
        i = row.page_id
        fits = i < 10_000 and i % 5 == i % 7
        assert (row.rule, row.verdict) == ((f"site{i}.com/{i % 7}", sites[i][0]) if fits else (None, "block"))
