"""URL rules against plain string comparison, and the automaton against fnmatch."""

import re
from fnmatch import fnmatchcase

from hypothesis import given
from hypothesis import strategies as st

from vendalake.llm.url_rules import RULES, GlobAutomaton, Rule, judge_urls

URLS = [
    None, "", "no scheme", "http://", "http://example.com", "http://example.com/", "HTTP://WWW.Example.COM/en/a?b#c",
    "https://blog.example.com/en/x", "https://notexample.com/en/x", "http://example.com/EN/x", "http://a.net/es/1", "http://net/fr/",
    "http://a.net/es", "http://a.net?x=/es/", "http://a.net#/es/", "http://a.b.net/fr/../en/", "x://y://z.com/", "http://com/", "http://É.com/é",
    "http://example.com:80/en/", "http://a\nb.com/\nen", "http://*.com/*", "http://example.com/en/" + "long" * 3000, "://net/es/",
]


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def plain_verdict(url, rules, default):
    host, path = plain_parts(url)
    fits = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best.verdict if best else default


def test_verdicts_match_string_comparison(spark):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate([*URLS, URLS[5]])], "page_id long, url string, host string")
    many = [Rule("block", f"h{i}.org", f"/{i}/") for i in range(40)] + [Rule("allow", "z.com", "/")]
    for rules, default in ((RULES, "allow"), (many, "block"), ((), "allow")):
        got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules, default).collect()}
        assert got == {i: plain_verdict(url, rules, default) for i, url in enumerate([*URLS, URLS[5]])}
    assert judge_urls(pages.limit(0)).count() == 0


@given(
    st.lists(st.text("ab*", max_size=30).filter(lambda g: "**" not in g), min_size=1, max_size=8),
    st.lists(st.text("ab", max_size=12), min_size=1, max_size=8),
)
def test_automaton_matches_globs(globs, texts):
    found = GlobAutomaton([g.encode() for g in globs]).matches([t.encode() for t in texts])
    assert found.tolist() == [[fnmatchcase(t, g) for g in globs] for t in texts]
