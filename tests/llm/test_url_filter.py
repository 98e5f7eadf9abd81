import re
from itertools import product

from syncframe.llm.corpus import create_literal_df
from syncframe.llm.queries import SITE_POLICY
from syncframe.llm.url_filter import index_rules, evaluate_urls, compile_rule_lists
from tests.llm.texts import (
    to_sorted_tuples,
    is_jvm_only,
    lowercase_ascii,
    with_conflicting_columns,
)


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        create_literal_df(spark, [(url,) for url in urls], "url string")
    )


def by_trying_every_rule(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    matching_rules = [
        (len(site + prefix), site + prefix, verdict)
        for verdict, site, prefix in SITE_POLICY
        if f".{lowercase_ascii(host)}".endswith(f".{site}") and path.startswith(prefix)
    ]
    return (
        url,
        lowercase_ascii(host),
        path,
        *max(matching_rules, default=(0, None, "allow"))[1:],
    )


def test_site_rules_match_brute_force_with_jvm_only_plan(shuffled):
    hosts = [
        "org",
        "EXAMPLE.org",
        "a.b.example.org",
        "badexample.org",
        "example.org.net",
        "É.com",
    ]
    hosts += [
        "example.org:80",
        "me@x.com",
        "",
        ".com",
        "com.",
        "a\n.org",
        "org\n",
        "xorg",
    ]
    suffixes = [
        "",
        "/",
        "/es/",
        "/es",
        "/ES/x",
        "/en/1",
        "/en/19?x",
        "/en/2",
        "/fr/#a",
        "/de/\n",
    ]
    suffixes += ["?/de/", "#/es/", "/x.example.org/es/", "/a?u=http://x.com/de/"]
    urls = [f"https://{host}{suffix}" for host, suffix in product(hosts, suffixes)]
    urls += [
        None,
        "",
        "example.org/es/",
        "://",
        "http://com/de/" + "a." * 100_000,
        *urls[:2] * 50,
    ]
    verdicts_df = evaluate_urls(
        make_pages_df(shuffled, urls), compile_rule_lists(shuffled, SITE_POLICY)
    )

    assert is_jvm_only(verdicts_df)
    result = verdicts_df["url", "host", "path", "rule", "verdict"].collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(map(by_trying_every_rule, urls))


def test_pattern_matching_and_precedence(spark):
    block_patterns = [
        "^casino^",
        "||ads.",
        "/img/*.gif^",
        "track",
        "a+b(",
        "/tie/",
        None,
        "^casino^",
    ]
    patterns = [
        *product(["block"], block_patterns),
        ("allow", "/casino/history"),
        ("allow", "/tie/"),
    ]
    site_rules = [
        ("allow", "Safe.net", None),
        ("block", None, "/"),
        (None, "x.net", "/"),
    ]
    expected = {
        "http://casino-win.net/": ("block", "^casino^"),
        "http://x.net/a/CASINO": ("block", "^casino^"),
        "http://occasinos.net/": ("unknown", None),
        "http://x.net/casino/history": ("allow", "/casino/history"),
        "http://m.ads.net/": ("block", "||ads."),
        "http://loads.net/ads.": ("unknown", None),
        "http://x.net/img/a/b.gif?1": ("block", "/img/*.gif^"),
        "http://x.net/img/b.gifts": ("unknown", None),
        "http://x.net/soundtracks": ("block", "track"),
        "http://x.net/?a+b(": ("block", "a+b("),
        "http://x.net/tie/": ("block", "/tie/"),
        "http://casino.safe.net": ("allow", None),
    }
    verdicts_df = evaluate_urls(
        make_pages_df(spark, expected),
        compile_rule_lists(spark, site_rules, patterns),
        "unknown",
    )
    assert {
        row.url: (row.verdict, row.pattern) for row in verdicts_df.collect()
    } == expected


def test_rules_are_indexed_by_least_frequent_token(spark):
    tokens = ["org"] * 3 + ["example"] * 2 + ["es"] + ["en"] * 5
    postings_df = create_literal_df(spark, zip(tokens), "token string")
    index_df = index_rules(
        compile_rule_lists(spark, SITE_POLICY[:3], [("block", "track")]), postings_df
    )
    assert dict(index_df["name", "token"].collect()) == {
        "org/": "org",
        "example.org/es/": "es",
        "example.org/en/1": "example",
        "track": "",
    }


def test_empty_tables(spark):
    assert (
        evaluate_urls(
            make_pages_df(spark, []), compile_rule_lists(spark, SITE_POLICY)
        ).collect()
        == []
    )
    assert (
        evaluate_urls(make_pages_df(spark, ["http://a/"]), compile_rule_lists(spark))
        .first()
        .verdict
        == "allow"
    )
