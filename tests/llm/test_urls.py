"""Tests for URL rule matching, including a brute-force comparison. All URLs are synthetic."""

from schoolrun.llm.queries import URL_RULES
from schoolrun.llm.urls import apply_url_rules, create_rule_table


def run_judge_urls(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return [
        tuple(row[2:])
        for row in sorted(apply_url_rules(pages_df, rules, **options).collect())
    ]


def brute_force(host, path, rules):
    matches = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return max(matches)[2:] if matches else (None, "allow")


def test_url_parsing_and_rule_matching_edge_cases(spark):
    www = "www.example.com"
    cases = {
        "https://WWW.Example.com/en/A?x=/#y": (www, "/en/A", f"{www}/en/", "allow"),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://awww.example.com/en/1": (
            "awww.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://anexample.com/en/1": ("anexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "http://example.com./en/": ("example.com.", "/en/", None, "allow"),
        "://É.net/fr/\n://x": ("É.net", "/fr/\n://x", "net/fr/", "block"),
        "x://net/es/": ("net", "/es/", "net/es/", "block"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_judge_urls(spark, cases, create_rule_table(spark, URL_RULES)) == list(
        cases.values()
    )


def test_nested_rules_across_many_ranges_match_brute_force(spark, random):
    def random_address(max_labels):
        labels = random.choices(
            ["a", "b", "ab", "a-", "é"], k=random.randint(1, max_labels)
        )
        return ".".join(labels), "/" + "".join(
            random.choices("a/!😀", k=random.randrange(max_labels + 2))
        )

    rules = [
        (random.choice(["allow", "block"]), *random_address(3)) for _ in range(300)
    ]
    addresses = [random_address(4) for _ in range(2_000)] + [("a.a", "/a")] * 1_000
    rules_df = spark.createDataFrame(rules, "verdict string, host string, path string")
    result = run_judge_urls(
        spark, [f"http://{host}{path}" for host, path in addresses], rules_df
    )
    assert result == [
        (*address, *brute_force(*address, rules)) for address in addresses
    ]


def test_null_rule_fields_and_default_verdict(spark):
    rules = [("allow", "A.org", None), ("allow", None, "/"), (None, "b.org", "/")]
    urls = ["http://a.org", "http://b.org/"]
    result = run_judge_urls(
        spark, urls, create_rule_table(spark, rules), default="block"
    )
    assert [row[2:] for row in result] == [("a.org", "allow"), (None, "block")]
    assert [
        row[2:] for row in run_judge_urls(spark, urls, create_rule_table(spark, []))
    ] == [(None, "allow")] * 2
