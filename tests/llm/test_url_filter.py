from gigbook.llm.url_filter import judge_urls, split_url


def brute(rules, host, path):
    fits = []
    for rule, verdict in rules:
        h, slash, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith(slash + p):
            fits.append((len(rule), verdict == "block", rule, verdict))
    return max(fits)[2:] if fits else (None, "allow")


def test_longest_rule_wins(spark):
    rules = [("com/", "allow"), ("a.com/en/", "block"), ("b.a.com/en/x", "allow"), ("a.com/e", "block"),
             ("net", "block"), ("org/en/", "allow"), ("org/en/", "block")]
    hosts = ["a.com", "b.a.com", "c.b.a.com", "aa.com", "com", "net", "x.net", "org", ""]
    paths = ["", "/", "/e", "/en", "/en/", "/en/x", "/en/xy/z", "/english/en/"]
    urls = [f"http://{h}{p}?q=/en/#f" for h in hosts for p in paths]
    df = spark.createDataFrame([(u, 1, "old") for u in urls], "url string, row int, host string")
    for r in judge_urls(df, rules).collect():
        assert (r.rule, r.verdict) == brute(rules, *split_url(r.url)), r.url


def test_parts_of_odd_urls(spark):
    assert split_url("HTTPS://Ex.Com:80/A?b") == ("ex.com:80", "/A")
    assert split_url("x://É.de#/a") == ("É.de", "")
    df = spark.createDataFrame([(None,), ("",), ("no scheme.com/",), ("http://" + "a." * 5000 + "com/" + "/x" * 5000,)], "url string")
    assert [(r.rule, r.verdict) for r in judge_urls(df).collect()] == [(None, "allow")] * 3 + [("com/", "allow")]
    assert judge_urls(df.limit(0)).count() == 0
