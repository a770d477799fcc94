import re

from pyspark.sql import functions as F

from eventmart.llm.url_filter import ALLOW, BLOCK, BLOCK_AT, VOCABULARY, Rule, host_of, judge, path_of

RULES = [Rule("net", "/", BLOCK), Rule("shop.net", "/en/", ALLOW), Rule("shop.net", "/en/old", BLOCK), Rule("a.org", "/", ALLOW)]
# Addresses made up for these tests.
URLS = [
    None, "", "no address", "http://", "https://Shop.NET", "https://shop.net/", "https://www.shop.net/en/1", "https://shop.net/en/older",
    "https://myshop.net/en/1", "https://shop.net:80/en/1", "http://a.org/casino", "http://b.org/casino", "http://b.org/Casino?x=1",
    "http://b.org/?casino", "http://b.org/casinova", "http://free.org/a", "http://free.org/free/free", "http://free.org/bets-1",
    "http://free-bets.org", "http://b.org/see://casino", "x://y://z/casino", "http://b.org/a/freebets", "http://b.org/win2free",
    "http://b.org/écasino", "http://" + "a." * 50_000 + "net/", "http://b.org/" + "x" * 100_000 + "/porn", "http://b.org/casino",
]


def judged_one_by_one(url):
    """The same judgement, term by term and rule by rule."""
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fitting:
        rule = max(fitting, key=lambda r: len(r.host + r.path))
        return host, path, rule.host + rule.path, rule.verdict
    terms = [t for t in VOCABULARY if re.search(rf"(?<![^\W\d_]){t}(?![^\W\d_])", (host + path).lower())]
    return host, path, None, BLOCK if sum(VOCABULARY[t] for t in terms) >= BLOCK_AT else ALLOW


def test_matches_brute_force(spark):
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "id int, url string, verdict string")
    found = rows.select("id", host_of(F.col("url")), path_of(F.col("url")), judge(F.col("url"), RULES).alias("j"))
    results = [(r[1], r[2], r.j.rule, r.j.verdict) for r in found.orderBy("id").collect()]
    assert results == [judged_one_by_one(u) for u in URLS]


def test_empty_table_rules_and_vocabulary(spark):
    rows = spark.createDataFrame([("http://b.org/casino",)], "url string")
    assert rows.select(judge(F.col("url"), [], {})["verdict"]).first()[0] == ALLOW
    assert rows.limit(0).select(judge(F.col("url"), RULES)["verdict"]).count() == 0


def test_several_soft_terms_or_one_strict(spark):
    rows = spark.createDataFrame([("http://free.org/1",), ("http://free.org/bets",), ("http://x.org/spam",)], "url string")
    found = rows.select("url", judge(F.col("url")).alias("j")).collect()
    assert [(r.j.verdict, r.j.terms) for r in found] == [(ALLOW, ["free"]), (BLOCK, ["bets", "free"]), (BLOCK, ["spam"])]
