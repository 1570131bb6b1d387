from itertools import product

import pytest
from pyspark.errors import PySparkException

from braidlog.llm.url_rules import apply_url_rules
from tests.llm import brute_force, samples

# All hosts and URLs are synthetic.
RULES = [
    ("test", "/", "allow"),
    ("a.test", "/en/", "block"),
    ("www.a.test", "/en/", "allow"),
    ("a.test", "/en/news", "block"),
    ("b.test", "", "block"),
    ("b.test", "/é", "allow"),
    ("b.test", "/é", "block"),
    *((f"site{i}.invalid", "/", "block") for i in range(300)),
]
HOSTS = [
    "a.test",
    "WWW.A.Test",
    "x.www.a.test",
    "xa.test",
    "b.test",
    "b.test:80",
    "É.invalid",
    "",
]
URL_SUFFIXES = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/newsroom?x=/",
    "#/en/",
    "?to=x://b.test/",
    "/é\n/x",
]
URLS = [
    f"https://{host}{suffix}"
    for host, suffix in product([*HOSTS, "m.site7.invalid"], URL_SUFFIXES)
]
URLS += [None, "", "a.test/en/", "://", f"x://{'a.' * 5000}test/en/{'x/' * 50_000}"]


def create_rules_df(spark, rules):
    return spark.createDataFrame(rules, "host string, path string, verdict string")


@pytest.mark.parametrize(("default", "prefix_bytes"), [("allow", 4), ("block", 1)])
def test_verdicts_match_brute_force(spark, any_scale, default, prefix_bytes):
    rows = [*enumerate(URLS), (None, URLS[3]), *[(3, URLS[3])] * 40]
    pages = samples.with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    rules = create_rules_df(
        spark, [*RULES, (None, "/", "block"), ("B.Test", None, "block")]
    )
    result = apply_url_rules(pages, rules, default, prefix_bytes).collect()
    actual = [
        (row.page_id, row.host, row.path, row.rule, row.verdict) for row in result
    ]
    expected = [
        (page_id, *brute_force.evaluate_url_rules(url, RULES, default))
        for page_id, url in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    samples.assert_conflicting_columns_preserved(result)


def test_uses_default_without_rules_and_rejects_unknown_verdict(spark):
    pages = spark.createDataFrame(
        [("x://a.test/", "stale")], "url string, Verdict string"
    )
    assert apply_url_rules(pages, create_rules_df(spark, [])).first()[1:] == (
        "allow",
        "a.test",
        "/",
        None,
    )
    with pytest.raises(PySparkException, match="allow or block"):
        apply_url_rules(pages, create_rules_df(spark, [("test", "/", "maybe")]))
