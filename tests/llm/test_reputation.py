from tallyspark.llm import reputation as R

PAGES = "page_id bigint, url string, host string"
OUTCOMES = "url string, bad int"


def judge(spark, urls, outcomes=()):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], PAGES)
    return {r.page_id: r for r in R.judge_urls(pages, spark.createDataFrame(list(outcomes), OUTCOMES)).collect()}


def test_host_path_and_rules(spark):
    cases = {
        "HTTP://WWW.Example.NET/en/Page?x=/a#b": ("www.example.net", "/en/Page", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://anexample.com/de/x": ("anexample.com", "/de/x", None, "allow"),
        "http://m.example.com/de/x": ("m.example.com", "/de/x", "example.com/de/", "block"),
        "http://a.org/fr/http://b.net/": ("a.org", "/fr/http://b.net/", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"), "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "://net/": ("net", "/", "net/", "block"), "no scheme/net/": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "": ("", "", None, "allow"), "x\ny://É.NET/a\nb?c": ("É.net", "/a\nb", "net/", "block"), "http://?q": ("", "", None, "allow")}
    found = judge(spark, cases)
    assert [tuple(found[i])[1:5] for i in range(len(cases))] == list(cases.values())


def test_evidence_decides_and_is_shrunk_to_the_parent(spark):
    outcomes = [(f"http://h{h}.good.com/{i}", int(i == 0)) for h in range(8) for i in range(20)]
    outcomes += [(f"http://h{h}.bad.com/{i}", int(i > 1)) for h in range(8) for i in range(20)]
    outcomes += [("http://new.good.com/1", 1), ("http://h1.good.com/x", None)]
    found = judge(spark, ["http://h1.bad.com/", "http://unseen.bad.com/", "http://h1.good.com/", "http://new.good.com/",
                          "http://a.co.uk/"], outcomes)
    assert [found[i].verdict for i in range(5)] == ["block", "block", "allow", "allow", "allow"]


def test_outcomes_of_every_form_of_numbered_path(spark):
    urls = ["http://a.com/en/1", "http://a.com/en/2.html?x=9", "http://a.com/en/3/#top", "http://a.com/en/x3", "http://a.com/4/en"]
    labels = spark.createDataFrame([(1, 0, 0), (2, 1, 1), (3, 1, 0), (4, 0, 0)], "doc_id bigint, quality int, toxic int")
    found = R.page_outcomes(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], PAGES), labels).collect()
    assert sorted(map(tuple, found)) == list(zip(urls[:3], [1, 1, 0]))


def test_registered_domain(spark):
    hosts = spark.createDataFrame([("a.b.co.uk",), ("a.b.com",), ("com",), ("",), ("u@x.y.de:80",)], "host string")
    assert [(r.suffix, r.domain) for r in R.with_site(hosts).collect()] == [
        ("co.uk", "b.co.uk"), ("com", "b.com"), ("com", "com"), ("", ""), ("de", "y.de")]


def test_empty_table(spark):
    assert judge(spark, []) == {}
