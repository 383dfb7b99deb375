from skytally.llm.url_filter import judge_urls

URLS = [
    (1, "http://a.example.net/en/x?q=1"),
    (2, "https://other.net/en/"),
    (3, "https://NET/x"),
    (4, "http://www.example.com/de/1#top"),
    (5, "http://example.com/fr/1"),
    (6, "http://spam.test/buy/?id=9"),
    (7, "http://spam.test/buy"),
    (8, "http://spam.test/other"),
    (9, None),
    (10, "no scheme"),
    (11, ""),
    (12, "http://mynet/x"),
    (7, "http://spam.test/buy"),
]


def judged(spark, **options):
    pages = spark.createDataFrame([(*r, "mine") for r in URLS], "page_id int, url string, verdict string")
    listed = spark.createDataFrame([("https://spam.test/buy/",), (None,), ("https://spam.test/buy",)], "url string")
    return sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed, **options).collect())


def test_rules_list_and_odd_urls(spark):
    assert judged(spark) == [
        (1, "a.example.net", "/en/x", "example.net/en/", "allow"),
        (2, "other.net", "/en/", "net/", "block"),
        (3, "net", "/x", "net/", "block"),
        (4, "www.example.com", "/de/1", "example.com/de/", "block"),
        (5, "example.com", "/fr/1", None, "allow"),
        (6, "spam.test", "/buy/", None, "block"),
        (7, "spam.test", "/buy", None, "block"),
        (7, "spam.test", "/buy", None, "block"),
        (8, "spam.test", "/other", None, "allow"),
        (9, "", "", None, "allow"),
        (10, "", "", None, "allow"),
        (11, "", "", None, "allow"),
        (12, "mynet", "/x", None, "allow"),
    ]


def test_a_full_filter_changes_nothing(spark):
    pages = spark.range(500).selectExpr("id", "concat('http://h.test/', id) AS url")
    listed = pages.where("id % 3 = 0")
    verdicts = judge_urls(pages, listed, max_blocks=1)
    assert verdicts.where("(verdict = 'block') != (id % 3 = 0)").count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id int, url string")
    assert judge_urls(none, none).count() == 0
