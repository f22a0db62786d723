"""URL rules and WARC derivatives on small pages, with odd rows."""

import base64
import gzip
import glob
import hashlib
import time

from pyspark.sql import functions as F

from tidemark.llm import url_filter, warc


def test_url_rules_match_brute_force(spark):
    hosts = ["example.com", "www.example.com", "a.b.example.com", "xexample.com", "net", "shop.net", "org", "EXAMPLE.com", ""]
    paths = ["", "/", "/en/", "/en/x?q=/fr/", "/en", "/es/1#top", "/fr/2", "/EN/"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "http://net/es/ü\n/x", "http://net"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("key", F.lit("clash"))

    def expected(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = rest[:min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
        path = rest[len(host):].split("?")[0].split("#")[0]
        host = host.lower()
        fits = [(len(rule), verdict, rule) for verdict, rule in url_filter.URL_RULES
                if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
        best = max(fits, default=(0, "allow", None))
        return host, path, best[2], best[1]

    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls)}
    assert url_filter.filter_urls(pages.where("false")).collect() == []


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    levels = url_filter.build_cascade(universe.where("key % 97 = 0"), universe)
    assert len(levels) > 1
    wrong = universe.where(url_filter.is_listed(levels, F.col("key")) != (F.col("key") % 97 == 0))
    assert wrong.isEmpty()


def test_text_of_pages_whose_head_has_no_end_tag():
    head = "<html><head><meta charset=utf-8><script>var a = '<body>'</script><!-- <p> --><title>T</title><link href=/s>"
    for start in ("<body class=x>", "", "<style>p{}</style>\n"):
        assert warc.visible_text(head + start + "<p>Hello</p>world") == "Hello\nworld"
    assert warc.visible_text(head + "Hello") == "Hello"
    assert warc.visible_text(head + "<body>Hello<script>w.write('<head></head>')</script> you") == "Hello you"
    assert warc.visible_text(head + "<x>gone</x></head><body>Hello") == "Hello"
    assert warc.visible_text("<head><script>var a</head><body>Hello") == "Hello"


def test_records_keep_the_digest_of_their_response(spark):
    rows = [(1, "caf\u00e9", warc.digest("caf\u00e9".encode("latin-1"))), (2, "caf\u00e9", None)]
    responses = spark.createDataFrame(rows, "page_id long, payload string, payload_digest string").withColumns(
        {c: F.lit("x") for c in ("record_id", "target_uri", "date", "http_headers")})
    records = warc.build_derivatives(responses).collect()
    expected = {1: rows[0][2], 2: warc.digest("caf\u00e9".encode())}
    assert len(records) == 4 and all(r.source_digest == expected[r.page_id] for r in records)
    assert all(expected[r.page_id] in r.block for r in records if r.record_type == "metadata")


def test_derivatives_refer_to_their_response(spark, tmp_path):
    page = ("<html lang=en><head><title>A &amp; B</title><style>p{}</style></head><body><p>Hello <b>w</b>orld</p>"
            "<script>var t='</p>'</script><ul><li>1 &lt; 2<li>x</ul><a href=/y>go</a><!-- no --></body></html>")
    rows = [(1, "<urn:uuid:1>", "http://a/", "2024-01-01T00:00:00Z", "Content-Type: text/html\r\nX-Id: 5\r\n", page),
            (2, None, None, None, None, None)]
    responses = spark.createDataFrame(rows, "page_id long, record_id string, target_uri string, date string, "
                                      "http_headers string, payload string").withColumn("block", F.lit("clash"))
    records = warc.build_derivatives(responses)
    got = {(r.page_id, r.record_type): r for r in records.collect()}
    assert len(got) == 4
    text, meta = got[1, "conversion"], got[1, "metadata"]
    assert text.block == "Hello world\n1 < 2\nx\ngo" and got[2, "conversion"].block == ""
    assert "WARC-Refers-To: <urn:uuid:1>\r\n" in text.header and "WARC-Refers-To: <urn:uuid:1>\r\n" in meta.header
    assert "title: A & B\r\n" in meta.block and "X-Id: 5\r\n" in meta.block and meta.source_digest in meta.block
    assert text.block_digest == "sha1:" + base64.b32encode(hashlib.sha1(text.block.encode()).digest()).decode()
    warc.write_warc(records.coalesce(1), str(tmp_path / "out"))
    data = b"".join(gzip.open(f).read() for f in glob.glob(str(tmp_path / "out" / "*.gz")))
    count = 0
    while data:  # reads record by record, by Content-Length
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert head.startswith(b"WARC/1.1") and rest[size:size + 4] == b"\r\n\r\n"
        data, count = rest[size + 4:], count + 1
    assert count == 4


def test_broken_pages_and_long_hosts_take_linear_time(spark):
    start = time.monotonic()
    for tag in ("<a ", "<p ", "<title ", "<title>", "<head ", "<head>", "<html ", "<script ", "<!--", "<meta ", "&lt"):
        page = tag * (1_000_000 // len(tag))
        warc.derive({"page_id": 1, "record_id": "r", "target_uri": "u", "date": "d", "http_headers": "", "payload": page,
                     "payload_digest": None})
    assert time.monotonic() - start < 60
    url = "http://" + "a." * 4000 + "example.com/en/x"
    pages = spark.createDataFrame([(1, url), (2, "http://net/es/")], "page_id long, url string")
    assert {r.page_id: r.rule for r in url_filter.filter_urls(pages).collect()} == {1: "example.com/en/", 2: "net/es/"}
    assert time.monotonic() - start < 90
