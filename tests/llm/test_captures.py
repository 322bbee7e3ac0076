import hashlib
import random

from tripflow.llm import captures
from tripflow.llm.captures import url_key

from .rows import prose


def test_url_keys():
    assert url_key("https://www.Example.org/a?b=1#c") == "org,example,www)/a?b=1"
    assert url_key("http://example.org:8080") == "org,example:8080)/"
    assert url_key(None) == "" and url_key("no url") == "no url" and url_key("http://[bad") == "http://[bad"


def test_round_trip_lookup_and_range_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(captures, "BLOCK_CAPTURES", 7)
    rng = random.Random(2)
    same, small = prose(rng, 400), "tiny"
    html = [None, "", small, small, same, same, same, "WARC/1.1\r\n\r\n" + same, prose(rng, 9_000)] + [prose(rng, 50) for _ in range(60)]
    url = [None, "not a url", "http://a.org/x\ny"] + [f"http://h{i % 5}.example.org/{'' if i % 3 else i}" for i in range(3, len(html))]
    rows = [(i, u, h, "file") for i, (u, h) in enumerate(zip(url, html))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, file string").repartition(3)
    captures.write_archives(pages, str(tmp_path / "warc"))
    records = captures.read_archives(spark, str(tmp_path / "warc")).cache()
    found = {r["page_id"]: r for r in records.collect()}
    assert len(found) == len(rows)
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("revisit", 6) if i in (4, 5) else ("response", None))

    captures.write_index(records, str(tmp_path / "index"))
    assert spark.read.parquet(str(tmp_path / "index")).count() > 5
    every = captures.find(pages, str(tmp_path / "index")).collect()
    assert sorted((r["file"], r["offset"]) for r in every) == sorted((r["file"], r["offset"]) for r in found.values())
    wanted = spark.createDataFrame([("http://h1.example.org/",), ("http://nowhere.org/",), (None,)], "url string")
    some = captures.find(wanted, str(tmp_path / "index")).collect()
    expected = [i for i, u in enumerate(url) if url_key(u) in ("", "org,example,h1)/")]
    assert {(r["file"], r["offset"]) for r in some} == {(found[i]["file"], found[i]["offset"]) for i in expected}
    r = found[8]
    fields, payload = captures.read_capture(spark, r["file"], r["offset"], r["length"])
    assert payload.decode() == html[8] and fields["WARC-Target-URI"] == url[8]


def test_no_rows_and_rows_without_id(spark, tmp_path):
    text = "x" * 2_000
    pages = spark.createDataFrame([(None, "u", text), (3, "u", text), (3, "u", text)], "page_id long, url string, html string")
    captures.write_archives(pages, str(tmp_path / "a"))
    rows = captures.read_archives(spark, str(tmp_path / "a")).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in rows) == [(0, "revisit", 3), (3, "response", None), (3, "response", None)]
    captures.write_archives(pages.limit(0), str(tmp_path / "b"))
    records = captures.read_archives(spark, str(tmp_path / "b"))
    assert records.count() == 0
    captures.write_index(records, str(tmp_path / "c"))
    assert captures.find(pages, str(tmp_path / "c")).count() == 0
