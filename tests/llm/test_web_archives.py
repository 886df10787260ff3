"""Round trips through compressed web archives, and archives with made-up damage."""

import struct

import pytest
import zstandard

from eventide.llm import web_archives


def _pages():
    """Made-up pages: copies, empty and missing texts, odd addresses, and one long page."""
    body = "<html><body>" + "".join(f"<p>paragraph {k} of a page</p>" for k in range(40))
    rows = [(k, f"http://site.example/{k}", f"{body}<i>{k % 30}</i></body></html>") for k in range(10, 70)]
    return [*rows, (1, None, None), (2, "", ""), (3, "http://a.example/x y\r\nWARC-Type: z", "\r\n\r\nWARC/1.1"),
            (4, "http://ä.example", "é" * 300_000), (None, "http://b.example", "only one"), (None, "u", rows[0][2]), (5, "v", "P*M\x18\0\0\0\0")]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(*row, "x", 0) for row in _pages()]
    return spark.createDataFrame(rows, "page_id long, url string, html string, content string, n int").repartition(3)


@pytest.mark.parametrize("with_dictionary,least", [(True, 0), (False, 100)])
def test_pages_come_back(spark, pages, tmp_path, with_dictionary, least):
    dictionary = web_archives.train_dictionary(pages, size=1024) if with_dictionary else b""
    assert bool(dictionary) == with_dictionary
    web_archives.write_archives(pages, str(tmp_path / "out"), dictionary, least)
    first = {}
    for page, _, html in _pages():
        if page is not None and len((html or "").encode()) >= least:
            first[html or ""] = min(page, first.get(html or "", page))
    want = []
    for page, _, html in _pages():
        data, other = (html or "").encode(), first.get(html or "")
        other = None if other == page else other
        want.append((f"urn:page:{'' if page is None else page}", "response" if other is None else "revisit",
                     None if other is None else f"urn:page:{other}", len(data), web_archives.digest(data),
                     data if other is None else None, None))
    found = web_archives.read_archives(spark, str(tmp_path / "out"))
    rows = [(r.record_id, r.type, r.refers_to, r.payload_bytes, r.payload_digest,
             None if r.payload is None else bytes(r.payload), r.fault) for r in found.collect()]
    assert sorted(rows, key=repr) == sorted(want, key=repr)
    uris = {r.record_id: r.uri for r in web_archives.read_archives(spark, str(tmp_path / "out"), payloads=False).collect()}
    assert uris["urn:page:1"] == "urn:page:1" and uris["urn:page:3"] == "http://a.example/x%20y%0D%0AWARC-Type:%20z"


def test_no_pages(spark, pages, tmp_path):
    assert web_archives.train_dictionary(pages.limit(0)) == b""
    web_archives.write_archives(pages.limit(0), str(tmp_path / "out"))
    assert web_archives.read_archives(spark, str(tmp_path / "out")).count() == 0


def _record(**changed):
    fields = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x:1>", "WARC-Date": "2024-01-01T00:00:00Z", "Content-Length": "5"}
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | changed).items() if v)
    return f"WARC/1.1\r\n{head}\r\nhello\r\n\r\n".encode()


@pytest.mark.parametrize("data,fault", [
    (_record(), None),
    (_record(**{"Content-Length": "4"}), "content-length"),
    (_record(**{"Content-Length": "-5"}), "content-length"),
    (_record() + _record(), "content-length"),
    (_record(**{"WARC-Date": ""}), "warc-date is missing"),
    (_record(**{"WARC-Block-Digest": "sha1:AAAA"}), "digest of the block"),
    (_record().replace(b"WARC/1.1", b"WARC/9"), "version"),
    (b"", "version"),
])
def test_faults_of_records(data, fault):
    assert web_archives.parse_record(data)["fault"] == fault


def test_compressed_dictionary_and_a_cut_archive():
    samples = [_record(**{"WARC-Record-ID": f"<urn:x:{k}>", "X": "some words " * (k % 9)}) for k in range(400)]
    dictionary = zstandard.train_dictionary(1024, samples)
    pack = zstandard.ZstdCompressor(dict_data=dictionary).compress
    held = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    data = struct.pack("<II", 0x184D2A5D, len(held)) + held + pack(samples[0]) + struct.pack("<II", 0x184D2A53, 3) + b"abc"
    end = len(data)
    data += pack(samples[1])
    assert [d for _, d in web_archives.frames_of(memoryview(data))] == samples[:2]
    assert list(web_archives.frames_of(memoryview(data[:-3])))[1] == (end, None)
