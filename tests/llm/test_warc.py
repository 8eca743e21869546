import gzip
import hashlib

from pyarrow import fs

from tollgate.llm import warc

# Pages made up for the test; the blank lines and headers inside payloads must not end a record.
PAGES = [(3, "http://a/ b\r\nX: 1", "<p>" + "x" * 200), (1, None, "<p>" + "x" * 200), (2, "http://c", "short"),
         (4, "http://d", "short"), (5, "http://e", None), (6, "", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 9),
         (7, "http://é", "é" * 3_000_000), (None, "http://n", "none")]


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    archives = warc.archive_pages(spark, pages)
    got = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    for page, _, html in PAGES:
        data = (html or "").encode()
        row = got[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = page == 3
        assert (row["record_type"], row["refers_to"]) == (("revisit", 1) if revisit else ("response", None))
        assert bytes(row["payload"]) == (b"" if revisit else data)
    name = archives.first()["archive"]
    system, path = fs.FileSystem.from_uri(name)
    with system.open_input_stream(path, compression=None) as f:
        whole = f.read()
    with system.open_input_stream(path + ".idx", compression=None) as f:
        index = [line.split(b" ") for line in f.read().splitlines()]
    assert sum(int(size) for _, size, _ in index) == len(whole)
    assert all(gzip.decompress(whole[int(at) : int(at) + int(size)]).startswith(b"WARC/1.1") for at, size, _ in index)


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.archive_pages(spark, pages)).count() == 0
