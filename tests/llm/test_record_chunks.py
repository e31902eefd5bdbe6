import hashlib

from spokeline.llm.record_chunks import archive_and_read, record_summary

SCHEMA = "page_id long, url string, html string, record_type int"


def test_round_trip(spark):
    long = "<p>gears é</p>\r\n\r\nWARC/1.1\r\n" * 90
    pages = {1: long, 2: "short", 3: None, 4: "", 5: long, 6: long, 7: "short", 8: "x" * 999, 9: "x" * 999,
             10: "y" * 1000, 12: "y" * 1000, -3: "z" * 1400}
    rows = [(i, None if i == 2 else f"http://a.com/{i}\r\nX: y", html, 0) for i, html in pages.items()]
    chunks = archive_and_read(spark.createDataFrame(rows, SCHEMA).repartition(3), chunk_bytes=700)
    found = {r.record_id: r for r in record_summary(chunks).collect()}
    refers = {1: 6, 5: 6, 10: 12}
    assert set(found) == set(pages)
    for i, html in pages.items():
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (
            ("revisit", refers[i]) if i in refers else ("response", None))
    parts = sorted((r for r in chunks.collect() if r.record_id == 6), key=lambda r: r.chunk)
    assert b"".join(bytes(r.data) for r in parts) == long.encode() and len(parts) > 3
    so_far = b""
    for part in parts:
        so_far += bytes(part.data)
        assert len(part.data) <= 700 and part.digest_so_far == hashlib.sha1(so_far).hexdigest()


def test_repeated_rows_and_empty_table(spark):
    page = "w" * 2000
    rows = [(1, "u", page, 0), (1, "u", page, 0), (0, None, page, None)]
    found = record_summary(archive_and_read(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.record_id, r.record_type, r.payload_bytes) for r in found) == [
        (0, "revisit", 2000), (1, "response", 2000), (1, "response", 2000)]
    assert record_summary(archive_and_read(spark.createDataFrame([], SCHEMA))).count() == 0
