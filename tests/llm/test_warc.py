import hashlib

from pyspark.sql import functions as F

from procurelens.llm.warc import read_archives, write_archives

LONG = "<p>é" * 60


def test_round_trip(spark, tmp_path):
    rows = [(5, "u5", LONG), (2, "u 2\r\nX: y", LONG), (9, None, LONG), (1, "u1", "short"), (3, "u3", "short"), (4, "u4", None),
            (6, "u6", "\r\n\r\n" + LONG), (None, "u", LONG), (7, "twice", "x" * 200), (7, "twice", "x" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = write_archives(pages, str(tmp_path / "archives"))
    found = sorted(map(tuple, read_archives(index).collect()), key=str)

    def record(page_id, html):
        payload = (html or "").encode()
        refers_to = 2 if html == LONG and page_id in (5, 9) else None
        return (page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if refers_to else "response", refers_to,
                None if refers_to else payload)

    assert [r[:5] for r in found] == [r[:5] for r in sorted((record(i, html) for i, _, html in rows), key=str)]
    assert {bytes(r[5]) for r in found if r[5] is not None} == {(html or "").encode() for _, _, html in rows}
    one = read_archives(index.where("page_id = 6")).collect()
    assert [(r.page_id, bytes(r.payload)) for r in one] == [(6, rows[6][2].encode())]


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, str(tmp_path / "none"))).withColumn("x", F.lit(1)).collect() == []


def test_many_frames_and_bundles(spark, tmp_path):
    rows = [(i, f"u{i}", f"page {i} " + "".join(hashlib.sha256(f"{i} {k}".encode()).hexdigest() for k in range(40 * (i % 7))))
            for i in range(200)] + [(200, "long", "é" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    index = write_archives(pages, str(tmp_path / "archives"), frame_bytes=10_000, bundle_bytes=50_000)
    places = index.agg(F.max("frame"), F.max("frame_start"), F.max("record_start"), F.countDistinct("bundle")).first()
    assert all(place > 2 for place in places)
    assert {r.page_id: bytes(r.payload).decode() for r in read_archives(index).collect()} == {i: html for i, _, html in rows}


def test_reading_tasks_grow_with_the_archives(spark):
    def tasks(records):
        index = spark.range(records).selectExpr(
            "id page_id", "concat('b', id % 2) bundle", "cast(id as int) frame", "id frame_start", "1L frame_bytes", "0L record_start",
            f"{1 << 20}L record_bytes")
        return read_archives(index).rdd.getNumPartitions()

    assert [tasks(records) for records in (1, 64, 640)] == [1, 5, 41]
