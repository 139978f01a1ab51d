"""WARC archives read back whole, however they are split."""

import gzip
import io
import random

from tradelens.llm.warc import GZIP_MAGIC, digest_of, read_warc, record, records_in, write_warc


def test_every_record_belongs_to_one_range():
    rng = random.Random(10)
    parts, starts = [b"\x00junk", GZIP_MAGIC + b"junk"], []
    for i in range(30):
        starts.append(sum(map(len, parts)))
        # Random bytes don't shrink, so whole magic numbers stay visible inside records.
        parts.append(record(f"r{i}", None, rng.randbytes(rng.choice([0, 10, 900])) + GZIP_MAGIC * 3, "d", None))
    parts.append(gzip.compress(b"not a record"))
    parts.append(record("cut", None, rng.randbytes(500), "d", None)[:-40])
    data = b"".join(parts)
    for size in (1, 7, 100, 1000, len(data)):
        got = [at for start in range(0, len(data), size)
               for at, _ in records_in(io.BytesIO(data), start, min(len(data), start + size))]
        assert got == starts


def test_round_trip(spark, tmp_path):
    big = "é<p>" * 60_000
    pages = [(5, "http://a/ b\n", "same"), (3, None, "same"), (9, "u", "same"), (1, "u", None), (2, "u", ""),
             (7, "u", big), (8, "u", "x\r\n\r\ny"), (None, "u", "alone"), (None, "u", "same"), (4, "u", "twice"),
             (4, "u", "twice")]
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, id int")
    folder = f"file://{tmp_path}/warc"
    assert write_warc(frame, folder) == len(pages)
    got = read_warc(spark, folder, split_bytes=700).collect()
    first = {"same": 3, "": 1, "twice": 4}
    want = []
    for key, _, html in pages:
        payload, head = (html or "").encode(), first.get(html or "", key)
        again = head != key
        want.append((f"urn:page:{'' if key is None else key}", len(payload), digest_of(payload),
                     "revisit" if again else "response", f"urn:page:{head}" if again else None,
                     b"" if again else payload))
    rows = [(r["record_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"],
             bytes(r["payload"])) for r in got]
    assert sorted(rows, key=str) == sorted(want, key=str)
    assert {r["target_uri"] for r in got if r["record_id"] == "urn:page:5"} == {"http://a/%20b%0A"}


def test_large_payloads_only_are_revisited(spark, tmp_path):
    frame = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
                                  "page_id long, url string, html string")
    write_warc(frame, str(tmp_path / "w"), min_revisit_bytes=3)
    got = {r["record_id"]: r["record_type"] for r in read_warc(spark, str(tmp_path / "w")).collect()}
    assert [got[f"urn:page:{i}"] for i in (1, 2, 3, 4)] == ["response"] * 3 + ["revisit"]


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert write_warc(none, str(tmp_path / "w")) == 0
