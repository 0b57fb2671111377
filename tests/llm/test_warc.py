"""Fixity audits against comparing all records of both replicas."""

import gzip
import hashlib
import random
from pathlib import Path

from tollgate.llm import warc


def test_audit_finds_exactly_the_damage(spark, folder):
    # The damaged records are made up for the test.
    rng = random.Random(7)
    left = [(f"f{k % 5}", (k // 5) * 70_000 + k % 3, bytes(rng.choices(range(256), k=20))) for k in range(400)]
    left += [("big", 1 << 45, b"far"), ("big", 0, None), (None, 5, b"no file"), ("f1", None, b"no place"), ("twice", 0, b"a"), ("twice", 0, b"a")]
    right = list(left)
    right[10] = (*right[10][:2], b"other")
    right[401] = ("big", 0, b"now full")
    right[402] = (None, 5, b"changed")
    del right[405], right[200:203]
    right += [("new", 0, b"x"), ("f0", 99, b"y")]
    columns = "file string, offset long, content binary"
    got = warc.audit_replica(spark.createDataFrame(left, columns), spark.createDataFrame(right, columns).repartition(3), folder).collect()

    def held(rows, place):
        return ",".join(sorted(hashlib.sha256(c or b"").hexdigest() for f, o, c in rows if (f, o) == place))

    want = set()
    for place in {r[:2] for r in [*left, *right]}:
        expected, found = held(left, place), held(right, place)
        if expected != found:
            want.add((*place, "missing" if not found else "unexpected" if not expected else "altered", expected, found))
    assert {tuple(r) for r in got} == want and len(got) == len(want) == 9


def test_equal_and_empty_replicas(spark, folder):
    rows = spark.createDataFrame([("a", 0, b"1"), ("a", 10, b"2")], "file string, offset long, content binary")
    assert warc.audit_replica(rows, rows.repartition(2), folder).count() == 0
    assert warc.audit_replica(rows.limit(0), rows.limit(0), folder + "-2").count() == 0
    assert {r.fault for r in warc.audit_replica(rows, rows.limit(0), folder + "-3").collect()} == {"missing"}


def test_record_states_its_length(spark):
    pages = spark.createDataFrame([("http://a/é", "<p>é</p>", "1", 0), (None, None, None, 0)], "url string, html string, id string, content int")
    full, empty = [bytes(r[0]) for r in pages.select(warc.response_record("url", "html", "id")).collect()]
    head, body = full.split(b"\r\n\r\n", 1)
    assert head.startswith(b"WARC/1.1\r\n") and b"Content-Length: 9" in head and body == "<p>é</p>\r\n\r\n".encode()
    assert b"Content-Length: 0" in empty


def _write(folder: Path, files: dict[str, list[bytes]]) -> str:
    folder.mkdir()
    for name, records in files.items():
        (folder / name).write_bytes(b"".join(map(gzip.compress, records)) if name.endswith(".gz") else b"".join(records))
    return str(folder)


def test_written_archives_are_scanned_in_parts_and_audited(spark, folder, tmp_path):
    # The pages, and the damage to them, are made up for the test.
    rng = random.Random(11)

    def record(size: int) -> bytes:
        body = rng.randbytes(size).replace(b"WARC", b"....") + b"\r\n\r\n"
        return b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)

    good = {name: [record(rng.choice((0, 10, 3000))) for _ in range(60)] for name in ("a.warc", "b.warc", "c.warc.gz")} | {"empty.warc": []}
    bad = {name: list(records) for name, records in good.items()}
    for name, k in (("a.warc", 0), ("b.warc", 33), ("c.warc.gz", 59)):
        bad[name][k] = bad[name][k][:-5] + b"?" + bad[name][k][-4:]
    bad["a.warc"].pop()
    places = {name: [sum(map(len, records[:k])) for k in range(len(records))] for name, records in good.items()}
    want = {(name, places[name][k], len(r), hashlib.sha256(r).hexdigest()) for name, records in good.items() for k, r in enumerate(records)}

    sizes = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(sizes, "7001")  # several parts for each plain file
    try:
        archive, replica = [warc.scan_archive(spark, _write(tmp_path / side, files)) for side, files in (("good", good), ("bad", bad))]
        got = [tuple(r) for r in archive.collect()]
        assert set(got) == want and len(got) == len(want)
        faults = {(r.file, r.offset, r.fault) for r in warc.audit_digests(archive, replica, folder).collect()}
    finally:
        spark.conf.unset(sizes)
    assert faults == {("a.warc", 0, "altered"), ("b.warc", places["b.warc"][33], "altered"), ("c.warc.gz", places["c.warc.gz"][59], "altered"),
                      ("a.warc", places["a.warc"][59], "missing")}


def test_lost_first_bytes_show(spark, folder, tmp_path):
    # The records are made up for the test.
    whole, cut = [warc.scan_archive(spark, _write(tmp_path / side, {"a.warc": [content]}))
                  for side, content in (("whole", b"WARC/1.0\r\n\r\nx"), ("cut", b"0\r\n\r\nx"))]
    assert [r.fault for r in warc.audit_digests(whole, cut, folder).collect()] == ["altered"]
