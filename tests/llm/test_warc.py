import base64
import hashlib
import os
import random
import zlib

from geoweather.llm.warc import gzip_record, parse_record, read_archives, salvage, write_archives


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(i, payload):
    return gzip_record(str(i), "http://a.example/", None, hashlib.sha1(payload).hexdigest(), len(payload), payload)


def test_pages_come_back_with_revisits(spark, workspace):
    html = ["<p>é</p>", None, "", "same", "same", "a\r\n\r\nWARC/1.1\r\nb", "same", "x" * 300_000]
    pages = spark.createDataFrame(list(enumerate(["http://a b/", None] * 4)), "record_id long, uri string")
    pages = pages.join(spark.createDataFrame(list(enumerate(html)), "record_id long, payload string"), "record_id")
    write_archives(pages, f"{workspace.folder}/archives", workspace)
    rows = {int(r["record_id"].rpartition(":")[2]): r for r in read_archives(spark, f"{workspace.folder}/archives").collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        payload = (text or "").encode()
        same = max(j for j, t in enumerate(html) if (t or "") == (text or ""))
        r = rows[i]
        assert r["problem"] is None and r["payload_bytes"] == len(payload) and r["payload_digest"] == sha1(payload)
        assert r["record_type"] == ("response" if same == i else "revisit")
        assert r["refers_to"] == (None if same == i else f"urn:page:{same}")
        assert r["payload"] == (payload if same == i else None)


def test_archive_is_one_gzip_member_per_record():
    big = os.urandom(1000) + bytes(17 << 20)
    packed = record(1, b"abc") + record(2, big) + record(3, b"")
    assert packed[-1] == 0
    found = [r for _, _, records, problem in salvage(packed) for r in records if problem is None]
    assert [r.http_parts[1] for r in found] == [b"abc", big, b""]


def test_salvage_skips_damage_and_reports_the_gap():
    rng = random.Random(7)
    records = [record(i, bytes(rng.choices(b"abcdef <>\n", k=500))) for i in range(30)]
    broken = {4: lambda r: r[:100] + b"\xff\xff" + r[102:], 11: lambda r: r[:-40], 12: lambda r: b"junk" + r[4:], 29: lambda r: r[:60]}
    parts = [broken.get(i, bytes)(r) for i, r in enumerate(records)]
    data, starts = b"".join(parts), [sum(map(len, parts[:i])) for i in range(31)]
    found = list(salvage(data))
    good = [r.headers["warc-record-id"] for _, _, rs, _ in found for r in rs]
    assert good == [f"<urn:page:{i}>" for i in range(30) if i not in broken]
    gaps = [(a, b) for a, b, _, problem in found if problem]
    assert gaps == [(starts[4], starts[5]), (starts[11], starts[13]), (starts[29], starts[30])]
    assert [a for a, *_ in found] == [0, *(b for _, b, *_ in found[:-1])] and found[-1][1] == len(data)


def test_salvage_of_plain_archives():
    plain = [zlib.decompress(record(i, b"payload %d" % i), wbits=31) for i in range(5)]
    plain[2] = plain[2].replace(b"payload", b"PAYLOAD")
    data = b"".join(plain)
    found = list(salvage(data))
    assert [r.headers["warc-record-id"] for _, _, rs, _ in found for r in rs] == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
    assert [p for *_, p in found if p] == ["payload does not match its digest"]
    assert parse_record(data)[1] == len(plain[0])


def test_salvage_inside_a_member_of_many_records():
    rng = random.Random(2)
    plain = [zlib.decompress(record(i, b"payload %d" % i + rng.randbytes(3000)), wbits=31) for i in range(40)]
    plain[2] = plain[2].replace(b"payload", b"PAYLOAD")
    packer = zlib.compressobj(wbits=31)
    member = packer.compress(b"".join(plain)) + packer.flush()
    last = record(40, b"next member")

    def read(data):
        found = list(salvage(data))
        ids = [int(r.headers["warc-record-id"][10:-1]) for _, _, rs, _ in found for r in rs]
        return ids, [(a, b) for a, b, _, problem in found if problem]

    others = [i for i in range(40) if i != 2]
    assert read(member + last) == ([*others, 40], [(0, len(member))])
    wrong_sum = member[:-8] + bytes(4) + member[-4:]
    assert read(wrong_sum + last) == ([*others, 40], [(0, len(member))] * 2)
    ids, gaps = read(member[: len(member) // 2])
    assert ids == others[: len(ids)] and len(ids) >= 17 and gaps


def test_damaged_member_without_compression_gives_each_record_once():
    plain = [zlib.decompress(record(i, b"payload %d" % i), wbits=31) for i in range(4)]
    packer = zlib.compressobj(level=0, wbits=31)
    member = packer.compress(b"".join(plain)) + packer.flush()
    wrong_sum = member[:-8] + bytes(4) + member[-4:]
    changed = member.replace(b"payload 1", b"PAYLOAD 1")
    for damaged, ids in ((wrong_sum, [0, 1, 2, 3, 4]), (changed, [0, 2, 3, 4])):
        for last in (record(4, b"next member"), zlib.decompress(record(4, b"next record"), wbits=31)):
            found = list(salvage(damaged + last))
            assert [r.headers["warc-record-id"] for _, _, rs, _ in found for r in rs] == [f"<urn:page:{i}>" for i in ids]


def test_no_pages(spark, workspace):
    pages = spark.createDataFrame([], "record_id long, uri string, payload string")
    write_archives(pages, f"{workspace.folder}/none", workspace)
    assert read_archives(spark, f"{workspace.folder}/none").count() == 0
