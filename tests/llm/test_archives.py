import base64
import hashlib
import struct
from io import BytesIO

import pytest
import zstandard

from tickbook.llm import archives


def archive(records, words=b"words of a dictionary WARC/1.1 Content-Length: "):
    frames = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words))
    return struct.pack("<II", archives.DICTIONARY_FRAME, len(words)) + words + b"".join(map(frames.compress, records))


def test_pages_come_back_from_their_archives(spark):
    pages = [(1, "http://a.example/\n", "same"), (2, None, "same"), (3, "u", "ü" * 70_000), (4, "u", None), (5, "u", ""), (6, "u", "a\r\n\r\nb"), (7, "u", "same"), (7, "u", "same")]
    written = archives.write_archives(spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, payload int").repartition(3))
    assert sum(r["records"] for r in written.collect()) == len(pages)
    found = archives.read_archives(written).collect()
    last = {html or "": page for page, _, html in pages}
    want = []
    for page, _, html in pages:
        data, first = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((f"urn:page:{page}", len(data), digest, *(("response", None, data) if first == page else ("revisit", f"urn:page:{first}", None))))
    got = [(r["record_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["payload"] if r["payload"] is None else bytes(r["payload"])) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert archives.read_archives(archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).collect() == []


@pytest.mark.parametrize(
    ("damage", "says"),
    [
        # Archives damaged on purpose.
        (lambda a, r: b"WARC" + a, "no dictionary"), (lambda a, r: a[:-3], "cut off"), (lambda a, r: a + b"junk!", "decoded"), (lambda a, r: archive([r[:-1]]), "as long"),
        (lambda a, r: archive([r.replace(b"payload", b"another")]), "another payload"), (lambda a, r: archive([r.replace(b"WARC-Date", b"X-Date")]), "lacks warc-date"),
        (lambda a, r: archive([b"HTTP" + r]), "WARC header"), (lambda a, r: archive([r + r]), "as long"),
    ],
)
def test_damaged_archives_are_refused(damage, says):
    record = archives.record_bytes("urn:page:1", "http://a.example/", b"payload", None)
    assert [archives.parse_record(f)["payload"] for f in archives._frames(BytesIO(archive([record] * 3)).read)] == [b"payload"] * 3
    with pytest.raises(archives.DamagedArchive, match=says):
        [archives.parse_record(f) for f in archives._frames(BytesIO(damage(archive([record]), record)).read)]


def test_a_compressed_dictionary_is_unpacked():
    words = archives.dictionary_of([archives.record_bytes(f"urn:page:{i}", f"http://a.example/{i}", b"payload %d" % i * i, None) for i in range(300)])
    record = archives.record_bytes("urn:page:1", "", b"x", None)
    packed = zstandard.ZstdCompressor().compress(words)
    frame = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words)).compress(record)
    data = struct.pack("<II", archives.DICTIONARY_FRAME, len(packed)) + packed + frame
    assert list(archives._frames(BytesIO(data).read)) == [record]
