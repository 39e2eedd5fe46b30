"""Reading archives by their headers alone. Pages are made up for the test."""

import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from skein.llm import warc
from skein.llm.files import new_shared_folder


class Counted(io.BytesIO):
    taken = 0

    def read(self, size=-1):
        data = super().read(size)
        self.taken += len(data)
        return data


def test_headers_alone_leave_payloads_compressed():
    draw = random.Random(1)
    pages = [{"page_id": i, "url": None, "html": draw.randbytes(200_000).hex(), "response_id": None} for i in range(5)]
    archive = b"".join(warc._compressed(warc._record(page, "2026-01-01T00:00:00Z")) for page in pages)
    assert gzip.decompress(archive).count(b"WARC/1.1") == 5
    file = Counted(archive)
    fields = []
    for stream in warc._members(file):
        assert stream.readline() == b"WARC/1.1\r\n"
        fields.append(warc._header(stream))
        stream.seek(10, io.SEEK_CUR)
        assert stream.readline() == b""
    assert [f["warc-record-id"] for f in fields] == [f"<urn:page:{i}>" for i in range(5)]
    assert file.taken < len(archive) / 20


@pytest.mark.parametrize("lengths", [True, False])
def test_archives_with_and_without_lengths(spark, monkeypatch, lengths):
    if not lengths:
        monkeypatch.setattr(warc, "_compressed", gzip.compress)
    texts = [None, "", "<p>a", "<p>a", "x" * 300_000, *(f"<p>{i}" * i for i in range(40))]
    pages = spark.createDataFrame([(i, f"http://a/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    paths = warc.write_archives(pages, new_shared_folder(spark, "archives"))
    rows = {r["record_id"]: r for r in warc.read_archives(spark, paths).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        row = rows[f"<urn:page:{i}>"]
        last = max(j for j, other in enumerate(texts) if (other or "") == (text or ""))
        assert row["record_type"] == ("response" if i == last else "revisit")
        assert row["payload_bytes"] == len(text or "")
        assert row["payload"] == ((text or "").encode() if i == last else None)
    short = warc.read_archives(spark, paths, "record_id string, record_type string").filter(F.col("record_type") == "revisit")
    assert short.count() == sum(r["record_type"] == "revisit" for r in rows.values())
