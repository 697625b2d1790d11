import gzip
import hashlib

import pyarrow as pa
import pytest

from labourscope.llm import queries, warc
from labourscope.llm.warc_format import extract_http_body
from tests.llm.corpus import sorted_rows, make_df, generate_text

CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def segment(
    origin_id: str, number: int, block: bytes, total_length: int | None = None
) -> bytes:
    """Build a raw WARC segment record. Some tests deliberately corrupt the result."""
    response_fields = f"WARC-Type: response\r\nWARC-Record-ID: {origin_id}\r\nContent-Type: application/http"
    continuation_fields = f"WARC-Type: continuation\r\nWARC-Record-ID: <x>\r\nwarc-segment-origin-id: {origin_id}"
    fields = f"{response_fields if number == 1 else continuation_fields}\r\nWARC-Segment-Number: {number}\r\n"
    fields += f"WARC-Segment-Total-Length: {total_length}\r\n" if total_length else ""
    header = f"WARC/1.0\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_round_trip_with_segments_across_files(spark, tmp_path, no_broadcasts):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    delimiter_html = "0\r\n\r\nWARC/1.1\r\n\x00" * 90
    rows = [(n, f"http://a.example/{n}", large_html) for n in (1, 2, 9, 9, None)]
    rows += [
        (3, "u", small_html),
        (4, "u", small_html),
        (5, None, None),
        (6, "u", ""),
        (7, "u", delimiter_html),
    ]
    rows += [(8, "u", generate_text(1, 30_000))]
    layout = warc.ArchiveLayout(file_bytes=5000, segment_bytes=700, chunk_bytes=33)
    archive_dir = str(tmp_path / "web archives")
    written_df = warc.write_archives(
        make_pages_df(spark, rows + [(10, "a b\r\nX: y", "")]), archive_dir, layout
    )
    files_df = warc.list_archives(spark, archive_dir)
    assert sorted_rows(files_df) == sorted_rows(written_df) and files_df.count() > 5
    records_df = warc.resolve_revisits(warc.read_archives(files_df))
    expected = [(10, "a%20b%0D%0AX:%20y", b"", "response", None, None)]
    for page_id, url, html in rows:
        type_and_original_id = (
            ("revisit", 9)
            if html == large_html and page_id != 9
            else ("response", None)
        )
        expected.append(
            (page_id, url, (html or "").encode(), *type_and_original_id, None)
        )
    columns = ["page_id", "url", "payload", "record_type", "original_page_id", "error"]
    assert sorted_rows(records_df.select(*columns)) == sorted_rows(expected)
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, rows), archive_dir)


def test_reassembles_out_of_order_segments_and_reports_corruption(spark, tmp_path):
    message = (
        CHUNKED_RESPONSE_HEADER
        + b"3;note=1\r\n\xff\xfe\x00\r\nA\r\n0123456789\r\n0\r\nTrailer: 1\r\n\r\n"
    )
    block1 = message[:20]
    block2 = message[20:58]
    block3 = message[58:]
    total_length = len(message)
    tail_segments = [
        segment(origin_id, 3, block3, total_length)
        for origin_id in ("<whole>", "<gap>", "<clash>")
    ]
    tail_segments += [
        segment("<short>", 2, block2, total_length),
        segment("<clash>", 2, block2[::-1]),
    ]
    head_segments = [
        segment(f"<{name}>", 1, block1)
        for name in ("whole", "gap", "short", "clash", "open")
    ]
    head_segments += [
        segment(origin_id, 2, block2) for origin_id in ("<whole>", "<whole>", "<clash>")
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(tail_segments) + segment("<cut>", 1, block1)[:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, head_segments)))
    (tmp_path / "c.warc.gz").write_bytes(b"no archive")
    records_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    assert sorted_rows(
        records_df.select("record_id", "payload", "error")
    ) == sorted_rows(
        [
            ("<whole>", b"\xff\xfe\x000123456789", None),
            ("<gap>", None, "missing segments"),
            ("<open>", None, "missing segments"),
            ("<short>", None, "wrong total length"),
            ("<clash>", None, "conflicting segments"),
            (None, None, "the file ends inside a record"),
            (None, None, "no record starts here"),
        ]
    )


@pytest.mark.parametrize(
    "body", [b"5\r\nabc\r\n0\r\n", b"3\r\nabc\r\n", b"x\r\n", b"f" * 30 + b"\n"]
)
def test_malformed_chunked_body_returns_none(body):
    assert extract_http_body(CHUNKED_RESPONSE_HEADER + body) is None
    assert extract_http_body(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


def test_sample_pages_round_trip(spark, sample_dir, sample_rows):
    result = queries.archived_pages(spark, sample_dir).drop("record_type", "refers_to")
    assert sorted_rows(result) == sorted_rows(
        (page_id, len(html.encode()), hashlib.sha1(html.encode()).hexdigest())
        for page_id, html in sample_rows("pages", "page_id", "html")
    )


def test_empty_input(spark, tmp_path):
    files_df = warc.write_archives(make_pages_df(spark, []), str(tmp_path / "none"))
    assert warc.resolve_revisits(warc.read_archives(files_df)).count() == 0
