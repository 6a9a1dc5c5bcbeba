import base64
import gzip
import hashlib
import io
import random
import zlib
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from entrylens.llm.page_archive import archive_pages, read_archived_pages
from entrylens.llm.queries import page_archive_contents
from entrylens.llm.warc_format import encode_record, open_byte_range, read_records
from entrylens.llm.warc_source import read_warc, write_warc
from tests.checking import assert_same_rows, final_plan, rows_of
from tests.llm.corpora import (
    run_reference_sql,
    generate_text,
    table,
    with_clashing_columns,
)

# Synthetic page content that mimics a WARC record boundary.
EMBEDDED_WARC_HEADER = (
    "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)

FOREIGN_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: folded\r\n\tline\r\nNote: again\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/x\r\nContent-Length: 23\r\n"
    b"Content-Type: application/http; msgtype=response\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: https://b.example/y\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def pages(spark, rows):
    return with_clashing_columns(
        table(spark, rows, "page_id long, url string, html string")
    ).coalesce(2)


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def own_member(block, level=6):
    return encode_record([("WARC-Type", "resource")], block, level)


def read_blocks_by_range(archive, range_size):
    boundaries = [*range(0, len(archive), range_size), len(archive)]
    streams = (
        open_byte_range(io.BufferedReader(io.BytesIO(archive)), start, end)
        for start, end in pairwise(boundaries)
    )
    return [
        [read_block() for _, read_block in read_records(stream)] for stream in streams
    ]


def test_page_archive_contents_matches_reference_sql(spark, shop):
    assert_same_rows(
        page_archive_contents(spark, shop.folder),
        run_reference_sql("archive_records", shop.folder),
    )


def test_archive_round_trips_edge_case_pages_and_deduplicates_payloads(spark, tmp_path):
    long_text = generate_text(1, 200_000, "cc")
    path = str(tmp_path / "archives")
    rows = [
        (None, "u", EMBEDDED_WARC_HEADER),
        (1, None, None),
        (2, "u\r\nv: w", ""),
        (3, "ü", EMBEDDED_WARC_HEADER),
        (4, "", long_text),
    ]
    rows += [(5, "u", EMBEDDED_WARC_HEADER)] * 2
    archive_pages(pages(spark, rows), path)
    original_ids = [5, 2, None, 5, None, None, None]
    urls = ["u", None, "u%0D%0Av: w", "ü", "", "u", "u"]
    assert rows_of(read_archived_pages(spark, path)) == [
        (
            page_id,
            *payload_length_and_digest(html),
            "revisit" if original_id else "response",
            original_id,
            url,
        )
        for (page_id, _, html), original_id, url in zip(rows, original_ids, urls)
    ]
    records = read_warc(spark, path).collect()
    payloads = {record.record_id: record.payload.decode() for record in records}
    assert sorted(
        payloads[record.refers_to or record.record_id] for record in records
    ) == sorted(html or "" for *_, html in rows)
    assert (
        b"".join(
            gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*")
        ).count(EMBEDDED_WARC_HEADER.encode())
        == 2
    )


def test_payloads_below_size_threshold_are_not_deduplicated(spark, tmp_path):
    archive_pages(
        pages(spark, [(1, "u", "a"), (2, "u", "a"), (3, "u", "é"), (4, "u", "é")]),
        str(tmp_path),
        2,
    )
    actual = rows_of(read_archived_pages(spark, str(tmp_path)), "page_id", "refers_to")
    assert actual == [(1, None), (2, None), (3, 4), (4, None)]


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(pages(spark, []), str(tmp_path / "archives"))
    assert read_archived_pages(spark, str(tmp_path / "archives")).count() == 0


def test_reads_plain_and_gzipped_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(FOREIGN_RECORDS))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(FOREIGN_RECORDS)))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, FOREIGN_RECORDS))
    )
    (tmp_path / ".unfinished.warc").write_bytes(FOREIGN_RECORDS[0])
    actual = rows_of(
        read_warc(spark, str(tmp_path)),
        "record_type",
        "other_headers",
        "http_headers",
        "payload",
    )
    assert actual == [
        *[("request", [], None, b"")] * 3,
        *[("response", [], "HTTP/1.1 200 OK", b"body")] * 3,
        *[("warcinfo", [("note", "folded line, again")], None, b"abc")] * 3,
    ]


@pytest.mark.parametrize(
    ("condition", "types"),
    [
        ("record_type IN ('request', 'warcinfo') AND content_length > 0", ["warcinfo"]),
        ("target_uri NOT LIKE 'https%' AND target_uri LIKE '%example%'", ["response"]),
        ("target_uri IS NULL AND record_type != 'request'", ["warcinfo"]),
    ],
)
def test_header_predicates_are_pushed_down_with_sql_semantics(
    spark, tmp_path, condition, types
):
    (tmp_path / "plain.warc").write_bytes(b"".join(FOREIGN_RECORDS))
    records_df = read_warc(spark, str(tmp_path / "plain.warc"), condition)
    assert (
        "Filter " not in final_plan(records_df)
        and [row.record_type for row in records_df.collect()] == types
    )


def test_custom_header_columns_support_predicate_pushdown(spark, tmp_path):
    record_headers = [
        ("WARC-Identified-Payload-Type", "text/html"),
        ("warc-identified-payload-type", "image/png"),
        ("A", "b"),
    ]
    (tmp_path / "some.warc.gz").write_bytes(
        b"".join(
            encode_record([header], header[1].encode(), 6) for header in record_headers
        )
    )
    headers = ["WARC-Identified-Payload-Type", "Missing", "Content-Length"]
    records_df = read_warc(
        spark,
        str(tmp_path),
        "warc_identified_payload_type != 'text/html'",
        headers=headers,
    )
    assert "Filter " not in final_plan(records_df)
    actual = rows_of(
        records_df,
        "warc_identified_payload_type",
        "missing",
        "content_length",
        "payload",
    )
    assert actual == [("image/png", None, 9, b"image/png")]


def test_pruned_files_are_not_opened(spark, tmp_path):
    (tmp_path / "april.warc").write_bytes(b"".join(FOREIGN_RECORDS))
    # Deliberately not a WARC file, so the scan fails unless it is pruned.
    (tmp_path / "march.warc").write_bytes(b"reading this would fail")
    assert (
        read_warc(
            spark, str(tmp_path), "file NOT LIKE '%march.warc' AND content_length > 0"
        ).count()
        == 2
    )
    assert read_warc(spark, str(tmp_path), "file LIKE '%may.warc'").count() == 0


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    member = encode_record(
        [("WARC-Type", "resource")], random.Random(1).randbytes(100_000), 6
    )
    # Deliberately corrupt the middle of the payload.
    corrupt_member = member[:50_000] + bytes(100) + member[50_100:]
    valid_member = encode_record([("WARC-Type", "metadata")], b"sound", 6)
    (tmp_path / "some.warc.gz").write_bytes(
        valid_member + corrupt_member + valid_member
    )
    path = str(tmp_path)
    assert (
        rows_of(read_warc(spark, path, F.col("record_type") == "metadata"), "payload")
        == [(b"sound",)] * 2
    )
    assert read_warc(spark, path, payloads=False).count() == 3
    assert rows_of(read_warc(spark, path, skip_damaged=True), "payload") == [
        (b"sound",)
    ]
    with pytest.raises(PySparkException, match="some.warc.gz is damaged"):
        read_warc(spark, path).collect()


@pytest.mark.parametrize("where", [None, "content_length >= 0"])
def test_filters_do_not_leak_into_later_scans_of_same_dataframe(spark, tmp_path, where):
    (tmp_path / "plain.warc").write_bytes(b"".join(FOREIGN_RECORDS))
    records_df = read_warc(spark, str(tmp_path), where)
    requests_df, responses_df = (
        records_df.filter(F.col("record_type") == record_type)
        for record_type in ("request", "response")
    )
    assert rows_of(requests_df.union(responses_df), "record_type") == [
        ("request",),
        ("response",),
    ]
    assert records_df.count() == 3


def test_files_roll_over_at_size_limit_and_small_files_share_a_partition(
    spark, tmp_path
):
    rows = [("resource", random.Random(seed).randbytes(1000)) for seed in range(12)]
    write_warc(
        table(spark, rows, "record_type string, payload binary").coalesce(1),
        str(tmp_path),
        file_bytes=2000,
    )
    records_df = read_warc(spark, str(tmp_path), partition_bytes=5000)
    assert (len(list(tmp_path.iterdir())), records_df.rdd.getNumPartitions()) == (6, 3)
    assert rows_of(records_df, "record_type", "payload") == sorted(rows)


@pytest.mark.parametrize("step", [997, 30_011, 150_001])
@pytest.mark.parametrize("with_lengths", [True, False])
def test_byte_ranges_yield_each_record_once_with_nested_archives(step, with_lengths):
    random_blocks = [random.Random(seed).randbytes(3000) for seed in range(60)]
    nested_members = [own_member(block) for block in random_blocks]
    blocks = [
        *random_blocks[:30],
        b"".join(nested_members),
        b"",
        *random_blocks[30:],
        b"".join(nested_members[:3]),
    ]
    members = [own_member(block, level=0) for block in blocks]
    if not with_lengths:
        members = [gzip.compress(gzip.decompress(member), 0) for member in members]
    assert any(member in members[30] for member in nested_members)
    blocks_by_range = read_blocks_by_range(b"".join(members), step)
    assert (
        sum(blocks_by_range, []) == blocks
        and max(map(len, blocks_by_range)) <= 2 + step // 3000
    )


def test_byte_range_can_end_at_any_offset():
    blocks = [b"one", b"", EMBEDDED_WARC_HEADER.encode(), b"four"]
    assert sum(read_blocks_by_range(b"".join(map(own_member, blocks)), 1), []) == blocks


@pytest.mark.parametrize("compress", [bytes, gzip.compress])
def test_unsplittable_archive_is_read_entirely_by_first_range(compress):
    blocks = [EMBEDDED_WARC_HEADER.encode(), own_member(b"inner"), b"last"]
    first_range, *other_ranges = read_blocks_by_range(
        compress(gzip.decompress(b"".join(map(own_member, blocks)))), 20
    )
    assert first_range == blocks and other_ranges and not any(other_ranges)


def test_corrupt_record_at_range_boundary_raises():
    members = [own_member(random.Random(seed).randbytes(1000)) for seed in range(4)]
    # Deliberately corrupt the first record of the second range.
    members[2] = members[2][:500] + bytes(10) + members[2][510:]
    with pytest.raises(zlib.error):
        read_blocks_by_range(b"".join(members), len(members[0]) + len(members[1]))


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    blocks = [random.Random(seed).randbytes(1000) for seed in range(40)]
    size = (tmp_path / "large.warc.gz").write_bytes(b"".join(map(own_member, blocks)))
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_warc(
        spark, str(tmp_path), partition_bytes=size // 3, split_bytes=size // 4
    )
    partition_ids, payloads = zip(
        *records_df.select(F.spark_partition_id(), "payload").collect()
    )
    assert (
        sorted(payloads) == sorted(blocks)
        and max(map(partition_ids.count, partition_ids)) <= 11
    )
