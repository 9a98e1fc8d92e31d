import base64
import gzip
import hashlib
import io
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from starloom.llm.queries import archived_pages
from starloom.llm.warc import build_page_index, read_warc, write_warc
from starloom.llm.warc_records import iter_gzip_members, gzip_record
from tests.comparing import rows_of
from tests.llm.builders import (
    make_df,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)

CAPTURE_TIME = datetime(2024, 7, 8, 3)


def make_pages_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )


def expected_index(rows, revisit_from_bytes: int = 0) -> list[tuple]:
    payloads = sorted((page_id, (html or "").encode()) for page_id, _, html in rows)
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in payloads
        if len(payload) >= revisit_from_bytes
    }
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload.get(payload, page_id) == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads
    ]


def test_sample_pages_round_trip(spark, sample_dir):
    input_dir = sample_dir / "sf0.01"
    expected = expected_index(
        read_sample_rows(input_dir, "pages", "page_id", "url", "html")
    )
    assert rows_of(archived_pages(spark, str(input_dir))) == expected


@pytest.mark.parametrize(("revisit_from_bytes", "broadcast"), [(0, "10m"), (2, "-1")])
def test_edge_case_pages_round_trip(
    spark, tmp_path, settings, revisit_from_bytes, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    embedded_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.test/\r\nWARC-Type: x", embedded_record),
    ]
    rows += [
        (4, "http://é.test/a b", "é\0"),
        (5, "http://b.test", random_text(5, 300_000)),
    ]
    rows += [(6, "http://c.test", "twice")] * 2
    rows += [
        (page_id, f"http://d.test/{page_id}", "a hot payload")
        for page_id in range(10, 1300)
    ]
    archive_dir = str(tmp_path / "a folder")
    write_warc(
        make_pages_df(spark, [*rows, (None, None, "twice")]),
        archive_dir,
        CAPTURE_TIME,
        revisit_from_bytes,
    )

    records_df = read_warc(spark, archive_dir)
    null_id_row, *index = rows_of(build_page_index(records_df))
    assert index == expected_index(rows, revisit_from_bytes)
    assert (null_id_row[0], null_id_row[3]) == (None, "response")
    responses = records_df.where("record_type = 'response'").collect()
    assert {bytes(record.payload).decode() for record in responses} == {
        html or "" for *_, html in rows
    }
    assert {"about:blank", "http://%C3%A9.test/a%20b"} < {
        record.url for record in responses
    }


def test_each_record_is_a_gzip_member_at_its_offset(spark, output):
    write_warc(
        make_pages_df(
            spark,
            [(page_id, "http://a.test", random_text(page_id)) for page_id in range(20)],
        ).coalesce(1),
        output,
        CAPTURE_TIME,
    )
    (archive,) = Path(output).glob("*.warc.gz")
    records = rows_of(read_warc(spark, output), "offset", "payload")
    for (offset, payload), (end, _) in zip(
        records, [*records[1:], (None, None)], strict=True
    ):
        record = gzip.decompress(archive.read_bytes()[offset:end])
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and record.endswith(payload + b"\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, []), output, CAPTURE_TIME)


def test_reports_corrupt_records(spark, tmp_path):
    # These records are corrupted on purpose.
    valid_record = gzip_record({"WARC-Type": "resource"}, b"payload")
    raw_record = gzip.decompress(valid_record)
    corrupt_records = [
        raw_record.replace(b"payload", b"Payload"),
        raw_record.replace(b"Length: 7", b"Length: 6"),
        b"something else",
    ]
    bad_digest_record = gzip_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": "sha1:AAAA"}, b"payload"
    )
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(
            [
                *map(gzip.compress, corrupt_records),
                bad_digest_record,
                valid_record,
                valid_record[:-3],
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(b"not gzip")
    errors = [
        error and error.split()[-2:]
        for (error,) in rows_of(read_warc(spark, str(tmp_path), False), "fault")
    ]
    assert [error and " ".join(error) for error in errors] == [
        None,
        *(
            "WARC header",
            "is damaged",
            "cut short",
            "block digest",
            "content length",
            "payload digest",
        ),
    ]
    with pytest.raises(PythonException, match="warc.gz, offset"):
        read_warc(spark, str(tmp_path)).collect()


def test_iter_gzip_members_handles_short_reads():
    class ShortReadStream(io.BytesIO):
        def read(self, size):
            return super().read(rng.randint(1, 30))

    rng = random.Random(0)
    contents = [rng.randbytes(size) for size in range(80)]
    assert [
        content
        for _, content in iter_gzip_members(
            ShortReadStream(b"".join(map(gzip.compress, contents)))
        )
    ] == contents


def test_handles_empty_input(spark, output):
    write_warc(make_pages_df(spark, []), output, CAPTURE_TIME)
    assert build_page_index(read_warc(spark, output)).collect() == []
