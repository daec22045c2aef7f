"""CSV deliveries: malformed lines, the file reader, and the line-table parser agree."""

from clickstream.plans.csv_files import validate_files
from clickstream.sources.csv_events import csv_line_audit, parse_csv_lines, read_events_csv

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"

# Made-up delivery lines covering the malformed cases (quoted comma, doubled quote, words in
# number fields, too few and too many fields, a repeated header, a blank line, bad times).
LINES = [
    HEADER,
    '2024-11-01 00:00:01 UTC,view,1234567,2131695288551212767,home.lamp,"br,and",12.50,123456789,s1',
    '2024-11-01 00:00:02,cart,free,2131695288551212767,,"say ""hi""",guest,P-unknown,s2',
    "2024-11-01 00:00:03 UTC,view,1,2",
    "2024-11-01 00:00:04 UTC,view,1,2,a.b,c,3.5,7,s3,extra,more",
    "",
    HEADER,
    "oops,view,1,2,a.b,c,3.5,7,s4",
    "2024-02-30 00:00:00,view,1,2,a.b,c,3.5,7,s5",
    "2024-1-2 3:04:05,view,1,2,a.b,c,3.5,7,s6",
    "2024-01-02 03:04:05.5,view,1,2,a.b,c,3.5,7,s7",
]


def lines_frame(spark, name="f1.csv", lines=LINES):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")


def test_parse_lines(spark):
    rows = parse_csv_lines(lines_frame(spark)).collect()
    assert len(rows) == 9  # header and blank line skipped, repeated header kept
    first, second, short, long_ = rows[0], rows[1], rows[2], rows[3]
    assert first["brand"] == "br,and" and first["price"] == 12.5 and first["category_id"] == 2131695288551212767
    assert second["product_id"] is None and second["price"] is None and second["user_id"] is None
    assert second["brand"] == 'say "hi"' and second["category_code"] is None
    assert short["category_code"] is None and short["user_session"] is None and short["category_id"] == 2
    assert long_["user_session"] == "s3"
    assert rows[4]["event_time"] == "event_time" and rows[4]["product_id"] is None


def test_audit_counts(spark):
    row = csv_line_audit(lines_frame(spark)).first()
    assert (row["lines"], row["blank_lines"], row["data_rows"]) == (11, 1, 9)
    assert row["null_time_rows"] == 5  # repeated header, oops, 30 February, one-digit fields, fraction
    assert (row["short_rows"], row["long_rows"]) == (1, 1)
    assert row["bad_number_rows"] == 2  # words in numbers; the repeated header


def test_validation_rejects_file_with_bad_times(spark):
    good = ["h", "2024-11-01 00:00:01 UTC,view,1,2,a,b,1.0,3,s"]
    frame = lines_frame(spark).unionByName(lines_frame(spark, "good.csv", good))
    result = {r["file_name"]: r for r in validate_files(frame).collect()}
    assert not result["f1.csv"]["accepted"] and result["f1.csv"]["null_day_rows"] == 5
    assert result["good.csv"]["accepted"] and list(result["good.csv"]["days"]) == ["2024-11-01"]


def test_file_reader_agrees_with_line_parser(spark, tmp_path):
    folder = tmp_path / "deliveries"
    folder.mkdir()
    (folder / "f1.csv").write_text("\n".join(LINES) + "\n")
    from_files = read_events_csv(spark, str(folder)).drop("source_file")
    from_lines = parse_csv_lines(lines_frame(spark)).drop("file_name")
    # The file reader skips blank lines itself; both keep the repeated header as a row.
    a = sorted(map(tuple, from_files.collect()), key=str)
    b = sorted(map(tuple, from_lines.collect()), key=str)
    assert a == b
    names = {r[0] for r in read_events_csv(spark, str(folder)).select("source_file").distinct().collect()}
    assert names == {"f1.csv"}


def test_header_order_is_ignored(spark):
    lines = ["user_id,event_time,event_type,product_id,category_id,category_code,brand,price,user_session",
             "2024-11-03 01:00:00 UTC,view,1,2,a,b,1.0,3,s"]
    row = parse_csv_lines(lines_frame(spark, "f.csv", lines)).first()
    assert row["event_time"] == "2024-11-03 01:00:00 UTC" and row["user_id"] == 3


def test_rejected_file_raises_with_its_bad_row_count(spark):
    import pytest

    from clickstream.plans.csv_files import require_publishable
    from clickstream.sinks.publish import MissingDayError

    with pytest.raises(MissingDayError) as err:
        require_publishable(validate_files(lines_frame(spark)))
    assert err.value.bad_rows == 5
