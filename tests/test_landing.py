"""Strict CSV validation and typing of landing files."""

from decimal import Decimal

from fixtures import golden_landing, landing, ts
from shopstream.sources import landing as parse

HEADER = "event_time,event_type,product_id,price,user_id,user_session"


def reasons(spark, text, name="data_2023_mar.csv", bounded=False):
    lines = landing(spark, {("customer", name): text})
    checked = parse.check_lines(lines, bounded=bounded)
    return {r.line_no: r.reason for r in checked.where("line_no > 1").collect()}


def test_golden_items_keep_empty_and_missing_brands(spark):
    rows = parse.load_item_rows(golden_landing(spark)).orderBy("line_no").collect()
    assert [r.brand for r in rows] == ["acme", "", "zenith", None]
    assert rows[0].category_id == 1500000000000000001
    assert rows[3].category_id is None and rows[3].category_code is None


def test_golden_events_are_typed_and_canonical(spark):
    rows = parse.load_customer_rows(golden_landing(spark)).collect()
    assert len(rows) == 14
    oct_rows = sorted((r for r in rows if r.table_name == "data_2022_oct"), key=lambda r: r.line_no)
    assert oct_rows[2].user_session == "aaaaaaaa-0000-4000-8000-000000000001"
    assert oct_rows[7].price == Decimal("1.01")
    assert oct_rows[7].user_session is None
    nov = sorted((r for r in rows if r.table_name == "data_2022_nov"), key=lambda r: r.line_no)
    assert nov[2].event_time == ts("2022-11-01 11:30:00")
    assert nov[1].user_id is None


def test_bad_lines_report_first_failing_column_in_header_order(spark):
    # Made-up lines covering each kind of failure.
    text = "\n".join(
        [
            "user_id,event_time,event_type,product_id,price,user_session",
            "12.5,2023-03-01 10:00:00 UTC,view,x,1.00,aaaaaaaa-0000-4000-8000-000000000001",
            "1,2023-02-30 10:00:00,view,1,1.00,xyz",
            '1,2023-03-01 10:00:00,view,1,"1,5",aaaaaaaa-0000-4000-8000-000000000001',
            "1,2023-03-01 10:00:00,view,1,100000000.00,aaaaaaaa-0000-4000-8000-000000000001",
            "1,2023-03-01 10:00:00,view,1,1.00",
            '1,2023-03-01 10:00:00,"view,1,1.00,x',
            '1,2023-03-01 10:00:00,"",1,1.00,',
            '1,2023-03-01 10:00:00,view,"",1.00,',
            "1,2023-03-01 10:00:00.1234567,view,1,1.00,",
            "+1,2023-03-01 10:00:00.5-05:30,cart,-7,-0.005,{AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA}",
        ]
    )
    assert reasons(spark, text) == {
        2: "user_id",
        3: "event_time",
        4: "price",
        5: "price",
        6: "field_count",
        7: "unclosed_quote",
        8: None,
        9: "product_id",
        10: "event_time",
        11: None,
    }


def test_file_status_and_rejection(spark):
    lines = landing(
        spark,
        {
            ("customer", "good.csv"): HEADER + "\n2023-03-01 10:00:00,view,1,1.00,1,",
            ("customer", "bad.csv"): HEADER + "\n2023-03-01 10:00:00,view,1,1.00,1,\n2023-03-01,view",
            ("customer", "empty.csv"): HEADER,
        },
    )
    status = {r.file_name: r for r in parse.file_status(parse.check_lines(lines)).collect()}
    assert status["good.csv"].accepted and status["good.csv"].data_lines == 1
    assert not status["bad.csv"].accepted and status["bad.csv"].first_bad_line == 3
    assert status["empty.csv"].accepted and status["empty.csv"].data_lines == 0
    loaded = parse.load_customer_rows(lines)
    assert sorted(r.table_name for r in loaded.collect()) == ["good"]


def test_extra_columns_quotes_and_bounded_text(spark):
    note = "n" * 256
    text = "\n".join(
        [
            "event_type,event_time,product_id,price,user_id,user_session,note",
            'view,2023-03-01 10:00:00,1,1.00,1,,"said ""hi"", again"',
            f"cart,2023-03-01 10:00:00,1,1.00,1,,{note}",
        ]
    )
    assert reasons(spark, text) == {2: None, 3: None}
    assert reasons(spark, text, bounded=True) == {2: None, 3: "text_length"}
    lines = landing(spark, {("customer", "data_2023_apr.csv"): text})
    rows = parse.load_customer_rows(lines).orderBy("line_no").collect()
    assert [r.event_type for r in rows] == ["view", "cart"]
    assert parse.load_customer_rows(lines, bounded=True).count() == 0


def test_load_by_position_ignores_header_names(spark):
    reordered = "user_id,event_time,event_type,product_id,price,user_session\n1,2023-03-01 10:00:00,view,1,1.00,"
    plain = HEADER + "\n2023-03-01 10:00:00,view,1,1.00,1,"
    lines = landing(spark, {("customer", "a.csv"): reordered, ("customer", "b.csv"): plain})
    rows = parse.load_rows_by_position(lines).collect()
    assert [r.file_name for r in rows] == ["b.csv"]


def test_table_names_and_collisions(spark):
    files = spark.createDataFrame(
        [
            ("customer", "data-2022 oct.v2.csv"),
            ("customer", "data_2022_oct_v2.csv"),
            ("customer", "data2022octv2.csv"),
            ("customer", "notes.txt"),
            ("customer", "DATA.CSV"),
            ("customer", "%%.csv"),
        ],
        "folder string, file_name string",
    )
    rows = {r.file_name: (r.table_name, r.collides) for r in parse.table_names(files).collect()}
    assert rows == {
        "data-2022 oct.v2.csv": ("data2022octv2", True),
        "data_2022_oct_v2.csv": ("data_2022_oct_v2", False),
        "data2022octv2.csv": ("data2022octv2", True),
        "%%.csv": (None, False),
    }


def test_colliding_table_names_fail_the_load(spark):
    body = HEADER + "\n2023-03-01 10:00:00,view,1,1.00,1,"
    lines = landing(spark, {("customer", "a-b.csv"): body, ("customer", "ab.csv"): body})
    try:
        parse.load_customer_rows(lines).collect()
    except Exception as error:  # the job must stop
        assert "two landing files" in str(error)
    else:
        raise AssertionError("a shared table name was accepted")


def test_session_spellings_share_canonical_form(spark):
    text = "\n".join(
        [
            HEADER,
            "2023-03-01 10:00:00,view,1,1.00,1,{0BC9793A-3D94-436F-A6B4-31BCD5E781E8}",
            "2023-03-01 10:00:00,view,1,1.00,1,0bc9793a3d94436fa6b431bcd5e781e8",
            "2023-03-01 10:00:00,view,1,1.00,1,xyz",
        ]
    )
    rows = parse.session_spellings(landing(spark, {("customer", "s.csv"): text})).collect()
    canon = {r.raw_session: r.canonical for r in rows}
    assert canon["xyz"] is None
    assert len({v for v in canon.values() if v}) == 1
