"""Table selection by LIKE pattern and the merge's template rule."""

from fixtures import event, history
from shopstream.operators.merge import matching_tables, merge_tables, template_table, union_by_position

NAMES = ["data_2022_oct", "data_2022_oct_bak", "data_2023_jan", "data_2022", "data_202", "data_2019_dec"]


def test_like_patterns_select_tables_in_name_order(spark):
    df = history(spark, [event("2022-10-01 10:00:00", src=n) for n in NAMES])
    assert [(r.table_name, r.position) for r in matching_tables(df, "data_2022_%").collect()] == [
        ("data_2022_oct", 1),
        ("data_2022_oct_bak", 2),
    ]
    merged = sorted(r.table_name for r in matching_tables(df, "data_202%_%").collect())
    assert merged == ["data_2022", "data_2022_oct", "data_2022_oct_bak", "data_2023_jan"]
    assert [r.table_name for r in template_table(df).collect()] == ["data_2022_oct"]


def test_no_template_means_no_merge(spark):
    df = history(spark, [event("2023-01-15 08:00:00", src="data_2023_jan")] * 2)
    assert merge_tables(df).count() == 0
    assert template_table(df).count() == 0
    with_template = df.unionByName(history(spark, [event("2022-10-01 10:00:00", src="data_2022_oct")]))
    assert merge_tables(with_template).count() == 3


def test_union_by_position_takes_template_names_and_types(spark):
    template = history(spark, [event("2022-10-01 10:00:00")]).select("event_time", "user_id")
    other = spark.createDataFrame([("2022-10-02 00:00:00", "7")], "a string, b string")
    rows = union_by_position([template, other], template).collect()
    assert [r.user_id for r in rows] == [1, 7]
