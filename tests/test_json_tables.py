"""Typed tables of JSON messages. All bodies are made up for the test."""

from __future__ import annotations

from quayside.operators.json_tables import read_values, write_json_tables
from quayside.session import fresh_work_dir
from tests.builders import messages_df

BODIES = {
    1: '{"a": 1, "b": {"c": true, "C": "x"}, "l": [1, {"a": 2} ], "n": null}',
    2: ' {"a": 2.50e1, "b": {"c": false, "C": 7}, "b~/": "\\u00e9", "": -0}\n',
    3: '{"a": 5, "a": {"deep": {}}, "a": 3}',
    4: "[1]", 5: "{", 6: b'{"a": "\xff"}', 7: "{}", 8: '{"a": NaN}',
}


def test_columns_are_typed_and_values_come_back(spark):
    rows = [{"delivery_id": i, "exchange": "", "body": body} for i, body in BODIES.items()]
    rows += [rows[0], {"delivery_id": 20, "exchange": "a/b c", "body": '{"a": 1e999}'}, {"delivery_id": 21, "exchange": "a/b c", "body": '{"a": "s"}'},
             {"delivery_id": 22, "exchange": "text", "body": "no object"}, {"delivery_id": 23, "exchange": "bare", "body": "{}"}]
    tables = write_json_tables(messages_df(spark, rows), fresh_work_dir(spark, "test_json_tables"))
    assert {t["place"][2]: spark.read.parquet(t["path"]).count() for t in tables} == {"": 4, "a/b c": 2, "bare": 1}
    got = read_values(spark, tables).select("exchange", "delivery_id", "field", "column_type", "number_value", "boolean_value", "text_value").collect()
    number, boolean, text = (lambda v: ("number", v, None, None)), (lambda v: ("boolean", None, v, None)), (lambda v: ("string", None, None, v))
    assert set(map(tuple, got)) == {
        ("", 1, "/a", *number(1.0)), ("", 2, "/a", *number(25.0)), ("", 3, "/a", *number(3.0)), ("", 1, "/b/c", *boolean(True)),
        ("", 2, "/b/c", *boolean(False)), ("", 1, "/b/C", *text("x")), ("", 2, "/b/C", *text("7")), ("", 1, "/l", *text('[1, {"a": 2} ]')),
        ("", 2, "/b~0~1", *text("é")), ("", 2, "/", *number(0.0)), ("a/b c", 20, "/a", *text("1e999")), ("a/b c", 21, "/a", *text("s"))}
    assert len(got) == 12
    assert read_values(spark, write_json_tables(messages_df(spark, rows[3:4]), fresh_work_dir(spark, "test_json_tables"))).count() == 0
