"""CSV line import: checked against a plain-Python reading of the same rules."""

import datetime
import decimal
import os
import re

import pytest

from thali.sources.csv_lines import HEADER, csv_quarantine, load_orders_csv
from thali.sources.feed import read_feed_lines

FIELD = re.compile(r'"(?:[^"]|"")*"|[^,"]*')


def split_fields(text):
    """Split a line into raw fields, or None when the quotes do not pair up."""
    fields, pos = [], 0
    while True:
        m = FIELD.match(text, pos)
        fields.append(m.group(0))
        pos = m.end()
        if pos == len(text):
            return fields
        if text[pos] != ",":
            return None
        pos += 1
        if pos == len(text):
            fields.append("")
            return fields


def unquote(f):
    if f.startswith('"'):
        return f[1:-1].replace('""', '"')
    return None if f == "" else f


def typed(value, kind):
    if value is None:
        return True, None
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return False, None
        try:
            return True, datetime.date.fromisoformat(value)
        except ValueError:
            return False, None
    if kind in ("price", "rating"):
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]{0,2})?", value):
            return False, None
        d = decimal.Decimal(value)
        limit = decimal.Decimal("1e8") if kind == "price" else decimal.Decimal("1e2")
        return (abs(d) < limit), d.quantize(decimal.Decimal("0.01"))
    if not re.fullmatch(r"-?[0-9]+", value):
        return False, None
    n = int(value)
    return (-(2**31) <= n < 2**31), n


def reference_parse(line_no, line):
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 and text.startswith("\ufeff"):
        text = text[1:]
    if text == "" or text == HEADER:
        return "skip", None
    raw = split_fields(text)
    if raw is None or len(raw) != 10:
        return "reject", None
    vals = [unquote(f) for f in raw]
    out = list(vals)
    for i, kind in [(2, "date"), (7, "price"), (8, "rating"), (9, "count")]:
        ok, v = typed(vals[i], kind)
        if not ok:
            return "reject", None
        out[i] = v
    return "accept", tuple(out)


def check(spark, lines_df):
    lines = lines_df.collect()
    want_acc, want_rej = set(), set()
    for r in lines:
        kind, row = reference_parse(r.line_no, r.line)
        if kind == "accept":
            want_acc.add((r.file_name, r.line_no) + row)
        elif kind == "reject":
            want_rej.add((r.file_name, r.line_no, r.line))
    got_acc = {tuple(r) for r in load_orders_csv(lines_df).collect()}
    got_rej = {tuple(r)[:3] for r in csv_quarantine(lines_df).collect()}
    assert got_acc == want_acc
    assert got_rej == want_rej


def test_matches_plain_python_on_feed_lines(spark, sf001):
    check(spark, read_feed_lines(spark, sf001))


def test_matches_plain_python_on_odd_lines(spark):
    check(spark, read_feed_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")))


def test_hand_made_lines(spark):
    # Lines made up for the test: BOM, carriage return, quotes, blanks, bad numbers.
    rows = [
        ("f.csv", 1, "\ufeff" + HEADER + "\r"),
        ("f.csv", 2, 'A,"B, with comma",2024-02-29,"Say ""hi""",L,"",  ,10.5,4.25,7\r'),
        ("f.csv", 3, ""),
        ("f.csv", 4, HEADER),
        ("f.csv", 5, "A,B,2023-02-29,R,L,C,D,1,1,1"),
        ("f.csv", 6, 'A,"B,2023-01-01,R,L,C,D,1,1,1'),
        ("f.csv", 7, "A,B,2023-01-01,R,L,C,D,1.234,1,1"),
        ("f.csv", 8, "A,B,2023-01-01,R,L,C,D,1,100,1"),
        ("f.csv", 9, "A,B,2023-01-01,R,L,C,D,1,1,2147483648"),
        ("f.csv", 10, ",,,,,,,,,"),
        ("f.csv", 11, "A,B,2023-01-01,R,L,C,D,1,1"),
        ("f.csv", 12, "A,B,2023-01-01,R,L,C,D, 1,1,1"),
        ("f.csv", 13, "A,B,2023-01-01,R,L,C,D,₹120,1,1K+"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    check(spark, df)
    got = {r.line_no: r for r in load_orders_csv(df).collect()}
    assert sorted(got) == [2, 10]
    r = got[2]
    assert (r.city, r.restaurant_name, r.category, r.dish_name) == ("B, with comma", 'Say "hi"', "", "  ")
    assert r.price_inr == decimal.Decimal("10.50") and r.rating_count == 7
    assert all(v is None for v in tuple(got[10])[2:])
    rejected = {r.line_no for r in csv_quarantine(df).collect()}
    assert rejected == {5, 6, 7, 8, 9, 11, 12, 13}


@pytest.mark.parametrize("line", ["", HEADER, "\ufeff" + HEADER])
def test_skipped_lines_are_neither_loaded_nor_rejected(spark, line):
    df = spark.createDataFrame([("f.csv", 1, line)], "file_name string, line_no int, line string")
    assert load_orders_csv(df).count() == 0 and csv_quarantine(df).count() == 0


def test_long_fields_line_ends_and_separators(spark):
    """Made-up lines at the edges of what the import accepts."""
    row = lambda name, count="7": f'Delhi,Delhi,2024-01-31,{name},CP,Thali,Dal,100.00,4.5,{count}'
    lines = [row('"' + "x" * 100_000 + '"'), "," * 50_000, row("A") + "\r", row("A") + "\r\r", row("A", '"7"\u2028'), row('"say ""hi"""')]
    table = spark.createDataFrame([("f", i + 2, x) for i, x in enumerate(lines)], "file_name string, line_no int, line string")
    assert {r.line_no: len(r.restaurant_name) for r in load_orders_csv(table).collect()} == {2: 100_000, 4: 1, 7: 8}
    assert sorted(r.line_no for r in csv_quarantine(table).collect()) == [3, 5, 6]
