"""Import of raw CSV export lines into typed order rows, with a quarantine.

Input is one row per physical line (``file_name, line_no, line``). Parsing is
all JVM-side: a regular expression validates the whole line and splits it
into fields, higher-order functions unquote them, and ``try_cast`` /
``try_to_date`` type them. No Python runs per line, and lines are independent,
so the import scales with the number of tasks.

Rules:

* one trailing carriage return is dropped; a byte-order mark is dropped on
  line 1 only;
* empty lines and lines equal to the header are skipped (neither loaded nor
  rejected);
* fields are comma-separated; a field wrapped in double quotes loses them and
  ``""`` inside becomes ``"``; an unquoted empty field is NULL and a quoted
  empty field is ``''``; text keeps every other character;
* a line is accepted when its quotes pair up, it has exactly 10 fields, and
  every non-NULL date is a real day written ``YYYY-MM-DD``, price and rating
  are plain decimals (optional minus, digits, optional point with at most two
  digits) fitting ``decimal(10,2)`` and ``decimal(4,2)``, and the rating
  count is a plain integer fitting ``int``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thali.schemas import ORDER_COLUMNS

HEADER = "State,City,Order_Date,Restaurant_Name,Location,Category,Dish_Name,Price (INR),Rating,Rating_Count"

# One field: a quoted run (with "" escapes) or an unquoted run free of commas and quotes.
# Possessive quantifiers never back-track, so long fields and lines need no stack; \z is the very end.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# Each field is matched with the comma before it (a comma is prepended to the
# line), so no match is empty and a leading empty field is not skipped.
_SPLIT = rf",({_FIELD})"
_DECIMAL = r"\A-?[0-9]++(\.[0-9]{0,2})?\z"
_INTEGER = r"\A-?[0-9]++\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _normalised_line() -> Column:
    line = F.regexp_replace(F.col("line"), r"\r\z", "")
    return F.when(F.col("line_no") == 1, F.regexp_replace(line, "^\ufeff", "")).otherwise(line)


def _unquote(f: Column) -> Column:
    """Quoted field: strip the quotes, "" -> ". Unquoted empty: NULL."""
    inner = f.substr(F.lit(2), F.length(f) - 2)
    return (
        F.when(f.startswith('"'), F.regexp_replace(inner, '""', '"'))
        .when(f == "", F.lit(None).cast("string"))
        .otherwise(f)
    )


LINE_COLUMNS = ["file_name", "line_no", "line"]


def parse_lines(lines: DataFrame, keep: list[str] = LINE_COLUMNS) -> DataFrame:
    """Every non-empty, non-header line with its columns ``keep``, its typed fields and a rejection ``reason``.

    ``reason`` is NULL for accepted lines.
    """
    text = _normalised_line()
    staged = lines.select(*keep, text.alias("_text")).where(
        (F.col("_text") != "") & (F.col("_text") != HEADER)
    )
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(_SPLIT), 1), _unquote)
    # explode() of one element keeps the split fields as a column; without it every use would split the line again.
    checked = staged.withColumn("_ok_quotes", F.col("_text").rlike(_LINE))
    parsed = checked.select("*", F.explode(F.array(F.when(F.col("_ok_quotes"), fields))).alias("_f"))
    # get() is NULL past the end, so short lines never fail; they are rejected by count.
    raw = {c: F.get(F.col("_f"), i) for i, c in enumerate(ORDER_COLUMNS)}
    typed = {
        "order_date": F.when(raw["order_date"].rlike(_DATE), F.try_to_date(raw["order_date"], "yyyy-MM-dd")),
        "price_inr": F.when(raw["price_inr"].rlike(_DECIMAL), raw["price_inr"].try_cast("decimal(10,2)")),
        "rating": F.when(raw["rating"].rlike(_DECIMAL), raw["rating"].try_cast("decimal(4,2)")),
        "rating_count": F.when(raw["rating_count"].rlike(_INTEGER), raw["rating_count"].try_cast("int")),
    }

    def bad(c: str) -> Column:
        return raw[c].isNotNull() & typed[c].isNull()

    reason = (
        F.when(~F.col("_ok_quotes"), F.lit("unbalanced quotes"))
        .when(F.size("_f") != len(ORDER_COLUMNS), F.concat(F.lit("expected 10 fields, got "), F.size("_f").cast("string")))
        .when(bad("order_date"), F.lit("order_date is not a real YYYY-MM-DD day"))
        .when(bad("price_inr"), F.lit("price_inr is not a decimal(10,2) number"))
        .when(bad("rating"), F.lit("rating is not a decimal(4,2) number"))
        .when(bad("rating_count"), F.lit("rating_count is not an int"))
    )
    cols = [typed[c].alias(c) if c in typed else raw[c].alias(c) for c in ORDER_COLUMNS]
    return parsed.select(*keep, *cols, reason.alias("reason"))


def accepted_orders(parsed: DataFrame) -> DataFrame:
    """Accepted rows of :func:`parse_lines`, keyed by (file_name, line_no)."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *ORDER_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected rows of :func:`parse_lines` with their original text and the first rule they break."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def load_orders_csv(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed order rows."""
    return accepted_orders(parse_lines(lines))


def csv_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines and why."""
    return rejected_lines(parse_lines(lines))
