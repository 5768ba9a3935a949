"""Strict, header-driven validation and typing of newly landed CSV files.

Landing files arrive as rows of raw text (``folder, file_name, line_no, line``).
Line 1 of each file is its header.  Fields are split at commas outside double
quotes, and inside quotes a doubled quote stands for one quote.  The header's
names choose each column's type; untyped columns accept any text.  A line is bad
when a quote does not close, when its field count differs from the header's,
or when a typed field does not parse.  A file with any bad line is rejected
whole, like a bulk load that stops at the first error.

Everything here is expressed with built-in column functions (regular
expressions, arrays and higher-order functions), so parsing runs inside the
JVM on every executor, in parallel over all lines of all files.  Each line is
matched to its header through a join on ``(folder, file_name)`` against the
one-row-per-file header table, never by grouping a file's lines together, so a
single huge file does not end up in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import UUID_PATTERN, canonical_uuid
from shopstream.operators.joins import broadcast_if_small
from shopstream.schemas import EVENT_COLUMNS

CUSTOMER_FOLDER = "customer"
ITEM_FOLDER = "item"

# Column types chosen by header name; every other column is text.
FIELD_TYPES = {
    "event_time": "timestamp",
    "product_id": "int",
    "price": "price",
    "user_id": "bigint",
    "category_id": "bigint",
    "user_session": "session",
}
# The typed event columns; in the bounded profile every other column of a
# customer file (event_type, free-text notes) is limited to 255 characters.
EVENT_TYPED = ("event_time", "product_id", "price", "user_id", "user_session")
TEXT_LIMIT = 255

# One field: runs of characters other than comma and quote, or quoted runs.
# Possessive quantifiers keep matching linear and free of deep recursion.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+")*+)'
_QUOTED_FIELD = r'^"(?:[^"]++|"")*+"$'
_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?: UTC|[+-]\d{2}(?::\d{2})?)?$"
_ZONE_SUFFIX = r"(?: UTC|[+-]\d{2}(?::\d{2})?)$"
_INTEGER_PATTERN = r"^[+-]?\d+$"
_PRICE_PATTERN = r"^-?\d+(?:\.\d+)?$"


def unclosed_quote(line: Column) -> Column:
    """True when the line has an odd number of double quotes."""
    return F.pmod(F.length(line) - F.length(F.translate(line, '"', "")), F.lit(2)) == 1


def raw_fields(line: Column) -> Column:
    """The line's fields as written, quotes included.

    A line with an unclosed quote is closed at its end first, so the rest of
    the line after the open quote counts as one field.
    """
    closed = F.when(unclosed_quote(line), F.concat(line, F.lit('"'))).otherwise(line)
    return F.regexp_extract_all(F.concat(F.lit(","), closed), F.lit(_FIELD_PATTERN), 1)


def field_value(raw: Column) -> Column:
    """The text a raw field stands for.

    An unquoted empty field is NULL; ``""`` is the empty string; a quoted field
    loses its outer quotes and each doubled quote becomes one.
    """
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    return (
        F.when(raw == "", F.lit(None).cast("string"))
        .when(raw.rlike(_QUOTED_FIELD), F.regexp_replace(inner, '""', '"'))
        .when(~raw.contains('"'), raw)
        .otherwise(F.regexp_replace(raw, '"([^"]*)"', "$1"))
    )


def parse_time(value: Column) -> Column:
    """A checked time string as a UTC instant; no zone means UTC."""
    zoned = F.when(value.rlike(_ZONE_SUFFIX), value).otherwise(F.concat(value, F.lit(" UTC")))
    return F.when(value.rlike(_TIME_PATTERN), zoned.try_cast("timestamp"))


def parse_price(value: Column) -> Column:
    """A price rounded half away from zero to cents, NULL if it does not fit decimal(10,2)."""
    # The third decimal alone decides on the rounding, so longer texts lose nothing here.
    exact = F.regexp_replace(value, r"(\.\d{3})\d+$", "$1").try_cast("decimal(38,3)")
    return F.when(value.rlike(_PRICE_PATTERN), F.round(exact, 2).try_cast("decimal(10,2)"))


def parse_integer(value: Column, kind: str) -> Column:
    return F.when(value.rlike(_INTEGER_PATTERN), value.try_cast(kind))


def typed_value(kind: str, value: Column) -> Column:
    """The typed value of a field's text; NULL when the text does not parse."""
    if kind == "timestamp":
        return parse_time(value)
    if kind == "price":
        return parse_price(value)
    if kind in ("int", "bigint"):
        return parse_integer(value, kind)
    if kind == "session":
        return canonical_uuid(value)
    return value


def _field_at(fields: Column, position: Column) -> Column:
    return F.when(position > 0, F.try_element_at(fields, position))


def _position(header: Column, name: str) -> Column:
    return F.coalesce(F.array_position(header, F.lit(name)), F.lit(0)).cast("int")


def check_lines(lines: DataFrame, *, bounded: bool = False,
                positional_header: list[str] | None = None) -> DataFrame:
    """Attach each file's header to its lines and mark every bad line.

    Returns all input lines with ``header`` (array of names), ``fields`` (raw
    field texts) and ``reason``: NULL for headers and good lines, otherwise
    ``unclosed_quote``, ``field_count``, the header name of the first typed
    column (in header order) whose field does not parse, or ``text_length``
    when ``bounded`` and an untyped field is longer than 255 characters.

    ``positional_header`` replaces every file's header with fixed names, for
    loading by field position.

    The work is split into small projections: the typed columns' positions
    are found once per file, each typed field's text once per line, and the
    failure test last, so every step stays within generated-code limits.
    """
    keys = ["folder", "file_name"]
    lines = spread(lines)
    positions = {name: f"_p_{name}" for name in FIELD_TYPES}
    if positional_header is None:
        headers = lines.where(F.col("line_no") == 1).select(
            *keys, F.transform(raw_fields(F.col("line")), field_value).alias("header")
        )
        headers = headers.withColumns({p: _position(F.col("header"), n) for n, p in positions.items()})
        with_header = lines.join(broadcast_if_small(headers), keys, "left")
    else:
        fixed = F.array(*[F.lit(n) for n in positional_header])
        with_header = lines.withColumn("header", fixed).withColumns(
            {p: _position(fixed, n) for n, p in positions.items()}
        )

    fields = F.col("fields")
    header = F.col("header")
    values = {
        f"_v_{name}": field_value(_field_at(fields, F.col(p))) for name, p in positions.items()
    }
    failing_positions = []
    for name, kind in FIELD_TYPES.items():
        value = F.col(f"_v_{name}")
        # An unquoted empty field is NULL and passes; "" is an empty text and fails.
        bad = value.isNotNull() & typed_value(kind, value).isNull()
        failing_positions.append(F.when(bad, F.col(positions[name])))
    # The header name at the least failing position is the first typed column,
    # in header order, whose field does not parse.
    first_failure = F.col("_first_failure")
    first_type_failure = F.when(first_failure.isNotNull(), F.try_element_at(header, first_failure))

    too_long = F.lit(False)
    if bounded:
        too_long = F.coalesce(
            F.exists(
                F.zip_with(
                    header,
                    fields,
                    lambda h, f: ~h.isin(*EVENT_TYPED) & (F.length(field_value(f)) > TEXT_LIMIT),
                ),
                lambda x: F.coalesce(x, F.lit(False)),
            ),
            F.lit(False),
        )

    reason = (
        F.when(F.col("line_no") == 1, F.lit(None).cast("string"))
        .when(unclosed_quote(F.col("line")), F.lit("unclosed_quote"))
        .when(header.isNull() | (F.size(fields) != F.size(header)), F.lit("field_count"))
        .when(first_type_failure.isNotNull(), first_type_failure)
        .when(too_long, F.lit("text_length"))
    )
    helpers = [*positions.values(), *values, "_first_failure"]
    return (
        with_header.withColumn("fields", raw_fields(F.col("line")))
        .withColumns(values)
        .withColumn("_first_failure", F.least(*failing_positions))
        .withColumn("reason", reason)
        .drop(*helpers)
    )


def spread(lines: DataFrame) -> DataFrame:
    """Spread lines over all cores before parsing when the scan yields too few tasks.

    Parsing is CPU-bound; a landing zone of many files already scans in many
    tasks, but a few large single-block files would parse on a few cores.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < parallelism:
        return lines.repartition(parallelism)
    return lines


def file_status(checked: DataFrame) -> DataFrame:
    """One row per file: data lines, bad lines, the first bad line and whether it loads."""
    data_line = F.col("line_no") > 1
    return checked.groupBy("folder", "file_name").agg(
        F.count(F.when(data_line, 1)).alias("data_lines"),
        F.count(F.when(data_line & F.col("reason").isNotNull(), 1)).alias("bad_lines"),
        F.min(F.when(data_line & F.col("reason").isNotNull(), F.col("line_no"))).alias("first_bad_line"),
    ).withColumn("accepted", F.col("bad_lines") == 0)


def table_names(files: DataFrame) -> DataFrame:
    """The table each ``.csv`` file loads into, and whether two files would share it.

    The name is the file name without ``.csv``, stripped to ASCII letters,
    digits and ``_``, in lower case; files not ending in ``.csv`` are skipped.
    """
    name = F.col("file_name")
    stem = F.expr("substring(file_name, 1, length(file_name) - 4)")
    cleaned = F.lower(F.regexp_replace(stem, "[^A-Za-z0-9_]", ""))
    named = (
        files.select("folder", "file_name").distinct()
        .where(name.endswith(".csv"))
        .withColumn("table_name", F.when(cleaned != "", cleaned))
    )
    per_name = Window.partitionBy("folder", "table_name")
    return named.withColumn(
        "collides", F.col("table_name").isNotNull() & (F.count(F.lit(1)).over(per_name) > 1)
    )


def accepted_lines(checked: DataFrame, folder: str, first_line: int = 2) -> DataFrame:
    """Data lines of the accepted files of one folder; with their header lines from line 1 on."""
    status = file_status(checked.where(F.col("folder") == folder))
    accepted = status.where("accepted").select("folder", "file_name")
    data = checked.where((F.col("folder") == folder) & (F.col("line_no") >= first_line))
    return data.join(broadcast_if_small(accepted), ["folder", "file_name"], "left_semi")


def _named_value(name: str) -> Column:
    position = F.coalesce(F.array_position(F.col("header"), F.lit(name)), F.lit(0)).cast("int")
    return field_value(_field_at(F.col("fields"), position))


def event_values() -> list[Column]:
    """The six typed event columns of a checked customer line, taken by header name."""
    out = []
    for name in EVENT_COLUMNS:
        kind = FIELD_TYPES.get(name, "text")
        out.append(typed_value(kind, _named_value(name)).alias(name))
    return out


def item_values() -> list[Column]:
    """The four typed item columns of a checked item line, taken by header name."""
    return [
        typed_value("int", _named_value("product_id")).alias("product_id"),
        typed_value("bigint", _named_value("category_id")).alias("category_id"),
        _named_value("category_code").alias("category_code"),
        _named_value("brand").alias("brand"),
    ]


def with_table_names(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``table_name`` to loaded rows; a name two files would share fails the job."""
    names = table_names(lines.where(F.col("line_no") == 1))
    checked_name = F.when(
        F.col("collides"),
        F.raise_error(F.concat(F.lit("two landing files load into table "), F.col("table_name"))),
    ).otherwise(F.col("table_name"))
    joined = rows.join(broadcast_if_small(names), ["folder", "file_name"], "inner")
    return joined.withColumn("table_name", checked_name).where(F.col("table_name").isNotNull())


def landing_files(lines: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per landing file: its status and the table it loads into.

    Columns: folder, file_name, table_name (NULL for files that are not
    ``.csv``), data_lines, bad_lines, first_bad_line, accepted.
    """
    names = table_names(lines.where(F.col("line_no") == 1)).select("folder", "file_name", "table_name")
    return file_status(checked).join(names, ["folder", "file_name"], "left")


def typed_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Lines of one folder as typed columns, with the reason why a line is bad.

    One pass over the text; statuses and rows can be taken from the stored result.
    """
    values = event_values() if folder == CUSTOMER_FOLDER else item_values()
    return check_lines(lines.where(F.col("folder") == folder)).select("folder", "file_name", "line_no", "reason", *values)


def named_rows(typed: DataFrame, lines: DataFrame, first_line: int = 2) -> DataFrame:
    """Event rows of the accepted files among typed customer lines, with their table's name."""
    return with_table_names(accepted_lines(typed, CUSTOMER_FOLDER, first_line), lines).select("table_name", "file_name", "line_no", *EVENT_COLUMNS)


def load_customer_rows(lines: DataFrame, *, bounded: bool = False) -> DataFrame:
    """Typed event rows of every accepted customer file, with its table name.

    Columns: table_name, file_name, line_no and the six event columns.
    """
    checked = check_lines(lines.where(F.col("folder") == CUSTOMER_FOLDER), bounded=bounded)
    return customer_rows(lines, checked)


def customer_rows(lines: DataFrame, checked: DataFrame) -> DataFrame:
    """Typed event rows of the accepted customer files among already checked lines."""
    rows = accepted_lines(checked, CUSTOMER_FOLDER).select(
        "folder", "file_name", "line_no", *event_values()
    )
    return with_table_names(rows, lines).select(
        "table_name", "file_name", "line_no", *EVENT_COLUMNS
    )


def load_item_rows(lines: DataFrame) -> DataFrame:
    """Typed product rows of every accepted item file (file_name, line_no, four item columns)."""
    return item_rows(check_lines(lines.where(F.col("folder") == ITEM_FOLDER)))


def item_rows(checked: DataFrame) -> DataFrame:
    """Typed product rows of the accepted item files among already checked lines."""
    return accepted_lines(checked, ITEM_FOLDER).select("file_name", "line_no", *item_values())


def load_rows_by_position(lines: DataFrame) -> DataFrame:
    """Customer lines read by field position into the six event columns.

    The header line is skipped whatever it says; every later line must have
    exactly six fields in event column order, with ``event_type`` at most 255
    characters, or its file is rejected.
    """
    checked = check_lines(
        lines.where(F.col("folder") == CUSTOMER_FOLDER), bounded=True,
        positional_header=EVENT_COLUMNS,
    )
    return accepted_lines(checked, CUSTOMER_FOLDER).select(
        "file_name", "line_no", *event_values()
    )


def event_files(lines: DataFrame) -> DataFrame:
    """Customer files with the table each loads into and whether its columns fit the event table by position.

    Columns: folder, file_name, table_name, fits.  A file fits with six columns:
    the typed event columns under their names and in table order, and as the
    second any text column, which becomes the event type.  Only header lines are read.
    """
    headers = lines.where((F.col("folder") == CUSTOMER_FOLDER) & (F.col("line_no") == 1))
    names = F.transform(raw_fields(F.col("line")), field_value)
    second = F.try_element_at(names, F.lit(2))
    typed = [F.coalesce(F.try_element_at(names, F.lit(i)) == c, F.lit(False)) for i, c in enumerate(EVENT_COLUMNS, 1) if c != "event_type"]
    fits = reduce(and_, typed, (F.size(names) == len(EVENT_COLUMNS)) & ~F.coalesce(second.isin(*FIELD_TYPES), F.lit(False)))
    named = with_table_names(headers.select("folder", "file_name", fits.alias("fits")), headers)
    return named.select("folder", "file_name", "table_name", "fits")


def rows_of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Typed lines of ``files`` (folder, file_name, table_name) whose second column is the event type, whatever its name."""
    chosen = lines.join(broadcast_if_small(files.select("folder", "file_name", "table_name")), ["folder", "file_name"])
    kind = field_value(_field_at(F.col("fields"), F.lit(2))).alias("event_type")
    values = [kind if name == "event_type" else value for name, value in zip(EVENT_COLUMNS, event_values())]
    return check_lines(chosen).select("folder", "file_name", "table_name", "line_no", "reason", *values)


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files with at least one bad line, with their first bad line."""
    return file_status(check_lines(lines)).where(~F.col("accepted"))


def session_spellings(lines: DataFrame) -> DataFrame:
    """Every distinct session id text of well-formed customer lines with its canonical form."""
    checked = check_lines(lines.where(F.col("folder") == CUSTOMER_FOLDER))
    fitting = checked.where(
        (F.col("line_no") > 1) & F.col("header").isNotNull()
        & (F.size("fields") == F.size("header"))
    )
    raw = _named_value("user_session")
    return (
        fitting.select(raw.alias("raw_session"))
        .where(F.col("raw_session").isNotNull() & (F.col("raw_session") != ""))
        .groupBy("raw_session")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select("raw_session", canonical_uuid(F.col("raw_session")).alias("canonical"), "n_lines")
    )
