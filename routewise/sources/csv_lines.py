"""CSV export files, held as one binary value each, as numbered and typed lines.

Files are cut into lines in the task that reads them; the lines are then spread over all tasks,
so one very large file is typed by many of them.  Line breaks are LF or CRLF, and a quoted field
can't go over a line's end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header names in the files that fill each attempt column; the first field has no name.
COLUMN_HEADERS = {
    "tmsp": ["tmsp"],
    "country": ["country"],
    "amount": ["amount"],
    "success": ["success"],
    "PSP": ["PSP"],
    "three_d_secured": ["3D_secured", "three_d_secured"],
    "card": ["card"],
}
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'  # possessive, so that long fields need no stack
FIELD = rf",({QUOTED}(?=,|\z)|[^,]*+)"  # with the comma before it
BYTE_ORDER_MARK = "ï»¿"  # as bytes


def fields_of(line: Column) -> Column:
    """The line's fields.  A field in double quotes loses them, and doubled ones within become one."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    plain = F.transform(
        quoted,
        lambda f: F.when(
            f.rlike(rf"^{QUOTED}\z"), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )
    return F.when(F.contains(line, F.lit('"')), plain).otherwise(F.split(line, ","))


def _bytes_as_text(line: Column) -> Column:
    """A line of one character per byte as the text that the bytes mean."""
    return F.encode(F.regexp_replace(line, r"\r\z", ""), "ISO-8859-1").cast("string")


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def _whole_number(text: Column, kind: str, bits: int) -> Column:
    value = _number(text)
    return F.when((value % 1 == 0) & (F.abs(value) < F.lit(float(1 << bits))), value.cast(kind))


def _typed(column: str, text: Column) -> Column:
    """The field in its column's type; null if it doesn't parse."""
    if column == "amount":
        return _number(text)
    if column == "row_label":
        return _whole_number(text, "long", 63)
    if column in ("success", "three_d_secured"):
        return _whole_number(text, "int", 31)
    if column == "tmsp":
        return F.when(text.rlike(TIMESTAMP), text.try_cast("timestamp_ntz"))
    return text


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Every data line of every file (``file_name``, ``content``), numbered from 0 after the header.

    ``kind`` is 'row' for a line with typed columns, or 'bad' for one with ``raw`` text and ``reason``:
    another number of fields than the header's, a number or time that doesn't parse, or broken UTF-8.
    An empty field is null; a column that the header lacks is null.  Files without content give no line.
    """
    # One character per byte keeps broken UTF-8 of one line from touching the others.
    content = F.regexp_replace(F.decode("content", "ISO-8859-1"), f"^{BYTE_ORDER_MARK}|\n\\z", "")
    lines = files.where(F.length("content") > 0).select("file_name", F.split(content, "\n").alias("_lines"))
    header = lines.withColumn("_header", fields_of(_bytes_as_text(F.get("_lines", F.lit(0)))))
    places = {"row_label": F.lit(0)} | {
        column: F.array_max(F.array(*[F.array_position("_header", name) for name in names])).cast("int") - 1
        for column, names in COLUMN_HEADERS.items()
    }
    numbered = header.select(
        "file_name",
        F.size("_header").alias("_width"),
        F.struct(*[place.alias(column) for column, place in places.items()]).alias("_places"),
        F.posexplode("_lines").alias("_pos", "_line"),
    ).where("_pos > 0")
    spread = numbered.repartition("file_name", "_pos")
    split = spread.withColumn("raw", _bytes_as_text(F.col("_line"))).withColumn("_fields", fields_of(F.col("raw")))
    texts = split.withColumns({f"_{c}": F.nullif(F.get("_fields", F.col("_places")[c]), F.lit("")) for c in places})
    typed = texts.withColumns({c: _typed(c, F.col(f"_{c}")) for c in places})
    reason = F.coalesce(
        F.when(~F.is_valid_utf8("raw"), "broken UTF-8"),
        F.when(
            F.size("_fields") != F.col("_width"),
            F.format_string("expected %d fields, found %d", F.col("_width"), F.size("_fields")),
        ),
        *[F.when(F.col(c).isNull() & F.col(f"_{c}").isNotNull(), F.concat(F.lit(f"bad {c}: "), f"_{c}")) for c in places],
    )
    judged = typed.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return judged.select(
        F.when(good, "row").otherwise("bad").alias("kind"),
        "file_name",
        (F.col("_pos") - 1).cast("long").alias("line_no"),
        *[F.when(good, F.col(c)).alias(c) for c in places],
        F.when(~good, F.make_valid_utf8("raw")).alias("raw"),
        "reason",
    )
