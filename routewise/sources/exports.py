"""Parsing delivered export files into typed attempt rows on Spark.

CSV files are split and typed by Spark's own functions, and their lines spread
over all tasks.  Workbooks, for which Spark has no reader, are read file by
file with ``mapInPandas``.  Good rows and bad lines come in one table, tagged by
``kind``.  No file passes through the driver.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.schema import BAD_LINE_SCHEMA, PARSED_ROW_SCHEMA
from routewise.sources import export_format
from routewise.sources.csv_lines import parse_csv_files
from routewise.sources.export_format import OUTPUT_COLUMNS

# Ship the parsing code with the tasks, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(export_format)

PARSE_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType(), False),
        *PARSED_ROW_SCHEMA.fields,
        T.StructField("raw", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def parse_export_files(files: DataFrame) -> DataFrame:
    """Every line of every file: ``kind`` 'row' with typed columns or 'bad' with raw text and reason."""
    kind = F.lower(F.coalesce("file_type", F.lit("")))
    named_csv = (kind == "") & F.lower("file_name").endswith(".csv")
    is_csv = F.coalesce(((kind == "csv") | named_csv) & F.col("content").isNotNull(), F.lit(False))
    # Reading a workbook takes far longer than moving it, so those of one scan task are spread out.
    workbooks = files.where(~is_csv).select("file_name", "content").repartition("file_name")
    return parse_csv_files(files.where(is_csv)).select(*PARSE_SCHEMA.fieldNames()).union(
        workbooks.mapInPandas(_task_parser(), PARSE_SCHEMA)
    )


def _task_parser():
    """The workbook reader as a closure, pickled by value together with its helpers."""
    columns = PARSE_SCHEMA.fieldNames()
    outputs = list(OUTPUT_COLUMNS)
    parse = export_format.parse_file

    def frame(records):
        import numpy as np
        import pandas as pd

        df = pd.DataFrame.from_records(records, columns=columns)
        # Years beyond 2262 don't fit nanoseconds.
        df["tmsp"] = np.array([None if pd.isna(t) else t for t in df["tmsp"]], "datetime64[us]")
        for c in ("line_no", "row_label"):
            df[c] = df[c].astype("Int64")
        for c in ("success", "three_d_secured"):
            df[c] = df[c].astype("Int32")
        df["amount"] = df["amount"].astype("float64")
        return df

    def run(batches):
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["content"]):
                records = []
                for item in parse(content):
                    if item[0] == "row":
                        _, line_no, values = item
                        records.append({"kind": "row", "file_name": file_name, "line_no": line_no, **values, "raw": None, "reason": None})
                    else:
                        _, line_no, raw, reason = item
                        rec = {"kind": "bad", "file_name": file_name, "line_no": line_no, "raw": raw, "reason": reason}
                        rec.update(dict.fromkeys(outputs))
                        records.append(rec)
                if records:
                    yield frame(records)

    return run


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "row").select(*PARSED_ROW_SCHEMA.fieldNames())


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "bad").select(*BAD_LINE_SCHEMA.fieldNames())
