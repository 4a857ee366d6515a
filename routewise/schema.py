"""Column names, schemas and the project's default parameters."""

from __future__ import annotations

from pyspark.sql import types as T

# Data columns of an attempt, in table order (row_id comes first).
DATA_COLUMNS = ["tmsp", "country", "amount", "success", "PSP", "three_d_secured", "card"]
ATTEMPT_COLUMNS = ["row_id", *DATA_COLUMNS]

# Two attempts belong to the same payment when these columns are equal.
RETRY_KEY = ["country", "amount", "three_d_secured", "card"]

# Categorical columns that are one-hot encoded for the success model.
CATEGORICAL_COLUMNS = ["country", "card", "PSP"]

# Periods of the cyclical calendar encodings.
CYCLE_PERIODS = {"day": 31, "dow": 7, "hour": 24}

REFERENCE_SCHEDULE = "reference"

# Seed of the repeatable train/test split and the tree learners.
SPLIT_SEED = 42
TEST_FRACTION_DENOMINATOR = 5  # test rows = ceil(n / 5), i.e. 20 %

ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("tmsp", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("success", T.IntegerType()),
        T.StructField("PSP", T.StringType()),
        T.StructField("three_d_secured", T.IntegerType()),
        T.StructField("card", T.StringType()),
    ]
)

FEE_SCHEMA = T.StructType(
    [
        T.StructField("schedule", T.StringType(), False),
        T.StructField("PSP", T.StringType(), False),
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("cost_if_success", T.DoubleType(), False),
        T.StructField("cost_if_failure", T.DoubleType(), False),
    ]
)

EXPORT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("file_type", T.StringType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

# Rows parsed from export files: file position first, then the attempt columns.
PARSED_ROW_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType()),
        T.StructField("row_label", T.LongType()),
        T.StructField("tmsp", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("success", T.IntegerType()),
        T.StructField("PSP", T.StringType()),
        T.StructField("three_d_secured", T.IntegerType()),
        T.StructField("card", T.StringType()),
    ]
)

BAD_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType()),
        T.StructField("raw", T.StringType()),
        T.StructField("reason", T.StringType(), False),
    ]
)
