"""Column names and types of the airline on-time records.

Only this module and the plans know flight column names; operators take
column lists and work on any table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 record fields of a landed on-time file, in file order, with the
# type each is read as. Fields are bound by position, never by header name.
RECORD_FIELDS: list[tuple[str, str]] = [
    ("Year", "int"),
    ("Month", "int"),
    ("DayofMonth", "int"),
    ("DayOfWeek", "int"),
    ("DepTime", "int"),
    ("CRSDepTime", "int"),
    ("ArrTime", "string"),
    ("CRSArrTime", "int"),
    ("UniqueCarrier", "string"),
    ("FlightNum", "int"),
    ("TailNum", "int"),
    ("ActualElapsedTime", "string"),
    ("CRSElapsedTime", "int"),
    ("AirTime", "string"),
    ("ArrDelay", "double"),
    ("DepDelay", "int"),
    ("Origin", "string"),
    ("Dest", "string"),
    ("Distance", "int"),
    ("TaxiIn", "string"),
    ("TaxiOut", "int"),
    ("Cancelled", "int"),
    ("CancellationCode", "string"),
    ("Diverted", "string"),
    ("CarrierDelay", "string"),
    ("WeatherDelay", "string"),
    ("NASDelay", "string"),
    ("SecurityDelay", "string"),
    ("LateAircraftDelay", "string"),
]

RECORD_NAMES: list[str] = [name for name, _ in RECORD_FIELDS]
INT_FIELDS: list[str] = [name for name, kind in RECORD_FIELDS if kind == "int"]
DOUBLE_FIELDS: list[str] = [name for name, kind in RECORD_FIELDS if kind == "double"]

# The header line a landed file is expected to start with.
STANDARD_HEADER: str = ",".join(RECORD_NAMES)

# Landing metadata carried next to the record fields.
LANDING_COLUMNS: list[str] = ["source_file", "landed_at"]

LABEL = "ArrDelay"

# The label and the 15 raw predictors the models may use, in model order.
MODEL_COLUMNS: list[str] = [
    "CRSDepTime",
    "CRSArrTime",
    "DepTime",
    "TaxiOut",
    "DepDelay",
    "ArrDelay",
    "Month",
    "Year",
    "DayofMonth",
    "DayOfWeek",
    "UniqueCarrier",
    "FlightNum",
    "CRSElapsedTime",
    "Origin",
    "Dest",
    "Distance",
]

# Clocks written as hhmm that are converted to minutes after midnight.
CLOCK_COLUMNS: list[str] = ["DepTime", "CRSDepTime", "CRSArrTime"]

# Text columns turned into category indices; each gets its own dictionary.
CATEGORY_COLUMNS: list[str] = ["Origin", "Dest", "UniqueCarrier"]

# The sentinel the source writes for "not available" in text columns.
SENTINEL = "NA"

NUMERIC_MODEL_COLUMNS: list[str] = [c for c in MODEL_COLUMNS if c not in CATEGORY_COLUMNS]

# The five predictors known at take-off that the default mode models with.
CORE: list[str] = ["CRSDepTime", "CRSArrTime", "DepTime", "TaxiOut", "DepDelay"]

# All 15 predictors: CORE, the other numeric columns, then category indices.
ALL: list[str] = CORE + [
    "Month",
    "Year",
    "DayofMonth",
    "DayOfWeek",
    "FlightNum",
    "CRSElapsedTime",
    "Distance",
    "Origin_cat",
    "Dest_cat",
    "UniqueCarrier_cat",
]


def category_index_column(name: str) -> str:
    return f"{name}_cat"


def scaled_column(name: str) -> str:
    return f"scaled_{name}"


_SPARK_TYPES = {"int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}


def record_schema() -> T.StructType:
    """The typed 29-field schema, every field nullable."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in RECORD_FIELDS])


def text_record_schema() -> T.StructType:
    """The 29 fields as text, the form in which records land."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in RECORD_NAMES])


def cleaned_schema() -> T.StructType:
    kinds = dict(RECORD_FIELDS)
    return T.StructType([T.StructField(c, _SPARK_TYPES[kinds[c]], True) for c in MODEL_COLUMNS])
