"""Text rules: missing-value tokens, the 'unknown' fill and table names from file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that a CSV reader with default settings treats as missing:
# the empty field plus the 18 usual spellings of "not available". Matching is
# exact, so the airport code 'NAN' stays a value while 'NaN' and 'nan' do not.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The word that replaces missing text.
UNKNOWN = "unknown"


def null_if_missing(value: Column) -> Column:
    """The value, or null when it is one of the missing-value tokens."""
    return F.when(~value.isin(*MISSING_TOKENS), value)


def table_name_first_dot(file_name: Column) -> Column:
    """Table name of a file: cut at the first dot, keep only ASCII letters and digits.

    'Flights(2).csv' gives 'Flights2', 'my file.v2.csv' gives 'myfile'.
    """
    return F.regexp_replace(F.substring_index(file_name, ".", 1), "[^A-Za-z0-9]+", "")


def table_name_last_dot(file_name: Column) -> Column:
    """As :func:`table_name_first_dot` but cut at the last dot: 'my file.v2.csv' gives 'myfilev2'."""
    return F.regexp_replace(F.regexp_replace(file_name, r"\.[^.]*$", ""), "[^A-Za-z0-9]+", "")


def file_name_of(path: Column) -> Column:
    """The last segment of a '/'-separated path."""
    return F.substring_index(path, "/", -1)


def delivery_folder_of(path: Column) -> Column:
    """The delivery folder of a landing path: everything up to and including the second '/'."""
    return F.concat(F.substring_index(path, "/", 2), F.lit("/"))


def is_direct_child_of_delivery(path: Column) -> Column:
    """True when the path is 'landing/<drop>/<name>' with no further subfolder."""
    return F.size(F.split(path, "/")) == 3
