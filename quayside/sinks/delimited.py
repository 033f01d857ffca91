"""Write a DataFrame as delimited files in the quoted dialect, so that every value round-trips."""

from pyspark.sql import DataFrame

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# By default Spark escapes quotes with a backslash, trims values and truncates timestamps to milliseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
}


def write_delimited(df: DataFrame, path: str, delimiter: str = ";") -> None:
    """Write a new folder with one UTF-8 part file per partition, each with a header.

    Null is written as an empty field and '' as a quoted empty field. A row whose only column is null cannot be
    represented, because an empty line is not a record.
    """
    df.write.options(**CSV_OPTIONS).csv(path, sep=delimiter, lineSep="\n")
