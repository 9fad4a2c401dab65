"""Read and write delimited feed files with a fixed header, using Spark's CSV source.

The reader streams its input, so files can be any size. For files whose headers drift, see
:mod:`roomloom.sources.inbox`.
"""

from pyspark.sql import DataFrame, SparkSession

from roomloom.operators.cleanse import CleansingRules, cleanse

FEED_DELIMITER = "|"


def _csv_options(delimiter: str) -> dict[str, str | bool]:
    """Return CSV options that escape quotes by doubling and preserve surrounding whitespace."""
    return {
        "sep": delimiter,
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def read_feed(
    spark: SparkSession,
    path: str,
    delimiter: str = FEED_DELIMITER,
    *,
    multi_line: bool = True
) -> DataFrame:
    """Read a feed file or a folder of feed files, with all columns as strings.

    Empty fields become null, short records are padded and extra fields are dropped. Files with
    mismatched headers fail rather than being matched by position. Disable ``multi_line`` for feeds
    without embedded line breaks, so that Spark can split a file across tasks.
    """
    return spark.read.csv(
        path, multiLine=multi_line, enforceSchema=False, **_csv_options(delimiter)
    )


def read_clean_feed(
    spark: SparkSession,
    path: str,
    rules: CleansingRules,
    delimiter: str = FEED_DELIMITER,
) -> DataFrame:
    """Read a feed and apply the cleansing rules to the columns present."""
    return cleanse(read_feed(spark, path, delimiter), rules)


def write_feed(df: DataFrame, path: str, delimiter: str = FEED_DELIMITER) -> None:
    """Write a DataFrame to a new folder in the format that :func:`read_feed` expects."""
    df.write.csv(path, **_csv_options(delimiter))
