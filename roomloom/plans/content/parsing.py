"""Parsing stage: extract a title and clean text from each uploaded file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from roomloom.functions import markup
from roomloom.sources.plain_tables import save_table
from roomloom.sources.tables import read_table
from roomloom.sources.workspace import resolve_output_folder

HTML_EXTENSIONS = ("html", "htm")
PLAIN_TEXT_EXTENSIONS = ("txt", "md")

PARSED_COLUMNS = ["upload_id", "file_path", "outcome", "title", "body"]


def _has_extension(extensions: Sequence[str]) -> Column:
    return col("file_path").rlike(rf"(?i)\.(?:{'|'.join(extensions)})\z")


def with_page_text(df: DataFrame, html: Column) -> DataFrame:
    """Add ``title`` and ``body`` columns extracted from ``html``; both are null for null input."""
    visible_html = col("_visible")
    return (
        df.withColumn("_visible", markup.strip_hidden(html))
        .withColumns(
            {
                "title": markup.extract_title(visible_html),
                "body": markup.strip_head(visible_html),
            }
        )
        .withColumn("body", markup.extract_body_text(col("body")))
        .drop("_visible")
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Replace each upload's ``file_text`` with its ``outcome``, ``title`` and ``body``.

    The file extension selects the parser. The outcome is ``unsupported`` for unknown extensions,
    ``unreadable`` if the text is null, and ``ok`` otherwise.
    """
    text = col("file_text")
    is_html = _has_extension(HTML_EXTENSIONS)
    is_plain = _has_extension(PLAIN_TEXT_EXTENSIONS)
    outcome = (
        when(~(is_html | is_plain), "unsupported")
        .when(text.isNull(), "unreadable")
        .otherwise("ok")
    )
    pages = with_page_text(uploads.withColumn("outcome", outcome), when(is_html, text))
    body = when(is_plain, markup.collapse_whitespace(text)).otherwise(col("body"))
    return pages.withColumn("body", body).drop("file_text")


def parse_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse all uploaded HTML and plain-text files and save the result as ``parsed_files``."""
    files = parse_uploads(read_table(spark, data_dir, "content_files")).select(
        *PARSED_COLUMNS
    )
    return save_table(files, f"{resolve_output_folder(spark, output)}/parsed_files")


def parse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fetched web pages as HTML, regardless of the URL's extension."""
    return with_page_text(read_table(spark, data_dir, "pages"), col("html")).drop(
        "html"
    )
