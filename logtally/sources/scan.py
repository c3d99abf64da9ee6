"""Reading log lines: from the line table or from a directory of text files.

A report reads the files directly inside its input directory. Hidden files
(names starting with ``_`` or ``.``, such as checksum files) and files in
sub-directories are skipped, as a plain directory read does; a recursive read
also takes sub-directories but still skips hidden names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.joins import join_small

# The directory the file listing was taken from.
DEFAULT_INPUT_DIR = "/logs/input"

# A visible name: not starting with '_' or '.', no '/'.
_VISIBLE_NAME = r"[^/_.][^/]*"


def visible_path(path: Column, input_dir: str = DEFAULT_INPUT_DIR, recursive: bool = False) -> Column:
    """True when a file path is read from ``input_dir``.

    Directly inside it with a visible name, or, when ``recursive``, anywhere
    below it with every path segment visible.
    """
    prefix = input_dir.rstrip("/") + "/"
    rest = F.substring(path, len(prefix) + 1, 1 << 30)
    if recursive:
        shape = rf"^{_VISIBLE_NAME}(/{_VISIBLE_NAME})*\z"
    else:
        shape = rf"^{_VISIBLE_NAME}\z"
    return path.startswith(prefix) & rest.rlike(shape)


def visible_files(
    files: DataFrame, input_dir: str = DEFAULT_INPUT_DIR, recursive: bool = False
) -> DataFrame:
    """Rows of the file listing that a read of ``input_dir`` takes."""
    return files.where(visible_path(F.col("path"), input_dir, recursive))


def visible_lines(
    lines: DataFrame,
    files: DataFrame,
    file_columns: tuple[str, ...] = (),
    input_dir: str = DEFAULT_INPUT_DIR,
    recursive: bool = False,
) -> DataFrame:
    """Lines of visible files, repeated rows kept, with chosen file columns added.

    The file listing is small next to the lines, so it is broadcast when it
    measures small enough; with no file columns the join only filters.
    """
    wanted = visible_files(files, input_dir, recursive).select("file_id", *file_columns)
    how = "inner" if file_columns else "left_semi"
    return join_small(lines, wanted, "file_id", how)


def scan_logs(
    lines: DataFrame,
    files: DataFrame,
    input_dir: str = DEFAULT_INPUT_DIR,
    recursive: bool = False,
) -> DataFrame:
    """Every line of the visible files with its file: line_id, file_id, path, line_no, line."""
    found = visible_lines(lines, files, ("path",), input_dir, recursive)
    return found.select("line_id", "file_id", "path", "line_no", "line")


def read_text_logs(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read a directory of log text files, one row per line: path, line.

    Plain and compressed files are decoded by extension, line breaks may be
    LF, CRLF or CR, and hidden files are skipped by the file source itself.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    df = reader.text(path)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def read_log_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Read log files that a collector stored in pieces, one row per line: path, line.

    Each log file is a folder ``path=<its path>`` of plain or compressed text files.
    Hidden log files are still there; ``visible_path`` leaves them out.
    """
    pieces = spark.read.schema("value string, path string").text(folder)
    return pieces.select("path", F.col("value").alias("line"))
