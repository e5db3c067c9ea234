"""Path expressions: file-scheme stripping, folders and extensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Image file extensions the drop-folder scan accepts, compared lower-cased.
CANDIDATE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "tif", "tiff", "webp")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_file_scheme(path: Column | str) -> Column:
    """``file:/a/b.png`` -> ``/a/b.png``; other paths are returned unchanged."""
    p = _col(path)
    return F.when(p.startswith("file:"), p.substr(F.lit(6), F.length(p))).otherwise(p)


def file_name(path: Column | str) -> Column:
    """The last path segment."""
    return F.substring_index(_col(path), "/", -1)


def extension_of(path: Column | str) -> Column:
    """Lower-cased text after the last '.' of the file name; '' when there is none."""
    name = file_name(path)
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def is_candidate(path: Column | str) -> Column:
    """True when the file name ends, in any letter case, in a supported image extension."""
    return extension_of(path).isin(*CANDIDATE_EXTENSIONS)


def folder_of(path: Column | str) -> Column:
    """Everything before the last '/', or '' when the path has none."""
    return F.regexp_extract(_col(path), r"(?s)^(.*)/[^/]*$", 1)
