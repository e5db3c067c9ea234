"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from pixlake.functions.paths import (
    CANDIDATE_EXTENSIONS,
    extension_of,
    folder_of,
    is_candidate,
    strip_file_scheme,
)
from pixlake.functions.times import parse_utc_timestamp, utc_day, utc_month
from pixlake.functions.tags import (
    merge_tag_lists,
    parse_scores,
    parse_tags,
    structural_tags,
    valid_json_array,
    valid_json_object,
)

__all__ = [
    "CANDIDATE_EXTENSIONS",
    "extension_of",
    "folder_of",
    "is_candidate",
    "strip_file_scheme",
    "parse_utc_timestamp",
    "utc_day",
    "utc_month",
    "merge_tag_lists",
    "parse_scores",
    "parse_tags",
    "structural_tags",
    "valid_json_array",
    "valid_json_object",
]
