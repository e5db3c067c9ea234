"""Tag expressions: JSON parsing, structural shape/resolution tags and merging.

Tag lists are stored as JSON arrays of labels and tag scores as JSON objects
mapping label to probability. Parsing never fails a job: text that is not
JSON of the right shape becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Structural tag thresholds: aspect ratio bounds and the longer side's limits in pixels.
WIDE_RATIO = 1.5
PORTRAIT_RATIO = 0.67
HIGH_RES_SIDE = 1024
LOW_RES_SIDE = 256

TAG_WIDE = "wide"
TAG_PORTRAIT = "portrait_orientation"
TAG_SQUARE = "square_like"
TAG_HIGH_RES = "high_res"
TAG_LOW_RES = "low_res"
STRUCTURAL_TAGS = (TAG_WIDE, TAG_PORTRAIT, TAG_SQUARE, TAG_HIGH_RES, TAG_LOW_RES)

_TAGS_SCHEMA = "array<string>"
_SCORES_SCHEMA = "map<string,double>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_tags() -> Column:
    return F.array().cast(_TAGS_SCHEMA)


def empty_scores() -> Column:
    return F.create_map().cast(_SCORES_SCHEMA)


def _inside(text: Column | str) -> Column:
    return F.concat(F.lit('{"v":'), _col(text), F.lit("}"))


def valid_json(text: Column | str) -> Column:
    """True when the whole text is one JSON value of any type."""
    return F.coalesce(F.json_object_keys(_inside(text)) == F.array(F.lit("v")), F.lit(False))


def strict_json(text: Column | str, schema: str) -> Column:
    """Parse a whole text as JSON of one type; NULL if it is anything else or has text around it.

    Spark's parser stops at the end of the first value and takes single quotes. Inside an object both are errors.
    """
    parsed = F.from_json(_inside(text), f"v {schema}", {"allowSingleQuotes": "false"})["v"]
    return F.when(valid_json(text), parsed)


def parse_tags(text: Column | str) -> Column:
    """JSON array of labels -> ``array<string>`` in stored order; NULL when not a JSON array."""
    return strict_json(text, _TAGS_SCHEMA)


def parse_scores(text: Column | str) -> Column:
    """JSON object label -> score -> ``map<string,double>``; NULL when not a JSON object."""
    return strict_json(text, _SCORES_SCHEMA)


def valid_json_array(text: Column | str) -> Column:
    """True when the text is a JSON array (any element types)."""
    return strict_json(text, "array<string>").isNotNull()


def valid_json_object(text: Column | str) -> Column:
    """True when the text is a JSON object (any value types)."""
    return strict_json(text, "map<string,string>").isNotNull()


def structural_tags(width: Column | str, height: Column | str) -> Column:
    """Shape tag, then resolution tag, from an image size.

    ``w/h > 1.5`` is ``wide``, ``< 0.67`` ``portrait_orientation``, otherwise
    ``square_like``; then a longer side of at least 1024 adds ``high_res`` and
    one of at most 256 adds ``low_res``. A missing, zero or negative side
    gives an empty list.
    """
    w = _col(width).cast("double")
    h = _col(height).cast("double")
    usable = w.isNotNull() & h.isNotNull() & (w > 0) & (h > 0) & ~F.isnan(w) & ~F.isnan(h)
    ratio = w / h
    shape = (
        F.when(ratio > F.lit(WIDE_RATIO), F.lit(TAG_WIDE))
        .when(ratio < F.lit(PORTRAIT_RATIO), F.lit(TAG_PORTRAIT))
        .otherwise(F.lit(TAG_SQUARE))
    )
    longer = F.greatest(w, h)
    resolution = F.when(longer >= F.lit(HIGH_RES_SIDE), F.lit(TAG_HIGH_RES)).when(
        longer <= F.lit(LOW_RES_SIDE), F.lit(TAG_LOW_RES)
    )
    return F.when(usable, F.array_compact(F.array(shape, resolution))).otherwise(empty_tags())


def merge_tag_lists(first: Column | str, second: Column | str) -> Column:
    """``first`` followed by ``second``, each label kept at its first position; NULL lists count as empty."""
    return F.array_distinct(F.concat(F.coalesce(_col(first), empty_tags()), F.coalesce(_col(second), empty_tags())))
