"""Column functions that read model scores out of decision JSON.

A decision's ``model_scores`` is a JSON object from model key to an object with a ``score``
field, for example ``{"risk/en-US/2.0.0": {"score": 0.0431}}``.  Keys hold ``/`` and ``.``, so
they are addressed with bracket paths.  The text is parsed once into a VARIANT and every key is
read from that.  Text that is not one valid JSON value as a whole (cut short, bare ``NaN``, or with
anything after the value) gives no scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A score written as text counts when it reads wholly as a decimal number (white space
# around it allowed) or as NaN; anything else ("", "n/a", words) gives NULL.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NAN_TEXT = r"^\s*(?i:nan)\s*$"
# JSON white space before the first token, then the brace of an object.
OBJECT_START = r"^[ \t\n\r]*\{"


def parse_scores(text: Column) -> Column:
    """The decision JSON as a VARIANT; NULL for NULL text or text that is not valid JSON.

    The parser stops after the first value and ignores what follows.  So the text is parsed as a
    field of an object and as an element of an array: only a text that is a single value fits both.
    """
    field = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":0}')))
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.when(element.isNotNull(), F.try_variant_get(field, "$.value", "variant"))


def is_json_object(text: Column, parsed: Column | None = None) -> Column:
    """True for a valid JSON object, false for other non-NULL text, NULL for NULL.

    ``parsed`` may name a column that holds :func:`parse_scores` of the text, to save parsing again.
    """
    parsed = parse_scores(text) if parsed is None else parsed
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(parsed.isNotNull() & text.rlike(OBJECT_START))


def _key_path(key: str, *fields: str) -> str:
    if "'" in key:
        raise ValueError(f"model key {key!r} cannot hold a single quote")
    return "$['" + key + "']" + "".join(f".{f}" for f in fields)


def has_key(variant: Column, key: str) -> Column:
    """Whether the parsed object has ``key`` at the top level, whatever its value."""
    return F.try_variant_get(variant, _key_path(key), "variant").isNotNull()


def score_text(variant: Column, key: str) -> Column:
    """The ``score`` field under ``key`` as text: number text or string content."""
    return F.try_variant_get(variant, _key_path(key, "score"), "string")


def text_to_score(text: Column) -> Column:
    """Numeric text to double; NaN text to NaN; everything else to NULL."""
    return (
        F.when(text.rlike(NUMERIC_TEXT), F.trim(text).try_cast("double"))
        .when(text.rlike(NAN_TEXT), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def key_score(variant: Column, key: str) -> Column:
    """The score of one model key as a double (NULL when absent or not numeric)."""
    return text_to_score(score_text(variant, key))


def first_score(scores: Sequence[Column]) -> Column:
    """The first non-NULL score in key preference order; a NaN from an earlier key wins."""
    return F.coalesce(*scores, F.lit(None).cast("double"))


def is_usable(score: Column) -> Column:
    """A score that can be ranked and thresholded: present and not NaN."""
    return score.isNotNull() & ~F.isnan(score)


def is_finite(score: Column) -> Column:
    return is_usable(score) & (F.abs(score) != F.lit(float("inf")))
