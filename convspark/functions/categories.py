"""Parsing of category paths, property lists and predicted query strings.

``item_category_list`` is ``root;second[;third]``; ``item_property_list`` is
``p1;p2;...``; ``predict_category_property`` is ``cat:p1,p2;cat:p3;...`` where a
segment may lack ``:`` and categories may repeat. Everything is expressed with
built-in array and higher-order functions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def category_level(path: Column, level: int) -> Column:
    """The ``level``-th (1-based) ``;`` token of a path as bigint, -1 if absent or empty."""
    token = F.get(F.split(path, ";"), level - 1)
    return F.coalesce(token.try_cast("bigint"), F.lit(-1).cast("bigint"))


def property_tokens(props: Column) -> Column:
    """Non-empty ``;`` tokens of a property list, repeats kept; NULL stays NULL."""
    return F.filter(F.split(props, ";"), lambda t: t != F.lit(""))


def query_segments(query: Column) -> Column:
    """Segments of a predicted query string; NULL for NULL."""
    return F.split(query, ";")


def segment_category(seg: Column) -> Column:
    """Text before the first ``:``, or the whole segment when it has none."""
    return F.substring_index(seg, ":", 1)


def segment_properties(seg: Column) -> Column:
    """The ``,`` tokens after the first ``:``; an empty list without ``:``."""
    return F.when(F.instr(seg, ":") > 0,
                  F.split(F.substring(seg, F.instr(seg, ":") + 1, 1 << 30), ",")
                  ).otherwise(F.array().cast("array<string>"))


def query_structs(query: Column) -> Column:
    """Well-formed segments as ``array<struct<category, properties>>``.

    Segments without ``:`` and the whole-value marker ``-1`` give nothing;
    NULL gives NULL.
    """
    segs = F.filter(query_segments(query), lambda s: F.instr(s, ":") > 0)
    parsed = F.transform(segs, lambda s: F.struct(segment_category(s).alias("category"),
                                                  segment_properties(s).alias("properties")))
    return F.when(query == F.lit("-1"), F.array().cast(
        "array<struct<category:string,properties:array<string>>>")).otherwise(parsed)


def query_pairs(query: Column) -> Column:
    """``cat:p1,p2;d:p3`` -> ``[cat_p1, cat_p2, d_p3]`` in string order, repeats kept."""
    return F.flatten(F.transform(
        query_structs(query),
        lambda s: F.transform(s["properties"], lambda p: F.concat(s["category"], F.lit("_"), p))))


def _level_text(level: Column) -> Column:
    """Decimal text of a category level; NULL for the missing level -1, so it matches nothing."""
    return F.when(level != F.lit(-1), level.cast("string"))


def category_match_rank(query: Column, second: Column, third: Column) -> Column:
    """0-based position of the first segment whose category equals the second or
    third level; -1 if none, for NULL and for ``-1``. Segments without ``:``
    still take a position."""
    s2, s3 = _level_text(second), _level_text(third)
    hits = F.transform(query_segments(query),
                       lambda s: F.coalesce((segment_category(s) == s2) | (segment_category(s) == s3),
                                            F.lit(False)))
    return F.coalesce(F.array_position(hits, True).cast("int") - 1, F.lit(-1))


def property_overlap(query: Column, second: Column, third: Column, props: Column) -> Column:
    """Distinct properties shared by the item and the matched query segment.

    The matched segment is the last one whose category equals the second level,
    else the last one equal to the third level. -1 when nothing matches.
    """
    segs = query_segments(query)
    s2, s3 = _level_text(second), _level_text(third)
    on2 = F.try_element_at(F.filter(segs, lambda s: F.coalesce(segment_category(s) == s2, F.lit(False))),
                           F.lit(-1))
    on3 = F.try_element_at(F.filter(segs, lambda s: F.coalesce(segment_category(s) == s3, F.lit(False))),
                           F.lit(-1))
    matched = F.coalesce(on2, on3)
    item = F.coalesce(property_tokens(props), F.array().cast("array<string>"))
    shared = F.size(F.array_intersect(segment_properties(matched), item))
    return F.when(matched.isNull(), F.lit(-1)).otherwise(shared).cast("int")
