"""Column expressions shared by the jobs.  All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer token: optional leading minus, digits only, and no line end after them.
INTEGER_TOKEN = r"^-?[0-9]+\z"

# Label of the remainder entry in a top-two share string ("other").
OTHER_LABEL = "其他"

# Action kinds, in the order the first matching one wins.
KINDS = ("click", "order", "pay", "search")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_or_null(token) -> Column:
    """The token as bigint when it is a base-10 64-bit integer, else null."""
    t = _col(token)
    return F.when(t.rlike(INTEGER_TOKEN), t.try_cast("bigint"))


def id_list(text) -> Column:
    """Parse a comma-joined id list into ``array<bigint>``.

    Tokens are trimmed of spaces; tokens that are not integers (empty, ``n/a``)
    are dropped; order and repeats are kept.  Null stays null and the empty
    string gives an empty array.
    """
    tokens = F.split(_col(text), ",", -1)
    parsed = F.transform(tokens, lambda t: integer_or_null(F.trim(t)))
    return F.filter(parsed, lambda x: x.isNotNull())


def has_bad_token(text) -> Column:
    """True when a non-null id list holds a token that is not an integer."""
    tokens = F.split(_col(text), ",", -1)
    return F.exists(tokens, lambda t: ~F.coalesce(F.trim(t).rlike(INTEGER_TOKEN), F.lit(False)))


def known_id(c) -> Column:
    """True for a click id that is neither null nor the -1 placeholder."""
    c = _col(c)
    return c.isNotNull() & (c != -1)


def action_kind(click_category_id="click_category_id",
                order_category_ids="order_category_ids",
                pay_category_ids="pay_category_ids",
                search_keyword="search_keyword") -> Column:
    """Kind of an action; the first match wins: click, order, pay, search."""
    return (F.when(known_id(click_category_id), F.lit("click"))
            .when(_col(order_category_ids).isNotNull(), F.lit("order"))
            .when(_col(pay_category_ids).isNotNull(), F.lit("pay"))
            .when(_col(search_keyword).isNotNull(), F.lit("search"))
            .otherwise(F.lit("none")))


def int_div(a, b) -> Column:
    """Integer division (SQL ``div``), exact for any bigint operands."""
    return F.call_function("div", _col(a), _col(b))


def basis_points(n, d) -> Column:
    """n / d in basis points, rounded half up in exact integer arithmetic."""
    n, d = _col(n).cast("bigint"), _col(d).cast("bigint")
    return int_div(F.lit(20000) * n + d, F.lit(2) * d)


def percent_text(n, d) -> Column:
    """n / d as a two-decimal percent string, e.g. ``66.67%``."""
    bp = basis_points(n, d)
    return F.format_string("%d.%02d%%", int_div(bp, F.lit(100)), bp % 100)


def top_two_share(counts, total, n_names, other_label: str = OTHER_LABEL) -> Column:
    """Render ``(name,p%)`` for the two largest entries plus a remainder.

    ``counts`` is an array of ``struct(neg_n, name)`` sorted ascending (so the
    largest count comes first, ties by name); ``total`` is the group size and
    ``n_names`` the number of distinct names in the group.
    """
    top = F.slice(_col(counts), 1, 2)
    listed = F.transform(
        top, lambda e: F.format_string("(%s,%s)", e["name"], percent_text(-e["neg_n"], total)))
    rest = _col(total) + F.aggregate(top, F.lit(0).cast("bigint"), lambda acc, e: acc + e["neg_n"])
    other = F.format_string("(%s,%s)", F.lit(other_label), percent_text(rest, total))
    return F.when(_col(n_names) > 2, F.concat_ws(",", F.array_join(listed, ","), other)) \
        .otherwise(F.array_join(listed, ","))


def single_key_objects_json(pairs, key_expr, value_field: str) -> Column:
    """Render an ordered array of structs as ``[{"k":v},...]`` with no spaces."""
    objs = F.transform(_col(pairs), lambda p: F.create_map(key_expr(p), p[value_field]))
    return F.to_json(objs)
