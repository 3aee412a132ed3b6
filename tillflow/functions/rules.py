"""Business rules of the sales models as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.payload import hour_of

# Words that mark a line as a free sample or a promotion, matched ignoring case.
SAMPLE_WORD = "sample"
PROMO_WORD = "promo"

# Visit classes of a ticket.
WALK_IN = "walk_in"
NEW = "new"
RETURNING = "returning"
VISIT_TYPES = (NEW, RETURNING, WALK_IN)

# Text form of the hour in the report's grain hash.
HOUR_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def has_keyword(text: Column, word: str) -> Column:
    """Case-insensitive substring test; NULL text gives false."""
    return F.coalesce(F.lower(text).contains(word.lower()), F.lit(False))


def visit_type(customer_id: Column, date_close: Column, first_ts: Column) -> Column:
    """``walk_in`` without a customer, ``new`` at the customer's first close time,
    otherwise ``returning`` (open tickets included)."""
    return (
        F.when(customer_id.isNull(), F.lit(WALK_IN))
        .when(date_close == first_ts, F.lit(NEW))
        .otherwise(F.lit(RETURNING))
    )


def hour_close(date_close: Column) -> Column:
    return hour_of(date_close)


def grain_hash(parts: list[Column]) -> Column:
    """Lower-case hex MD5 of the parts joined by ``|``; NULL if any part is NULL.

    ``concat`` (unlike ``concat_ws``) propagates NULL, which is the rule.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(p)
    return F.md5(F.concat(*pieces))


def bool_text(c: Column) -> Column:
    return c.cast("string")


def hour_text(c: Column) -> Column:
    return F.date_format(c, HOUR_TEXT_FORMAT)
