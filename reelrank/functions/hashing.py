"""Java-compatible string hashing, used to derive member ids from usernames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def java_string_hash(col: Column) -> Column:
    """32-bit signed ``String.hashCode``: ``h = 31 * h + c`` over UTF-16 code units, wrapping.

    Characters outside the BMP are two code units and count twice, as in Java.
    """
    hexed = F.hex(F.encode(col, "UTF-16BE"))
    units = (F.length(hexed) / 4).cast("int")
    folded = F.aggregate(
        F.sequence(F.lit(0), units - 1),
        F.lit(0).cast("long"),
        lambda h, i: F.pmod(h * 31 + F.conv(hexed.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("long"), F.lit(_TWO_32)),
    )
    unsigned = F.when(units == 0, F.lit(0).cast("long")).otherwise(folded)
    return F.when(col.isNull(), F.lit(None).cast("long")).otherwise(
        F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    )
