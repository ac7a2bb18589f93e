"""Left joins of a large table in which few rows find a match.

Most baskets have no returns, and most lines are kept.  A plain join of two large
tables shuffles every row to learn that.  Here the keys of the smaller table are first
marked in a bit table of bounded size that every task gets, so that only rows whose
mark is set have to be shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bit table has at most so many words of 64 marks each: some 16 MB.
MARK_WORDS = 1 << 20


def left_join_few(rows: DataFrame, few: DataFrame, keys: list[str]) -> DataFrame:
    """``rows.join(few, keys, "left")``, shuffling only rows that may have a match.

    Two keys may share a mark, so marked rows are joined on the keys themselves.  The
    more keys ``few`` has, the more marks are set, and the more rows are shuffled; the
    result stays exact.  ``rows`` is read twice, once for each kind of row.
    """
    digest = F.xxhash64(*keys)
    word = F.pmod(digest, F.lit(MARK_WORDS)).cast("int")
    bit = F.shiftrightunsigned(digest, 58).cast("int")
    keyed = few.select(word.alias("mark_word"), bit.alias("bit"))
    marks = keyed.groupBy("mark_word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    looked_up = rows.withColumn("mark_word", word).join(F.broadcast(marks), "mark_word", "left")
    marked = F.coalesce(F.getbit("marks", bit), F.lit(0)) == 1
    unmatched = looked_up.where(~marked).select(*rows.columns)
    matched = looked_up.where(marked).select(*rows.columns).join(few, keys, "left")
    return matched.unionByName(unmatched, allowMissingColumns=True)
