"""Leave out most rows without a partner before a join moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Slots of a sieve: 2**26 bits in 2,048 bitmaps of 4 KB, 8 MB whatever the size of the tables.
SLOTS = 1 << 26


def sifted(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose number in `column` may be one of `wanted`'s, a table of one column of numbers.

    No row with a partner is lost. One without passes with a probability of at
    most the number of wanted values by SLOTS, so an exact join has to follow.
    Rows without a number go.
    """
    slot = F.pmod(F.xxhash64(F.col(wanted.columns[0])), F.lit(SLOTS)) + 1
    marked = wanted.groupBy(F.bitmap_bucket_number(slot).alias("sieve_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("sieve_bits")
    )
    own = F.pmod(F.xxhash64(F.col(column)), F.lit(SLOTS)) + 1
    bit = F.bitmap_bit_position(own)
    byte = F.substring("sieve_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))
    is_marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (bit % 8).cast("int")) == 1
    placed = rows.where(F.col(column).isNotNull()).withColumn("sieve_part", F.bitmap_bucket_number(own))
    return placed.join(F.broadcast(marked), "sieve_part").where(is_marked).select(rows.columns)
