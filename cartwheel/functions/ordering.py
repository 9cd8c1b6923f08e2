"""Packed ordering keys for arg-max aggregates.

``max(struct(a, b, ...))`` and ``mode()`` pick the right row but force Spark
onto sort-based aggregation, because their buffers are not fixed-width. These
helpers pack a lexicographic key into one DECIMAL(38,0) (or BIGINT), which
keeps the aggregate a partial hash aggregate while choosing exactly the same
row, ties included. The packing limits are stated with each helper; they
hold for any ids that fit in a non-negative BIGINT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_D38 = "decimal(38,0)"
# 10^19: any non-negative BIGINT line number fits below the time part, and times
# up to the year 9999 still fit above it.
SEQ_SPAN = 10**19
# 10^19: above the largest BIGINT, so any non-negative id fits below a count.
ID_SPAN = 10**19


def _dec(v: int) -> Column:
    return F.lit(str(v)).cast(_D38)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, zone-independent."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    minutes = (F.datediff(ts, F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    seconds = F.extract(F.lit("SECOND"), ts)  # with its fraction
    return (minutes * 60_000_000 + (seconds * 1_000_000).cast("long")).cast(_D38)


def time_then_seq(ts: Column | str, seq: Column | str, seq_descending: bool = False) -> Column:
    """Key ordered by time, then by ``seq`` (ascending, or descending if asked).

    Requires 0 ≤ seq."""
    seq = F.col(seq) if isinstance(seq, str) else seq
    part = (_dec(SEQ_SPAN - 1) - seq.cast(_D38)) if seq_descending else seq.cast(_D38)
    return epoch_micros(ts) * _dec(SEQ_SPAN) + part


def count_then_low_id(count: Column | str, ident: Column | str) -> Column:
    """Key whose maximum has the highest count, ties to the lowest id.

    Requires 0 ≤ id < 10^19 and count < 10^19."""
    count = F.col(count) if isinstance(count, str) else count
    ident = F.col(ident) if isinstance(ident, str) else ident
    return count.cast(_D38) * _dec(ID_SPAN) + (_dec(ID_SPAN - 1) - ident.cast(_D38))


def low_id_of(key: Column) -> Column:
    """The id packed by ``count_then_low_id``."""
    return (_dec(ID_SPAN - 1) - F.pmod(key, _dec(ID_SPAN))).cast("bigint")


def count_of(key: Column) -> Column:
    """The count packed by ``count_then_low_id``."""
    span = _dec(ID_SPAN)
    return ((key - F.pmod(key, span)) / span).cast("bigint")
