"""Column expressions: dates, months, lineage labels, ids, keys and codes.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Default descriptions of the payment type codes of metered trips.
PAYMENT_TYPES = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute"}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: ColumnOrName) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def hour_start(ts: ColumnOrName) -> Column:
    """A wall-clock timestamp truncated to its hour, whatever the session zone.

    Built from the timestamp's own fields: ``date_trunc`` goes through the
    session zone and shifts wall-clock hours that fall in a daylight-saving gap.
    """
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


_MICROS_PER_DAY = 86_400_000_000


def utc_wall_clock(instant: ColumnOrName) -> Column:
    """The UTC wall-clock time of an instant (a zone-aware timestamp).

    Computed from microseconds since the epoch, so no session zone (and no
    daylight-saving overlap) is involved.
    """
    micros = F.unix_micros(_col(instant))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    rest = (micros - days * F.lit(_MICROS_PER_DAY)) / F.lit(1_000_000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))


def month_label(ts: ColumnOrName) -> Column:
    """``yyyy-MM`` of a wall-clock timestamp; NULL stays NULL.

    Built from the timestamp's fields, so no session zone is involved.
    """
    c = _col(ts)
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))


def month_number(ts: ColumnOrName) -> Column:
    """Months since year 0 (``year * 12 + month - 1``): cheap to group and compare."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c) - 1


def file_month(source_file: ColumnOrName) -> Column:
    """The ``YYYY-MM`` a monthly file is named for (``…_tripdata_2019-06.csv``).

    NULL when the name carries no month.
    """
    m = F.regexp_extract(_col(source_file), r"(\d{4}-\d{2})\.[A-Za-z]+$", 1)
    return F.when(m != "", m)


def lake_object_name(source_file: ColumnOrName) -> Column:
    """The lake name of a delivered file: its ``.csv`` suffix becomes ``.parquet``."""
    return F.regexp_replace(_col(source_file), r"\.csv$", ".parquet")


def parse_timestamp(text: ColumnOrName, fmt: str | None = None) -> Column:
    """Text to a wall-clock timestamp with no zone shift.

    Under ANSI mode (Spark's default) text that names no valid time fails the
    job rather than turning into NULL. Without ``fmt`` an optional fraction of
    up to six digits is accepted.
    """
    c = _col(text)
    return F.to_timestamp_ntz(c, F.lit(fmt)) if fmt else F.to_timestamp_ntz(c)


def to_timestamp_value(value: ColumnOrName, null_tokens: tuple[str, ...] = ("", "NA")) -> Column:
    """Text or a datetime as a wall-clock timestamp; missing-value tokens give NULL.

    Other text must name a valid time (ANSI cast), or the job fails.
    """
    c = _col(value)
    as_text = c.cast("string")
    return F.when(c.isNotNull() & ~as_text.isin(*null_tokens), c.cast("timestamp_ntz"))


def to_zone_id(value: ColumnOrName, null_tokens: tuple[str, ...] = ("", "NA")) -> Column:
    """A location id from text or a number.

    Numeric text such as ``12.0`` is read as a number and rounded half away
    from zero before becoming a long (a plain cast would truncate floats and
    reject ``'12.0'``). Empty text and the given missing-value tokens give NULL.
    """
    c = _col(value)
    as_text = F.trim(c.cast("string"))
    missing = c.isNull() | as_text.isin(*null_tokens)
    return F.when(~missing, F.round(as_text.cast("double")).cast("long"))


def surrogate_key(*cols: ColumnOrName) -> Column:
    """A stable hex key from the given columns.

    Each part is rendered as text (timestamps to the microsecond), NULL as an
    empty string, joined by ``-`` and hashed with MD5. Equal inputs always
    give the same key; the key is not unique when the inputs are not.
    """
    parts = []
    for c in cols:
        c = _col(c)
        parts.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.md5(F.concat_ws("-", *parts))


def trip_key(vendor: ColumnOrName, pickup: ColumnOrName) -> Column:
    """Trip id from vendor and pickup time.

    The pickup is rendered by casting the wall-clock timestamp to text, which
    keeps every microsecond (trailing zeros of the fraction dropped) and
    involves no session zone, so different times never share a text.
    """
    return surrogate_key(vendor, _col(pickup).cast("string"))


def decode(code: ColumnOrName, mapping: Mapping[int, str] = PAYMENT_TYPES) -> Column:
    """Map codes to descriptions; NULL and unmapped codes give NULL."""
    c = _col(code)
    out = None
    for key, label in mapping.items():
        out = (F.when if out is None else out.when)(c == F.lit(key), F.lit(label))
    return out if out is not None else F.lit(None).cast("string")
