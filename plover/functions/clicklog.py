"""Column expressions for the raw click log.

A log line is ``ts province city user ad`` joined by single spaces. Parsing
removes trailing U+0020 spaces, then splits at *every* single space, so two
adjacent spaces give an empty field and a leading space an empty first field;
tabs are not separators. Fields beyond the fifth are ignored.

A line is accepted when it has at least five fields, ``ts`` is only ASCII
digits and, read as epoch milliseconds, lies in [2000-01-01, 2100-01-01) UTC,
and ``user`` is only ASCII digits and fits a signed 64-bit integer. Rejected
lines get the first rule they fail: ``malformed``, ``bad_ts`` or ``bad_user``.

Everything here is a built-in Column expression, so parsing runs inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted event-time range, as epoch milliseconds:
# 2000-01-01T00:00:00Z inclusive to 2100-01-01T00:00:00Z exclusive.
MIN_TS_MS = 946_684_800_000
MAX_TS_MS = 4_102_444_800_000

# Rejection reasons, in the order the rules are checked.
MALFORMED = "malformed"
BAD_TS = "bad_ts"
BAD_USER = "bad_user"
REASONS = (MALFORMED, BAD_TS, BAD_USER)

# ``\z`` anchors at the true end of input; ``$`` would also match before a
# final line terminator.
_DIGITS = r"^[0-9]+\z"

CLICK_COLUMNS = ["file_name", "line_no", "arrived_at", "event_ts", "province",
                 "city", "user_id", "ad_id"]


def strip_trailing_spaces(line: Column) -> Column:
    """Remove trailing U+0020 spaces only (``rtrim`` keeps tabs and other
    white space)."""
    return F.rtrim(line)


def split_fields(line: Column) -> Column:
    """Split a log line at every single space, keeping empty fields."""
    return F.split(strip_trailing_spaces(line), " ", -1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (1-based); null when the line is shorter."""
    return F.get(fields, position - 1)


def digits_as_long(text: Column) -> Column:
    """ASCII-digit text as a 64-bit integer; null if not digits or too large."""
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def rejection_reason(fields: Column) -> Column:
    """First failed rule for a split line, or null when the line is accepted."""
    ts_ms = digits_as_long(field(fields, 1))
    ts_ok = F.coalesce(ts_ms.between(MIN_TS_MS, MAX_TS_MS - 1), F.lit(False))
    user_ok = digits_as_long(field(fields, 4)).isNotNull()
    return (F.when(F.size(fields) < 5, F.lit(MALFORMED))
             .when(~ts_ok, F.lit(BAD_TS))
             .when(~user_ok, F.lit(BAD_USER)))


def classify_lines(log: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason`` and the typed click fields to raw log rows.

    ``reason`` is null for accepted rows; the typed columns (``event_ts``,
    ``province``, ``city``, ``user_id``, ``ad_id``) are filled only then.
    The line is split once into a helper column that every rule reads.
    """
    split = log.withColumn("_f", split_fields(F.col(line_col)))
    fields = F.col("_f")
    ts_ms = digits_as_long(field(fields, 1))
    with_reason = split.withColumns({"_ts": ts_ms, "reason": rejection_reason(fields)})
    ok = F.col("reason").isNull()
    return with_reason.withColumns({
        "event_ts": F.when(ok, F.timestamp_millis(F.col("_ts"))),
        "province": F.when(ok, field(fields, 2)),
        "city": F.when(ok, field(fields, 3)),
        "user_id": F.when(ok, digits_as_long(field(fields, 4))),
        "ad_id": F.when(ok, field(fields, 5)),
    }).drop("_f", "_ts")


def select_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the rows where ``condition`` holds.

    Written as an ``inline`` over a zero-or-one-element array rather than a
    ``where``: the optimizer would push a ``where`` below the parsing
    projection and evaluate the split and the rules a second time inside the
    filter; a generator keeps the filter above it, so each line is parsed once.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def accepted_clicks(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed clicks: one row per accepted log row, repeats kept.

    Name the ``columns`` that are needed: those that the log stores are then
    the only ones read besides the line.
    """
    return select_where(classify_lines(log), F.col("reason").isNull(), columns or CLICK_COLUMNS)


def accepted_with_line(log: DataFrame) -> DataFrame:
    """Typed clicks with their raw line text."""
    return select_where(classify_lines(log), F.col("reason").isNull(), CLICK_COLUMNS + ["line"])


def rejected_lines(log: DataFrame) -> DataFrame:
    """Rejected log rows with the first rule each fails."""
    return select_where(classify_lines(log), F.col("reason").isNotNull(),
                        ["file_name", "line_no", "arrived_at", "line", "reason"])


def recoverable_clicks(rejected: DataFrame) -> DataFrame:
    """Read rejected rows by looser rules: fill their typed fields where that works.

    Fields lie between runs of spaces and tabs. The time may be in seconds, and
    the user is the first all-digit field from the fourth on, so that a city's
    name may hold spaces. Rows that lack any field keep null in all of them.
    """
    f, place = F.col("_f"), F.col("_place")
    ts = digits_as_long(field(f, 1))
    ts_ms = (F.when(ts.between(MIN_TS_MS, MAX_TS_MS - 1), ts)
             .when(ts.between(MIN_TS_MS // 1000, MAX_TS_MS // 1000 - 1), ts * 1000))
    all_digits = F.transform(F.slice(f, 4, F.size(f)), lambda text: text.rlike(_DIGITS))
    user, ad = digits_as_long(F.get(f, place + 2)), F.get(f, place + 3)
    ok = (place > 0) & F.col("_ts").isNotNull() & user.isNotNull() & ad.isNotNull()
    return (rejected.withColumn("_f", F.split(F.btrim("line", F.lit(" \t")), "[ \t]+", -1))
            .withColumns({"_ts": ts_ms, "_place": F.array_position(all_digits, True).cast("int")})
            .withColumns({
                "event_ts": F.when(ok, F.timestamp_millis(F.col("_ts"))),
                "province": F.when(ok, field(f, 2)),
                "city": F.when(ok, F.array_join(F.slice(f, F.lit(3), place), " ")),
                "user_id": F.when(ok, user),
                "ad_id": F.when(ok, ad),
            }).drop("_f", "_ts", "_place"))


def province_ad_pairs(log: DataFrame) -> DataFrame:
    """(province, ad) of every well-formed line, for click counting.

    Only the field count is checked: ``ts`` and ``user`` are not read, so
    a line counts as a click as soon as it has five fields.
    """
    fields = split_fields(F.col("line"))
    return (log.select(fields.alias("f"))
            .where(F.size("f") >= 5)
            .select(field(F.col("f"), 2).alias("province"), field(F.col("f"), 5).alias("ad")))


def positional_fields(log: DataFrame, strict: bool = False) -> DataFrame:
    """Split every line into its five positional fields.

    ``is_well_formed`` tells whether the line has at least five fields; the
    fields are null otherwise. In strict mode the job fails on the first
    malformed line instead, whatever the session's ANSI setting.
    """
    fields = split_fields(F.col("line"))
    ok = F.size(fields) >= 5
    if strict:
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed log line: "), F.col("file_name"),
                                   F.lit(":"), F.col("line_no").cast("string"))))
    cols = {"file_name": F.col("file_name"), "line_no": F.col("line_no"), "is_well_formed": ok}
    for pos, name in enumerate(["ts", "province", "city", "user", "ad"], start=1):
        cols[name] = F.when(ok, field(fields, pos))
    return log.select(*[c.alias(n) for n, c in cols.items()])


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normal form (composed characters), Arrow-batched."""
    return text.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def render_click_line(event_ts: Column, province: Column, city: Column,
                      user_id: Column, ad_id: Column) -> Column:
    """Typed click back to a log line: epoch-ms ts, province, city, user, ad."""
    return F.concat_ws(" ", F.unix_millis(event_ts).cast("string"), province, city,
                       user_id.cast("string"), ad_id)
