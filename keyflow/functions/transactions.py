"""Decoding money-transaction records and formatting balances.

A transaction value is JSON text ``{"name":…,"amount":…,"time":…}``. The amount is
read leniently, the way Jackson's ``JsonNode.asInt`` reads it: a number or a
numeric string is truncated toward zero, ``true`` is 1, ``false`` 0, and null,
other strings, arrays and objects are 0. Arithmetic is 64-bit instead of wrapping
at 32 bits. The time must be a JSON string shaped ``YYYY-MM-DDTHH:MM:SS[.f]Z``
with one to nine fraction digits and must name a real instant; it is truncated to
milliseconds.

Everything here is a built-in Spark expression (the JSON is parsed once per row
into a VARIANT), so decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.time import iso_instant_millis

# Shape of an accepted transaction time.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"

# Times that only need rewriting: with an offset (fraction, sign, hours, minutes), or a date alone.
OFFSET_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.([0-9]{1,9}))?([+-])([0-9]{2}):([0-9]{2})\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MILLIS_OF_YEARS_1_TO_9999 = (-62_135_596_800_000, 253_402_300_799_999)

# Sign, digits before and after the point, and exponent of a number.
NUMBER_SHAPE = r"^\s*([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]{1,9}))?\s*\z"


def whole_part(number: Column) -> Column:
    """The digits before the point of a number's text, as a 64-bit integer; null if it is no number or too large.

    The point is moved by the exponent and the rest cut off as text, since casts to a
    decimal or a double can round up.
    """
    part = [F.regexp_extract(number, NUMBER_SHAPE, i) for i in range(1, 5)]
    digits = F.concat(part[1], part[2])
    point = F.length(part[1]) + F.coalesce(part[3].try_cast("int"), F.lit(0))
    # Past 400 places any number but zero is too large; zeros stay zero at any length.
    whole = F.when(point > 0, F.rpad(F.substr(digits, F.lit(1), F.least(point, F.lit(400))), F.least(point, F.lit(400)), F.lit("0"))).otherwise("0")
    return F.when(number.rlike(NUMBER_SHAPE) & (F.length(digits) > 0), F.concat(part[0], whole).try_cast("bigint"))


def utc_instant(text: Column, fraction: Column) -> Column:
    """The instant that begins a time's ``text``, read as UTC, with the first three digits of its ``fraction``."""
    millis_text = F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(fraction, 3, "0"), F.lit("Z"))
    return F.try_to_timestamp(millis_text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))


def instant_in_other_form(text: Column, json_type: Column) -> Column:
    """The instant of a time that is only written in another form, from its ``text`` and its type in the JSON; else null.

    These forms are a time with an offset of up to 18 hours in place of ``Z``, a bare date
    (midnight UTC), and a whole number of epoch milliseconds within the years 1 to 9999.
    """
    sign, hours, minutes = (F.regexp_extract(text, OFFSET_TIME_SHAPE, i) for i in (2, 3, 4))
    ahead = hours.try_cast("int") * 60 + minutes.try_cast("int")
    local = F.unix_millis(utc_instant(text, F.regexp_extract(text, OFFSET_TIME_SHAPE, 1)))
    millis = F.when(json_type == "BIGINT", text.try_cast("bigint"))
    return (
        F.when(text.rlike(OFFSET_TIME_SHAPE) & (minutes < "60") & (ahead <= 18 * 60),
               F.timestamp_millis(F.when(sign == "-", local + ahead * 60_000).otherwise(local - ahead * 60_000)))
        .when(text.rlike(DATE_SHAPE), utc_instant(F.concat(text, F.lit("T00:00:00")), F.lit("")))
        .when(millis.between(*MILLIS_OF_YEARS_1_TO_9999), F.timestamp_millis(millis))
    )


def decode_transactions(df: DataFrame, value: str = "value", repair: bool = False) -> DataFrame:
    """Add ``reason``, ``amount`` and ``event_time`` decoded from the ``value`` column.

    ``reason`` is null for an accepted record, else the first failing check
    ('bad_json', 'missing_amount', 'bad_time'); ``amount`` and ``event_time`` are
    null for rejected records. With ``repair`` a time in another form is accepted too
    (see ``instant_in_other_form``). The JSON is parsed once per row: each stage is its
    own projection, which Catalyst keeps apart instead of copying the parse into
    every branch that uses it.
    """
    text = F.col(value)
    # Of a field given twice the last one counts; by default such an object would not parse.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Inside brackets, text after the object either breaks the array or makes it longer.
    parsed = df.withColumn("__doc", F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    doc = F.col("__doc")
    alone = F.try_variant_get(doc, "$[1]", "variant").isNull()
    fields = parsed.withColumn("__is_object", doc.isNotNull() & text.rlike(r"^[ \t\n\r]*\{") & alone).withColumn(
        "__has_amount", F.try_variant_get(doc, "$[0].amount", "variant").isNotNull()).withColumn(
        "__number", F.try_variant_get(doc, "$[0].amount", "string")).withColumn(
        "__amount", F.coalesce(
            F.col("__number").try_cast("bigint"), whole_part(F.col("__number")),
            F.try_variant_get(doc, "$[0].amount", "decimal(38,9)").try_cast("bigint"), F.lit(0).cast("bigint"))).withColumn(
        "__time", F.try_variant_get(doc, "$[0].time", "string"))
    time_text = F.col("__time")
    instant = F.when(time_text.rlike(TIME_SHAPE), utc_instant(time_text, F.regexp_extract(time_text, r"\.([0-9]+)Z\z", 1)))
    if repair:
        json_type = F.schema_of_variant(F.try_variant_get(doc, "$[0].time", "variant"))
        instant = F.coalesce(instant, instant_in_other_form(time_text, json_type))
    timed = fields.withColumn("__event_time", instant)
    reason = (
        F.when(~F.col("__is_object"), F.lit("bad_json"))
        .when(~F.col("__has_amount"), F.lit("missing_amount"))
        .when(F.col("__event_time").isNull(), F.lit("bad_time"))
    )
    with_reason = timed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return with_reason.withColumn("amount", F.when(ok, F.col("__amount"))).withColumn(
        "event_time", F.when(ok, F.col("__event_time"))).drop(
        "__doc", "__is_object", "__has_amount", "__number", "__amount", "__time", "__event_time")


def balance_json(count: Column, balance: Column, time_ms: Column) -> Column:
    """``{"count":C,"balance":B,"time":"T"}`` with no spaces, the time as ISO-8601 UTC."""
    return F.concat(
        F.lit('{"count":'), count.cast("string"),
        F.lit(',"balance":'), balance.cast("string"),
        F.lit(',"time":"'), iso_instant_millis(time_ms), F.lit('"}'),
    )


def clamp_to_epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of ``ts``, never below 0 (a balance's time starts at the epoch)."""
    return F.greatest(F.unix_millis(ts), F.lit(0).cast("long"))
