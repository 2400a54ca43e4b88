"""Conversion between raw topic messages and typed rows. Decoding supports batch and streaming."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_distinct,
    current_timestamp,
    format_string,
    lit,
    struct,
    to_json,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from ledgersift.functions import payloads
from ledgersift.functions.generators import with_column_no_pushdown
from ledgersift.functions.numbers import all_not_null, finite_or_null, whole_number
from ledgersift.functions.times import (
    MICROS_PER_SECOND,
    is_epoch_string,
    parse_time,
    seconds_between,
    window_start,
)
from ledgersift.schema import (
    DOUBLE,
    FEATURE_COLUMNS,
    TRANSACTION_KEY_COLUMNS,
    INT,
    NUMERIC_COLUMNS,
    SHOP_PAYMENT,
    TEXT,
    TRANSACTION,
    VARIANT,
    get_wire_name,
)


def decode(
    messages: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    text_only: Collection[str] = (),
) -> DataFrame:
    """Return one typed row per message whose ``payload`` is a JSON object.

    Numeric columns accept finite JSON numbers and are null otherwise. String columns convert any
    value to a string, except those in ``text_only``, which accept only JSON strings. ``keep``
    lists the message columns to pass through.
    """
    return (
        _parse_payloads(messages, schema, keep, text_only)
        .filter("_is_object")
        .drop("_is_object")
    )


def transactions(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the nine transaction fields from each payload that is a JSON object."""
    return decode(messages, TRANSACTION, keep)


def parse_identified_transactions(
    messages: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse transactions, keeping only those whose key fields (id and time) are JSON strings."""
    return decode(
        messages, TRANSACTION, keep, text_only=TRANSACTION_KEY_COLUMNS
    ).dropna(subset=TRANSACTION_KEY_COLUMNS)


def parse_shop_payments(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse shop payments from the messages whose ``merchant`` field is a JSON string."""
    # Pre-filter to skip parsing most payloads: the field name must appear literally or escaped.
    payload = col("payload")
    candidates = messages.filter(
        payload.contains("merchant") | payload.contains(r"\u00")
    )
    payments = decode(candidates, SHOP_PAYMENT, keep, text_only=["merchant"])
    return payments.filter(col("merchant").isNotNull())


def find_unscorable_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that the model cannot score, each with the reason and its payload."""
    parsed = _parse_payloads(
        messages,
        _project_schema(*NUMERIC_COLUMNS),
        ["message_id", "broker_time", "payload"],
    )
    missing_fields = [
        when(col(name).isNull(), get_wire_name(name)) for name in NUMERIC_COLUMNS
    ]
    reason = (
        when(col("_is_object"), "missing_numbers")
        .when(col("payload") != "", "not_json_object")
        .otherwise("empty")
    )
    return parsed.filter(~all_not_null(*NUMERIC_COLUMNS)).select(
        "message_id",
        "broker_time",
        reason.alias("reason"),
        when(col("_is_object"), array_compact(array(*missing_fields))).alias(
            "missing_fields"
        ),
        "payload",
    )


def parse_event_times(messages: DataFrame) -> DataFrame:
    """Return each message's timestamp format, event time, minute window and arrival delay."""
    raw_time = col("txn_time")
    event_time = col("event_time")
    decoded = decode(
        messages, _project_schema("txn_time"), ["message_id", "broker_time"]
    )
    time_format = (
        when(raw_time.isNull(), "missing")
        .when(event_time.isNull(), "invalid")
        .when(is_epoch_string(raw_time), "epoch")
        .otherwise("iso")
    )
    return decoded.withColumn("event_time", parse_time(raw_time)).select(
        "message_id",
        time_format.alias("time_form"),
        event_time,
        window_start(event_time).alias("minute_start"),
        seconds_between(event_time, col("broker_time")).alias("delay_s"),
    )


def find_reused_ids(messages: DataFrame) -> DataFrame:
    """Find duplicate ids, marked 'reused' if their transaction times differ, otherwise 'resent'."""
    decoded = decode(
        messages,
        _project_schema(*TRANSACTION_KEY_COLUMNS),
        ["broker_time"],
        text_only=TRANSACTION_KEY_COLUMNS,
    )
    # Spark computes the distinct count by grouping on (id, time) first, which reduces hot-key skew.
    id_stats = (
        decoded.filter(col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            count("*").alias("messages"),
            count_distinct("txn_time").alias("distinct_times"),
            F.min("broker_time").alias("first_arrival"),
            F.max("broker_time").alias("last_arrival"),
        )
    )
    cause = when(col("distinct_times") >= 2, "reused").otherwise("resent")
    return id_stats.filter(col("messages") >= 2).withColumn("cause", cause)


def encode(
    labelled: DataFrame, sequence_col: str, with_label: bool = True
) -> DataFrame:
    """Serialise labelled transactions as messages with the current time and ids 'txn_<sequence>'."""
    transaction_id = format_transaction_id(col(sequence_col))
    now = current_timestamp()
    sent_at = format_string(
        "%d.%06d", unix_seconds(now), unix_micros(now) % MICROS_PER_SECOND
    )
    fields = {"transaction_id": transaction_id, "txn_time": sent_at}
    fields.update({name: col(name) for name in FEATURE_COLUMNS})
    if with_label:
        fields["is_fraud_true"] = col("is_fraud")
    payload = to_json(
        struct(*(value.alias(get_wire_name(name)) for name, value in fields.items()))
    )
    return labelled.select(
        col(sequence_col).alias("message_id"),
        transaction_id.alias("message_key"),
        now.alias("broker_time"),
        payload.alias("payload"),
    )


def format_transaction_id(sequence_number: Column) -> Column:
    """Build the transaction id that a producer assigns to a message sequence number."""
    return concat(lit("txn_"), sequence_number.cast("string"))


def _project_schema(*names: str) -> StructType:
    return StructType([TRANSACTION[name] for name in names])


def _parse_payloads(
    messages: DataFrame,
    schema: StructType,
    keep: Sequence[str],
    text_only: Collection[str] = (),
) -> DataFrame:
    """Extract typed fields and ``_is_object``, reparsing only payloads that fail the fast path."""

    def get_parse_type(field: StructField) -> DataType:
        if field.dataType != TEXT:
            return DOUBLE
        return VARIANT if field.name in text_only else TEXT

    field_types = {get_wire_name(field.name): get_parse_type(field) for field in schema}
    payload, flat, as_strings, tagged = map(
        col, ["payload", "_flat", "_odd", "_tagged"]
    )
    matches_schema = payloads.fits(flat, field_types)

    def extract_field(field: StructField) -> Column:
        name = get_wire_name(field.name)
        if field.name in text_only:
            fast_path = payloads.variant_string_or_null(flat[name])
            fallback = payloads.string_or_null(tagged[name])
        elif field.dataType == TEXT:
            fast_path = flat[name]
            fallback = payloads.json_value_to_string(as_strings[name], tagged[name])
        else:
            fast_path = finite_or_null(flat[name])
            fallback = payloads.number_or_null(tagged[name])
        value = when(matches_schema, fast_path).otherwise(fallback)
        return whole_number(value) if field.dataType == INT else value

    parsed = (
        messages.withColumn("_flat", payloads.parse_flat_json(payload, field_types))
        .withColumn(
            "_odd",
            when(
                ~matches_schema, payloads.parse_fields_as_strings(payload, field_types)
            ),
        )
        .withColumn(
            "_tagged",
            when(
                as_strings.isNotNull(),
                payloads.parse_tagged_fields(payload, field_types),
            ),
        )
    )
    fields = struct(
        *(extract_field(field).alias(field.name) for field in schema),
        (matches_schema | as_strings.isNotNull()).alias("_is_object"),
    )
    return with_column_no_pushdown(parsed, "_fields", fields).select(*keep, "_fields.*")
