"""Tests for decoding, quarantining and publishing messages."""

import json
import math
import time

import pytest

from ledgersift.functions.times import parse_time
from ledgersift.jobs import publishing
from ledgersift.operators import messages
from ledgersift.schema import (
    LABELLED,
    NUMERIC_COLUMNS,
    TEXT,
    TRANSACTION,
    get_wire_name,
)
from tests.made_up import payload
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_messages_df,
    collect_tuples,
    parse_utc,
    values,
)

VALID_PAYLOAD = payload(is_fraud_true=1)
DUPLICATE_KEYS_PAYLOAD = '{"x":{"a":1,"a":2}}'

# Synthetic payloads, including deliberately malformed ones.
EDGE_CASE_PAYLOADS = [
    VALID_PAYLOAD,
    f" \n{VALID_PAYLOAD}\r\n",
    *(VALID_PAYLOAD[:length] for length in range(0, len(VALID_PAYLOAD), 7)),
    *(
        VALID_PAYLOAD + suffix
        for suffix in (
            "x",
            "}",
            "]",
            "] [",
            ",",
            ",null",
            VALID_PAYLOAD,
            f",{VALID_PAYLOAD}",
        )
    ),
    f"[{VALID_PAYLOAD}]",
    None,
    " ",
    "null",
    "null}",
    "17",
    "17 }",
    f"[{VALID_PAYLOAD}",
    '"text}"',
    "{}",
    "{'amount': 1}",
    '{"amount": 1,}',
    '{"amount": 01}',
    '{"type": "line\nbreak"}',
    '{"Amount": 5, "fee": {"amount": 7}, "_misfit": "x"}',
    '{"amount": 1, "amount": 2, "type": "a", "type": null}',
    '{"amount": 1, "amount": "x", "oldbalanceOrg": "x", "oldbalanceOrg": 3}',
    '{"amount": 123456789012345678901234567890123456789012345, "oldbalanceOrg": 1e999}',
    *(
        payload(amount=value)
        for value in (
            "12.50",
            "NaN",
            "",
            True,
            [1.5],
            {"cents": 1},
            math.nan,
            -math.inf,
            7,
            1e-30,
        )
    ),
    *(
        payload(txn_type=value)
        for value in ("", " ÜBERTRAG\t", 'a}"\\', 5, False, [1], None)
    ),
    *(payload(txn_time=value) for value in (1741694400, 1741694400.25)),
    *(
        f'{VALID_PAYLOAD[:-1]}, "{get_wire_name(name)}": {DUPLICATE_KEYS_PAYLOAD}}}'
        for name in TRANSACTION.names
    ),
    '{"amount": 500000},null]',
    '{"amount": 500000},{"_seal": ""}]',
    '{"type": 2.0}',
    '{"type": 2.0, "m": {}}',
    r'{"\u0061mount": 3, "type": ":1: \"}\\", "m": {}, "oldbalanceOrg": "4:"}',
    payload(memo='}"\\' * 20_000),
]


def decode_in_python(text):
    try:
        fields = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(fields, dict):
        return None
    row = {}
    for column in TRANSACTION:
        value = fields.get(get_wire_name(column.name))
        if column.dataType == TEXT and value == json.loads(DUPLICATE_KEYS_PAYLOAD):
            row[column.name] = DUPLICATE_KEYS_PAYLOAD
        elif column.dataType == TEXT:
            row[column.name] = (
                value if isinstance(value, str | None) else json.dumps(value)
            )
        else:
            is_number = type(value) in (int, float) and math.isfinite(value)
            row[column.name] = float(value) if is_number else None
    return row


def test_decoding_matches_strict_json_parser(spark):
    decoded_df = messages.transactions(
        create_messages_df(spark, EDGE_CASE_PAYLOADS), keep=["message_id"]
    )
    expected = enumerate(map(decode_in_python, EDGE_CASE_PAYLOADS))
    assert collect_dicts(decoded_df) == [
        {"message_id": message_id, **row} for message_id, row in expected if row
    ]


def test_every_message_is_either_scorable_or_quarantined(spark):
    messages_df = create_messages_df(spark, EDGE_CASE_PAYLOADS)
    scorable_df = messages.transactions(messages_df, keep=["message_id"]).dropna(
        subset=NUMERIC_COLUMNS
    )
    all_ids = values(scorable_df, "message_id") + values(
        messages.find_unscorable_messages(messages_df), "message_id"
    )
    assert sorted(all_ids) == list(range(len(EDGE_CASE_PAYLOADS)))


def test_quarantine_reports_first_matching_reason(spark):
    incomplete_payload = payload(amount="12", newbalancedest=None)
    messages_df = create_messages_df(
        spark, [None, "", " ", "[]", incomplete_payload, payload(txn_type=None)]
    )
    assert collect_tuples(
        messages.find_unscorable_messages(messages_df),
        "reason",
        "missing_fields",
        "payload",
    ) == [
        ("empty", None, None),
        ("empty", None, ""),
        ("not_json_object", None, " "),
        ("not_json_object", None, "[]"),
        ("missing_numbers", ["amount", "newbalanceDest"], incomplete_payload),
    ]


def test_parse_event_times_reports_format_and_delay(spark):
    timestamps = ["1741694339.5", "2025-03-11T13:00:01+01:00", "", None]
    parsed_df = messages.parse_event_times(
        create_messages_df(spark, [payload(txn_time=ts) for ts in timestamps])
    )
    assert collect_tuples(parsed_df, "time_form", "minute_start", "delay_s") == [
        ("epoch", parse_utc("2025-03-11T11:58"), 60.5),
        ("iso", parse_utc("2025-03-11T12:00"), -1.0),
        ("invalid", None, None),
        ("missing", None, None),
    ]


def test_distinguishes_resent_from_reused_ids(spark):
    times_by_id = {"a": ["1", "1", 2], "b": ["1", "x"], "B": ["1"], 7: ["1", "2"]}
    payloads = [
        payload(transaction_id=txn_id, txn_time=ts)
        for txn_id in times_by_id
        for ts in times_by_id[txn_id]
    ]
    messages_df = create_messages_df(spark, payloads)
    actual = collect_tuples(
        messages.find_reused_ids(messages_df), "transaction_id", "messages", "cause"
    )
    assert_same_rows(actual, [("a", 3, "resent"), ("b", 2, "reused")])


def test_shop_payments_require_string_merchant(spark):
    payloads = [
        '{"merchant": "", "is_fraud": 1.0}',
        r'{"merch\u0061nt": "M", "is_fraud": 0.5}',
    ]
    payments_df = messages.parse_shop_payments(
        create_messages_df(spark, [*payloads, '{"merchant": 5}', VALID_PAYLOAD])
    )
    assert collect_tuples(payments_df, "merchant", "is_fraud") == [("", 1), ("M", None)]


def test_numbers_in_string_fields_keep_original_format(spark):
    raw_values = [1741694400.25, 1741694400, 0.00025, "1.5E9", None]
    payloads = [
        payload(transaction_id=value, txn_time=value, txn_type=value)
        for value in raw_values
    ]
    decoded_df = messages.transactions(create_messages_df(spark, payloads))
    assert collect_tuples(
        decoded_df, "transaction_id", "txn_time", "txn_type", "amount"
    ) == [(*[value and str(value)] * 3, 25.0) for value in raw_values]
