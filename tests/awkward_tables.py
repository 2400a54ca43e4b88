"""Small synthetic tables of edge cases: nulls, ties, malformed strings and boundary values."""

import json
import math
import random
from datetime import timedelta

from ledgersift import schema
from ledgersift.plans.inputs import SCHEMAS
from tests.support import create_df, parse_utc

ROW_COUNT = 400

_FLAG_VALUES = [None, 0, 1]
_BALANCE_VALUES = [None, 0.0, 0.0, 0.0, -0.0, 0.005, 181000.0, 2.5e9]
_NAME_VALUES = [None, "", "Shop", "shop", "Shop ", "Éclair", "家", "😀", "￮"]
_TIMESTAMP_STRINGS = [
    None,
    "",
    "soon",
    "2025-02-29T00:00:00",
    " 1741000000",
    "1741000019.9999999",
]
_TIMESTAMP_STRINGS += [
    "1741000020",
    "2025-03-03T11:07:00Z",
    "2025-03-03T05:37:00.000001-05:30",
]

VALUES_BY_COLUMN = {
    "transaction_id": [
        None,
        "",
        "txn_0",
        "txn_0",
        "TXN_0",
        "txn_0 ",
        "txn_14",
        "txn_15",
        't,"é',
    ],
    "txn_type": [
        None,
        "",
        "TRANSFER",
        "TRANSFER",
        "CASH_OUT",
        "PAYMENT",
        "transfer",
        "ÜBERTRAG",
    ],
    "amount": [
        None,
        0.0,
        -80.0,
        2.675,
        3000.0,
        50000.0,
        50000.01,
        181000.0,
        400000.0,
        1.25e7,
    ],
    **dict.fromkeys(schema.NUMERIC_COLUMNS[1:], _BALANCE_VALUES),
    "ml_score": [
        None,
        math.nan,
        0.0,
        1e-300,
        0.15,
        0.3,
        0.35,
        0.4,
        0.5,
        0.6,
        0.7,
        0.85,
        0.95,
        1.0,
    ],
    "anomaly_score": [None, 0.0, 1.5],
    "severity": [
        None,
        "",
        "critical",
        "CRITICAL",
        "critical ",
        "High",
        "none",
        "crítical",
        "weiß",
    ],
    **dict.fromkeys(["is_fraud", "is_fraud_true"], [*_FLAG_VALUES, 0, 1, 2]),
    **dict.fromkeys(["is_fraud_ml", "is_fraud_final", "rule_flag"], _FLAG_VALUES),
    **dict.fromkeys(
        ["high_amount_flag", "zero_balance_mismatch", "rule_score"], _FLAG_VALUES
    ),
    **dict.fromkeys(
        ["user_id", "merchant", "txn_location", "message_key", "explanation"],
        _NAME_VALUES,
    ),
    "device_type": [None, "Desktop", "desktop", "Mobile"],
    "endpoint": ["score", "batch", "batch", "explain", "BATCH"],
    "shap_values": [
        None,
        "",
        "{}",
        "[]",
        '{"a": 1',
        '{"b": -0.00005, "é": 5e-5, "c": "", "d": 0}',
    ],
}


def write_edge_case_tables(spark, output_dir, seed):
    generator = _RowGenerator(random.Random(seed))
    for name, table_schema in {
        **SCHEMAS,
        "labelled_transactions": schema.LABELLED,
    }.items():
        rows = [
            generator.row(table_schema, row_index) for row_index in range(ROW_COUNT)
        ]
        df = create_df(spark, table_schema, rows)
        if name == "cached_explanations":
            rows_by_id = {
                row["transaction_id"]: row for row in rows[:7] if row["transaction_id"]
            }
            df = create_df(spark, table_schema, rows_by_id.values()).drop("update_id")
        df.repartition(3).write.parquet(f"{output_dir}/{name}.parquet")


class _RowGenerator:
    def __init__(self, rng):
        self._chance = rng

    def row(self, row_schema, row_index=0):
        return {column.name: self._value(column, row_index) for column in row_schema}

    def _value(self, column, row_index):
        choose, name = self._chance.choice, column.name
        if name in VALUES_BY_COLUMN:
            return choose(VALUES_BY_COLUMN[name])
        if column.dataType == schema.LONG:
            return (row_index * 7919) % ROW_COUNT - 100
        if column.dataType == schema.TIME:
            return parse_utc("2025-03-03") + timedelta(microseconds=choose([0, 1, 2]))
        if name == "txn_time":
            epoch_seconds = [
                None,
                946684800.0,
                1741046399.999999,
                1741046400.0,
                1741046700.0,
                4e9,
            ]
            return choose(
                _TIMESTAMP_STRINGS if column.dataType == schema.TEXT else epoch_seconds
            )
        if name == "entries":
            entry_schema = column.dataType.elementType
            return choose(
                [
                    None,
                    [],
                    [None],
                    [self.row(entry_schema)],
                    [self.row(entry_schema)] * 2,
                ]
            )
        if name == "file_name":
            return f"{choose('aZé')}{row_index}.csv"
        return self._payload() if name == "payload" else self._file_text()

    def _fields(self, *schemas):
        row = self.row(self._chance.choice(schemas))
        return {schema.get_wire_name(name): value for name, value in row.items()}

    def _payload(self):
        fields = self._fields(
            schema.TRANSACTION, schema.TRANSACTION, schema.SHOP_PAYMENT
        )
        if self._chance.random() < 0.3:
            fields[self._chance.choice(list(fields))] = self._chance.choice(
                ["1", 7, True, [1], {}]
            )
        text = json.dumps(fields)
        return self._chance.choice(
            [None, "", text[:-1], f"[{text}]", f" {text}\n", *[text] * 12]
        )

    def _file_text(self):
        choose = self._chance.choice
        csv_schema = choose([schema.ALERT, schema.ALERT, schema.SHOP_ALERT])
        header = self._chance.sample(
            list(self._fields(csv_schema)), len(csv_schema) - choose([0, 0, 3])
        )
        lines = [
            ",".join(choose([name, name.upper(), f"data/{name}"]) for name in header)
        ]
        for _ in range(choose([0, 1, 4])):
            fields = self._fields(csv_schema)
            line = ",".join(self._cell(fields[name]) for name in header)
            lines.append(choose(["", f"{line},", line, line, line]))
        text = choose(["\n", "\r\n"]).join(lines) + choose(["", "\n"])
        return choose([None, "", text[:9], *[text] * 9])

    def _cell(self, value):
        text = "" if value is None else str(value)
        quoted = '"' + text.replace('"', '""') + '"'
        return (
            quoted if "," in text else self._chance.choice([quoted, "n/a", *[text] * 8])
        )
