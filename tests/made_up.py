"""Synthetic transactions, alerts and models for tests."""

import json
import random

from ledgersift.models import forest
from ledgersift.schema import LABELLED, NUMERIC_COLUMNS, STORED_ALERT, get_wire_name
from tests.support import create_df, parse_utc

LEGITIMATE_TRANSACTION = {
    "txn_type": "PAYMENT",
    "amount": 25.0,
    "oldbalanceorg": 900.0,
    "newbalanceorig": 875.0,
    "oldbalancedest": 0.0,
    "newbalancedest": 0.0,
}


def payload(**overrides):
    """Return the JSON payload of a legitimate transaction with the given column overrides."""
    fields = {
        "transaction_id": "txn_1",
        "txn_time": "1741694400",
        **LEGITIMATE_TRANSACTION,
        **overrides,
    }
    return json.dumps({get_wire_name(name): value for name, value in fields.items()})


def alerts(spark, *overrides):
    """Create an alerts DataFrame with one row per dict of column overrides.

    Rows default to a legitimate transaction, and alert IDs start at 1.
    """
    defaults = {
        **LEGITIMATE_TRANSACTION,
        "created_at": parse_utc("2025-03-10T00:00:00"),
    }
    rows = [
        {**defaults, "alert_id": alert_id, **override}
        for alert_id, override in enumerate(overrides, 1)
    ]
    return create_df(spark, STORED_ALERT, rows)


def labelled_rows(count, seed=1):
    """Generate labelled rows where every tenth row is a fraud that empties the origin account.

    Some rows have a missing type, numeric feature or label.
    """
    rng, rows = random.Random(seed), []
    for i in range(count):
        is_fraud = int(i % 10 == 0)
        orig_balance = rng.uniform(1e3, 1e5)
        dest_balance = rng.uniform(0, 1e5)
        amount = orig_balance if is_fraud else orig_balance * rng.uniform(0, 0.6)
        txn_types = ["TRANSFER", "CASH_OUT"] + (
            [] if is_fraud else ["PAYMENT", "", " payment", None]
        )
        row = [
            rng.choice(txn_types),
            amount,
            orig_balance,
            orig_balance - amount,
            dest_balance,
            dest_balance + amount,
        ]
        row.append(is_fraud)
        if i % 53 == 7:
            row[rng.randrange(len(row))] = None
        rows.append((3 * i + 5, *row))
    return rows


def labelled(spark, count, seed=1):
    return create_df(spark, LABELLED, labelled_rows(count, seed))


class RandomModel:
    """A forest with random splits on a coarse grid, so feature values often equal a threshold."""

    TYPES = ("TRANSFER", "PAYMENT")

    def __init__(self, trees, depth, seed=1):
        self._chance = random.Random(seed)
        one_hot_inputs = [
            (f"type_{txn_type}", "txn_type", txn_type, 0.0, 1.0)
            for txn_type in self.TYPES
        ]
        numeric_inputs = [(name, name, None, 10.0, 4.0) for name in NUMERIC_COLUMNS]
        self.inputs = {
            name: forest.ModelInput(name, index, *rest, importance=(index + 1) / 28)
            for index, (name, *rest) in enumerate(one_hot_inputs + numeric_inputs)
        }
        self.trees = [self._grow([], depth) for _ in range(trees)]

    def save(self, spark, model_dir):
        inputs_df = create_df(spark, forest.INPUTS_SCHEMA, list(self.inputs.values()))
        inputs_df.write.parquet(f"{model_dir}/{forest.INPUTS_TABLE}")
        trees_df = create_df(spark, forest.TREES_SCHEMA, list(enumerate(self.trees)))
        trees_df.write.parquet(f"{model_dir}/{forest.TREES_TABLE}")
        return forest.Forest(spark, str(model_dir))

    def transactions(self, count):
        txn_types = [*self.TYPES, "transfer", ""]
        return [
            (
                self._chance.choice(txn_types),
                *(float(self._chance.randrange(21)) for _ in NUMERIC_COLUMNS),
            )
            for _ in range(count)
        ]

    def score(self, features):
        """Traverse every tree and return the fraction that vote fraud."""
        txn_type, *numeric_values = features
        if None in numeric_values:
            return None
        inputs = {
            name: (value - 10) / 4
            for name, value in zip(NUMERIC_COLUMNS, numeric_values)
        }
        inputs.update(
            {f"type_{category}": float(txn_type == category) for category in self.TYPES}
        )
        votes = 0
        for nodes in self.trees:
            feature, threshold, left, right, vote = nodes[0]
            while vote is None:
                child = left if inputs[feature] <= threshold else right
                feature, threshold, left, right, vote = nodes[child]
            votes += vote
        return votes / len(self.trees)

    def _grow(self, nodes, depth):
        node_index = len(nodes)
        nodes.append((None, None, None, None, self._chance.randrange(2)))
        if depth and self._chance.random() < 0.95:
            feature = self._chance.choice(list(self.inputs))
            threshold = self._chance.randrange(-4, 5) / 2
            right_index = len(self._grow(nodes, depth - 1))
            self._grow(nodes, depth - 1)
            nodes[node_index] = (feature, threshold, node_index + 1, right_index, None)
        return nodes
