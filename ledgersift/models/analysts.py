"""Generate analyst reports with a hosted LLM, or from a template when none is available."""

import json
import logging
import os
import time
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, pandas_udf, when

from ledgersift.functions.display import (
    format_decimal,
    money,
    fill_missing,
    concat_text,
)
from ledgersift.functions.risk import normalize_severity
from ledgersift.operators.prompts import SECTIONS

API_KEY_ENV_VAR = "LEDGERSIFT_API_KEY"


class Analyst(Protocol):
    """Interface for generating alert reports."""

    def write_reports(self, alerts: DataFrame) -> DataFrame:
        """Set ``explanation`` on alerts from ``prompts.with_prompt``; null if generation fails."""


@dataclass(frozen=True)
class HostedAnalyst:
    """Calls an LLM from the executors, with at most ``tasks * threads`` concurrent requests.

    Attributes:
        complete: Returns the completion for one prompt, e.g. a client from ``create_chat_client``.
        attempts: Maximum attempts per prompt, with exponential backoff from ``pause_seconds``.
    """

    complete: Callable[[str], str]
    tasks: int = 8
    threads: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0

    def write_reports(self, alerts: DataFrame) -> DataFrame:
        """Set ``explanation`` to the model's response; null if all attempts fail."""
        complete, threads = self.complete, self.threads
        backoff_delays = [
            0.0,
            *(self.pause_seconds * 2**retry for retry in range(self.attempts - 1)),
        ]

        def complete_with_retries(prompt: str) -> str | None:
            for delay in backoff_delays:
                time.sleep(delay)
                try:
                    return complete(prompt)
                except (OSError, HTTPException, ValueError, LookupError) as error:
                    logging.getLogger("ledgersift").warning(
                        "A report failed: %r", error
                    )
            return None

        @pandas_udf("string")
        def hosted_report(prompts: pd.Series) -> pd.Series:
            with ThreadPoolExecutor(threads) as pool:
                return pd.Series(pool.map(complete_with_retries, prompts), dtype=object)

        # Mark the UDF non-deterministic so that filtering on its result does not repeat the request.
        report = hosted_report.asNondeterministic()("prompt")
        return alerts.repartition(self.tasks, "transaction_id").withColumn(
            "explanation", report
        )


class TemplateAnalyst:
    """Renders the four report sections from the alert's columns, without an external service."""

    def write_reports(self, alerts: DataFrame) -> DataFrame:
        """Set ``explanation`` to the rendered template."""
        payment = concat_text(
            fill_missing(col("txn_type")), " of ", money(col("amount"))
        )
        score = format_decimal(col("ml_score"), 3)
        assessment = concat_text(
            payment, ", scored ", score, ", severity ", normalize_severity(), "."
        )
        action = when(
            normalize_severity() == "critical",
            "Hold the payment and call the account holder.",
        ).otherwise("Review the account's recent activity today.")
        indicators = concat_ws("\n", _format_risk_indicators(), "contribution_lines")
        sections = zip(SECTIONS, (assessment, indicators, _pattern(), action))
        lines = [concat_text(f"{name}: ", text) for name, text in sections]
        return alerts.withColumn("explanation", concat_ws("\n", *lines))


def create_chat_client(
    url: str,
    model: str,
    max_tokens: int = 300,
    temperature: float = 0.3,
    timeout: float = 60.0,
) -> Callable[[str], str]:
    """Return a function that sends a prompt to a chat-completions endpoint.

    The API key is read from the executors' environment, so it never appears in a query plan or log.
    """
    settings = {"model": model, "max_tokens": max_tokens, "temperature": temperature}

    def complete(prompt: str) -> str:
        body = json.dumps(
            {**settings, "messages": [{"role": "user", "content": prompt}]}
        )
        request = urllib.request.Request(
            url, body.encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    return complete


def _is_sender_drained() -> Column:
    return (col("oldbalanceorg") > 0) & (col("newbalanceorig") == 0)


def _is_recipient_not_credited() -> Column:
    return (col("amount") > 0) & (col("newbalancedest") == col("oldbalancedest"))


def _format_risk_indicators() -> Column:
    indicators = [
        when(col("high_amount_flag") == 1, "the amount is unusually large"),
        when(
            col("zero_balance_mismatch") == 1, "it leaves an account that held nothing"
        ),
        when(_is_sender_drained(), "it empties the sender's account"),
        when(_is_recipient_not_credited(), "the receiver's balance does not change"),
    ]
    prediction_text = when(col("is_fraud_ml") == 1, "flags").otherwise("does not flag")
    return concat_text(
        concat_ws("; ", concat_text("The model ", prediction_text, " it"), *indicators),
        ".",
    )


def _pattern() -> Column:
    return (
        when(_is_sender_drained(), "An account takeover that drains the balance.")
        .when(col("zero_balance_mismatch") == 1, "Manipulated balances.")
        .when(
            _is_recipient_not_credited(),
            "A mule account that passes money straight on.",
        )
        .otherwise("None of the common patterns.")
    )
