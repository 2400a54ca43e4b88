"""Build LLM prompts that request an analyst report for an alert."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat_ws, lit, size, transform, when

from ledgersift.functions.display import (
    format_decimal,
    money,
    fill_missing,
    format_risk_bullet,
    concat_text,
)
from ledgersift.functions.risk import normalize_severity
from ledgersift.operators.alert_lists import filter_model_flagged
from ledgersift.operators.explanations import with_top_contributions
from ledgersift.operators.skew import salted_left_join

# Display labels for the five numeric columns.
NUMBER_LABELS = {
    "amount": "Amount",
    "oldbalanceorg": "Sender's Original Balance",
    "newbalanceorig": "Sender's New Balance",
    "oldbalancedest": "Receiver's Original Balance",
    "newbalancedest": "Receiver's New Balance",
}

# Maps each report section to a description of its expected content.
SECTIONS = {
    "Risk Assessment": "how serious this is, in a sentence",
    "Key Indicators": "the two or three facts that weigh most",
    "Pattern Match": "the kind of fraud that would leave these traces",
    "Recommended Action": "what to do about it now",
}
MAX_WORDS = 150

_PROMPT_INTRO = "Screening has flagged a payment. Brief the colleague who must decide on it.\n\nFacts:"
_CONTRIBUTIONS_HEADING = "What moved the model's score most:"
_INSTRUCTIONS = "\n".join(
    [f"Use only the facts above. Answer in under {MAX_WORDS} words, in four sections:"]
    + [
        f"{number}. {name}: {description}"
        for number, (name, description) in enumerate(SECTIONS.items(), 1)
    ]
)


def with_contribution_lines(shap_cache_df: DataFrame) -> DataFrame:
    """Add ``contribution_lines``, a bullet list of the top ``shap_values``, or null if none."""
    bullets = transform(
        "contributions",
        lambda entry: format_risk_bullet(entry["feature"], entry["contribution"]),
    )
    lines = when(size("contributions") > 0, array_join(bullets, "\n"))
    formatted_df = with_top_contributions(shap_cache_df).withColumn(
        "contribution_lines", lines
    )
    return formatted_df.drop("contributions")


def with_prompt(alerts_df: DataFrame) -> DataFrame:
    """Add ``details`` and the ``prompt`` that embeds them. Requires ``contribution_lines``."""
    high_amount, zero_balance = (
        fill_missing(col(flag).cast("string"))
        for flag in ("high_amount_flag", "zero_balance_mismatch")
    )
    paragraphs = [
        concat_text(_PROMPT_INTRO, "\n", col("details")),
        concat_text(
            "Rules: high_amount_flag=",
            high_amount,
            ", zero_balance_mismatch=",
            zero_balance,
        ),
        concat_text(_CONTRIBUTIONS_HEADING, "\n", col("contribution_lines")),
        lit(_INSTRUCTIONS),
    ]
    details_df = alerts_df.withColumn("details", _format_details())
    return details_df.withColumn("prompt", concat_ws("\n\n", *paragraphs))


def analyst_prompts(alerts_df: DataFrame, shap_cache_df: DataFrame) -> DataFrame:
    """Build a prompt for each model-flagged alert, using its transaction's cached SHAP values."""
    contributions_df = with_contribution_lines(shap_cache_df).select(
        "transaction_id", "contribution_lines"
    )
    enriched_df = salted_left_join(
        filter_model_flagged(alerts_df),
        contributions_df,
        "transaction_id",
        col("alert_id"),
    )
    return with_prompt(enriched_df).select("alert_id", "details", "prompt")


def _format_details() -> Column:
    fields = {
        "Transaction ID": fill_missing(col("transaction_id")),
        "Type": fill_missing(col("txn_type")),
        **{label: money(col(name)) for name, label in NUMBER_LABELS.items()},
        "ML Fraud Score": format_decimal(col("ml_score"), 3),
        "Severity": normalize_severity(),
    }
    lines = [concat_text(f"- {label}: ", value) for label, value in fields.items()]
    return concat_ws("\n", *lines)
