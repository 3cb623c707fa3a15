"""Drop, redact and pseudonymize PII columns. All masking methods preserve nulls."""

from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.functions.text import folded

PLAIN_METHODS = {
    "keep": lambda column: column,
    "redact": lambda column: F.regexp_replace(column, "[^ ]", "*"),
    "redact_digits": lambda column: F.regexp_replace(column, "[0-9]", "*"),
    "year": F.year,
}

# Each method returns the string that is appended to the secret before hashing.
PSEUDONYM_METHODS = {
    "pseudonym": lambda column: column.cast("string"),
    "folded_pseudonym": folded,
}


class MaskingRule(NamedTuple):
    """A rule that derives an output column from ``source`` using a plain or pseudonym method."""

    source: str
    method: str = "keep"


ANALYST_RULES = {
    "member_key": MaskingRule("member_id", "pseudonym"),
    "email_key": MaskingRule("email", "folded_pseudonym"),
    "masked_name": MaskingRule("member_name", "redact"),
    "masked_phone": MaskingRule("phone", "redact_digits"),
    "birth_year": MaskingRule("birth_date", "year"),
    "segment": MaskingRule("segment"),
    "joined_on": MaskingRule("joined_on"),
}


def mask_columns(
    df: DataFrame, rules: Mapping[str, MaskingRule], secret: str | None = None
) -> DataFrame:
    """Select and mask the columns in ``rules``. Extracts that share a secret can be joined on their pseudonyms."""
    # Pass the secret as data because a literal would appear in query plans and event logs.
    secret_df = (
        df.sparkSession.createDataFrame(pa.table({"secret": [secret]}))
        if secret
        else None
    )

    def apply_rule(rule: MaskingRule) -> Column:
        column = F.col(rule.source)
        if rule.method in PLAIN_METHODS:
            return PLAIN_METHODS[rule.method](column)
        if rule.method not in PSEUDONYM_METHODS:
            raise ValueError(f"unknown masking method {rule.method!r}")
        if secret_df is None:
            raise ValueError(f"a pseudonym of {rule.source} needs a secret")
        return F.sha2(
            F.concat(secret_df.scalar(), PSEUDONYM_METHODS[rule.method](column)), 256
        )

    return df.select(*(apply_rule(rule).alias(name) for name, rule in rules.items()))
