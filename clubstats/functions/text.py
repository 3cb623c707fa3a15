"""Report labels and normalization of names and contact details."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

NONE_LABEL = "(none)"
ALL_LABEL = "(all)"


def fill_missing_label(label: Column | str) -> Column:
    """Replace a null report label with ``(none)``."""
    return F.coalesce(label, F.lit(NONE_LABEL))


def escape_rollup_label(label: Column | str) -> Column:
    """Append ``*`` to values starting with ``(all)`` to distinguish them from rollup totals.

    Nulls are filled as in ``fill_missing_label``.
    """
    return F.when(
        F.startswith(label, F.lit(ALL_LABEL)), F.concat(label, F.lit("*"))
    ).otherwise(fill_missing_label(label))


def fill_rollup_label(label: Column | str) -> Column:
    """Replace a null label produced by a rollup with ``(all)``."""
    return F.coalesce(label, F.lit(ALL_LABEL))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def folded(text: Column | str) -> Column:
    """Lowercase and trim spaces, returning null if the result is empty."""
    return empty_to_null(F.lower(F.trim(text)))


def digits(text: Column | str) -> Column:
    """Keep only the digits 0-9, returning null if there are none."""
    return empty_to_null(F.regexp_replace(text, "[^0-9]", ""))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, strip its accents and normalize whitespace."""

    # Spark has no built-in Unicode normalization, so this step uses an Arrow UDF.
    @F.arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    unaccented = F.regexp_replace(decompose(name), r"\p{M}", "")
    return F.trim(F.regexp_replace(F.lower(unaccented), r"(?U)\s+", " "))
