"""The dashboard's star schema: payment and enrollment fact tables with conformed dimensions.

Each dimension has an unknown row (key 0), used by facts with a null date or an unmatched foreign key.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.functions.numbers import money_sum
from clubstats.functions.periods import GRAINS, period_start
from clubstats.operators.ordered import group_and_sort, position
from clubstats.operators.skew import explode_range
from clubstats.plans.actions import map_concurrently
from clubstats.sources.database import Database
from clubstats.sources.stored import publish

UNKNOWN_KEY = 0

# Source table and attribute columns for each dimension. Member attributes exclude PII.
DIMENSIONS = {
    "member": ("members", ("segment", "joined_on")),
    "class": ("classes", ("class_name", "category")),
    "trainer": ("trainers", ("trainer_name", "specialty", "hired_on")),
    "space": ("spaces", ("space_name", "max_people")),
}


class StarSchemaValidationError(RuntimeError):
    """Raised when a written fact table has unmatched dimension keys or doesn't reconcile with its source."""


def _date_key(date_column: str) -> Column:
    return F.coalesce(
        F.year(date_column) * 10_000 + F.month(date_column) * 100 + F.day(date_column),
        F.lit(UNKNOWN_KEY),
    ).alias("date_key")


def _build_date_dimension(db: Database) -> DataFrame:
    dates = (
        db["payments"].select("paid_on").union(db["enrollments"].select("enrolled_on"))
    )
    epoch_days = dates.select(F.unix_date("paid_on").alias("n"))
    bounds = epoch_days.agg(
        F.min("n").cast("long").alias("first"), F.max("n").cast("long").alias("last")
    )
    return (
        explode_range(bounds, F.col("first"), F.col("last"), "n")
        .select(F.date_from_unix_date(F.col("n").cast("int")).alias("date"))
        .select(
            _date_key("date"),
            *(period_start("date", grain).alias(grain) for grain in GRAINS),
        )
    )


def _build_dimension(db: Database, name: str) -> DataFrame:
    key = f"{name}_key"
    if name == "date":
        dimension = _build_date_dimension(db)
    else:
        table, attributes = DIMENSIONS[name]
        columns = [f"{name}_id", *attributes]
        numbered = group_and_sort(
            db[table].select(*columns), [], columns[:1]
        ).with_running(**{key: position()})
        dimension = numbered.rows.select(key, *columns)
    unknown_row = db.spark.range(1, numPartitions=1).select(
        F.lit(UNKNOWN_KEY).alias(key)
    )
    return unknown_row.unionByName(dimension, allowMissingColumns=True)


def _join_dimension_keys(
    df: DataFrame, dimensions: Mapping[str, DataFrame], *names: str
) -> DataFrame:
    for name in names:
        df = df.join(
            dimensions[name].select(f"{name}_id", f"{name}_key"), f"{name}_id", "left"
        )
    return df


def _build_fact_tables(
    db: Database, dimensions: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    def coalesce_keys(*names: str) -> list[Column]:
        return [
            F.coalesce(f"{name}_key", F.lit(UNKNOWN_KEY)).alias(f"{name}_key")
            for name in names
        ]

    sessions = _join_dimension_keys(
        db["schedules"], dimensions, "class", "trainer", "space"
    )
    payments = _join_dimension_keys(db["payments"], dimensions, "member")
    enrollments = _join_dimension_keys(db["enrollments"], dimensions, "member").join(
        sessions, "schedule_id", "left"
    )
    return {
        "payments": payments.select(
            "payment_id",
            _date_key("paid_on"),
            *coalesce_keys("member"),
            "amount",
            "pay_method",
            "concept",
        ),
        "enrollments": enrollments.select(
            "enrollment_id",
            _date_key("enrolled_on"),
            *coalesce_keys(*DIMENSIONS),
            "channel",
            "attended",
        ),
    }


def _validate_fact_table(
    name: str, facts: DataFrame, source: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Check referential integrity and that the joined facts match the source's row count and total amount."""
    control_totals = [
        F.count("*"),
        *([money_sum("amount")] if "amount" in source.columns else []),
    ]
    is_unmatched = F.lit(False)
    for dimension_name, dimension in dimensions.items():
        if (key := f"{dimension_name}_key") in facts.columns:
            facts = facts.join(
                dimension.select(key, F.lit(True).alias(f"has_{key}")), key, "left"
            )
            is_unmatched |= F.isnull(f"has_{key}")
    n_unmatched, *actual_totals = facts.agg(
        F.count_if(is_unmatched), *control_totals
    ).first()
    if n_unmatched or actual_totals != list(source.agg(*control_totals).first()):
        raise StarSchemaValidationError(
            f"the facts of {name} have {n_unmatched} unmatched rows, and the totals {actual_totals}"
        )


def write_star_schema(db: Database, root: str) -> DataFrame:
    """Write ``dim_<name>`` and ``fact_<table>`` under ``root``, validate them, and return all stored facts."""
    dimension_names = ["date", *DIMENSIONS]
    published_dimensions = map_concurrently(
        db.spark,
        lambda name: publish(_build_dimension(db, name), root, f"dim_{name}"),
        dimension_names,
    )
    dimensions = dict(zip(dimension_names, published_dimensions))

    def write_fact_table(item: tuple[str, DataFrame]) -> DataFrame:
        table, facts = item
        published_facts = publish(facts, root, f"fact_{table}")
        _validate_fact_table(table, published_facts, db[table], dimensions)
        return published_facts.withColumns(
            {"fact": F.lit(table.removesuffix("s")), "row_id": published_facts[0]}
        )

    payments, enrollments = map_concurrently(
        db.spark, write_fact_table, _build_fact_tables(db, dimensions).items()
    )
    all_facts = payments.unionByName(enrollments, allowMissingColumns=True)
    return all_facts.select(
        "fact",
        "row_id",
        *(f"{name}_key" for name in dimension_names),
        "amount",
        "attended",
    )
