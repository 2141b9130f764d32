"""Pro rata allocation of a charge across rows, preserving the total to the cent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.numbers import MONEY, null_to_zero
from starwright.operators.ordered import OrderedGroups, group_sum, row_number
from starwright.operators.relational import lookup_join
from starwright.sources.scratch import materialize


def allocate(
    details: DataFrame,
    headers: DataFrame,
    join_keys: Sequence[str],
    charge: str,
    weight: str,
    detail_id: str,
) -> DataFrame:
    """Allocate each header's ``charge`` to its detail rows as ``share``, using the largest remainder method.

    Shares are proportional to the absolute ``weight``, or equal if all of a header's weights are 0 or null.
    Remaining cents go to the largest remainders, with ties broken by lowest ``detail_id``. The share is null
    if there is no charge.
    """
    weighted = details.withColumn("_weight", _to_abs_cents(null_to_zero(weight)))
    totals = weighted.groupBy(*join_keys).agg(
        F.sum("_weight").alias("_all_weight"), F.count("*").alias("_details")
    )
    totals_with_charge = totals.join(
        headers.select(*join_keys, charge), list(join_keys), "left"
    )

    is_even_split = F.col("_all_weight") == 0
    numerator = _to_abs_cents(F.col(charge)) * F.when(is_even_split, 1).otherwise(
        F.col("_weight")
    )
    denominator = F.when(is_even_split, F.col("_details")).otherwise(
        F.col("_all_weight")
    )
    base_shares = lookup_join(
        weighted, totals_with_charge, join_keys, nulls_match=True
    ).select(
        *details.columns,
        charge,
        F.call_function("div", numerator, denominator).alias("_floor"),
        (-(numerator % denominator)).alias("_priority"),
    )
    ranked = OrderedGroups.of(
        materialize(base_shares, "shares"), join_keys, ["_priority", detail_id]
    ).scan(_place=row_number(), _handed_out=group_sum("_floor"))
    remaining_cents = _to_abs_cents(F.col(charge)) - F.col("_handed_out")
    cents = (
        F.col("_floor") + (F.col("_place") <= remaining_cents).cast("int")
    ) * F.signum(charge).cast("int")
    return ranked.rows.select(
        *details.columns, (cents.cast("decimal(20,0)") / 100).cast(MONEY).alias("share")
    )


def _to_abs_cents(amount: Column) -> Column:
    return (F.abs(amount) * 100).cast("decimal(18,0)")
