"""Group-bys on names that differ only in case or trailing spaces.

Feeds spell one branch, customer or product several ways ("KFTD Bemota",
"KFTD BEMOTA  "). Grouping folds such names to one key and labels the group
with its smallest spelling in code-point order. The aggregation runs as a
partial (map-side) aggregate followed by a final one, so a hot key costs one
pre-aggregated row per task, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.text import fold


def key_name(label: str) -> str:
    return f"_key_{label}"


def group_folded(df: DataFrame, folded: Sequence[tuple[str, str]],
                 aggs: Sequence[Column], exact: Sequence[str] = (),
                 keep_keys: bool = False) -> DataFrame:
    """Aggregate ``df`` by folded text columns plus exact columns.

    ``folded`` pairs each source column with its output label name. Null is
    its own group and shows a null label. A label belongs to its text group
    as a whole: when other columns also split the rows (a day, a month or a
    second name), the label is the group's smallest spelling over all of
    ``df``, not only over the rows of one output row. That minimum is taken
    over the aggregated rows, which hold at most one row per group and
    value of the other columns. With ``keep_keys`` the fold keys stay in the
    output as ``_key_<label>`` for joining to other aggregates.
    """
    keys = [fold(F.col(f"`{src}`")).alias(key_name(label)) for src, label in folded]
    labels = [F.min(F.col(f"`{src}`")).alias(label) for src, label in folded]
    out = df.groupBy(*keys, *[F.col(f"`{c}`") for c in exact]).agg(*labels, *aggs)
    if exact or len(folded) > 1:
        out = one_label_per_group(out, {label: key_name(label) for _, label in folded})
    cols = [label for _, label in folded] + list(exact)
    cols += [c for c in out.columns if c not in cols and not c.startswith("_key_")]
    if keep_keys:
        cols += [key_name(label) for _, label in folded]
    return out.select(*cols)


def one_label_per_group(df: DataFrame, key_of: dict[str, str]) -> DataFrame:
    """Give every row the smallest label that its folded key has in ``df``.

    ``key_of`` maps label columns to their fold keys. All rows of one key meet
    in one task, so ``df`` must be aggregated to few rows per key.
    """
    return df.withColumns({label: F.min(F.col(label)).over(Window.partitionBy(F.col(key)))
                           for label, key in key_of.items()})


def smallest_spellings(df: DataFrame, column: str, label: str) -> DataFrame:
    """The smallest spelling of every folded name in ``column``, as ``label`` with
    its key ``_key_<label>``; nulls are left out."""
    return (df.where(F.col(column).isNotNull()).select(column).distinct()
            .groupBy(fold(F.col(column)).alias(key_name(label))).agg(F.min(column).alias(label)))


def sum_or_null(column: str) -> Column:
    """Sum of non-null values; null when every value is null."""
    return F.sum(F.col(f"`{column}`"))


def sum_or_zero(column: str) -> Column:
    """Sum with nulls counted as 0; 0 for an empty group."""
    return F.coalesce(F.sum(F.col(f"`{column}`")), F.lit(0).cast("long"))
