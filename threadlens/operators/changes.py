"""What differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def version_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row (key, change, changed_columns) for each key whose rows differ.

    ``change`` is ``added``, ``removed`` or ``changed``; for the last,
    ``changed_columns`` names the columns whose values differ, in table order.
    Order doesn't matter, repeated rows count, and null equals null.

    Each value adds its hash in the new version and takes it off in the old
    one. What remains is not zero where the two differ, so a key with very
    many rows is summed up before the shuffle and never listed.
    """
    columns = [c for c in old.columns if c != key]

    def signed(df: DataFrame, sign: int) -> DataFrame:
        hashes = {c: F.xxhash64(F.col(c).isNull(), c) for c in columns} | {"_row": F.xxhash64(*[
            x for c in columns for x in (F.col(c).isNull(), F.col(c))])}
        return df.select(key, F.lit(sign).alias("_side"), *[
            (h.cast("decimal(20,0)") * sign).alias(f"_h_{c}") for c, h in hashes.items()])

    sums = signed(old, -1).unionByName(signed(new, 1)).groupBy(key).agg(
        F.min("_side").alias("_from"), F.max("_side").alias("_to"), *[F.sum(f"_h_{c}").alias(f"_h_{c}") for c in [*columns, "_row"]])
    change = F.when(F.col("_from") == 1, "added").when(F.col("_to") == -1, "removed").otherwise("changed")
    changed = F.concat_ws(", ", *[F.when(F.col(f"_h_{c}") != 0, F.lit(c)) for c in columns])
    return sums.withColumn("change", change).where((F.col("change") != "changed") | (F.col("_h__row") != 0)).select(
        key, "change", F.when(F.col("change") == "changed", changed).alias("changed_columns"))
