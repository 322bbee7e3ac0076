"""Loads whose values look unlike those of all earlier loads.

A changed unit or code moves a field's distribution.  It is compared by the
Kolmogorov-Smirnov distance: the largest difference between two cumulative shares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIELDS = (
    "vendor_id",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)
# Ranges of a field's values that are compared in separate tasks.
RANGES = 64
# Counts (values x loads) that a task holds at a time.
COUNTS_AT_ONCE = 1 << 20


def _largest_gaps(loads: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    """Per load: the largest gap to the earlier loads at the values of one range.

    ``loads`` has each load's rows below the range.
    """
    loads = loads.sort_values("load")
    values, at = np.unique(cells["value"].to_numpy(), return_inverse=True)
    order = np.argsort(at, kind="stable")
    at, rows = at[order], cells["rows"].to_numpy()[order]
    of = np.searchsorted(loads["load"].to_numpy(), cells["load"].to_numpy()[order])
    below, gaps = loads["below"].to_numpy(), np.zeros(len(loads))
    own, earlier = (np.maximum(loads[c].to_numpy(), 1) for c in ("present", "earlier_present"))
    step = max(COUNTS_AT_ONCE // len(loads), 1)
    for first in range(0, len(values), step):
        part = slice(*np.searchsorted(at, [first, first + step]))
        counts = np.zeros((min(step, len(values) - first), len(loads)), np.int64)
        counts[at[part] - first, of[part]] = rows[part]
        counts = counts.cumsum(axis=0) + below
        below = counts[-1]
        before = counts.cumsum(axis=1) - counts
        gaps = np.maximum(gaps, np.abs(counts / own - before / earlier).max(axis=0))
    return pd.DataFrame({"load": loads["load"], "field": loads["field"], "gap": gaps})


def load_drift(bronze: DataFrame) -> DataFrame:
    """Per load but the first and numeric field: shares of missing values, and the distance.

    A load is the rows of one load date; rows without a load time belong to
    none.  Null and NaN are missing.  ``distance`` is 0 for equal distributions and
    1 for ranges apart, and null where either side has no value.

    Rows are counted per load and distinct value first.  Each range of values then
    needs only its own counts and the number of rows below it.
    """
    value = {f: F.col(f).cast("double") for f in FIELDS}
    pairs = [F.struct(F.lit(f).alias("field"), F.when(~F.isnan(v), v).alias("value")) for f, v in value.items()]
    day = F.unix_date(F.to_date("load_timestamp")).alias("load")
    cells = bronze.where("load_timestamp IS NOT NULL").select(day, F.inline(F.array(*pairs)))
    cells = cells.groupBy("load", "field", "value").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    present = cells.where("value IS NOT NULL")

    earlier = Window.partitionBy("field").orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    loads = cells.groupBy("load", "field").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("value").isNull(), 0).otherwise(F.col("rows"))).alias("present")
    )
    loads = loads.withColumns({f"earlier_{c}": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("rows", "present")})

    # One row a field.
    cuts = present.groupBy("field").agg(F.percentile_approx("value", [k / RANGES for k in range(1, RANGES)]).alias("cuts"))
    part = F.size(F.filter("cuts", lambda x: x < F.col("value"))).alias("part")
    placed = present.join(F.broadcast(cuts), "field").select("field", part, "load", "value", "rows")
    in_part = placed.groupBy("field", "part", "load").agg(F.sum("rows").alias("in_part"))
    lower = Window.partitionBy("field", "load").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        loads.select("field", "load", "present", "earlier_present", F.explode(F.sequence(F.lit(0), F.lit(RANGES - 1))).alias("part"))
        .join(in_part, ["field", "part", "load"], "left")
        .withColumn("below", F.coalesce(F.sum("in_part").over(lower), F.lit(0)))
        .drop("in_part")
    )
    keys = ["field", "part"]
    # Both sides come from the same counts; new names keep their columns apart.
    ranges = placed.select(*[F.col(c).alias(c) for c in placed.columns])
    gaps = starts.groupBy(*keys).cogroup(ranges.groupBy(*keys)).applyInPandas(_largest_gaps, "load int, field string, gap double")
    gaps = gaps.groupBy("load", "field").agg(F.max("gap").alias("gap"))

    both = (F.col("present") > 0) & (F.col("earlier_present") > 0)
    return loads.where("earlier_rows > 0").join(gaps, ["load", "field"]).select(
        F.date_from_unix_date("load").alias("load_date"),
        "field",
        (1 - F.col("present") / F.col("rows")).alias("missing_share"),
        (1 - F.col("earlier_present") / F.col("earlier_rows")).alias("earlier_missing_share"),
        F.when(both, F.col("gap")).alias("distance"),
    )


# Reference SQL (DuckDB dialect) over a view ``bronze_trips``.
_VALUES_SQL = " UNION ALL ".join(
    f"SELECT CAST(load_timestamp AS DATE) AS load_date, '{f}' AS field, "
    f"CASE WHEN NOT isnan(CAST({f} AS DOUBLE)) THEN CAST({f} AS DOUBLE) END AS value "
    "FROM bronze_trips WHERE load_timestamp IS NOT NULL"
    for f in FIELDS
)
LOAD_DRIFT_SQL = f"""
WITH v AS ({_VALUES_SQL}), compared AS (
  SELECT l.load_date, v.field, v.value, v.load_date = l.load_date AS own
  FROM v JOIN (SELECT DISTINCT load_date FROM v) l ON v.load_date <= l.load_date
), shares AS (
  SELECT *, count(value) FILTER (WHERE own) OVER up_to / count(value) FILTER (WHERE own) OVER every
          - count(value) FILTER (WHERE NOT own) OVER up_to / count(value) FILTER (WHERE NOT own) OVER every AS gap
  FROM compared
  WINDOW up_to AS (PARTITION BY load_date, field ORDER BY value NULLS FIRST), every AS (PARTITION BY load_date, field)
)
SELECT load_date, field,
       count(*) FILTER (WHERE own AND value IS NULL) / count(*) FILTER (WHERE own) AS missing_share,
       count(*) FILTER (WHERE NOT own AND value IS NULL) / count(*) FILTER (WHERE NOT own) AS earlier_missing_share,
       max(abs(gap)) AS distance
FROM shares GROUP BY load_date, field HAVING count(*) FILTER (WHERE NOT own) > 0
"""
