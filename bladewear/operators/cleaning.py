"""Cleaning steps shared by every job: readings, defect reports and the asset register.

All steps are narrow transformations except the de-duplications, which shuffle once on their key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bladewear.functions.physics import nan_to_null

TELEMETRY_MEASURES = [
    "temp_c", "wind_speed", "wind_speed_std", "rotor_rpm", "generator_rpm", "rainfall",
    "pitch_target", "pitch_1", "pitch_2", "pitch_3", "gear_oil_c", "wind_direction", "power_kw",
]

# Value the gear-oil sensor reports when it has failed.
GEAR_OIL_SENTINEL = 999.0


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def nans_to_nulls(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in the given double columns (all double columns by default)."""
    cols = list(columns) if columns is not None else double_columns(df)
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: nan_to_null(c) for c in present}) if present else df


def sentinel_to_null(c: Column | str, sentinel: float) -> Column:
    """NULL where a column holds a sentinel value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col != F.lit(sentinel), col)


def default_missing_column(df: DataFrame, column: str, value, data_type: str = "double") -> DataFrame:
    """Add ``column`` as a constant when the schema lacks it (a site without that sensor)."""
    if column in df.columns:
        return df
    return df.withColumn(column, F.lit(value).cast(data_type))


def select_by_type(df: DataFrame, *types: type) -> DataFrame:
    """Keep the columns whose Spark type is one of ``types`` (for example ``T.DoubleType``)."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, types)])


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL and NaN become 0 in the given numeric columns."""
    return df.na.fill(0, subset=list(columns))


def first_arrival(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, for every key, the row that comes first in ``order``.

    One hash shuffle on the key and a sort inside each partition; the key is fine grained
    (turbine and timestamp), so a turbine with many readings spreads over many tasks.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_arrival", F.row_number().over(w)).where(F.col("_arrival") == 1).drop("_arrival")


def first_arrival_order(values: Sequence[str]) -> list[Column]:
    """What decides between copies of a reading, smallest first and NULLs last: arrival, then missing ``values``, then the values."""
    return [F.col("ingested_at"), sum((F.col(c).isNull().cast("int") for c in values), F.lit(0)), *[F.col(c) for c in values]]


def valid_readings(telemetry: DataFrame, columns: Sequence[str] | None = None, nan_as_null: bool = True,
                   with_day: bool = False) -> DataFrame:
    """One row per (turbine_id, ts): rows without a time dropped, the earliest ingested copy kept.

    ``columns`` narrows the measurement columns carried along, so the scan reads and the shuffle
    moves only what a job needs. Copies tied on ``ingested_at`` are resolved towards the most
    complete one (fewest NULLs among the carried columns), then by the values in schema order.
    NaN in double columns becomes NULL unless ``nan_as_null`` is false.

    The window is partitioned by (turbine_id, day, ts), the same readings as (turbine_id, ts):
    a turbine holding a large share of all rows spreads over all tasks. Because the filter keeps
    the first row only, Spark also keeps the first row per key inside each map task before the
    shuffle, so a reading delivered many times is collapsed before it moves. ``with_day=True``
    keeps the ``day`` column for jobs that total readings per day.
    """
    keep = list(columns) if columns is not None else [c for c in telemetry.columns if c not in ("turbine_id", "ts")]
    base = ["turbine_id", "ts"]
    cols = base + [c for c in keep if c not in base]
    if "ingested_at" not in cols:
        cols.append("ingested_at")
    df = telemetry.where(F.col("ts").isNotNull()).select(*cols)
    if nan_as_null:
        df = nans_to_nulls(df)
    values = [c for c in telemetry.columns if c in cols and c not in ("turbine_id", "ts", "ingested_at")]
    order = [c.asc_nulls_last() for c in first_arrival_order(values)]
    df = df.withColumn("day", F.to_date("ts"))
    out = first_arrival(df, ["turbine_id", "day", "ts"], order)
    wanted = base + [c for c in keep if c not in base] + (["day"] if with_day else [])
    return out.select(*wanted)


def normalise_code(c: Column | str, upper: bool = False) -> Column:
    """Trim surrounding blanks and fold case."""
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.upper(col) if upper else F.lower(col)


def distinct_defects(defects: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per defect_id; repeated deliveries are exact copies.

    With ``columns``, the rows are narrowed first and de-duplicated as whole rows, a hash
    aggregation over just those columns (copies agree on every column, so on any subset).
    """
    if columns is None:
        return defects.dropDuplicates(["defect_id"])
    cols = ["defect_id"] + [c for c in columns if c != "defect_id"]
    return defects.select(*cols).distinct()


def distinct_score_scales(score_scales: DataFrame) -> DataFrame:
    return score_scales.dropDuplicates(["vendor", "vendor_score"])


def harmonised_defects(defects: DataFrame, score_scales: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct defects with site trimmed and upper-cased and severity on the common scale.

    A NULL severity is looked up in the grade table by (vendor, vendor_score). The grade table is
    a small dimension; the join strategy is left to the optimizer, which broadcasts it.
    ``mapped_severity`` keeps the table's grade for every defect.
    """
    scales = distinct_score_scales(score_scales).select(
        "vendor", "vendor_score", F.col("severity").alias("mapped_severity"))
    if columns is not None:
        columns = list(dict.fromkeys([*columns, "site", "severity", "vendor", "vendor_score"]))
    d = distinct_defects(defects, columns).join(scales, ["vendor", "vendor_score"], "left")
    return d.withColumns({
        "site": normalise_code("site", upper=True),
        "reported_severity": F.col("severity"),
        "severity": F.coalesce(F.col("severity"), F.col("mapped_severity")),
    })


def register(turbines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The asset register with exact copies removed, one row per turbine_id.

    With ``columns`` the sheet is narrowed first and de-duplicated as whole rows (copies agree
    on every column).
    """
    if columns is None:
        return turbines.dropDuplicates(["turbine_id"])
    return turbines.select("turbine_id", *[c for c in columns if c != "turbine_id"]).distinct()


def iso_date(c: Column | str) -> Column:
    """A date typed as ``YYYY-MM-DD`` (surrounding blanks ignored), else NULL.

    Placeholders, empty text, other layouts and impossible calendar dates all give NULL.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
