"""Declarative data-quality assertions on the three models.

Three kinds of check, counted the way common SQL test frameworks count
failures: ``not_null`` (one failure per NULL row), ``unique`` (one failure
per distinct non-NULL value occurring more than once) and
``accepted_values`` (one failure per distinct non-NULL value outside the
list, case-sensitive). ``accepted_values`` warns; the others are errors.

The suite evaluates all not-null and accepted-value checks of one model in a
single aggregation pass, grouped by the combination of unlisted values, so
distinct bad values are shuffled across tasks rather than gathered in one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake import domain

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # not_null | unique | accepted_values
    values: tuple[str, ...] = ()

    @property
    def severity(self) -> str:
        return WARN if self.kind == "accepted_values" else ERROR


def _checks_for(model: str, not_null: Sequence[str], unique: Sequence[str] = (),
                accepted: Mapping[str, Sequence[str]] | None = None) -> list[Check]:
    out = [Check(model, c, "not_null") for c in not_null]
    out += [Check(model, c, "unique") for c in unique]
    out += [Check(model, c, "accepted_values", tuple(v)) for c, v in (accepted or {}).items()]
    return out


# The 25 declared assertions.
DECLARED_CHECKS: tuple[Check, ...] = tuple(
    _checks_for(
        "clean_measurements",
        ["station_id", "measurement_date", "element", "measurement_value", "unit", "country_code"],
        accepted={"element": domain.CORE_ELEMENTS, "unit": domain.UNIT_VALUES},
    )
    + _checks_for(
        "clean_stations",
        ["station_id", "country_code", "country_name", "continent", "latitude", "longitude"],
        unique=["station_id"],
        accepted={"continent": domain.CONTINENTS},
    )
    + _checks_for(
        "daily_fact",
        ["measurement_date", "country_code", "country_name", "continent", "station_id",
         "element", "measurement_value", "unit"],
        accepted={"element": domain.CORE_ELEMENTS},
    )
)

RESULT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


def _unlisted(column: str, values: Sequence[str]) -> F.Column:
    """The value when it is non-NULL and not listed, else NULL."""
    c = F.col(column)
    return F.when(c.isNotNull() & ~c.isin(list(values)), c)


def _model_pass(df: DataFrame, not_null_cols: Sequence[str],
                accepted: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """One aggregation pass for all not-null and accepted-value checks of a model.

    Rows are grouped by the combination of their unlisted values (all NULL
    for a valid row), carrying NULL counts. The result has one row per
    distinct combination, usually one, and the shuffle is by value, so bad
    values are spread over tasks instead of gathered in one set.
    """
    keys = [_unlisted(c, v).alias(f"_u{i}") for i, (c, v) in enumerate(accepted)]
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_n{j}") for j, c in enumerate(not_null_cols)]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_rows")]
    return df.groupBy(*keys).agg(*aggs)


def _model_results(df: DataFrame, not_null_cols: Sequence[str],
                   accepted: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """One row: NULL counts ``_n{j}`` and sorted unlisted values ``_l{i}``.

    Computed from the grouped combinations of one pass, so the model is
    scanned once; the value lists are merged from per-task sets of distinct
    bad values.
    """
    grouped = _model_pass(df, not_null_cols, accepted)
    aggs = [F.coalesce(F.sum(f"_n{j}"), F.lit(0)).cast("long").alias(f"_n{j}")
            for j in range(len(not_null_cols))]
    aggs += [F.sort_array(F.collect_set(f"_u{i}")).alias(f"_l{i}") for i in range(len(accepted))]
    return grouped.agg(*aggs)


def not_null(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: model, column_name, failures (rows with NULL)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_f{i}") for i, c in enumerate(columns)])
    rows = F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                 F.col(f"_f{i}").alias("failures"))
        for i, c in enumerate(columns)
    ])
    return agg.select(F.inline(rows))


def unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """One row: failures (distinct values repeated) and the sorted repeated values."""
    repeated = (
        df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return repeated.agg(
        F.count(F.lit(1)).alias("failures"),
        F.sort_array(F.collect_list(F.col(column))).alias("repeated_values"),
    ).select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
             "failures", "repeated_values")


def accepted_values(df: DataFrame, model: str, checks: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per column: failures (distinct unlisted values) and those values, sorted."""
    items = list(checks.items())
    res = _model_results(df, [], items)
    rows = F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                 F.size(F.col(f"_l{i}")).cast("long").alias("failures"),
                 F.col(f"_l{i}").alias("unlisted_values"))
        for i, (c, _) in enumerate(items)
    ])
    return res.select(F.inline(rows))


def model_checks(df: DataFrame, model: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate one model's checks: not-null and accepted-value checks in one scan."""
    mine = [c for c in checks if c.model == model]
    nn = [c for c in mine if c.kind == "not_null"]
    av = [c for c in mine if c.kind == "accepted_values"]

    def row(c: Check, failures: F.Column) -> F.Column:
        return F.struct(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                        F.lit(c.kind).alias("check"), F.lit(c.severity).alias("severity"),
                        failures.cast("long").alias("failures"))

    parts: list[DataFrame] = []
    if nn or av:
        res = _model_results(df, [c.column for c in nn], [(c.column, c.values) for c in av])
        rows = [row(c, F.col(f"_n{j}")) for j, c in enumerate(nn)]
        rows += [row(c, F.size(F.col(f"_l{i}"))) for i, c in enumerate(av)]
        parts.append(res.select(F.inline(F.array(*rows))))
    for c in mine:
        if c.kind == "unique":
            parts.append(unique(df, model, c.column).select(
                "model", "column_name", F.lit("unique").alias("check"),
                F.lit(c.severity).alias("severity"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_suite(models: Mapping[str, DataFrame],
                checks: Sequence[Check] = DECLARED_CHECKS) -> DataFrame:
    """Run every check against its model; one result row per check with status."""
    names = list(dict.fromkeys(c.model for c in checks))
    results = None
    for name in names:
        part = model_checks(models[name], name, checks)
        results = part if results is None else results.unionByName(part)
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == ERROR, F.lit("fail"))
        .otherwise(F.lit("warn"))
    )
    return results.select("model", "column_name", "check", "severity", "failures",
                          status.alias("status"))


class DataQualityError(RuntimeError):
    """Raised when an error-severity check fails."""


def failed_errors(results: DataFrame) -> DataFrame:
    """The result rows of error checks that failed."""
    return results.where((F.col("severity") == ERROR) & (F.col("status") == "fail"))


def raise_on_failure(results: DataFrame) -> None:
    """Raise ``DataQualityError`` when any error-severity check failed."""
    bad = failed_errors(results).select("model", "column_name", "check", "failures").collect()
    if bad:
        detail = ", ".join(f"{r.model}.{r.column_name} {r.check}: {r.failures}" for r in bad)
        raise DataQualityError(f"{len(bad)} error check(s) failed: {detail}")
