"""Data-quality checks, reconciliations and the check-suite report.

Row-level checks return the offending rows (an empty result passes); counting
checks return one row per tested column or rule.  Totals are compared as
scalar subqueries over a one-row frame, so no cross join is planned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import normalise_code, within_penny, timestamp
from tillroll.schemas import (
    LOOKUP_PRODUCT_TYPES,
    MONEY_SUM,
    PRODUCT_TYPES,
    RETURN,
    SEGMENTS,
    TRANSACTION_TYPES,
)

FRESHNESS_HOURS = 36.0
RAW_NOT_NULL = ["invoice_id", "stock_code", "quantity", "invoice_date", "unit_price", "country"]


def _unpivot_counts(row: DataFrame, names: Sequence[str], label: str, value: str) -> DataFrame:
    """Turn a one-row frame of counts into one row per named count."""
    return row.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias(label), F.col(n).cast("long").alias(value)) for n in names]
            )
        ).alias("_r")
    ).select("_r.*")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: how many rows hold a null there (one pass over ``df``)."""
    row = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns])
    return _unpivot_counts(row, columns, "column_name", "null_rows")


def check_not_null(raw: DataFrame) -> DataFrame:
    """Null counts of the landed-line columns declared never null."""
    return null_counts(raw, RAW_NOT_NULL)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One-row frame: distinct non-null values of ``column`` occurring in more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count(F.when(F.col("_n") > 1, F.lit(1))).cast("long").alias("repeated_values"))
    )


def repeated_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-row frame: key combinations (nulls equal) occurring in more than one row."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count(F.when(F.col("_n") > 1, F.lit(1))).cast("long").alias("repeated_keys"))
    )


def accepted_values(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Non-null values of ``column`` outside ``allowed`` (exact match), with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One-row frame: child rows whose non-null key has no equal parent key (repeats count).

    Rows are counted per key before the join, so a hot key is one row there.
    """
    keys = parent.select(F.col(parent_column).alias("_parent"))
    return (
        child.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .join(keys, F.col(column) == F.col("_parent"), "left_anti")
        .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"))
    )


class Models:
    """The landed lines, the lookup and every model built from them.

    Each model is given either as a DataFrame or as a function that builds it; a model is
    built on first use only, so a check that reads one table never plans the others.
    """

    NAMES = (
        "raw", "lookup", "dim_date", "dim_customers", "dim_products", "fct_invoice_lines",
        "fct_invoices", "mart_revenue_daily", "mart_revenue_monthly", "mart_revenue_by_country",
        "mart_daily_transaction_detail", "mart_customer_rfm",
    )

    def __init__(self, **models):
        missing = set(self.NAMES) - set(models)
        if missing:
            raise TypeError(f"models missing: {sorted(missing)}")
        self._builders = {k: v for k, v in models.items() if callable(v) and not isinstance(v, DataFrame)}
        for name, value in models.items():
            if name not in self._builders:
                setattr(self, name, value)

    def __getattr__(self, name: str) -> DataFrame:
        builders = self.__dict__.get("_builders", {})
        if name not in builders:
            raise AttributeError(name)
        value = builders[name]()
        setattr(self, name, value)
        return value


UNIQUE_COLUMNS = [
    ("stock_code_type", "stock_code"),
    ("dim_date", "date_day"),
    ("dim_products", "stock_code"),
    ("dim_customers", "customer_id"),
    ("fct_invoices", "invoice_id"),
    ("mart_revenue_daily", "invoice_date"),
    ("mart_revenue_monthly", "invoice_month"),
    ("mart_revenue_by_country", "country"),
    ("mart_customer_rfm", "customer_id"),
]

ACCEPTED = [
    ("stock_code_type", "product_type", LOOKUP_PRODUCT_TYPES),
    ("dim_products", "product_type", PRODUCT_TYPES),
    ("mart_customer_rfm", "rfm_segment", SEGMENTS),
]

RELATIONSHIPS = [
    ("invoice_date", "dim_date", "date_day"),
    ("stock_code", "dim_products", "stock_code"),
    ("customer_id", "dim_customers", "customer_id"),
]

UNIQUE_COMBINATIONS = [
    ("fct_invoice_lines", ["invoice_id", "line_number"]),
    (
        "mart_daily_transaction_detail",
        ["stock_code", "country", "report_date", "is_cancelled", "is_merchandise"],
    ),
]


def _table(models: Models, name: str) -> DataFrame:
    return models.lookup if name == "stock_code_type" else getattr(models, name)


def check_unique(models: Models) -> DataFrame:
    parts = [
        repeated_values(_table(models, t), c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "repeated_values"
        )
        for t, c in UNIQUE_COLUMNS
    ]
    return _union(parts)


def check_accepted_values(models: Models) -> DataFrame:
    parts = [
        accepted_values(_table(models, t), c, allowed).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "row_count"
        )
        for t, c, allowed in ACCEPTED
    ]
    return _union(parts)


def check_relationships(models: Models) -> DataFrame:
    parts = [
        orphan_rows(models.fct_invoice_lines, child, _table(models, parent), parent_col).select(
            F.lit(child).alias("child_column"), "orphan_rows"
        )
        for child, parent, parent_col in RELATIONSHIPS
    ]
    return _union(parts)


def check_unique_combination(models: Models) -> DataFrame:
    parts = [
        repeated_keys(_table(models, t), cols).select(
            F.lit(t).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"), "repeated_keys"
        )
        for t, cols in UNIQUE_COMBINATIONS
    ]
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _total(df: DataFrame, value: Column) -> Column:
    """Scalar subquery: the sum of ``value`` over ``df`` as money, 0 when ``df`` is empty."""
    return df.select(F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)).scalar()


def _one_row(spark: SparkSession, **cols: Column) -> DataFrame:
    return spark.range(1).select(*[c.alias(n) for n, c in cols.items()])


def reconcile_lines_to_raw(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Line-fact total against the landed lines' price times quantity, within one penny."""
    spark = lines.sparkSession
    out = _one_row(
        spark,
        raw_total=_total(raw, F.col("unit_price") * F.col("quantity")),
        fact_total=_total(lines, F.col("line_amount")),
    )
    diff = (F.col("fact_total") - F.col("raw_total")).cast(MONEY_SUM)
    return out.select(
        "raw_total",
        "fact_total",
        diff.alias("difference"),
        within_penny(F.col("fact_total"), F.col("raw_total")).alias("passed"),
    )


def reconcile_invoices_to_lines(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoice-fact net revenue total against the line-fact total, within one penny."""
    spark = lines.sparkSession
    out = _one_row(
        spark,
        invoice_total=_total(invoices, F.col("net_revenue")),
        line_total=_total(lines, F.col("line_amount")),
    )
    return out.select(
        "invoice_total",
        "line_total",
        (F.col("invoice_total") - F.col("line_total")).cast(MONEY_SUM).alias("difference"),
        within_penny(F.col("invoice_total"), F.col("line_total")).alias("passed"),
    )


def _split_is_off() -> Column:
    return ~within_penny(F.col("net_revenue"), F.col("merchandise_revenue") + F.col("non_merchandise_revenue"))


def split_mismatches(mart: DataFrame, key: str) -> DataFrame:
    """Mart rows whose net revenue differs from merchandise plus non-merchandise by over a penny."""
    return mart.where(_split_is_off()).select(
        key, "net_revenue", "merchandise_revenue", "non_merchandise_revenue"
    )


def reconcile_daily_split(daily: DataFrame) -> DataFrame:
    return split_mismatches(daily, "invoice_date")


def reconcile_monthly_split(monthly: DataFrame) -> DataFrame:
    return split_mismatches(monthly, "invoice_month")


def check_detail_grain(detail: DataFrame) -> DataFrame:
    """Detail-mart keys repeated on four keys, ignoring the merchandise flag."""
    return (
        detail.groupBy("stock_code", "country", "report_date", "is_cancelled")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def _age_hours(newest: Column, now: str | dt.datetime) -> Column:
    return (F.timestamp_diff("MICROSECOND", newest, timestamp(now)) / F.lit(3.6e9)).cast("double")


def _is_stale(newest: Column, now: str | dt.datetime, warn_after_hours: float) -> Column:
    return newest.isNull() | (_age_hours(newest, now) > F.lit(warn_after_hours))


def source_freshness(raw: DataFrame, now: str | dt.datetime = "2011-12-02 12:00:00",
                     warn_after_hours: float = FRESHNESS_HOURS) -> DataFrame:
    """One status row: newest load stamp, its age in hours at ``now``, and pass or warn."""
    newest = raw.agg(F.max("_loaded_at").alias("max_loaded_at"))
    return newest.select(
        "max_loaded_at",
        _age_hours(F.col("max_loaded_at"), now).alias("age_hours"),
        F.when(_is_stale(F.col("max_loaded_at"), now, warn_after_hours), F.lit("warn"))
        .otherwise(F.lit("pass"))
        .alias("status"),
    )


def baseline_compare(monthly: DataFrame, baseline: DataFrame) -> DataFrame:
    """Months missing on one side, or differing from the saved baseline by over a penny."""
    base = baseline.select(
        F.col("invoice_mth").alias("_bm"), F.col("net_revenue").alias("baseline_net_revenue")
    )
    actual = monthly.select(
        F.col("invoice_month").alias("_am"), F.col("net_revenue").alias("actual_net_revenue")
    )
    joined = actual.join(base, F.col("_am") == F.col("_bm"), "full_outer")
    status = (
        F.when(F.col("_bm").isNull(), F.lit("missing_in_baseline"))
        .when(F.col("_am").isNull(), F.lit("missing_in_data"))
        .when(~within_penny(F.col("actual_net_revenue"), F.col("baseline_net_revenue")), F.lit("differs"))
    )
    return joined.select(
        F.coalesce(F.col("_am"), F.col("_bm")).alias("invoice_month"),
        F.col("baseline_net_revenue").cast("decimal(18,2)").alias("baseline_net_revenue"),
        F.col("actual_net_revenue").cast(MONEY_SUM).alias("actual_net_revenue"),
        (F.col("actual_net_revenue") - F.col("baseline_net_revenue")).cast(MONEY_SUM).alias("difference"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


def reconcile_marts_to_fact(models: Models) -> DataFrame:
    """Every revenue rollup and the invoice fact tied back to the line-fact total."""
    spark = models.fct_invoice_lines.sparkSession
    fact_total = _total(models.fct_invoice_lines, F.col("line_amount"))
    tables = [
        ("fct_invoices", models.fct_invoices, "net_revenue"),
        ("mart_revenue_daily", models.mart_revenue_daily, "net_revenue"),
        ("mart_revenue_monthly", models.mart_revenue_monthly, "net_revenue"),
        ("mart_revenue_by_country", models.mart_revenue_by_country, "net_revenue"),
        ("mart_daily_transaction_detail", models.mart_daily_transaction_detail, "line_revenue"),
    ]
    row = _one_row(
        spark,
        _fact=fact_total,
        **{f"_t{i}": _total(df, F.col(c)) for i, (_, df, c) in enumerate(tables)},
    )
    out = row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("table_name"), F.col(f"_t{i}").alias("table_total"))
                    for i, (name, _, _) in enumerate(tables)
                ]
            )
        ).alias("_r"),
        "_fact",
    )
    return out.select(
        "_r.table_name",
        "_r.table_total",
        F.col("_fact").alias("fact_total"),
        within_penny(F.col("_r.table_total"), F.col("_fact")).alias("passed"),
    )


FACT_RULES = ["type_outside_list", "return_mismatch", "merchandise_flag", "amount", "null_customer"]


def check_fact_rules(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Five rule rows: fact rows breaking the type, return, flag, amount or guest rules."""
    lk = lookup.select(F.col("stock_code").alias("_lk")).distinct()
    joined = lines.join(lk, F.col("stock_code") == F.col("_lk"), "left")
    ttype = F.col("transaction_type")
    starts_c = F.coalesce(F.col("invoice_id").startswith("C"), F.lit(False))
    broke = {
        "type_outside_list": ttype.isNull() | ~ttype.isin(*TRANSACTION_TYPES),
        "return_mismatch": F.coalesce(ttype == F.lit(RETURN), F.lit(False)) != starts_c,
        "merchandise_flag": ~F.col("is_merchandise").eqNullSafe(F.col("_lk").isNull()),
        "amount": ~F.col("line_amount").eqNullSafe(F.col("quantity") * F.col("unit_price")),
        "null_customer": F.col("customer_id").isNull(),
    }
    row = joined.agg(*[F.count(F.when(c, F.lit(1))).alias(n) for n, c in broke.items()])
    return _unpivot_counts(row, FACT_RULES, "rule", "violations")


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Landed rows occurring more than once with every column equal (nulls equal), with copies."""
    cols = raw.columns
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def code_spelling_variants(raw: DataFrame) -> DataFrame:
    """Normalised codes arriving under two or more raw spellings, with spellings and line counts."""
    per_spelling = raw.groupBy(
        normalise_code("stock_code").alias("_norm"), F.col("stock_code").alias("_raw")
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_spelling.groupBy(F.col("_norm").alias("stock_code"))
        .agg(
            F.count(F.lit(1)).alias("variant_count"),
            F.sort_array(F.collect_list("_raw")).alias("variants"),
            F.sum("_n").cast("long").alias("line_count"),
        )
        .where(F.col("variant_count") >= 2)
    )


def description_conflicts(stg: DataFrame) -> DataFrame:
    """Codes whose lines carry two or more distinct non-null descriptions."""
    per_desc = (
        stg.where(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.max("invoice_ts").alias("_ts"))
    )
    return (
        per_desc.groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).alias("description_count"),
            F.max_by("description", F.struct("_ts", "description")).alias("current_description"),
        )
        .where(F.col("description_count") >= 2)
    )


def customer_country_changes(stg: DataFrame) -> DataFrame:
    """Known customers seen in two or more countries, per country with the current one flagged."""
    from pyspark.sql import Window

    per_country = (
        stg.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "country")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("invoice_ts").alias("first_seen_ts"),
            F.max("invoice_ts").alias("last_seen_ts"),
        )
    )
    # One row per (customer, country): a customer's window holds only its few countries.
    w = Window.partitionBy("customer_id")
    current = F.max_by("country", F.struct("last_seen_ts", "country")).over(w)
    return (
        per_country.withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("_current", current)
        .where(F.col("_n") >= 2)
        .select(
            "customer_id",
            "country",
            "line_count",
            "first_seen_ts",
            "last_seen_ts",
            F.col("country").eqNullSafe(F.col("_current")).alias("is_current"),
        )
    )


def _findings(table: str, df: DataFrame, counts: Mapping[tuple[str, str | None], Column], total: Column | None = None) -> DataFrame:
    """One row from one pass over ``df``: the failures of its row-level checks, and its money total.

    ``counts`` maps (check kind, column) to an aggregate that counts failures.
    """
    checks = F.array(*[
        F.struct(
            F.lit(kind).alias("check_kind"), F.lit(table).alias("table_name"),
            F.lit(column).cast("string").alias("column_name"), count.cast("long").alias("failures"),
        )
        for (kind, column), count in counts.items()
    ]) if counts else F.lit(None).cast(
        "array<struct<check_kind:string,table_name:string,column_name:string,failures:bigint>>"
    )
    money = F.coalesce(F.sum(total), F.lit(0)) if total is not None else F.lit(0)
    return df.agg(checks.alias("checks"), money.cast(MONEY_SUM).alias("total")).withColumn("table_name", F.lit(table))


def _row_checks(models: Models, now: str | dt.datetime) -> DataFrame:
    """Every check that needs no grouping by key, reading each table once."""
    accepted: dict[str, dict] = {t: {} for t, _, _ in ACCEPTED}
    for table, column, allowed in ACCEPTED:
        accepted[table]["accepted_values", column] = F.count_if(~F.col(column).isin(*allowed))
    raw = {("not_null", c): F.count_if(F.col(c).isNull()) for c in RAW_NOT_NULL}
    raw["source_freshness", None] = _is_stale(F.max("_loaded_at"), now, FRESHNESS_HOURS).cast("long")
    found = _union([
        _findings("raw_invoice", models.raw, raw, F.col("unit_price") * F.col("quantity")),
        _findings("fct_invoice_lines", models.fct_invoice_lines, {}, F.col("line_amount")),
        _findings("fct_invoices", models.fct_invoices, {}, F.col("net_revenue")),
        _findings("mart_revenue_daily", models.mart_revenue_daily,
                  {("reconcile_daily_split", None): F.count_if(_split_is_off())}),
        _findings("mart_revenue_monthly", models.mart_revenue_monthly,
                  {("reconcile_monthly_split", None): F.count_if(_split_is_off())}),
        *[_findings(table, _table(models, table), counts) for table, counts in accepted.items()],
    ])
    # One row per table goes in here, so the whole list is a handful of entries.
    rows = found.agg(
        F.flatten(F.collect_list("checks")).alias("checks"),
        F.map_from_entries(F.collect_list(F.struct("table_name", "total"))).alias("total"),
    )
    against = [
        ("reconcile_lines_to_raw", "fct_invoice_lines", "raw_invoice"),
        ("reconcile_invoices_to_lines", "fct_invoices", "fct_invoice_lines"),
    ]
    compared = F.array(*[
        F.struct(
            F.lit(kind).alias("check_kind"), F.lit(table).alias("table_name"),
            F.lit(None).cast("string").alias("column_name"),
            F.when(within_penny(F.col("total")[table], F.col("total")[other]), 0).otherwise(1).cast("long").alias("failures"),
        )
        for kind, table, other in against
    ])
    return rows.select(F.inline(F.concat("checks", compared)))


def _key_checks(models: Models) -> DataFrame:
    """The checks that count rows per key: unique columns and keys, relationships, the detail grain."""
    return _union([
        check_unique(models).select(
            F.lit("unique").alias("check_kind"), "table_name", "column_name",
            F.col("repeated_values").alias("failures"),
        ),
        check_relationships(models).select(
            F.lit("relationships").alias("check_kind"),
            F.lit("fct_invoice_lines").alias("table_name"),
            F.col("child_column").alias("column_name"),
            F.col("orphan_rows").alias("failures"),
        ),
        check_unique_combination(models).select(
            F.lit("unique_combination").alias("check_kind"), "table_name",
            F.col("key_columns").alias("column_name"),
            F.col("repeated_keys").alias("failures"),
        ),
        check_detail_grain(models.mart_daily_transaction_detail).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("check_detail_grain").alias("check_kind"),
            F.lit("mart_daily_transaction_detail").alias("table_name"),
            F.lit(None).cast("string").alias("column_name"),
            "failures",
        ),
    ])


def quality_report(models: Models, now: str | dt.datetime = "2011-12-02 12:00:00") -> DataFrame:
    """One pass / warn / fail row per check of the suite."""
    report = _row_checks(models, now).unionByName(_key_checks(models))
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("check_kind") == "source_freshness", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return report.withColumn("status", status)


def failed_checks(report_rows: Sequence[Mapping]) -> list[str]:
    return [f"{r['check_kind']}:{r['table_name']}:{r['column_name']}" for r in report_rows if r["status"] == "fail"]
