"""Reports and extracts over the fact table ``daily_facts``.

``daily_facts`` has one row per delivered record: ``row_id``, business ``date``, a grouping
code ``colonne1``, a measure ``colonne2`` (an amount, refunds negative), a comment
``colonne3`` and ``loaded_at``. Codes are grouped exactly as stored (case, padding and
Unicode form distinguish groups; the empty string and NULL are groups), and repeated
deliveries count every time, because the reports describe the table as loaded.

All date filters compare the uncast ``date`` column with a literal, so they are pushed into
the Parquet scan and prune partitions of a date-partitioned copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions import absolute, folded, to_text, uniform_random
from tablekit.operators import (
    at_least_day,
    at_most,
    bernoulli_sample,
    finish_value_partials,
    select_columns,
    settle_in_order,
    summarise_values,
    value_partials,
    values_at_shares,
)
from tablekit.sources import warehouse_table

# First business day the standard reports cover.
REPORT_CUTOFF = "2024-01-01"
# Upper bound of the small-amount extract.
SMALL_AMOUNT = 20
# Share of rows kept by the sampling job.
SAMPLE_FRACTION = 0.01


def facts(spark: SparkSession, warehouse: str) -> DataFrame:
    return warehouse_table(spark, warehouse, "daily_facts")


# Every fact row, as stored: what a lossless export or copy must give back.
ALL_FACTS_SQL = "SELECT * FROM daily_facts"


# --- per-code report since a cutoff (the flagship) -------------------------------------------


def code_report(daily_facts: DataFrame, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """``colonne1``, ``total``, ``moyenne`` over rows dated on or after ``cutoff``.

    ``total`` counts the kept rows of a code and ``moyenne`` is the exact mean of their
    ``colonne2``, rounded once; largest total first. Only ``date``, ``colonne1`` and
    ``colonne2`` are read, and the date bound is pushed into the scan.
    """
    kept = at_least_day(daily_facts, "date", cutoff).select("colonne1", "colonne2")
    summary = summarise_values(kept, ["colonne1"], "colonne2")
    return summary.select(
        "colonne1", F.col("n_rows").alias("total"), F.col("mean_value").alias("moyenne")
    ).orderBy(F.col("total").desc())


CODE_REPORT_SQL = """
SELECT colonne1, count(*) AS total, avg(colonne2) AS moyenne
FROM daily_facts WHERE date >= DATE '2024-01-01'
GROUP BY colonne1 ORDER BY total DESC
"""


def code_report_since_cutoff(spark: SparkSession, warehouse: str) -> DataFrame:
    """The per-code count and mean of facts dated from 2024-01-01, largest count first."""
    return code_report(facts(spark, warehouse))


# --- change from month to month ----------------------------------------------------------------


def monthly_change(daily_facts: DataFrame) -> DataFrame:
    """Per code and calendar month: ``total`` rows, the exact ``amount``, and its ``change``.

    ``previous_amount`` is that of the calendar month directly before. It is NULL if the code has no
    row in that month, even if it has earlier ones. Rows without a date are left out. The window
    runs over one row per code and month, so a frequent code is as small as any other.
    """
    dated = daily_facts.where(F.col("date").isNotNull())
    months = dated.select("colonne1", F.trunc("date", "month").alias("month"), "colonne2")
    summary = summarise_values(months, ["colonne1", "month"], "colonne2")
    in_order = Window.partitionBy("colonne1").orderBy("month")
    follows = F.lag("month").over(in_order) == F.add_months("month", -1)
    report = summary.select(
        "colonne1",
        "month",
        F.col("n_rows").alias("total"),
        F.col("sum_value").alias("amount"),
        F.when(follows, F.lag("sum_value").over(in_order)).alias("previous_amount"),
    )
    return report.withColumn("change", F.col("amount") - F.col("previous_amount"))


MONTHLY_CHANGE_SQL = """
WITH months AS (
    SELECT colonne1, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS total, sum(colonne2) AS amount
    FROM daily_facts WHERE date IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.amount AS previous_amount, m.amount - p.amount AS change
FROM months m LEFT JOIN months p
  ON m.colonne1 IS NOT DISTINCT FROM p.colonne1 AND p.month = m.month - INTERVAL 1 MONTH
"""


def codes_monthly_change(spark: SparkSession, warehouse: str) -> DataFrame:
    """Amounts per code and month, with the change from the month before."""
    return monthly_change(facts(spark, warehouse))


# --- amounts far outside a code's usual range ---------------------------------------------------

# How many times the distance between the quartiles an amount may lie outside them.
OUTLIER_REACH = 3


def outliers(daily_facts: DataFrame, reach: float = OUTLIER_REACH) -> DataFrame:
    """The rows whose ``colonne2`` lies more than ``reach`` quartile distances outside the quartiles
    of their code, with the two limits.

    An amount at a limit is usual, and NULL and NaN are no amounts. Repeated rows stay repeated.
    """
    quartiles = values_at_shares(daily_facts, ["colonne1"], "colonne2", {"q1": (1, 4), "q3": (3, 4)})
    spread = F.lit(float(reach)) * (F.col("q3") - F.col("q1"))
    limits = quartiles.select(
        F.col("colonne1").alias("code"), (F.col("q1") - spread).alias("lower_limit"), (F.col("q3") + spread).alias("upper_limit")
    )
    amount = F.col("colonne2")
    # NaN sorts above every number, and a range without end has NaN limits.
    outside = ((amount < F.col("lower_limit")) & ~F.isnan("lower_limit")) | ((amount > F.col("upper_limit")) & ~F.isnan(amount))
    rows = daily_facts.select("row_id", "date", "colonne1", "colonne2")
    found = rows.join(limits, rows["colonne1"].eqNullSafe(F.col("code")) & outside)
    return found.select("row_id", "date", "colonne1", "colonne2", "lower_limit", "upper_limit")


OUTLIERS_SQL = """
WITH quartiles AS (
    SELECT colonne1, quantile_disc(colonne2, 0.25) AS q1, quantile_disc(colonne2, 0.75) AS q3
    FROM daily_facts WHERE NOT isnan(colonne2) GROUP BY colonne1
), limits AS (
    SELECT colonne1 AS code, q1 - 3 * (q3 - q1) AS lower_limit, q3 + 3 * (q3 - q1) AS upper_limit FROM quartiles
)
SELECT row_id, date, colonne1, colonne2, lower_limit, upper_limit
FROM daily_facts JOIN limits ON colonne1 IS NOT DISTINCT FROM code
WHERE NOT isnan(colonne2) AND (colonne2 < lower_limit OR colonne2 > upper_limit)
"""


def amount_outliers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fact rows that distort their code's mean."""
    return outliers(facts(spark, warehouse))


# --- per-date report since a cutoff ------------------------------------------------------------


def date_report(daily_facts: DataFrame, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """``date``, ``total``, ``moyenne`` per business date from ``cutoff`` on, in date order."""
    kept = at_least_day(daily_facts, "date", cutoff).select("date", "colonne2")
    summary = summarise_values(kept, ["date"], "colonne2")
    return summary.select(
        "date", F.col("n_rows").alias("total"), F.col("mean_value").alias("moyenne")
    ).orderBy("date")


DATE_REPORT_SQL = """
SELECT date, count(*) AS total, avg(colonne2) AS moyenne
FROM daily_facts WHERE date >= DATE '2024-01-01'
GROUP BY date ORDER BY date
"""


def date_report_since_cutoff(spark: SparkSession, warehouse: str) -> DataFrame:
    """The per-date count and mean of facts dated from 2024-01-01, in date order."""
    return date_report(facts(spark, warehouse))


# --- per-code summary over all dates -----------------------------------------------------------


def code_summary(daily_facts: DataFrame) -> DataFrame:
    """Per code: ``n_rows`` and the sum, mean, minimum and maximum of ``colonne2``."""
    summary = summarise_values(daily_facts.select("colonne1", "colonne2"), ["colonne1"], "colonne2")
    return summary.select(
        "colonne1",
        "n_rows",
        F.col("sum_value").alias("sum_colonne2"),
        F.col("mean_value").alias("mean_colonne2"),
        F.col("min_value").alias("min_colonne2"),
        F.col("max_value").alias("max_colonne2"),
    )


CODE_SUMMARY_SQL = """
SELECT colonne1, count(*) AS n_rows, sum(colonne2) AS sum_colonne2, avg(colonne2) AS mean_colonne2,
       min(colonne2) AS min_colonne2, max(colonne2) AS max_colonne2
FROM daily_facts GROUP BY colonne1
"""


def summarise_codes(spark: SparkSession, warehouse: str) -> DataFrame:
    return code_summary(facts(spark, warehouse))


# --- per-date count and minimum ----------------------------------------------------------------


def count_per_date(daily_facts: DataFrame) -> DataFrame:
    """``date``, ``total``: rows per business date; a NULL date is one group."""
    return daily_facts.groupBy("date").agg(F.count(F.lit(1)).alias("total"))


COUNT_PER_DATE_SQL = "SELECT date, count(*) AS total FROM daily_facts GROUP BY date"


def count_facts_per_date(spark: SparkSession, warehouse: str) -> DataFrame:
    return count_per_date(facts(spark, warehouse))


def minimum_per_date(daily_facts: DataFrame) -> DataFrame:
    """``date``, ``min_colonne2``: the least measure per date; NaN only if all values are NaN."""
    return daily_facts.groupBy("date").agg(F.min("colonne2").alias("min_colonne2"))


MINIMUM_PER_DATE_SQL = "SELECT date, min(colonne2) AS min_colonne2 FROM daily_facts GROUP BY date"


def minimum_amount_per_date(spark: SparkSession, warehouse: str) -> DataFrame:
    return minimum_per_date(facts(spark, warehouse))


# --- row-level extracts ------------------------------------------------------------------------


def extract_since(daily_facts: DataFrame, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Every row dated on or after ``cutoff``, all columns, repeats kept."""
    return at_least_day(daily_facts, "date", cutoff)


EXTRACT_SINCE_SQL = "SELECT * FROM daily_facts WHERE date >= DATE '2024-01-01'"


def daily_extract(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every fact row dated on or after 2024-01-01."""
    return extract_since(facts(spark, warehouse))


SMALL_AMOUNTS_SQL = "SELECT * FROM daily_facts WHERE colonne2 <= 20"


def small_amounts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fact rows whose measure is at most 20, refunds included."""
    return at_most(facts(spark, warehouse), "colonne2", SMALL_AMOUNT)


COMMENT_CODE_DATE_SQL = "SELECT colonne3, colonne1, date FROM daily_facts"


def comment_code_date(spark: SparkSession, warehouse: str) -> DataFrame:
    """The columns ``colonne3``, ``colonne1``, ``date`` in that order."""
    return select_columns(facts(spark, warehouse), "colonne3", "colonne1", "date")


# --- scalar functions per row ------------------------------------------------------------------


def amount_magnitude(daily_facts: DataFrame) -> DataFrame:
    return daily_facts.select("row_id", "colonne2", absolute(F.col("colonne2")).alias("magnitude"))


AMOUNT_MAGNITUDE_SQL = "SELECT row_id, colonne2, abs(colonne2) AS magnitude FROM daily_facts"


def amount_magnitudes(spark: SparkSession, warehouse: str) -> DataFrame:
    """``row_id``, ``colonne2`` and its absolute value."""
    return amount_magnitude(facts(spark, warehouse))


ROW_ID_TEXT_SQL = "SELECT row_id, CAST(row_id AS VARCHAR) AS id_str FROM daily_facts"


def row_id_text(spark: SparkSession, warehouse: str) -> DataFrame:
    """``row_id`` and the same id as decimal text."""
    return facts(spark, warehouse).select("row_id", to_text(F.col("row_id")).alias("id_str"))


def random_draws(daily_facts: DataFrame, seed: int | None = None) -> DataFrame:
    return daily_facts.select("row_id", uniform_random(seed).alias("r"))


def random_draw_per_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    """``row_id`` and an independent uniform draw ``r`` in [0, 1) per row."""
    return random_draws(facts(spark, warehouse))


def scalar_report(daily_facts: DataFrame, midpoint: float = 50.0, seed: int | None = None) -> DataFrame:
    """``row_id``, ``id_str``, ``random_val`` and ``abs_diff = |colonne2 - midpoint|``."""
    return daily_facts.select(
        "row_id",
        to_text(F.col("row_id")).alias("id_str"),
        uniform_random(seed).alias("random_val"),
        absolute(F.col("colonne2") - F.lit(midpoint)).alias("abs_diff"),
    )


def facts_scalar_report(spark: SparkSession, warehouse: str) -> DataFrame:
    return scalar_report(facts(spark, warehouse))


def sample_facts(spark: SparkSession, warehouse: str, seed: int | None = None) -> DataFrame:
    """About one percent of the fact rows, each kept independently."""
    return bernoulli_sample(facts(spark, warehouse), SAMPLE_FRACTION, seed)


# --- load freshness ----------------------------------------------------------------------------

# A record loaded more than this many days after its business date counts as late.
LATE_AFTER_DAYS = 1


def late_arrivals(daily_facts: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per business date: ``n_rows``, ``n_late`` (loaded more than ``late_after_days`` days
    after the date) and ``max_delay_days``, in date order with the NULL date last.

    A date's report is final only once its late rows have arrived; this shows how much of
    each date came late and how late. Repeated deliveries count every time.
    """
    delay = F.datediff(F.to_date(F.col("loaded_at")), F.col("date")).cast("bigint")
    return (
        daily_facts.select("date", delay.alias("delay"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("delay") > late_after_days, 1)).alias("n_late"),
            F.max("delay").alias("max_delay_days"),
        )
        .orderBy(F.col("date").asc_nulls_last())
    )


LATE_ARRIVALS_SQL = """
SELECT date, count(*) AS n_rows,
       count(*) FILTER (WHERE date_diff('day', date, CAST(loaded_at AS DATE)) > 1) AS n_late,
       max(date_diff('day', date, CAST(loaded_at AS DATE))) AS max_delay_days
FROM daily_facts GROUP BY date ORDER BY date NULLS LAST
"""


def late_arrivals_per_date(spark: SparkSession, warehouse: str) -> DataFrame:
    return late_arrivals(facts(spark, warehouse))


def latest_deliveries(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per ``row_id``: repeated deliveries of a record are copies, and one of them stays."""
    return facts(spark, warehouse).dropDuplicates(["row_id"])


LATEST_DELIVERIES_SQL = "SELECT DISTINCT ON (row_id) * FROM daily_facts"


def normalised_code_report(spark: SparkSession, warehouse: str, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """The per-code report since ``cutoff`` with all spellings of a code counted as one.

    Rows are added up by stored spelling first, so only the distinct spellings are folded.
    """
    kept = at_least_day(facts(spark, warehouse), "date", cutoff)
    stored = value_partials(kept, ["colonne1"], "colonne2")
    summary = finish_value_partials(stored.withColumn("colonne1", folded("colonne1")), ["colonne1"])
    return summary.select(
        "colonne1", F.col("n_rows").alias("total"), F.col("mean_value").alias("moyenne")
    ).orderBy(F.col("total").desc())


# --- words of the comments ----------------------------------------------------------------------


def comment_words(daily_facts: DataFrame) -> DataFrame:
    """``word, records, refunds, refund_share``: how many records have a word in their comment, and
    how many of them are refunds.

    Each ``row_id`` counts once, and so does a word within a comment. Letter case and Unicode form
    don't matter; accents do. A word is a run of letters, marks and digits. Records without an
    amount are left out.
    """
    amount = F.col("colonne2")
    known = daily_facts.where(amount.isNotNull() & ~F.isnan(amount) & F.col("colonne3").isNotNull())
    records = known.select("row_id", (amount < 0).alias("refund"), "colonne3").dropDuplicates(["row_id"])
    # Many records have the same comment, so each text is taken apart once.
    texts = records.groupBy("colonne3").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("refund"), 1)).alias("refunds")
    )
    words = F.array_distinct(F.regexp_extract_all(folded("colonne3"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))
    counted = texts.select(F.explode(words).alias("word"), "records", "refunds").groupBy("word")
    totals = counted.agg(F.sum("records").alias("records"), F.sum("refunds").alias("refunds"))
    return totals.withColumn("refund_share", F.col("refunds") / F.col("records"))


def refund_comment_words(spark: SparkSession, warehouse: str) -> DataFrame:
    """The words of all comments, and which of them go with refunds."""
    return comment_words(facts(spark, warehouse))


# --- refunds and the payments they pay back -----------------------------------------------------


def settled_refunds(daily_facts: DataFrame) -> DataFrame:
    """Each refund with the payment it pays back: ``refund_id, payment_id, colonne1, amount,
    refund_date, payment_date``.

    A refund takes the earliest payment of the same code and size that is not later than itself and
    that no earlier refund took. Without one, ``payment_id`` and ``payment_date`` are NULL. Each
    ``row_id`` counts once; rows without a date or an amount are left out.
    """
    amount = F.col("colonne2")
    known = daily_facts.where(F.col("date").isNotNull() & (amount != 0) & ~F.isnan(amount))
    records = known.select("row_id", "date", "colonne1", F.abs(amount).alias("size"), (amount < 0).alias("refund"))
    found = settle_in_order(records.dropDuplicates(["row_id"]), ["colonne1", "size"], "date", "row_id", "refund")
    return found.selectExpr(
        "claim.row_id AS refund_id", "offer.row_id AS payment_id", "colonne1", "-size AS amount",
        "claim.date AS refund_date", "offer.date AS payment_date",
    )


def refunds_matched_to_payments(spark: SparkSession, warehouse: str) -> DataFrame:
    """All refunds, and which of them no payment accounts for."""
    return settled_refunds(facts(spark, warehouse))
