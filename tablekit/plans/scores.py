"""Jobs over the user dimension ``users`` and the score events ``scores``.

``users`` holds ``id`` (unique), ``name`` and ``created_at``; ``scores`` holds ``user_id``,
``score`` (multiples of 10 from 0 to 1000, -1 for a void score) and ``scored_at``. Score
rows may repeat, may have a NULL or unknown ``user_id``, and one user may hold a large share
of them; -1 is counted as a value everywhere, as stored.

Per-user statistics aggregate ``scores`` before joining ``users``: partial aggregation
shrinks the hot user to one row per task before the shuffle, and the join then pairs two
tables of at most one row per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions import (
    checked_multiply,
    checked_sum,
    checked_subtract,
    is_even,
    nonnegative_mod,
    prefixed,
    query_start_time,
)
from tablekit.operators import alias_column, at_least_day, derive_columns, last_earlier, left_join, sort_by, top_k
from tablekit.session import staged
from tablekit.sources import warehouse_table

# Midpoint that score distances are measured from.
SCORE_MIDPOINT = 500
# Divisor of the distance buckets.
DISTANCE_BUCKETS = 7
# Number of user-id buckets in the bucket statistics.
USER_BUCKETS = 5
# Size of the leaderboard.
LEADERBOARD_SIZE = 100
# First day of the recent-score extract.
RECENT_DAY = "2024-07-01"
# Rows kept by the preview.
PREVIEW_ROWS = 5


def users(spark: SparkSession, warehouse: str) -> DataFrame:
    return warehouse_table(spark, warehouse, "users")


# Every user row, as stored: what a copy or a fetch to the client must give back.
ALL_USERS_SQL = "SELECT * FROM users"


def scores(spark: SparkSession, warehouse: str) -> DataFrame:
    return warehouse_table(spark, warehouse, "scores")


# --- per-user aggregates -------------------------------------------------------------------


TOTAL_PER_USER_SQL = "SELECT user_id, sum(score) AS total_score FROM scores GROUP BY user_id"


def total_score_per_user(spark: SparkSession, warehouse: str) -> DataFrame:
    """``user_id``, ``total_score``: exact 64-bit sum per user id, NULL id one group."""
    return scores(spark, warehouse).groupBy("user_id").agg(checked_sum(F.col("score")).alias("total_score"))


MEAN_PER_USER_SQL = "SELECT user_id, avg(score) AS mean_score FROM scores GROUP BY user_id"


def mean_score_per_user(spark: SparkSession, warehouse: str) -> DataFrame:
    """``user_id``, ``mean_score`` per user id, NULL id one group."""
    return scores(spark, warehouse).groupBy("user_id").agg(F.avg("score").alias("mean_score"))


MAX_PER_USER_SQL = "SELECT user_id, max(score) AS max_score FROM scores GROUP BY user_id"


def max_score_per_user(spark: SparkSession, warehouse: str) -> DataFrame:
    """``user_id``, ``max_score`` per user id, NULL id one group."""
    return scores(spark, warehouse).groupBy("user_id").agg(F.max("score").alias("max_score"))


def bucket_stats(score_rows: DataFrame, buckets: int = USER_BUCKETS) -> DataFrame:
    """Count, sum, mean, min and max of ``score`` per ``user_id mod buckets``.

    The bucket is a non-negative remainder; a NULL user id is a bucket of its own, listed
    last.
    """
    category = nonnegative_mod(F.col("user_id"), buckets).cast("bigint").alias("category")
    return (
        score_rows.select(category, "score")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("count"),
            checked_sum(F.col("score")).alias("sum_value"),
            F.avg("score").alias("avg_value"),
            F.min("score").alias("min_value"),
            F.max("score").alias("max_value"),
        )
        .orderBy(F.col("category").asc_nulls_last())
    )


BUCKET_STATS_SQL = """
SELECT ((user_id % 5) + 5) % 5 AS category, count(*) AS count, sum(score)::BIGINT AS sum_value,
       avg(score) AS avg_value, min(score) AS min_value, max(score) AS max_value
FROM scores GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def score_bucket_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    return bucket_stats(scores(spark, warehouse))


def user_summary(user_rows: DataFrame, score_rows: DataFrame) -> DataFrame:
    """One row per user: ``id``, ``name``, ``n_scores`` (0 without scores), ``total_score``,
    ``mean_score``, ``max_score`` over the user's non-NULL scores."""
    per_user = (
        score_rows.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_scores"),
            checked_sum(F.col("score")).alias("total_score"),
            F.avg("score").alias("mean_score"),
            F.max("score").alias("max_score"),
        )
    )
    joined = left_join(user_rows.select("id", "name"), per_user, "id", "user_id")
    return joined.select(
        "id",
        "name",
        F.coalesce(F.col("n_scores"), F.lit(0).cast("bigint")).alias("n_scores"),
        "total_score",
        "mean_score",
        "max_score",
    )


USER_SUMMARY_SQL = """
SELECT u.id, u.name, count(s.user_id) AS n_scores, sum(s.score) AS total_score,
       avg(s.score) AS mean_score, max(s.score) AS max_score
FROM users u LEFT JOIN scores s ON u.id = s.user_id GROUP BY u.id, u.name
"""


def summarise_users(spark: SparkSession, warehouse: str) -> DataFrame:
    return user_summary(users(spark, warehouse), scores(spark, warehouse))


def leaderboard(spark: SparkSession, warehouse: str) -> DataFrame:
    """The hundred highest score events, highest first, NULL scores last."""
    return top_k(scores(spark, warehouse), "score", LEADERBOARD_SIZE, descending=True)


# --- column derivations --------------------------------------------------------------------


def doubled_with_bonus(score_rows: DataFrame) -> DataFrame:
    """``score`` becomes ``score * 2``; then ``bonus`` is ten times the new score."""
    return derive_columns(
        score_rows,
        [
            ("score", lambda df: checked_multiply(F.col("score"), 2)),
            ("bonus", lambda df: checked_multiply(F.col("score"), 10)),
        ],
    )


DOUBLED_WITH_BONUS_SQL = "SELECT user_id, score * 2 AS score, scored_at, score * 20 AS bonus FROM scores"


def double_scores_with_bonus(spark: SparkSession, warehouse: str) -> DataFrame:
    return doubled_with_bonus(scores(spark, warehouse))


USER_ID_ALIAS_SQL = "SELECT id, name, created_at, id AS user_id FROM users"


def users_with_user_id(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every user column plus ``user_id``, a copy of ``id``."""
    return alias_column(users(spark, warehouse), "id", "user_id")


RECENT_SCORES_SQL = "SELECT * FROM scores WHERE scored_at >= TIMESTAMP '2024-07-01 00:00:00'"


def recent_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score events at or after midnight starting 2024-07-01, zone-less time."""
    return at_least_day(scores(spark, warehouse), "scored_at", RECENT_DAY)


USER_PARITY_SQL = "SELECT id, id % 2 = 0 AS is_even FROM users"


def user_id_parity(spark: SparkSession, warehouse: str) -> DataFrame:
    return users(spark, warehouse).select("id", is_even(F.col("id")).alias("is_even"))


SQUARED_SCALED_SQL = (
    "SELECT user_id, scored_at, score, score * score AS squared, score * 10 AS scaled FROM scores"
)


def squared_and_scaled_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    s = F.col("score")
    return scores(spark, warehouse).select(
        "user_id",
        "scored_at",
        "score",
        checked_multiply(s, s).alias("squared"),
        checked_multiply(s, 10).alias("scaled"),
    )


DISTANCE_SQL = "SELECT user_id, scored_at, score, score - 500 AS diff FROM scores"


def score_distance(spark: SparkSession, warehouse: str) -> DataFrame:
    """``diff = score - 500``, negative below the midpoint."""
    return scores(spark, warehouse).select(
        "user_id", "scored_at", "score", checked_subtract(F.col("score"), SCORE_MIDPOINT).alias("diff")
    )


DISTANCE_BUCKET_SQL = (
    "SELECT user_id, scored_at, score, (((score - 500) % 7) + 7) % 7 AS bucket FROM scores"
)


def score_distance_bucket(spark: SparkSession, warehouse: str) -> DataFrame:
    """``bucket = (score - 500) mod 7``, always from 0 to 6."""
    diff = checked_subtract(F.col("score"), SCORE_MIDPOINT)
    return scores(spark, warehouse).select(
        "user_id", "scored_at", "score", nonnegative_mod(diff, DISTANCE_BUCKETS).cast("bigint").alias("bucket")
    )


USER_LABELS_SQL = "SELECT id, 'user_' || CAST(id AS VARCHAR) AS label, 'name:' || name AS tag FROM users"


def user_labels(spark: SparkSession, warehouse: str) -> DataFrame:
    """``label = 'user_' || id`` and ``tag = 'name:' || name``; NULL name gives NULL tag."""
    return users(spark, warehouse).select(
        "id", prefixed("user_", F.col("id")).alias("label"), prefixed("name:", F.col("name")).alias("tag")
    )


def stamped_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """``user_id``, ``scored_at`` and ``stamped``, the query's start instant on every row."""
    return scores(spark, warehouse).select("user_id", "scored_at", query_start_time().alias("stamped"))


# --- joins, sorts, limits ------------------------------------------------------------------


def users_with_score_events(user_rows: DataFrame, score_rows: DataFrame) -> DataFrame:
    """Each user paired with each of their score rows, or once with NULLs if they have none."""
    return left_join(
        user_rows.select("id", "name", "created_at"),
        score_rows.select("user_id", "score", "scored_at"),
        "id",
        "user_id",
        split_unmatched=True,
    )


USERS_WITH_SCORE_EVENTS_SQL = """
SELECT u.id, u.name, u.created_at, s.score, s.scored_at
FROM users u LEFT JOIN scores s ON u.id = s.user_id
"""


def attach_score_events(spark: SparkSession, warehouse: str) -> DataFrame:
    return users_with_score_events(users(spark, warehouse), scores(spark, warehouse))


USERS_WITH_SCORES_SQL = "SELECT u.id, u.name, s.score FROM users u LEFT JOIN scores s ON u.id = s.user_id"


def attach_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """``id``, ``name``, ``score``: users left-joined to their score rows."""
    joined = users_with_score_events(users(spark, warehouse), scores(spark, warehouse))
    return joined.select("id", "name", "score")


def preview_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Any five score rows."""
    return scores(spark, warehouse).limit(PREVIEW_ROWS)


USERS_BY_CREATION_SQL = "SELECT * FROM users ORDER BY created_at NULLS LAST"


def users_by_creation(spark: SparkSession, warehouse: str) -> DataFrame:
    """All users, earliest ``created_at`` first, NULLs last."""
    return sort_by(users(spark, warehouse), "created_at", tiebreak=("id",))


SCORES_BY_VALUE_SQL = "SELECT * FROM scores ORDER BY score DESC NULLS LAST"


def scores_by_value(spark: SparkSession, warehouse: str) -> DataFrame:
    """All score rows, highest score first, NULLs last."""
    return sort_by(scores(spark, warehouse), "score", descending=True, tiebreak=("scored_at", "user_id"))


SCORES_WITH_NAMES_SQL = """
SELECT s.user_id, s.score, s.scored_at, u.name FROM scores s LEFT JOIN users u ON s.user_id = u.id
"""


# Number of users in the ranking by total score.
TOP_USERS = 10


def top_users(user_rows: DataFrame, score_rows: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """The ``k`` users with the highest total score: ``id``, ``name``, ``total_score``.

    Scores are summed per user before the join, so the hot user costs one row per task; the
    join then pairs at most one row per user, and sort plus limit keeps only ``k`` rows per
    task. Users without a non-NULL score are not ranked; ties go to the smaller id.
    """
    totals = (
        score_rows.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(checked_sum(F.col("score")).alias("total_score"))
        .where(F.col("total_score").isNotNull())
    )
    ranked = user_rows.select("id", "name").join(totals, F.col("id") == F.col("user_id"), "inner")
    return ranked.select("id", "name", "total_score").orderBy(F.col("total_score").desc(), F.col("id")).limit(k)


TOP_USERS_SQL = """
SELECT u.id, u.name, t.total_score
FROM users u JOIN (SELECT user_id, sum(score) AS total_score FROM scores
                   WHERE user_id IS NOT NULL GROUP BY user_id) t ON u.id = t.user_id
WHERE t.total_score IS NOT NULL ORDER BY t.total_score DESC, u.id LIMIT 10
"""


def top_users_by_total_score(spark: SparkSession, warehouse: str) -> DataFrame:
    return top_users(users(spark, warehouse), scores(spark, warehouse))


# --- activity of users by the month they joined -----------------------------------------------------


def _month_number(time: str) -> Column:
    return (F.year(time) * 12 + F.month(time) - 1).cast("bigint")


def cohort_activity(user_rows: DataFrame, score_rows: DataFrame) -> DataFrame:
    """``cohort_month, months_after, cohort_users, active_users, share``: of the users who joined in
    a month, how many have a score event in that month and in each later one.

    The months in which a user has events become bits of a number, so a user with very many events
    is one row per 64 months before anything is joined, and each active month counts once.
    """
    # Bit and number of a month, counted from year 0.
    months = score_rows.where("user_id is not null").select("user_id", _month_number("scored_at").alias("month"))
    bits = F.expr("bit_or(shiftleft(1L, cast(month % 64 as int)))")
    active = months.groupBy("user_id", F.expr("month div 64").alias("block")).agg(bits.alias("bits"))
    joined = user_rows.where("created_at is not null").select("id", _month_number("created_at").alias("joined"))
    sizes = joined.groupBy("joined").agg(F.count(F.lit(1)).alias("cohort_users"))
    # Users of one cohort with the same months are added up before the months are listed.
    alike = joined.join(active, joined["id"] == active["user_id"]).groupBy("joined", "block", "bits")
    listed = alike.agg(F.count(F.lit(1)).alias("users")).select(
        "joined", "users", F.expr("explode(filter(sequence(0, 63), i -> getbit(bits, i) = 1))").alias("bit"), "block"
    )
    later = listed.select("joined", (F.col("block") * 64 + F.col("bit") - F.col("joined")).alias("after"), "users")
    counted = later.where("after >= 0").groupBy("joined", "after").agg(F.sum("users").alias("active_users"))
    return counted.join(sizes, "joined").select(
        F.expr("make_date(cast(joined div 12 as int), cast(joined % 12 + 1 as int), 1)").alias("cohort_month"),
        F.col("after").cast("int").alias("months_after"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("share"),
    )


COHORT_ACTIVITY_SQL = """
WITH joined AS (SELECT id, date_trunc('month', created_at) AS cohort FROM users WHERE created_at IS NOT NULL),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM joined GROUP BY cohort),
active AS (SELECT DISTINCT user_id, date_trunc('month', scored_at) AS month FROM scores)
SELECT CAST(cohort AS DATE) AS cohort_month, date_diff('month', cohort, month) AS months_after,
       any_value(cohort_users) AS cohort_users, count(*) AS active_users, count(*) / any_value(cohort_users) AS share
FROM joined JOIN active ON id = user_id JOIN sizes USING (cohort)
WHERE month >= cohort GROUP BY cohort, month
"""


def user_cohort_activity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Activity of all users by the month they joined."""
    return cohort_activity(users(spark, warehouse), scores(spark, warehouse))


# --- which score a user had at any moment -------------------------------------------------------------


def score_history(score_rows: DataFrame) -> DataFrame:
    """``user_id, score, valid_from, valid_to``: one row per period in which a user's score is unchanged.

    A score holds from its time until the user's next different score; the last period has no end.
    Of several scores at one moment the highest counts, and rows without a user or a score are left
    out. Periods are linked through :func:`tablekit.operators.last_earlier`, so a user with very many
    events is spread over tasks.
    """
    given = score_rows.where("user_id is not null and score is not null")
    given = given.groupBy("user_id", "scored_at").agg(F.max("score").alias("score"))
    before = last_earlier(given, given, "user_id", "scored_at", ["score"])
    changes = before.where("earlier is null or earlier.score <> score").select("user_id", "scored_at", "score")
    changes = staged(changes, "score-changes")
    ends = last_earlier(changes, changes, "user_id", "scored_at", ["score"]).where("earlier is not null")
    ends = ends.select("user_id", F.col("earlier.scored_at").alias("valid_from"), F.col("scored_at").alias("valid_to"))
    periods = changes.withColumnRenamed("scored_at", "valid_from").join(ends, ["user_id", "valid_from"], "left")
    return periods.select("user_id", "score", "valid_from", "valid_to")


SCORE_HISTORY_SQL = """
WITH given AS (
    SELECT user_id, scored_at, max(score) AS score FROM scores
    WHERE user_id IS NOT NULL AND score IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM given QUALIFY score IS DISTINCT FROM lag(score) OVER (PARTITION BY user_id ORDER BY scored_at)
)
SELECT user_id, score, scored_at AS valid_from, lead(scored_at) OVER (PARTITION BY user_id ORDER BY scored_at) AS valid_to
FROM changes
"""


def user_score_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """The score history of all users."""
    return score_history(scores(spark, warehouse))
