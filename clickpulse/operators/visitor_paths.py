"""How users come back, and which ways sessions take through the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import clock, text
from clickpulse.plans.normalize import page_hits


def retention_cohorts(norm: DataFrame) -> DataFrame:
    """For each day with new users, how many of them are active on that day and each later one.

    A user is new on the first day with an active event of session number 1; users without one are left out.
    A user's days are gathered as a set within each task, so only one small row for each task and user moves.
    """
    day = clock.day_number(F.col("local_us"))
    users = norm.where(F.col("has_params") & F.col("active_user").isNotNull()).groupBy("active_user").agg(
        F.min(F.when(F.col("ga_session_number") == 1, day)).alias("cohort"), F.collect_set(day).alias("days")
    )
    visits = users.select("cohort", F.explode("days").alias("day")).where(F.col("day") >= F.col("cohort"))
    counts = visits.groupBy("cohort", (F.col("day") - F.col("cohort")).alias("day_offset")).agg(F.count("*").alias("users"))
    cohort_users = F.max(F.when(F.col("day_offset") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    cohort_day = F.date_format(F.date_from_unix_date("cohort"), "yyyyMMdd")
    return counts.select(cohort_day.alias("cohort_day"), "day_offset", cohort_users.alias("cohort_users"), "users")


def entry_exit_pages(norm: DataFrame) -> DataFrame:
    """For each page the sessions that enter on it, leave from it, and enter on it and engage.

    A session enters on the page of its earliest page view and leaves from that of its latest; of several at
    one moment the page that sorts first counts. Both are minima, so sessions merge within each task.
    """
    pages = F.filter(F.transform("page_locations", text.page_of), lambda page: page.isNotNull())
    page = F.when(F.col("event_name") == "page_view", F.array_min(pages))
    rows = norm.where(F.col("has_params") & F.col("session_key").isNotNull()).select("session_key", "local_us", "engaged", page.alias("page"))
    seen = F.col("page").isNotNull()
    sessions = rows.groupBy("session_key").agg(
        F.min(F.when(seen, F.struct("local_us", "page"))).alias("entry"),
        F.min(F.when(seen, F.struct(-F.col("local_us"), "page"))).alias("exit"),
        F.max("engaged").alias("engaged"),
    )
    end = lambda name, entrance, exit, engaged: F.struct(
        F.col(f"{name}.page").alias("page"), F.lit(entrance).alias("entrance"), F.lit(exit).alias("exit"), engaged.cast("int").alias("engaged"))
    ends = F.inline(F.array(end("entry", 1, 0, F.col("engaged")), end("exit", 0, 1, F.lit(False))))
    return sessions.where("entry is not null").select(ends).groupBy("page").agg(
        F.sum("entrance").alias("entrances"), F.sum("exit").alias("exits"), F.sum("engaged").alias("engaged_entrances")
    )


def rolling_active_users(norm: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For each day with rows, the distinct active users of the last 1, 7 and 28 days, as ``AU_<days>``.

    An active day makes its user count from then on until the span has passed or the user's next active day
    takes over. So each active day adds a few ups and downs instead of a row for every day it reaches.
    """
    rows = norm.where("has_params").groupBy("active_user").agg(F.array_sort(F.collect_set(clock.day_number(F.col("local_us")))).alias("days"))
    following = F.slice("days", 2, F.greatest(F.size("days") - 1, F.lit(1)))
    stays = rows.select("active_user", F.inline(F.arrays_zip(F.col("days").alias("day"), following.alias("next"))))
    names = [f"AU_{span}" for span in spans]
    one = F.when(F.col("active_user").isNotNull(), 1).otherwise(0)

    def change(day, changed, by, has_rows):
        counts = [(by if name in changed else F.lit(0)).cast("long").alias(name) for name in names]
        return F.struct(day.alias("day"), *counts, F.lit(has_rows).alias("has_rows"))

    ends = [change(F.least(F.col("day") + span, "next"), [name], -one, False) for span, name in zip(spans, names)]
    changes = stays.select(F.inline(F.array(change(F.col("day"), names, one, True), *ends)))
    per_day = changes.groupBy("day").agg(*[F.sum(name).alias(name) for name in names], F.max("has_rows").alias("has_rows"))
    # One row for each calendar day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.select("day", *[F.sum(name).over(so_far).alias(name) for name in names], "has_rows")
    return running.where("has_rows").select(F.date_format(F.date_from_unix_date("day"), "yyyyMMdd").alias("day"), *names)


def conversion_funnel(norm: DataFrame, steps: tuple[str, ...]) -> DataFrame:
    """For each traffic medium, the sessions that reach each of the steps, which are event names in order.

    A step is reached at its earliest event from the moment on at which the step before was reached. A session
    belongs to the medium of the event that reached the first step. Of each session only the distinct moments of
    the steps are gathered.
    """
    at = F.col("local_us")
    rows = norm.where(F.col("has_params") & F.col("session_key").isNotNull() & F.col("event_name").isin(*steps))
    named = lambda step, value: F.when(F.col("event_name") == step, value)
    sessions = rows.groupBy("session_key").agg(
        F.min(named(steps[0], F.struct(at.alias("reached"), F.col("medium").isNull().alias("none"), "medium"))).alias("first"),
        *[F.collect_set(named(step, at)).alias(f"times_{n}") for n, step in enumerate(steps[1:], 2)],
    ).where("first is not null").select("*", F.col("first.medium").alias("medium"), F.col("first.reached").alias("reached_1"))
    for n in range(2, len(steps) + 1):
        before = F.col(f"reached_{n - 1}")
        sessions = sessions.withColumn(f"reached_{n}", F.array_min(F.filter(f"times_{n}", lambda time: time >= before)))
    counts = sessions.groupBy("medium").agg(*[F.count(f"reached_{n}").alias(f"sessions_{n}") for n in range(1, len(steps) + 1)])
    levels = [F.struct(F.lit(n).alias("step"), F.lit(step).alias("event_name"), F.col(f"sessions_{n}").alias("sessions")) for n, step in enumerate(steps, 1)]
    return counts.select("medium", F.inline(F.array(*levels)))


def page_moves(norm: DataFrame) -> DataFrame:
    """For each pair of pages, how often sessions move from one to the other, and how many sessions do.

    Page views are taken in order of time and then of page; reloads of a page are no moves.
    """
    views = page_hits(norm.where(F.col("has_params") & F.col("session_key").isNotNull() & (F.col("event_name") == "page_view")))
    in_order = Window.partitionBy("session_key").orderBy("local_us", "page")
    stays = views.select("session_key", "local_us", "page").distinct().withColumn("next_page", F.lead("page").over(in_order))
    moves = stays.where(F.col("page") != F.col("next_page")).groupBy("page", "next_page", "session_key").count()
    return moves.groupBy("page", "next_page").agg(F.sum("count").alias("moves"), F.count("*").alias("sessions"))
