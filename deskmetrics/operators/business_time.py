"""Calendars, service-level schedules and working time in local hours.

Turnaround is counted on the local calendar of each ticket's service level:
UTC times are converted to the profile's zone, every local day from creation
to closure is generated (no range join against a calendar table), the day's
working window is attached by a small equi-join, and minutes are summed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.config import CALENDAR_END, CALENDAR_START, DEFAULT, MINUTES_PER_DAY, DeskConfig
from deskmetrics.functions.columns import time_of_day_minutes
from deskmetrics.operators.scope import recent_rows


def iso_weekday(d: Column) -> Column:
    """Weekday with Monday = 1 through Sunday = 7."""
    return F.weekday(d) + 1


def calendar_from_bounds(bounds: DataFrame) -> DataFrame:
    """``(day_index, date, weekday)`` for each row ``(start, end)`` of ``bounds``; start after end gives none.

    The days come from a generator over the bounds row, so no driver round trip
    and no recursion are needed.
    """
    days = F.when(F.col("start") <= F.col("end"), F.sequence(F.col("start"), F.col("end"))).otherwise(
        F.array().cast("array<date>")
    )
    return bounds.select(F.posexplode(days).alias("day_index", "date")).select(
        F.col("day_index").cast("int").alias("day_index"),
        "date",
        iso_weekday(F.col("date")).cast("int").alias("weekday"),
    )


def calendar_series(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; day index from 0, Monday = 1."""
    n = (end - start).days + 1
    if n <= 0:
        return spark.createDataFrame([], "day_index INT, date DATE, weekday INT")
    days = spark.range(n).select(
        F.col("id").cast("int").alias("day_index"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"),
    )
    return days.withColumn("weekday", iso_weekday(F.col("date")).cast("int"))


def ticket_date_range(tickets: DataFrame) -> DataFrame:
    """One row: earliest and latest date of the non-null creation and closure times."""
    dates = F.array_compact(F.array(F.to_date("created_at"), F.to_date("closed_at")))
    return tickets.select(F.explode(dates).alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))


def covering_calendar(tickets: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The default calendar widened, if needed, so every ticket date has its day."""
    bounds = ticket_date_range(tickets).select(
        F.least(F.lit(start), F.coalesce("lo", F.lit(start))).alias("start"),
        F.greatest(F.lit(end), F.coalesce("hi", F.lit(end))).alias("end"),
    )
    return calendar_from_bounds(bounds)


def calendar_coverage(tickets: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row: ticket dates outside ``start``..``end`` (count, earliest, latest)."""
    d = F.explode(F.array_compact(F.array(F.to_date("created_at"), F.to_date("closed_at")))).alias("d")
    outside = tickets.select(d).where((F.col("d") < F.lit(start)) | (F.col("d") > F.lit(end)))
    return outside.agg(
        F.count(F.lit(1)).alias("n_outside"), F.min("d").alias("earliest"), F.max("d").alias("latest")
    )


def sla_profiles(slas: DataFrame, sla_levels: DataFrame, time_profiles: DataFrame, time_zones: DataFrame) -> DataFrame:
    """``(sla_id, priority, profile_object_id, zone_name, iana_id)`` per matching service level."""
    levels = sla_levels.select(F.col("object_id").alias("sla_object_id"), "priority", "time_profile_id")
    profiles = time_profiles.select(
        F.col("id").alias("time_profile_id"), F.col("object_id").alias("profile_object_id"), "time_zone"
    )
    zones = time_zones.select(F.col("value").alias("time_zone"), "zone_name", "iana_id")
    return (
        slas.select(F.col("id").alias("sla_id"), F.col("object_id").alias("sla_object_id"))
        .join(levels, "sla_object_id")
        .join(profiles, "time_profile_id")
        .join(zones, "time_zone")
        .select("sla_id", "priority", "profile_object_id", "zone_name", "iana_id")
    )


def checked_zone(iana_id: Column, zone_name: Column) -> Column:
    """The IANA zone id; fails the job for a matched zone that has none."""
    return F.when(
        iana_id.isNull(),
        F.raise_error(F.concat(F.lit("no IANA zone id for time zone "), F.coalesce(zone_name, F.lit("?")))),
    ).otherwise(iana_id)


def to_local(ts: Column, zone: Column) -> Column:
    """A UTC wall-clock time shown as wall-clock time in ``zone``, daylight saving applied."""
    return F.convert_timezone(F.lit("UTC"), zone, ts)


def local_ticket_times(
    tickets: DataFrame,
    profiles: DataFrame,
    config: DeskConfig = DEFAULT,
    end_col: str = "closed_at",
) -> DataFrame:
    """``(id, profile_object_id, start_local, end_local)`` for recent tickets with an SLA and an end time.

    Several service levels for one SLA and priority give several rows; tickets
    without a level drop out.
    """
    scoped = recent_rows(tickets, "created_at", config).where(
        F.col("sla_id").isNotNull() & F.col(end_col).isNotNull()
    )
    zone = checked_zone(F.col("iana_id"), F.col("zone_name"))
    local = F.struct(to_local(F.col("created_at"), zone).alias("start_local"), to_local(F.col("_end"), zone).alias("end_local"))
    # The converted times leave through a one-row generator, so the (costly) zone conversion runs
    # once per row however many later expressions and filters read the local times.
    return scoped.select("id", "sla_id", "priority", "created_at", F.col(end_col).alias("_end")).join(
        profiles, ["sla_id", "priority"]
    ).select("id", "profile_object_id", F.inline(F.array(local)))


def ticket_days(
    local_times: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per local day from the start date to the end date, both included, within the calendar.

    Reversed dates give no rows. Days are generated per ticket, which is the
    range join against the calendar without its nested loop.
    """
    lo = F.greatest(F.to_date("start_local"), F.lit(start))
    hi = F.least(F.to_date("end_local"), F.lit(end))
    days = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    return local_times.select("*", F.explode(days).alias("date")).withColumn(
        "weekday", iso_weekday(F.col("date")).cast("int")
    )


def _profile_slots(time_profiles: DataFrame, working_slots: DataFrame) -> DataFrame:
    """Slots with both ends set that belong to a known profile (a semi-join: no de-duplication needed)."""
    slots = working_slots.where(F.col("start_min").isNotNull() & F.col("end_min").isNotNull())
    return slots.join(time_profiles.select("object_id"), "object_id", "left_semi")


def working_hours(time_profiles: DataFrame, working_slots: DataFrame, wrap_midnight: bool = True) -> DataFrame:
    """``(profile_object_id, weekday, from_min, until_min)``: earliest start and latest end per weekday.

    Split shifts merge into one window, breaks included. Slots missing an end
    are ignored. With ``wrap_midnight`` (the default) both ends are taken modulo
    a day, so an end of 1440 becomes 0.
    """
    grouped = _profile_slots(time_profiles, working_slots).groupBy(
        F.col("object_id").alias("profile_object_id"), "weekday"
    ).agg(F.min("start_min").alias("from_min"), F.max("end_min").alias("until_min"))
    if wrap_midnight:
        grouped = grouped.select(
            "profile_object_id",
            "weekday",
            F.pmod("from_min", F.lit(MINUTES_PER_DAY)).alias("from_min"),
            F.pmod("until_min", F.lit(MINUTES_PER_DAY)).alias("until_min"),
        )
    return grouped


def scheduled_days(days: DataFrame, hours: DataFrame) -> DataFrame:
    """Ticket days with the working window of their profile and weekday; days off keep nulls."""
    return days.join(hours, ["profile_object_id", "weekday"], "left")


def daily_working_span(scheduled: DataFrame) -> DataFrame:
    """Effective working start and end (minutes, with fraction) and whole minutes per ticket day.

    On the first day the window start moves to the ticket's start, on the last
    day the window end moves to the ticket's end, each tested in the order
    below; other days take the whole window. Minutes are the difference of the
    minute-floored ends, so 08:00:59 to 08:01:00 counts one minute. Days
    without a window give nulls.
    """
    f = F.col("from_min").cast("double")
    u = F.col("until_min").cast("double")
    s = time_of_day_minutes(F.col("start_local"))
    e = time_of_day_minutes(F.col("end_local"))
    first_day = F.col("date") == F.to_date("start_local")
    last_day = F.col("date") == F.to_date("end_local")
    start = F.when(first_day, F.when(f > s, f).when(u < s, u).otherwise(s)).otherwise(f)
    end = F.when(last_day, F.when(u < e, u).when(f > e, f).otherwise(e)).otherwise(u)
    has_window = F.col("from_min").isNotNull() & F.col("until_min").isNotNull()
    minutes = (F.floor(end) - F.floor(start)).cast("int")
    return scheduled.select(
        "*",
        F.when(has_window, start).alias("effective_start_min"),
        F.when(has_window, end).alias("effective_end_min"),
        F.when(has_window, minutes).alias("minutes"),
    )


def hours_decimal(total_minutes: Column) -> Column:
    """Minutes as hours in ``DECIMAL(10,2)``, rounded half up."""
    return (total_minutes.cast("decimal(20,0)") / F.lit(60).cast("decimal(20,0)")).cast("decimal(10,2)")


def weekly_windows(time_profiles: DataFrame, working_slots: DataFrame, wrap_midnight: bool = True) -> DataFrame:
    """One row per profile: arrays ``from_by_day`` and ``until_by_day`` indexed by weekday 1-7
    (null where the weekday has no window), the same windows as :func:`working_hours`
    built in one aggregate."""
    def wrap(c: Column) -> Column:
        return F.pmod(c, F.lit(MINUTES_PER_DAY)) if wrap_midnight else c

    day = F.col("weekday")
    grouped = _profile_slots(time_profiles, working_slots).groupBy(F.col("object_id").alias("profile_object_id")).agg(
        *[F.min(F.when(day == k, F.col("start_min"))).alias(f"_f{k}") for k in range(1, 8)],
        *[F.max(F.when(day == k, F.col("end_min"))).alias(f"_u{k}") for k in range(1, 8)],
    )
    arrays = grouped.select(
        "profile_object_id",
        F.array(*[wrap(F.col(f"_f{k}")) for k in range(1, 8)]).alias("from_by_day"),
        F.array(*[wrap(F.col(f"_u{k}")) for k in range(1, 8)]).alias("until_by_day"),
    )
    # Whole-window minutes and window days per weekday, then running sums over two weeks so
    # that any run of consecutive weekdays is a difference of two entries.
    day_minutes, day_has = [], []
    for k in range(7):
        f, u = F.col("from_by_day")[k], F.col("until_by_day")[k]
        has = f.isNotNull() & u.isNotNull()
        day_minutes.append(F.when(has, u - f).otherwise(F.lit(0)))
        day_has.append(F.when(has, F.lit(1)).otherwise(F.lit(0)))
    min_prefix, day_prefix = [F.lit(0)], [F.lit(0)]
    for i in range(14):
        min_prefix.append(min_prefix[-1] + day_minutes[i % 7])
        day_prefix.append(day_prefix[-1] + day_has[i % 7])
    return arrays.select(
        "*",
        F.array(*min_prefix).alias("minutes_prefix"),
        F.array(*day_prefix).alias("days_prefix"),
    )


def with_holidays(windows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Weekly windows plus each profile's ``holidays``: distinct days with the minutes and window days they take away.

    :func:`working_time` then leaves these days out. A profile has some ten holidays a year, so
    they fit into its row.
    """
    dates = holidays.groupBy(F.col("object_id").alias("profile_object_id")).agg(F.collect_set("holiday_date").alias("_dates"))

    def taken(day: Column) -> Column:
        at = F.weekday(day) + 1
        minutes, worked = (F.try_element_at(p, at + 1) - F.try_element_at(p, at) for p in ("minutes_prefix", "days_prefix"))
        return F.struct(day.alias("day"), minutes.alias("minutes"), worked.alias("days"))

    listed = F.transform(F.coalesce("_dates", F.array().cast("array<date>")), taken)
    return windows.join(dates, "profile_object_id", "left").withColumn("holidays", listed).drop("_dates")


def _day_span(d: str, f: str, u: str) -> tuple[Column, Column]:
    """Minutes worked on the date in column ``d`` with window ``[f, u]`` (0 when no window),
    and 1 if it has a window; uses the staged columns of :func:`working_time`."""
    day, fw, uw = F.col(d), F.col(f).cast("double"), F.col(u).cast("double")
    s, e = F.col("_s"), F.col("_e")
    start = F.when(day == F.col("_d0"), F.when(fw > s, fw).when(uw < s, uw).otherwise(s)).otherwise(fw)
    end = F.when(day == F.col("_d1"), F.when(uw < e, uw).when(fw > e, fw).otherwise(e)).otherwise(uw)
    has = fw.isNotNull() & uw.isNotNull()
    return F.when(has, F.floor(end) - F.floor(start)).otherwise(F.lit(0)), has.cast("int")


def working_time(
    local_times: DataFrame, windows: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Per ticket and profile: working ``minutes`` and ``days`` from local start to local end.

    The same rules as :func:`daily_working_span` summed over the days, without
    generating the days: only the first and last day depend on the ticket's
    times, and every day between contributes its weekday's whole window, so
    those are counted per weekday. A ticket open for years costs one row, not
    one per day. Rows whose dates give no day within the calendar drop out.
    Holidays count as days without a window if ``windows`` lists them (see
    :func:`with_holidays`).

    The steps are separate projections of named columns, which keeps each
    generated expression small.
    """
    listed = ["holidays"] if "holidays" in windows.columns else []
    base = local_times.join(windows, "profile_object_id", "left").select(
        "id", "profile_object_id", "start_local", "end_local", "from_by_day", "until_by_day",
        "minutes_prefix", "days_prefix", *listed,
        F.to_date("start_local").alias("_d0"),
        F.to_date("end_local").alias("_d1"),
        time_of_day_minutes(F.col("start_local")).alias("_s"),
        time_of_day_minutes(F.col("end_local")).alias("_e"),
    )
    bounds = base.select(
        "*",
        F.greatest(F.col("_d0"), F.lit(start)).alias("_lo"),
        F.least(F.col("_d1"), F.lit(end)).alias("_hi"),
    ).where(F.col("_lo") <= F.col("_hi"))

    def window(ends: str, day: str) -> Column:
        end = F.try_element_at(ends, iso_weekday(F.col(day)))
        return F.when(~F.exists("holidays", lambda h: h["day"] == F.col(day)), end) if listed else end

    # Days strictly between the first and the last: whole weeks times the weekly totals, plus
    # the leftover run of weekdays read from the running sums.
    counted = bounds.select(
        "*",
        F.greatest(F.datediff("_hi", "_lo") - 1, F.lit(0)).alias("_n"),
        F.weekday(F.date_add("_lo", 1)).alias("_wd0"),
        window("from_by_day", "_lo").alias("_f_lo"),
        window("until_by_day", "_lo").alias("_u_lo"),
        window("from_by_day", "_hi").alias("_f_hi"),
        window("until_by_day", "_hi").alias("_u_hi"),
    )
    weeks, rest = (F.col("_n") / 7).cast("int"), F.pmod(F.col("_n"), F.lit(7))

    def run_of_days(prefix: str, taken: str) -> Column:
        total = F.try_element_at(prefix, F.lit(8))
        upto = F.try_element_at(prefix, F.col("_wd0") + rest + 1) - F.try_element_at(prefix, F.col("_wd0") + 1)
        run = F.coalesce(weeks * total + upto, F.lit(0))
        if not listed:
            return run
        between = F.filter("holidays", lambda h: (h["day"] > F.col("_lo")) & (h["day"] < F.col("_hi")))
        return run - F.aggregate(F.coalesce(between, F.array()), F.lit(0), lambda total, h: total + h[taken])

    mid_min, mid_days = run_of_days("minutes_prefix", "minutes"), run_of_days("days_prefix", "days")
    lo_min, lo_has = _day_span("_lo", "_f_lo", "_u_lo")
    hi_min, hi_has = _day_span("_hi", "_f_hi", "_u_hi")
    parts = counted.select(
        "id", "profile_object_id", "start_local", "end_local",
        (F.col("_lo") == F.col("_hi")).alias("_same"),
        lo_min.alias("_lo_min"), lo_has.alias("_lo_has"), hi_min.alias("_hi_min"), hi_has.alias("_hi_has"),
        mid_min.alias("_mid_min"), mid_days.alias("_mid_days"),
    )
    minutes = F.when(F.col("_same"), F.col("_lo_min")).otherwise(F.col("_lo_min") + F.col("_hi_min") + F.col("_mid_min"))
    days = F.when(F.col("_same"), F.col("_lo_has")).otherwise(F.col("_lo_has") + F.col("_hi_has") + F.col("_mid_days"))
    return parts.select(
        "id", "profile_object_id", "start_local", "end_local",
        minutes.cast("bigint").alias("minutes"), days.cast("bigint").alias("days"),
    )


# A Monday from which whole weeks are counted.
_FIRST_MONDAY = dt.date(1970, 1, 5)


def due_schedules(time_profiles: DataFrame, working_slots: DataFrame, holidays: DataFrame, wrap_midnight: bool = True) -> DataFrame:
    """One row per profile for :func:`due_time`: its weekly windows with running totals, and its holidays.

    Windows that end before they start, or at once, hold no working time here. Each holiday is
    listed with ``at``, the working minutes from the first week on that lie before it, and the
    ``minutes`` that it takes away.
    """
    weekly = weekly_windows(time_profiles, working_slots, wrap_midnight).select("profile_object_id", "from_by_day", "until_by_day")
    minutes = [F.greatest(F.coalesce(F.col("until_by_day")[k] - F.col("from_by_day")[k], F.lit(0)), F.lit(0)).cast("bigint") for k in range(7)]
    totals = [F.lit(0).cast("bigint")]
    for k in range(7):
        totals.append(totals[-1] + minutes[k])
    weekly = weekly.select("profile_object_id", "from_by_day", F.array(*totals).alias("totals"))

    day, order = F.col("holiday_date"), Window.partitionBy("profile_object_id").orderBy("holiday_date")
    taken = F.try_element_at("totals", F.weekday(day) + 2) - F.try_element_at("totals", F.weekday(day) + 1)
    listed = (
        holidays.select(F.col("object_id").alias("profile_object_id"), "holiday_date").distinct()
        .join(weekly, "profile_object_id")
        .select("profile_object_id", "holiday_date", _minutes_before(day).alias("before"), taken.alias("minutes"))
        .where(F.col("minutes") > 0)
        .withColumn("at", F.col("before") - F.sum("minutes").over(order) + F.col("minutes"))
        .groupBy("profile_object_id")
        .agg(F.collect_list(F.struct(F.col("holiday_date").alias("day"), "at", "minutes")).alias("holidays"))
    )
    none = F.array().cast("array<struct<day: date, at: bigint, minutes: bigint>>")
    return weekly.join(listed, "profile_object_id", "left").withColumn("holidays", F.coalesce("holidays", none))


def _minutes_before(day: Column) -> Column:
    """Working minutes from the first Monday to the start of ``day``, holidays not yet taken away."""
    weeks = F.floor(F.datediff(day, F.lit(_FIRST_MONDAY)) / 7)
    return weeks * F.try_element_at("totals", F.lit(8)) + F.try_element_at("totals", F.weekday(day) + 1)


def due_time(tasks: DataFrame, schedules: DataFrame, start: str = "start_local", minutes: str = "target_min") -> DataFrame:
    """``tasks`` plus ``due_local``, the earliest local time by which ``minutes`` working minutes have passed.

    This is the inverse of :func:`working_time`. A start and a target become a number on the
    profile's running total of working minutes; the holidays that lie below that number are
    added, and the sum is looked up in the weekly totals. No days are generated, however far
    away the due time is. Counting begins at the start's minute. Time used up exactly when a
    day's window closes is due then, not when the next one opens; a target of zero is due at
    once. Null where the profile has no working time or there is no target.
    """
    joined = tasks.join(schedules, "profile_object_id", "left").withColumn("_day", F.to_date(start))

    def passed(condition) -> Column:
        return F.aggregate(F.filter("holidays", condition), F.lit(0).cast("bigint"), lambda total, h: total + h["minutes"])

    opened = F.try_element_at("from_by_day", F.weekday("_day") + 1)
    window = F.try_element_at("totals", F.weekday("_day") + 2) - F.try_element_at("totals", F.weekday("_day") + 1)
    today = F.least(F.greatest(F.hour(start) * 60 + F.minute(start) - opened, F.lit(0)), window)
    is_holiday = F.exists("holidays", lambda h: h["day"] == F.col("_day"))
    begun = joined.withColumn(
        "_goal",
        _minutes_before(F.col("_day")) + F.when(is_holiday, 0).otherwise(F.coalesce(today, F.lit(0)))
        - passed(lambda h: h["day"] < F.col("_day")) + F.col(minutes),
    )
    placed = begun.withColumn("_goal", F.col("_goal") + passed(lambda h: h["at"] < F.col("_goal")))
    week = F.try_element_at("totals", F.lit(8))
    weeks = placed.withColumn("_weeks", F.when(week > 0, F.floor((F.col("_goal") - 1) / week)))
    rest = weeks.withColumn("_rest", F.col("_goal") - F.col("_weeks") * week)
    weekday = rest.withColumn("_weekday", F.size(F.filter("totals", lambda total: total < F.col("_rest"))) - 1)
    minute = F.try_element_at("from_by_day", F.col("_weekday") + 1) + F.col("_rest") - F.try_element_at("totals", F.col("_weekday") + 1)
    date = F.date_add(F.lit(_FIRST_MONDAY), (F.col("_weeks") * 7 + F.col("_weekday")).cast("int"))
    due = F.when(F.col("_weeks").isNull(), None).when(F.col(minutes) <= 0, F.date_trunc("minute", start).cast("timestamp_ntz")).otherwise(
        F.timestamp_add("MINUTE", minute.cast("int"), date.cast("timestamp_ntz"))
    )
    return weekday.select(*tasks.columns, due.alias("due_local"))
