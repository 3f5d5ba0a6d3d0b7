"""Charts of a period's most-played tracks, capped per album and artist for variety.

Plays are aggregated before any join and every ranking is a top-k, so the work per task stays small
regardless of library size. ``period`` lists the columns that identify a chart within a library,
such as ``("year", "month")``.
"""

from __future__ import annotations

from calendar import Month
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    desc,
    element_at,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    next_day,
    row_number,
    to_date,
    when,
)

from tracklake.functions.periods import prune_to_months
from tracklake.functions.times import calendar_parts, month_index, timestamp_literal
from tracklake.model import Tables
from tracklake.operators.joins import lookup
from tracklake.operators.links import ARTIST_JOIN_KEY, TRACK_JOIN_KEY, linked_tracks
from tracklake.operators.ranking import Order, number_rows, top_rows
from tracklake.operators.skew import has_hot_group
from tracklake.session import shuffle_partitions
from tracklake.sources.scratch import materialize

MONTH = ("year", "month")
CHART_COLUMNS = ("row_number", "itunes_id", "count", "track_name")
MONTHLY_ENTRY_KEY = ["library_id", *MONTH, "itunes_id"]

_PLAYS_PER_TASK = 500_000


@dataclass(frozen=True)
class ChartRules:
    per_album: int = 2
    per_artist: int = 5
    min_plays: int = 2
    size: int = 50


DEFAULT_RULES = ChartRules()


def chart_view_name(year: int, month: int | None = None) -> str:
    """Return a chart's view name, e.g. ``year_2019`` or ``jan_2019``."""
    return f"{'year' if month is None else Month(month).name[:3].lower()}_{year}"


def chart_title(year: int, month: int | None = None) -> str:
    """Return the title of a chart's exported playlist, e.g. ``Top 2019`` or ``January 2019``."""
    return f"{'Top' if month is None else Month(month).name.title()} {year}"


def most_played_first() -> Order:
    return [desc("count"), "itunes_id"]


def plays_in_period(plays: DataFrame, year: int, month: int | None = None) -> DataFrame:
    """Filter plays to a calendar year or month, with a range predicate that can be pushed down."""
    start = datetime(year, 1 if month is None else month, 1)
    end = (
        datetime(year + 1, 1, 1)
        if month in (None, 12)
        else datetime(year, month + 1, 1)
    )
    months = range(1, 13) if month is None else [month]
    plays = prune_to_months(plays, [(year, month) for month in months])
    played_at = col("played_at")
    return plays.filter(
        (played_at >= timestamp_literal(start)) & (played_at < timestamp_literal(end))
    )


def play_counts(plays: DataFrame, period: Sequence[str] = ()) -> DataFrame:
    return plays.groupBy(*TRACK_JOIN_KEY, *period).count()


def monthly_play_counts(plays: DataFrame) -> DataFrame:
    return play_counts(plays.withColumns(calendar_parts("played_at")), MONTH)


def with_chart_tracks(counts: DataFrame, tables: Tables) -> DataFrame:
    """Join play counts to track attributes, dropping tracks with a dangling foreign key."""
    tracks = linked_tracks(tables).select(
        *TRACK_JOIN_KEY, "itunes_id", "track_name", "album_id", "artist_id"
    )
    return counts.join(tracks, TRACK_JOIN_KEY)


def chart_contenders(
    track_counts: DataFrame, period: Sequence[str], rules: ChartRules
) -> DataFrame:
    """Return each artist's top tracks that meet ``min_plays``. No others can affect the chart."""
    eligible = track_counts.filter(f"count >= {rules.min_plays}")
    artist_key = [*ARTIST_JOIN_KEY, *period]
    return top_rows(eligible, artist_key, most_played_first(), rules.per_artist).drop(
        "row_number"
    )


def rank_candidates(
    candidates: DataFrame, period: Sequence[str], rules: ChartRules
) -> DataFrame:
    """Apply the album cap and assign chart positions.

    Both caps are evaluated over all tracks in a period, so a track excluded by the album cap still
    counts towards the artist cap. An album has one artist, so any track that outranks a candidate on
    its album is also a candidate, and ranking only the candidates gives the same album ranks.
    """
    album_window = Window.partitionBy(*ARTIST_JOIN_KEY, *period, "album_id").orderBy(
        *most_played_first()
    )
    capped = candidates.withColumn(
        "album_rank", row_number().over(album_window)
    ).filter(f"album_rank <= {rules.per_album}")
    chart = top_rows(capped, ["library_id", *period], most_played_first(), rules.size)
    return chart.select("library_id", *period, *CHART_COLUMNS)


def rank_chart(
    track_counts: DataFrame, period: Sequence[str], rules: ChartRules
) -> DataFrame:
    return rank_candidates(chart_contenders(track_counts, period, rules), period, rules)


def period_chart(
    tables: Tables,
    year: int,
    month: int | None = None,
    rules: ChartRules = DEFAULT_RULES,
) -> DataFrame:
    """Build each library's chart for one month, or for the whole year if no month is given."""
    counts = play_counts(plays_in_period(tables.play, year, month))
    # Few tracks are played in any one period, so check foreign keys for those tracks only.
    played_tracks = counts.join(tables.track, TRACK_JOIN_KEY)
    valid_tracks = linked_tracks(
        Tables.of(track=played_tracks, artist=tables.artist, album=tables.album)
    )
    return rank_chart(valid_tracks, (), rules)


def monthly_charts(tables: Tables, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Build each library's chart for every calendar month in its play history."""
    return rank_chart(
        with_chart_tracks(monthly_play_counts(tables.play), tables), MONTH, rules
    )


def year_and_month_charts(
    tables: Tables, year: int, months: Sequence[int], rules: ChartRules = DEFAULT_RULES
) -> DataFrame:
    """Build the charts for a year and the given months in a single scan, keyed by ``view_name``."""
    month_views = [chart_view_name(year, month) for month in range(1, 13)]
    requested_views = [chart_view_name(year, month) for month in (None, *months)]
    views = array(lit(requested_views[0]), element_at(lit(month_views), col("month")))
    monthly_counts = monthly_play_counts(plays_in_period(tables.play, year))
    counts = _sum_over_periods(monthly_counts, "view_name", views).filter(
        col("view_name").isin(requested_views)
    )
    return rank_chart(with_chart_tracks(counts, tables), ["view_name"], rules)


def sliding_charts(
    tables: Tables, weeks: int = 4, rules: ChartRules = DEFAULT_RULES
) -> DataFrame:
    """Build each library's chart over the trailing ``weeks`` weeks for every Monday (``chart_date``).

    Each track's weekly counts are read once in sorted order, so no task holds per-window aggregates
    in memory. Plays are counted up front to scale the partition count with the size of the history.
    """
    spark = tables.play.sparkSession
    next_monday = next_day(to_date("played_at"), "Mon")
    num_partitions = max(
        shuffle_partitions(spark), tables.play.count() // _PLAYS_PER_TASK
    )
    weekly_counts = play_counts(
        tables.play.withColumn("week_end", next_monday), ["week_end"]
    )
    counts = _sliding_counts(
        weekly_counts.repartition(num_partitions, *TRACK_JOIN_KEY), weeks
    )
    return rank_chart(with_chart_tracks(counts, tables), ["chart_date"], rules)


def explain_monthly_charts(
    tables: Tables, rules: ChartRules = DEFAULT_RULES
) -> DataFrame:
    """Return each month's played tracks with ranks and a ``verdict`` on why they charted or not."""
    track_counts = with_chart_tracks(monthly_play_counts(tables.play), tables)
    chart_key = ["library_id", *MONTH]
    sort_key = "struct(-count AS fewer, itunes_id)"
    last_entries = rank_chart(track_counts, MONTH, rules).filter(
        f"row_number = {rules.size}"
    )
    cutoffs = materialize(last_entries.selectExpr(*chart_key, f"{sort_key} AS cut_off"))

    # An artist's track count is an upper bound on the size of its monthly artist and album groups.
    is_skewed = has_hot_group(tables.track, ARTIST_JOIN_KEY)
    artist_key = [*ARTIST_JOIN_KEY, *MONTH]
    ranked = number_rows(
        track_counts, artist_key, most_played_first(), "artist_rank", is_skewed
    )
    ranked = number_rows(
        ranked, [*artist_key, "album_id"], most_played_first(), "album_rank", is_skewed
    )
    return lookup(ranked, cutoffs, chart_key, "left").selectExpr(
        *MONTHLY_ENTRY_KEY,
        "count",
        "album_rank",
        "artist_rank",
        f"""CASE WHEN album_rank > {rules.per_album} THEN 'album_cap'
                 WHEN artist_rank > {rules.per_artist} THEN 'artist_cap'
                 WHEN count < {rules.min_plays} THEN 'too_few'
                 WHEN {sort_key} > cut_off THEN 'over_limit'
                 ELSE 'charted' END AS verdict""",
    )


def chart_movements(charts: DataFrame) -> DataFrame:
    """Compute each monthly chart entry's movement, peak position and consecutive months charted."""
    track_window = Window.partitionBy("library_id", "itunes_id").orderBy("month_index")
    month = col("month_index")
    last_charted = lag("month_index").over(track_window)
    previous_position = when(
        last_charted == month - 1, lag("row_number").over(track_window)
    )
    run_start = F.max(when(isnull("previous_row_number"), month)).over(track_window)
    return (
        charts.withColumn("month_index", month_index())
        .withColumns(
            {"last_charted": last_charted, "previous_row_number": previous_position}
        )
        .select(
            *MONTHLY_ENTRY_KEY,
            "row_number",
            "previous_row_number",
            expr("""CASE WHEN last_charted IS NULL THEN 'new'
                        WHEN previous_row_number IS NULL THEN 'return'
                        WHEN row_number < previous_row_number THEN 'up'
                        WHEN row_number > previous_row_number THEN 'down'
                        ELSE 'same' END AS movement"""),
            F.min("row_number").over(track_window).alias("peak"),
            (month - run_start + 1).cast("bigint").alias("run_months"),
        )
    )


def chart_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two sets of monthly charts, returning entries that moved, entered, left or changed count."""
    old = before.selectExpr(
        *MONTHLY_ENTRY_KEY, "row_number AS old_row_number", "count AS old_count"
    )
    new = after.selectExpr(
        *MONTHLY_ENTRY_KEY, "row_number AS new_row_number", "count AS new_count"
    )
    return old.join(new, MONTHLY_ENTRY_KEY, "full").filter(
        "NOT (old_row_number <=> new_row_number AND old_count <=> new_count)"
    )


def _sliding_counts(weekly_counts: DataFrame, weeks: int) -> DataFrame:
    """Sum each track's plays over the ``weeks`` weeks before each ``chart_date``, omitting zeros.

    Each weekly row is exploded into the chart dates it covers before the track's next played week,
    then summed with the earlier weeks that are still inside the window.
    """
    track_window = Window.partitionBy(*TRACK_JOIN_KEY).orderBy("week_end")
    window_cols = {
        "until_next": datediff(lead("week_end").over(track_window), "week_end")
    }
    total = col("count")
    for offset in range(1, weeks):
        window_cols[f"age_{offset}"] = datediff(
            "week_end", lag("week_end", offset).over(track_window)
        )
        window_cols[f"count_{offset}"] = lag("count", offset).over(track_window)
        total += expr(f"if(age_{offset} + later < {7 * weeks}, count_{offset}, 0)")
    return (
        weekly_counts.withColumns(window_cols)
        .withColumn("later", explode(lit(list(range(0, 7 * weeks, 7)))))
        .filter("until_next IS NULL OR later < until_next")
        .withColumns({"chart_date": date_add("week_end", "later"), "count": total})
        .select(*TRACK_JOIN_KEY, "chart_date", "count")
    )


def _sum_over_periods(counts: DataFrame, period_col: str, periods: Column) -> DataFrame:
    """Explode ``periods`` and sum the counts per track and period.

    Repartitioning by track first, which the downstream track join needs anyway, avoids shuffling
    the exploded rows.
    """
    return (
        counts.repartition(*TRACK_JOIN_KEY)
        .withColumn(period_col, explode(periods))
        .groupBy(*TRACK_JOIN_KEY, period_col)
        .agg(expr("sum(count) AS count"))
    )
