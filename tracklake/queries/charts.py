"""Chart queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators import charts
from tracklake.sources.tables import read_tables
from tracklake.sources.views import offer_playlist

JOINED_PLAYS_SQL = """(
    SELECT *, year(played_at)::INT AS year, month(played_at)::INT AS month
    FROM play
    JOIN track USING (library_id, track_id)
    JOIN artist USING (library_id, artist_id)
    JOIN album USING (library_id, album_id, artist_id))"""


def _ranks_sql(plays: str, chart_key: str) -> str:
    return f"""
    SELECT {chart_key}, itunes_id, track_name, count(*) AS count,
           row_number() OVER (PARTITION BY {chart_key}, album_id
                              ORDER BY count(*) DESC, itunes_id) AS album_rank,
           row_number() OVER (PARTITION BY {chart_key}, artist_id
                              ORDER BY count(*) DESC, itunes_id) AS artist_rank
    FROM {plays}
    GROUP BY {chart_key}, track_id, itunes_id, track_name, album_id, artist_id"""


def chart_sql(plays: str, chart_key: str = "library_id") -> str:
    """Build SQL for charts over the ``plays`` relation, partitioned by ``chart_key`` columns."""
    return f"""
    SELECT {chart_key},
           row_number() OVER (PARTITION BY {chart_key} ORDER BY count DESC, itunes_id) AS row_number,
           itunes_id, count, track_name
    FROM ({_ranks_sql(plays, chart_key)})
    WHERE album_rank <= 2 AND artist_rank <= 5 AND count >= 2
    QUALIFY row_number <= 50"""


def monthly_chart(
    spark: SparkSession, data_dir: str, year: int = 2019, month: int = 1
) -> DataFrame:
    """Return each library's top 50 for a month, and register it as a view such as ``jan_2019``."""
    chart = charts.period_chart(read_tables(spark, data_dir), year, month)
    return offer_playlist(chart, charts.chart_view_name(year, month))


MONTHLY_CHART_SQL = chart_sql(f"{JOINED_PLAYS_SQL} WHERE year = 2019 AND month = 1")


def yearly_chart(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Return each library's top 50 for a year, and register it as a view such as ``year_2019``."""
    chart = charts.period_chart(read_tables(spark, data_dir), year)
    return offer_playlist(chart, charts.chart_view_name(year))


YEARLY_CHART_SQL = chart_sql(f"{JOINED_PLAYS_SQL} WHERE year = 2019")


def all_monthly_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every library's chart for every month in a single pass over the plays."""
    return charts.monthly_charts(read_tables(spark, data_dir))


ALL_MONTHLY_CHARTS_SQL = chart_sql(JOINED_PLAYS_SQL, "library_id, year, month")


def rolling_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing four-week chart for every Monday in each library's history."""
    return charts.sliding_charts(read_tables(spark, data_dir)).drop("track_name")


_ROLLING_WINDOW_PLAYS_SQL = f"""(
    SELECT *, date_trunc('week', played_at)::DATE + unnest([7, 14, 21, 28]) AS chart_date
    FROM {JOINED_PLAYS_SQL})"""

ROLLING_CHARTS_SQL = f"""
SELECT * EXCLUDE (track_name) FROM ({chart_sql(_ROLLING_WINDOW_PLAYS_SQL, "library_id, chart_date")})
"""


def chart_cut_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why each track played in a month was included in or excluded from its chart."""
    return charts.explain_monthly_charts(read_tables(spark, data_dir))


CHART_CUT_REASONS_SQL = f"""
SELECT library_id, year, month, itunes_id, count, album_rank, artist_rank,
       CASE WHEN album_rank > 2 THEN 'album_cap'
            WHEN artist_rank > 5 THEN 'artist_cap'
            WHEN count = 1 THEN 'too_few'
            WHEN count(*) FILTER (album_rank <= 2 AND artist_rank <= 5) OVER (
                PARTITION BY library_id, year, month ORDER BY count DESC, itunes_id) > 50
            THEN 'over_limit'
            ELSE 'charted' END AS verdict
FROM ({_ranks_sql(JOINED_PLAYS_SQL, "library_id, year, month")})
"""


def chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new entries, re-entries, rank changes, peaks and streaks in the monthly charts."""
    return charts.chart_movements(all_monthly_charts(spark, data_dir))


CHART_MOVEMENT_SQL = f"""
WITH charts AS (SELECT *, year * 12 + month AS n FROM ({ALL_MONTHLY_CHARTS_SQL})),
followed AS (
    SELECT c.*, p.row_number AS previous_row_number,
           min(c.row_number) OVER history AS peak, row_number() OVER history AS appearance
    FROM charts c
    LEFT JOIN charts p ON p.library_id = c.library_id AND p.itunes_id = c.itunes_id
                      AND p.n = c.n - 1
    WINDOW history AS (PARTITION BY c.library_id, c.itunes_id ORDER BY c.n))
SELECT library_id, year, month, itunes_id, row_number, previous_row_number,
       CASE WHEN appearance = 1 THEN 'new'
            WHEN previous_row_number IS NULL THEN 'return'
            WHEN row_number < previous_row_number THEN 'up'
            WHEN row_number > previous_row_number THEN 'down'
            ELSE 'same' END AS movement,
       peak,
       count(*) OVER (PARTITION BY library_id, itunes_id, n - appearance ORDER BY n) AS run_months
FROM followed
"""
