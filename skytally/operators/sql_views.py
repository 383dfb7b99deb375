"""The cleaned observation relations as SQL views, for analysts who prefer SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytally.operators import reports

# View names of the cleaned inputs of the summary and of the trend.
FINITE_VIEW = "flights_clean"
TIMED_VIEW = "flights_time_clean"


def register_views(obs: DataFrame) -> None:
    """Expose finite-velocity and timestamped observations as session temp views.

    The two views are filtered independently, as the reports require.
    """
    reports.finite_velocity(obs).createOrReplaceTempView(FINITE_VIEW)
    reports.with_timestamp(obs).createOrReplaceTempView(TIMED_VIEW)


def rows_kept_by_view(obs: DataFrame) -> DataFrame:
    """Rows that each view keeps of every country found in either; null is a country.

    Both views are counted per country before they meet, so only counts are
    shuffled.
    """
    register_views(obs)
    return obs.sparkSession.sql(f"""
        WITH kept AS (
            SELECT origin_country, count(*) AS velocity_rows, 0L AS time_rows FROM {FINITE_VIEW} GROUP BY ALL
            UNION ALL
            SELECT origin_country, 0L, count(*) FROM {TIMED_VIEW} GROUP BY ALL
        )
        SELECT origin_country, sum(velocity_rows) AS velocity_rows, sum(time_rows) AS time_rows FROM kept GROUP BY ALL
    """)
