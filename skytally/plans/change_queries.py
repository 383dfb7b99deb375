"""Named change-feed queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import changes
from skytally.plans import change_jobs
from skytally.session import work_dir
from skytally.sources.tables import read_table


def change_events(spark: SparkSession, root: str) -> DataFrame:
    """The change feed with its declared schema."""
    return read_table(spark, root, "change_events")


def change_new_values(spark: SparkSession, root: str) -> DataFrame:
    """New document values of the feed; deletes dropped, repeats kept."""
    return changes.change_new_values(change_events(spark, root))


def apply_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Current documents after applying the whole feed to a new copy by id."""
    target = work_dir(spark, "documents")
    change_jobs.apply_changes(change_events(spark, root), target)
    return change_jobs.current_documents(spark, target)


def apply_change_feed_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Current documents after three runs that each get a third of the messages, so that many arrive late."""
    target = work_dir(spark, "documents")
    feed = change_events(spark, root)
    for part in (2, 0, 1):
        change_jobs.apply_changes(feed.where(F.pmod("change_seq", F.lit(3)) == part), target)
    return change_jobs.current_documents(spark, target)


CHANGE_NEW_VALUES_SQL = """
SELECT change_seq, received_at, new_val.id, new_val.icao24, new_val.callsign, new_val.origin_country,
       new_val.longitude, new_val.latitude, new_val.velocity, new_val.on_ground, new_val."timestamp"
FROM change_events
WHERE new_val IS NOT NULL
"""

APPLY_CHANGE_FEED_SQL = """
WITH m AS (
  SELECT CASE WHEN new_val IS NULL THEN old_val.id ELSE new_val.id END AS doc_id, change_seq, new_val
  FROM change_events
  WHERE doc_id IS NOT NULL AND change_seq IS NOT NULL
), last AS (
  SELECT doc_id, max(change_seq) AS change_seq FROM m GROUP BY doc_id
)
SELECT DISTINCT m.new_val.id AS id, m.new_val.icao24 AS icao24, m.new_val.callsign AS callsign,
       m.new_val.origin_country AS origin_country, m.new_val.longitude AS longitude,
       m.new_val.latitude AS latitude, m.new_val.velocity AS velocity, m.new_val.on_ground AS on_ground,
       m.new_val."timestamp" AS "timestamp"
FROM m JOIN last USING (doc_id, change_seq)
WHERE m.new_val IS NOT NULL
"""

LIVE_COUNTRY_COUNTS_SQL = """
SELECT new_val.origin_country AS origin_country, count(*) AS count
FROM change_events
WHERE new_val IS NOT NULL AND new_val.origin_country IS NOT NULL
GROUP BY 1
ORDER BY count DESC, origin_country
"""

LIVE_POSITIONS_SQL = """
SELECT change_seq, new_val.id AS id, new_val.latitude AS latitude, new_val.longitude AS longitude
FROM change_events
WHERE new_val IS NOT NULL
  AND new_val.latitude IS NOT NULL AND NOT isnan(new_val.latitude)
  AND new_val.longitude IS NOT NULL AND NOT isnan(new_val.longitude)
"""
