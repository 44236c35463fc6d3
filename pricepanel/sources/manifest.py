"""Manifest checks over the stored file table: which expected files arrived and with how many lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.columns import file_name_of


def _line_counts(lines: DataFrame) -> DataFrame:
    """Data lines per path (a partial aggregation: each task ships one row per path it saw)."""
    return lines.groupBy("path").agg(F.count(F.lit(1)).alias("line_count"))


def source_file_status(manifest: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per distinct (feed_id, file_name) of the manifest: status and line_count.

    A listed name matches a stored file of the same feed whose last path segment equals it
    exactly. 'missing' without a match, 'empty' when the file has no data lines, else 'loaded'.
    """
    return status_from_counts(manifest, files, _line_counts(lines))


def status_from_counts(manifest: DataFrame, files: DataFrame, counts: DataFrame) -> DataFrame:
    """source_file_status from per-path line counts (path, line_count)."""
    listed = manifest.select("feed_id", "file_name").distinct()
    stored = files.select("feed_id", "path", file_name_of("path").alias("file_name"))
    matched = listed.join(stored, ["feed_id", "file_name"], "left").join(counts, "path", "left")
    n = F.coalesce(F.col("line_count"), F.lit(0)).cast("long")
    status = F.when(F.col("path").isNull(), "missing").when(n == 0, "empty").otherwise("loaded")
    return matched.select("feed_id", "file_name", status.alias("status"), n.alias("line_count"))


SOURCE_FILE_STATUS_SQL = """
WITH listed AS (SELECT DISTINCT feed_id, file_name FROM manifest_entries),
stored AS (SELECT feed_id, path, regexp_extract(path, '[^/]*$') AS file_name FROM price_files),
counts AS (SELECT path, count(*) AS n FROM price_lines GROUP BY path)
SELECT l.feed_id, l.file_name,
       CASE WHEN s.path IS NULL THEN 'missing' WHEN coalesce(c.n, 0) = 0 THEN 'empty' ELSE 'loaded' END AS status,
       coalesce(c.n, 0) AS line_count
FROM listed l LEFT JOIN stored s ON l.feed_id = s.feed_id AND l.file_name = s.file_name
LEFT JOIN counts c ON s.path = c.path
"""


def manifest_coverage_by_feed(manifest: DataFrame, files: DataFrame, lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed: listed names, how many are loaded, empty or missing, and unlisted stored files."""
    status = source_file_status(manifest, files, lines)
    per_status = status.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("status") == "loaded", True)).alias("loaded"),
        F.count(F.when(F.col("status") == "empty", True)).alias("empty"),
        F.count(F.when(F.col("status") == "missing", True)).alias("missing"),
    )
    listed = manifest.select("feed_id", "file_name").distinct()
    stored = files.select("feed_id", file_name_of("path").alias("file_name"))
    unlisted = stored.join(listed, ["feed_id", "file_name"], "left_anti").groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("unlisted")
    )
    counts = ["listed", "loaded", "empty", "missing", "unlisted"]
    return (
        feeds.select("feed_id")
        .join(per_status, "feed_id", "left")
        .join(unlisted, "feed_id", "left")
        .select("feed_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    )


MANIFEST_COVERAGE_BY_FEED_SQL = f"""
WITH status AS ({SOURCE_FILE_STATUS_SQL}),
per AS (SELECT feed_id, count(*) AS listed, count(*) FILTER (WHERE status = 'loaded') AS loaded,
        count(*) FILTER (WHERE status = 'empty') AS empty, count(*) FILTER (WHERE status = 'missing') AS missing
        FROM status GROUP BY feed_id),
un AS (SELECT f.feed_id, count(*) AS unlisted FROM price_files f
       WHERE NOT EXISTS (SELECT 1 FROM manifest_entries m WHERE m.feed_id = f.feed_id
                         AND m.file_name = regexp_extract(f.path, '[^/]*$'))
       GROUP BY f.feed_id)
SELECT fd.feed_id, coalesce(per.listed, 0) AS listed, coalesce(per.loaded, 0) AS loaded,
       coalesce(per.empty, 0) AS empty, coalesce(per.missing, 0) AS missing, coalesce(un.unlisted, 0) AS unlisted
FROM feeds fd LEFT JOIN per ON fd.feed_id = per.feed_id LEFT JOIN un ON fd.feed_id = un.feed_id
"""


NORMALIZE_COLUMN_NAMES_SQL = """
WITH cells AS (SELECT path, unnest(string_split(header, ',')) AS raw_name,
                      generate_subscripts(string_split(header, ','), 1) AS position
               FROM price_files WHERE header IS NOT NULL)
SELECT path, CAST(position AS INTEGER) AS position, raw_name,
       regexp_replace(lower(regexp_replace(raw_name, '^\\s+|\\s+$', '', 'g')), '[ \\-]', '_', 'g') AS column_name
FROM cells
"""
