"""DuckDB reference queries for the scan reports, not optimised for scale."""

_SCAN_WINDOW = "PARTITION BY rec_load_id ORDER BY coll_date_time NULLS LAST, scan_id"

GAPS = f"""
SELECT *, lead(scan_id) OVER w AS next_scan_id,
       date_diff('microsecond', coll_date_time, lead(coll_date_time) OVER w) AS micros,
       micros / 1e6 AS seconds,
       CASE WHEN seconds < 60 THEN '0-1 min' WHEN seconds < 300 THEN '1-5 min'
            WHEN seconds < 600 THEN '5-10 min' WHEN seconds < 1800 THEN '10-30 min'
            WHEN seconds < 3600 THEN '30-60 min' WHEN seconds >= 3600 THEN '> 1 hora'
            ELSE 'Indefinido' END AS time_range
FROM load_verification WHERE rec_load_id IS NOT NULL
WINDOW w AS ({_SCAN_WINDOW})
QUALIFY next_scan_id IS NOT NULL
"""

TIMED_GAPS = f"SELECT * FROM ({GAPS}) WHERE seconds IS NOT NULL"

LOAD_SPANS = """
SELECT rec_load_id, min(coll_date_time) AS first_scan, max(coll_date_time) AS last_scan
FROM load_verification WHERE rec_load_id IS NOT NULL AND coll_date_time IS NOT NULL GROUP BY ALL
"""

SCAN_DURATIONS = f"""
SELECT scan_id, rec_load_id, prod_id, bus_un, qtt_chek, load_cr_date_time, seconds, time_range
FROM ({GAPS})
"""

SCAN_GAP_TABLE = f"""
SELECT * EXCLUDE (time_range) RENAME (micros AS gap_micros) FROM ({TIMED_GAPS})
"""

SCAN_SEQUENCE = f"""
SELECT scan_id, rec_load_id, prod_id, coll_date_time,
       row_number() OVER ({_SCAN_WINDOW}) - 1 AS position
FROM load_verification WHERE rec_load_id IS NOT NULL
"""

LATE_SCANS = """
SELECT scan_id, rec_load_id, coll_date_time,
       max(coll_date_time) OVER (PARTITION BY rec_load_id ORDER BY scan_id) AS latest_seen,
       date_diff('microsecond', coll_date_time, latest_seen) / 1e6 AS late_seconds
FROM load_verification WHERE rec_load_id IS NOT NULL
QUALIFY coll_date_time < latest_seen
"""

DISTINCT_LOADS = "SELECT DISTINCT rec_load_id FROM load_verification"

SCANS_PER_LOAD = """
SELECT rec_load_id, count(*) AS scans,
       row_number() OVER (ORDER BY count(*) DESC, rec_load_id) AS position
FROM load_verification WHERE rec_load_id IS NOT NULL GROUP BY rec_load_id
"""

SCAN_FREQUENCY_HISTOGRAM = f"""
SELECT n::INTEGER AS position,
       CASE n WHEN 1 THEN '1 vez' WHEN 11 THEN 'Mais de 10 vezes' ELSE n || ' vezes' END AS label,
       count(rec_load_id) AS loads
FROM range(1, 12) AS bars(n) LEFT JOIN ({SCANS_PER_LOAD}) ON least(scans, 11) = n GROUP BY n
"""

DURATION_SUMMARY = f"""
SELECT count(*) AS gaps, avg(seconds) AS mean_seconds, stddev_samp(seconds) AS stddev_seconds,
       min(seconds) AS min_seconds, quantile_cont(seconds, 0.25) AS q1_seconds,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.75) AS q3_seconds,
       max(seconds) AS max_seconds
FROM ({TIMED_GAPS})
"""

DURATION_BAND_COUNTS = f"""
SELECT replace(g.time_range, ' min', ' minutos') AS time_range, count(*) AS durations,
       (row_number() OVER (ORDER BY g.time_range))::INTEGER AS position
FROM ({GAPS}) g GROUP BY g.time_range
"""

REPEATED_LOAD_SCANS = """
SELECT *, count(*) OVER (PARTITION BY rec_load_id) AS load_scans
FROM load_verification WHERE rec_load_id IS NOT NULL QUALIFY load_scans > 1
"""

LISTED_LOAD_SCANS = """
SELECT * FROM load_verification WHERE rec_load_id IN (
    SELECT a.rec_load_id FROM inv_received_load a JOIN inv_received_load b USING (nf_key)
    WHERE nf_key <> '' AND a.rec_load_id <> b.rec_load_id)
"""
