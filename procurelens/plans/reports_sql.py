"""Reference SQL (DuckDB dialect) for the history and area reports."""

from __future__ import annotations

from procurelens.plans.weekly_sql import BASE_QN, STACKED_CTE

WEEK_SQL = "CAST(year(batch_date) AS VARCHAR) || '-' || CAST(weekofyear(batch_date) AS VARCHAR)"

CALENDAR_CTE = """
calendar AS (
  SELECT CAST(DATE '2025-12-29' + CAST(7 * k AS INTEGER) AS DATE) AS batch_date
  FROM range(1, CAST((DATE '2026-06-22' - DATE '2025-12-29') // 7 + 2 AS BIGINT)) t(k)
)"""

HISTORY_CTE = STACKED_CTE + "," + CALENDAR_CTE + f""",
history AS (
  SELECT {WEEK_SQL} AS week, s.* FROM stacked s WHERE batch_date IN (SELECT batch_date FROM calendar)
)"""

KPI_ALL_WEEKS_SQL = BASE_QN + "," + HISTORY_CTE + "\nSELECT * FROM history"

AREA_CTE = """
area_report AS (
  SELECT batch_date, week, area, sum(scheduled)::BIGINT AS scheduled, sum(delivered)::BIGINT AS delivered,
         sum(late)::BIGINT AS late, sum(rejections)::BIGINT AS rejections,
         sum(comment_valid)::BIGINT AS comment_valid, sum(total_lines)::BIGINT AS total_lines,
         sum(delivered)::DOUBLE / nullif(sum(scheduled), 0) AS otd,
         sum(comment_valid)::DOUBLE / nullif(sum(total_lines), 0) AS comment_rate
  FROM history WHERE contains(area, 'TOPOS') GROUP BY batch_date, week, area
)"""

AREA_REPORT_SQL = BASE_QN + "," + HISTORY_CTE + "," + AREA_CTE + "\nSELECT * FROM area_report"

AREA_REPORT_ORDERED_SQL = BASE_QN + "," + HISTORY_CTE + "," + AREA_CTE + """
SELECT CAST(row_number() OVER (ORDER BY list_position(['TOPOS2', 'TOPOS3', 'TOPOS4'], area), batch_date) AS INT)
         AS position, batch_date, week, area, rejections, otd, comment_rate
FROM area_report WHERE area IN ('TOPOS2', 'TOPOS3', 'TOPOS4')"""

PENDING_BATCHES_SQL = "WITH " + CALENDAR_CTE + f"""
SELECT batch_date, {WEEK_SQL} AS week,
       batch_date IN (SELECT batch_date FROM po_lines) AS has_po_export,
       batch_date IN (SELECT batch_date FROM quality_notes) AS has_qn_export
FROM calendar
WHERE batch_date NOT IN (DATE '2026-01-05', DATE '2026-01-12', DATE '2026-03-02')"""

AREA_LATE_WEEK_DELTA_SQL = BASE_QN + "," + STACKED_CTE + """,
area_late AS (SELECT area, batch_date, sum(late)::BIGINT AS late FROM stacked GROUP BY ALL),
batches AS (SELECT DISTINCT batch_date FROM po_lines)
SELECT a.area, a.batch_date, a.late,
       CASE WHEN a.batch_date - 7 IN (SELECT batch_date FROM batches) THEN coalesce(p.late, 0) END AS late_prev,
       a.late - (CASE WHEN a.batch_date - 7 IN (SELECT batch_date FROM batches) THEN coalesce(p.late, 0) END)
         AS delta
FROM area_late a LEFT JOIN area_late p ON p.area = a.area AND p.batch_date = a.batch_date - 7"""

WEEKLY_LATE_FORECAST_SQL = BASE_QN + "," + HISTORY_CTE + """,
per_week AS (SELECT area, batch_date, sum(late)::DOUBLE AS late FROM history GROUP BY ALL),
last AS (SELECT area, max(batch_date) AS last_batch FROM per_week GROUP BY 1),
recent AS (
  SELECT p.area, l.last_batch, p.batch_date, p.late,
         CAST(p.batch_date - l.last_batch AS DOUBLE) / 7 AS x
  FROM per_week p JOIN last l USING (area)
  WHERE p.batch_date > l.last_batch - 56
),
fit AS (
  SELECT area, last_batch, count(*) AS weeks_used, regr_slope(late, x) AS slope,
         regr_intercept(late, x) AS intercept, avg(late) AS mean_late,
         arg_max(late, batch_date) AS last_late
  FROM recent GROUP BY area, last_batch
)
SELECT area, last_batch, CAST(last_batch + 7 AS DATE) AS forecast_batch, CAST(last_late AS BIGINT) AS last_late,
       greatest(coalesce(intercept + slope, mean_late), 0.0) AS forecast_late,
       coalesce(slope, 0.0) AS trend_per_week, weeks_used
FROM fit"""
