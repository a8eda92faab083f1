"""Reference SQL (DuckDB dialect) for the snapshot analytics in ``analytics``."""

from __future__ import annotations

from procurelens.plans.weekly_sql import COMMENTS_CTE, LINES_CTE

LATE = "NOT delivered AND due < CAST(batch_date AS TIMESTAMP)"
DUE_LAST_WEEK = (
    "(due >= CAST(batch_date - INTERVAL 7 DAY AS TIMESTAMP) AND due <= CAST(batch_date AS TIMESTAMP))"
)

LATE_LINES_AGING_SQL = "WITH " + LINES_CTE + f"""
SELECT batch_date, supplier_id,
       CASE WHEN batch_date - CAST(due AS DATE) <= 7 THEN '1-7'
            WHEN batch_date - CAST(due AS DATE) <= 30 THEN '8-30'
            WHEN batch_date - CAST(due AS DATE) <= 90 THEN '31-90' ELSE '>90' END AS bucket,
       count(*) AS lines, sum(qty) AS qty
FROM lines WHERE {LATE} GROUP BY ALL"""

OPEN_BACKLOG_VALUE_SQL = "WITH " + LINES_CTE + """,
o AS (SELECT l.*, p.program,
             CASE WHEN qty IS NOT NULL THEN greatest(qty - coalesce(qty_del, 0), 0) END AS rem
      FROM lines l LEFT JOIN (SELECT DISTINCT pep, program FROM pep_programs) p ON l.pep = p.pep WHERE NOT delivered)
SELECT batch_date, program, count(*) AS open_lines, sum(rem) AS open_qty, sum(net_price * rem) AS open_value
FROM o GROUP BY ALL"""

BUYER_BACKLOG_SQL = "WITH " + LINES_CTE + "," + COMMENTS_CTE + f""",
o AS (
  SELECT l.*, coalesce(s.buyer, 'external') AS buyer,
         EXISTS (SELECT 1 FROM comments c WHERE c.batch_date = l.batch_date AND c.po = l.po
                 AND c.pos = l.pos AND c.ev = l.ev AND c.comment IS NOT NULL) AS commented
  FROM lines l LEFT JOIN (SELECT DISTINCT supplier_id, coalesce(buyer, 'external') AS buyer FROM supplier_owners) s ON l.supplier_id = s.supplier_id WHERE NOT l.delivered
)
SELECT batch_date, buyer, count(*) AS open_lines, count(*) FILTER (WHERE {LATE}) AS overdue_lines,
       count(*) FILTER (WHERE NOT commented) AS uncommented
FROM o GROUP BY ALL"""

SUPPLIER_OTD_ROLLING_SQL = "WITH " + LINES_CTE + f""",
w AS (
  SELECT supplier_id, batch_date, count(*) FILTER (WHERE {DUE_LAST_WEEK}) AS scheduled,
         count(*) FILTER (WHERE {DUE_LAST_WEEK} AND delivered) AS delivered
  FROM lines WHERE supplier_id IS NOT NULL GROUP BY ALL
),
b AS (SELECT DISTINCT batch_date FROM po_lines),
s AS (SELECT DISTINCT supplier_id FROM w),
r AS (
  SELECT s.supplier_id, b.batch_date,
         (SELECT sum(scheduled) FROM w WHERE w.supplier_id = s.supplier_id
            AND w.batch_date BETWEEN b.batch_date - 21 AND b.batch_date)::BIGINT AS scheduled_4w,
         (SELECT sum(delivered) FROM w WHERE w.supplier_id = s.supplier_id
            AND w.batch_date BETWEEN b.batch_date - 21 AND b.batch_date)::BIGINT AS delivered_4w
  FROM s, b
)
SELECT supplier_id, batch_date, scheduled_4w, delivered_4w, delivered_4w::DOUBLE / scheduled_4w AS otd_4w
FROM r WHERE scheduled_4w > 0"""

TOP_LATE_SUPPLIERS_SQL = "WITH " + LINES_CTE + f""",
c AS (SELECT batch_date, supplier_id, count(*) AS late, min(supplier) AS supplier
      FROM lines WHERE {LATE} AND supplier_id IS NOT NULL GROUP BY ALL)
SELECT batch_date, rank, supplier_id, supplier, late FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY batch_date ORDER BY late DESC, supplier_id) AS INT) AS rank
  FROM c) WHERE rank <= 10"""

SUPPLIER_SCORECARD_SQL = "WITH " + LINES_CTE + f""",
p AS (
  SELECT supplier_id, count(DISTINCT batch_date) AS weeks,
         count(*) FILTER (WHERE {DUE_LAST_WEEK}) AS scheduled,
         count(*) FILTER (WHERE {DUE_LAST_WEEK} AND delivered) AS delivered,
         count(*) FILTER (WHERE {LATE}) AS late
  FROM lines WHERE supplier_id IS NOT NULL GROUP BY 1
),
n AS (
  SELECT l.supplier_id, count(DISTINCT q.qn_no) AS notifications
  FROM quality_notes q JOIN lines l ON q.batch_date = l.batch_date AND q.po = l.po AND q.pos = l.pos
  WHERE l.supplier_id IS NOT NULL GROUP BY 1
),
c AS (
  SELECT p.*, coalesce(n.notifications, 0) AS notifications,
         CASE WHEN scheduled > 0 THEN delivered::DOUBLE / scheduled END AS otd
  FROM p LEFT JOIN n USING (supplier_id)
)
SELECT *, CASE WHEN otd IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY otd DESC NULLS LAST) AS INT) END
          AS otd_rank
FROM c"""

DUE_DATE_CHANGES_SQL = "WITH " + LINES_CTE + """,
p AS (
  SELECT batch_date, po, pos, ev, due,
         lag(batch_date) OVER w AS previous_batch, lag(due) OVER w AS old_due
  FROM lines WINDOW w AS (PARTITION BY po, pos, ev ORDER BY batch_date)
)
SELECT batch_date, po, pos, ev, previous_batch, old_due, due AS new_due,
       CAST(CAST(due AS DATE) - CAST(old_due AS DATE) AS INT) AS shift_days
FROM p WHERE previous_batch IS NOT NULL AND old_due IS NOT NULL AND due IS NOT NULL AND old_due <> due"""

LINE_LIFECYCLE_SQL = "WITH " + LINES_CTE + """
SELECT po, pos, ev, min(batch_date) AS first_batch, max(batch_date) AS last_batch, count(*) AS batches,
       min(batch_date) FILTER (WHERE delivered) AS first_delivered,
       arg_max((supplier_id, qty), batch_date)[1] AS supplier_id,
       arg_max((supplier_id, qty), batch_date)[2] AS qty
FROM lines GROUP BY po, pos, ev"""

RECEIPT_CTE = LINES_CTE + """,
rcv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY po, pos, ev ORDER BY batch_date DESC) AS rn
    FROM lines WHERE date_grd IS NOT NULL) WHERE rn = 1
),
receipt AS (
  SELECT po, pos, ev, batch_date, supplier_id,
         CASE WHEN regexp_full_match(date_grd, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}')
                   AND year(try_strptime(date_grd, '%d.%m.%Y')) >= 1
              THEN CAST(try_strptime(date_grd, '%d.%m.%Y') AS DATE) END AS receipt_date,
         CAST(due AS DATE) AS expected_date
  FROM rcv
)"""

RECEIPT_DELAY_SQL = "WITH " + RECEIPT_CTE + """
SELECT *, CAST(receipt_date - expected_date AS INT) AS delay_days FROM receipt"""

REJECTION_RATE_BY_PART_SQL = "WITH " + LINES_CTE + """,
r AS (SELECT pn, count(DISTINCT (po, pos, ev)) AS received FROM lines
      WHERE pn IS NOT NULL AND date_grd IS NOT NULL GROUP BY 1),
n AS (SELECT l.pn, count(DISTINCT q.qn_no) AS notifications
      FROM quality_notes q JOIN lines l ON q.batch_date = l.batch_date AND q.po = l.po AND q.pos = l.pos
      WHERE l.pn IS NOT NULL GROUP BY 1)
SELECT coalesce(r.pn, n.pn) AS pn, coalesce(received, 0) AS received,
       coalesce(notifications, 0) AS notifications,
       CASE WHEN coalesce(received, 0) > 0 THEN coalesce(notifications, 0)::DOUBLE / received END AS rate
FROM r FULL JOIN n ON r.pn = n.pn"""

NOTIFICATIONS_BY_SUPPLIER_MONTH_SQL = """
WITH f AS (
  SELECT qn_no, arg_min((batch_date, po, qty), (batch_date, source_row)) AS x FROM quality_notes GROUP BY 1
),
s AS (SELECT po, min(supplier_id) AS supplier_id FROM po_lines
      WHERE po IS NOT NULL AND supplier_id IS NOT NULL GROUP BY 1)
SELECT s.supplier_id, CAST(date_trunc('month', x[1]) AS DATE) AS month,
       count(DISTINCT qn_no) AS notifications, sum(x[3]) AS claimed_qty
FROM f LEFT JOIN s ON x[2] = s.po GROUP BY ALL"""

PROGRAM_LATE_SHARE_SQL = "WITH " + LINES_CTE + f""",
o AS (SELECT l.*, p.program FROM lines l LEFT JOIN (SELECT DISTINCT pep, program FROM pep_programs) p ON l.pep = p.pep)
SELECT batch_date, program, count(*) FILTER (WHERE NOT delivered) AS open_lines,
       count(*) FILTER (WHERE {LATE}) AS late_lines,
       CASE WHEN count(*) FILTER (WHERE NOT delivered) > 0
            THEN (count(*) FILTER (WHERE {LATE}))::DOUBLE / count(*) FILTER (WHERE NOT delivered) END
         AS late_share
FROM o GROUP BY ALL"""

RESCHEDULE_RATE_BY_SUPPLIER_SQL = "WITH " + LINES_CTE + """,
p AS (
  SELECT batch_date, supplier_id, due,
         lag(due) OVER (PARTITION BY po, pos, ev ORDER BY batch_date) AS old_due
  FROM lines
)
SELECT batch_date, supplier_id, count(*) AS compared_lines,
       count(*) FILTER (WHERE due <> old_due) AS rescheduled_lines,
       avg(CASE WHEN due <> old_due THEN CAST(due AS DATE) - CAST(old_due AS DATE) END) AS mean_shift_days,
       (count(*) FILTER (WHERE due <> old_due))::DOUBLE / count(*) AS reschedule_rate
FROM p WHERE supplier_id IS NOT NULL AND due IS NOT NULL AND old_due IS NOT NULL
GROUP BY ALL"""

PART_PRICE_COMPARISON_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY po, pos, ev
        ORDER BY batch_date DESC, loaded_at DESC, source_file DESC, source_row DESC) AS rn
    FROM po_lines WHERE po IS NOT NULL)
  WHERE rn = 1 AND pn IS NOT NULL AND supplier_id IS NOT NULL AND net_price IS NOT NULL AND qty > 0
), offers AS (
  SELECT pn, supplier_id, count(*) AS order_lines, sum(qty) AS qty, sum(qty * net_price) AS spend,
         sum(qty * net_price) / sum(qty) AS avg_price
  FROM latest GROUP BY pn, supplier_id
)
SELECT *, min(avg_price) OVER (PARTITION BY pn) AS best_price, qty * min(avg_price) OVER (PARTITION BY pn) AS best_spend
FROM offers QUALIFY count(*) OVER (PARTITION BY pn) > 1"""
