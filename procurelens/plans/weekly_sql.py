"""Reference SQL (DuckDB dialect) for the weekly pipeline reports.

Each constant states in plain SQL what the Spark plan of the same name in
``weekly`` returns; the test suite runs both over the same tables and compares
them. Views are named after the landed tables.
"""

from __future__ import annotations

# Classified comments: rule, validity and real comment date (year >= 1).
CLASSIFY_SELECT = """
  CASE WHEN NOT regexp_matches(comment, '^\\([0-9]{2}/[0-9]{2}/[0-9]{4}\\) ') THEN NULL
       WHEN regexp_matches(substr(comment, 14), '^PENDING OF ACK \\([0-9]{2}/[0-9]{2}/[0-9]{4}\\)') THEN 'PENDING OF ACK'
       WHEN regexp_matches(substr(comment, 14), '^ADVANCE REQUEST \\([0-9]{2}/[0-9]{2}/[0-9]{4}\\)') THEN 'ADVANCE REQUEST TO L'
       WHEN starts_with(substr(comment, 14), 'FINAL SCHEDULE') THEN 'FINAL SCHEDULE NEW EDD'
       ELSE nullif(regexp_extract(substr(comment, 14), '^(ON GOING|PARTIAL SHIPMENT|SHIPPED|RMA|RR|DELAY|PO TO BE CANCELLED|BP - (ENGINEERING|EXPORT CONTROL|COMMERCIAL ISSUE|MATERIALS|LOGISTICS|QUOTE APPROVAL))', 1), '')
  END AS rule,
  CASE WHEN rule IS NULL THEN NULL
       WHEN rule = 'PENDING OF ACK' THEN 15
       WHEN rule IN ('ADVANCE REQUEST TO L', 'RR') THEN 7
       WHEN rule = 'PO TO BE CANCELLED' THEN 10000
       WHEN rule = 'FINAL SCHEDULE NEW EDD' THEN 1000
       ELSE 30 END AS validity_days,
  CASE WHEN rule IS NOT NULL AND year(try_strptime(substr(comment, 2, 10), '%d/%m/%Y')) >= 1
       THEN CAST(try_strptime(substr(comment, 2, 10), '%d/%m/%Y') AS DATE) END AS comment_date
"""

DUE_SQL = (
    "CASE WHEN regexp_full_match(date_stat, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')"
    " AND substr(date_stat, 1, 4) <> '0000' THEN TRY_CAST(date_stat AS TIMESTAMP) END"
)
DELIVERED_SQL = (
    "(date_grd IS NOT NULL OR final_delivery IS NOT NULL OR coalesce(qty = qty_del, false))"
)

LINES_CTE = f"""
lines AS (
  SELECT * EXCLUDE (rn), {DELIVERED_SQL} AS delivered, {DUE_SQL} AS due FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_date, po, pos, ev
                                 ORDER BY loaded_at DESC, source_file DESC, source_row DESC) AS rn
    FROM po_lines WHERE po IS NOT NULL) WHERE rn = 1
)"""

COMMENTS_CTE = """
comments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, source_row ORDER BY loaded_at) AS rn
    FROM buyer_comments WHERE contains(source_file, '.xlsx')) WHERE rn = 1
)"""

NOTIFICATIONS_CTE = """
notes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, source_row ORDER BY loaded_at) AS rn
    FROM quality_notes) WHERE rn = 1
)"""


def _validated_cte(valid_when: str) -> str:
    return f"""
joined AS (
  SELECT l.*, c.source_file AS comment_file, c.source_row AS comment_row, c.comment
  FROM lines l LEFT JOIN comments c
    ON l.batch_date = c.batch_date AND l.po = c.po AND l.pos = c.pos AND l.ev = c.ev
),
classified AS (
  SELECT *, {CLASSIFY_SELECT} FROM joined
),
validated AS (
  SELECT *,
    CASE WHEN coalesce(date_doc >= batch_date - INTERVAL 30 DAY, false) THEN true
         WHEN comment IS NULL OR rule IS NULL OR comment_date IS NULL THEN false
         ELSE {valid_when} END AS comment_valid
  FROM classified
)"""


VALIDATED_CTE = _validated_cte("comment_date + validity_days <= batch_date")
VALIDATED_FRESH_CTE = _validated_cte("batch_date <= comment_date + validity_days")


def _final_cte(program_expr: str = "p.program") -> str:
    return f"""
final AS (
  SELECT v.batch_date, v.po, v.pos, v.ev, v.comment_file, v.comment_row, v.supplier_id,
         v.supplier, coalesce(v.pep, 'Others') AS pep, {program_expr} AS program,
         coalesce(o.area, 'external') AS area, coalesce(o.buyer, 'external') AS buyer,
         v.date_stat, v.due, v.delivered, v.comment, v.comment_valid
  FROM validated v
  LEFT JOIN (SELECT DISTINCT pep, program FROM pep_programs) p ON v.pep = p.pep
  LEFT JOIN (SELECT DISTINCT supplier_id, coalesce(area, 'external') AS area, coalesce(buyer, 'external') AS buyer
             FROM supplier_owners) o
    ON v.supplier_id = o.supplier_id
)"""


FINAL_CTE = _final_cte()
FINAL_ALL_PROGRAMS_CTE = _final_cte("coalesce(p.program, 'Others')")

QN_FINAL_CTE = """
positions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, row_number() OVER (PARTITION BY batch_date, po, pos
        ORDER BY ev ASC NULLS LAST, area ASC NULLS FIRST, buyer ASC NULLS FIRST,
                 program ASC NULLS FIRST) AS rn
    FROM final f) WHERE rn = 1
),
qn_final AS (
  SELECT n.batch_date, n.qn_no, n.po, n.pos, n.qty, p.ev, p.supplier_id, p.supplier,
         p.area, p.buyer, p.program
  FROM notes n JOIN positions p ON n.batch_date = p.batch_date AND n.po = p.po AND n.pos = p.pos
)"""

KEY = "batch_date, supplier, area, buyer, program"
KEYED = "supplier IS NOT NULL AND program IS NOT NULL"

BASE = "WITH " + ",".join([LINES_CTE, COMMENTS_CTE, VALIDATED_CTE, FINAL_CTE])
BASE_QN = "WITH " + ",".join(
    [LINES_CTE, COMMENTS_CTE, NOTIFICATIONS_CTE, VALIDATED_CTE, FINAL_CTE, QN_FINAL_CTE]
)

DELIVERIES_SELECT = f"""
SELECT {KEY}, count(*) AS scheduled, count(*) FILTER (WHERE delivered) AS delivered
FROM final WHERE {KEYED}
  AND due >= CAST(batch_date - INTERVAL 7 DAY AS TIMESTAMP) AND due <= CAST(batch_date AS TIMESTAMP)
GROUP BY ALL"""
LATE_SELECT = f"""
SELECT {KEY}, count(*) AS late
FROM final WHERE {KEYED} AND NOT delivered AND due < CAST(batch_date AS TIMESTAMP)
GROUP BY ALL"""
COMMENT_RATE_SELECT = f"""
SELECT {KEY}, count(*) FILTER (WHERE comment_valid) AS comment_valid, count(*) AS total_lines
FROM final WHERE {KEYED} GROUP BY ALL"""
REJECTIONS_SELECT = f"""
SELECT {KEY}, count(*) AS rejections FROM qn_final WHERE {KEYED} GROUP BY ALL"""

PURCHASE_ORDERS_FLAGGED_SQL = (
    "WITH " + LINES_CTE + """
SELECT batch_date, po, pos, ev, supplier_id, supplier, pep, date_doc, date_stat, qty, qty_del,
       date_grd, final_delivery, delivered FROM lines"""
)

PO_COMMENTS_VALIDATED_SQL = (
    "WITH " + ",".join([LINES_CTE, COMMENTS_CTE, VALIDATED_CTE]) + """
SELECT batch_date, po, pos, ev, date_doc, comment_file, comment_row, comment, comment_valid
FROM validated"""
)

PO_FINAL_ENRICHED_SQL = BASE + """
SELECT batch_date, po, pos, ev, comment_file, comment_row, supplier_id, supplier, pep, program,
       area, buyer, date_stat, delivered, comment, comment_valid FROM final"""

QUALITY_NOTIFICATIONS_WEEKLY_SQL = (
    "WITH " + NOTIFICATIONS_CTE + "\nSELECT batch_date, qn_no, po, pos, qty FROM notes"
)

QN_FINAL_ATTRIBUTED_SQL = BASE_QN + "\nSELECT * FROM qn_final"

KPI_DELIVERIES_SQL = BASE + DELIVERIES_SELECT
KPI_LATE_PARTS_SQL = BASE + LATE_SELECT
KPI_COMMENT_RATE_SQL = BASE + COMMENT_RATE_SELECT
KPI_REJECTIONS_SQL = BASE_QN + REJECTIONS_SELECT

COMMENT_RATE_FRESH_SQL = (
    "WITH " + ",".join([LINES_CTE, COMMENTS_CTE, VALIDATED_FRESH_CTE, FINAL_CTE])
    + COMMENT_RATE_SELECT
)
KPI_LATE_PARTS_ALL_PROGRAMS_SQL = (
    "WITH " + ",".join([LINES_CTE, COMMENTS_CTE, VALIDATED_CTE, FINAL_ALL_PROGRAMS_CTE])
    + LATE_SELECT
)

STACKED_CTE = f"""
d AS ({DELIVERIES_SELECT}),
l AS ({LATE_SELECT}),
c AS ({COMMENT_RATE_SELECT}),
r AS ({REJECTIONS_SELECT}),
stacked AS (
  SELECT {KEY}, scheduled, delivered, 0::BIGINT AS late, 0::BIGINT AS rejections,
         0::BIGINT AS comment_valid, 0::BIGINT AS total_lines FROM d
  UNION ALL
  SELECT {KEY}, 0, 0, late, 0, 0, 0 FROM l
  UNION ALL
  SELECT {KEY}, 0, 0, 0, rejections, 0, 0 FROM r
  UNION ALL
  SELECT {KEY}, 0, 0, 0, 0, comment_valid, total_lines FROM c
)"""

KPI_ALL_STACKED_SQL = BASE_QN + "," + STACKED_CTE + "\nSELECT * FROM stacked"

WIDE_CTE = f"""
wide AS (
  SELECT {KEY}, sum(scheduled)::BIGINT AS scheduled, sum(delivered)::BIGINT AS delivered,
         sum(late)::BIGINT AS late, sum(rejections)::BIGINT AS rejections,
         sum(comment_valid)::BIGINT AS comment_valid, sum(total_lines)::BIGINT AS total_lines
  FROM stacked GROUP BY ALL
)"""

KPI_WIDE_SQL = BASE_QN + "," + STACKED_CTE + "," + WIDE_CTE + "\nSELECT * FROM wide"

SUMS = ", ".join(
    f"sum({m})::BIGINT AS {m}"
    for m in ("scheduled", "delivered", "late", "rejections", "comment_valid", "total_lines")
)

KPI_BY_LEVEL_SQL = BASE_QN + "," + STACKED_CTE + "," + WIDE_CTE + f"""
SELECT 'supplier' AS level, batch_date, supplier AS name, {SUMS} FROM wide GROUP BY ALL
UNION ALL
SELECT 'area', batch_date, area, {SUMS} FROM wide GROUP BY ALL
UNION ALL
SELECT 'buyer', batch_date, buyer, {SUMS} FROM wide GROUP BY ALL"""
