"""Reference SQL (DuckDB dialect) for the data-quality audits in ``audits``."""

from __future__ import annotations

from procurelens.plans.weekly_sql import (
    CLASSIFY_SELECT,
    COMMENTS_CTE,
    DELIVERED_SQL,
    DUE_SQL,
    LINES_CTE,
    NOTIFICATIONS_CTE,
)

ONCE_CTE = """
once AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, source_row ORDER BY loaded_at) AS rn
    FROM buyer_comments) WHERE rn = 1
)"""

PO_ONCE_CTE = """
po_once AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, source_row ORDER BY loaded_at) AS rn
    FROM po_lines WHERE po IS NOT NULL) WHERE rn = 1
)"""

COMMENT_CLASSIFICATION_SQL = "WITH " + ONCE_CTE + f"""
SELECT source_file, source_row, batch_date, comment, rule, validity_days, comment_date,
       comment_date + validity_days AS expires
FROM (SELECT *, {CLASSIFY_SELECT} FROM once WHERE comment IS NOT NULL)"""

COMMENT_RULE_MIX_SQL = "WITH " + COMMENTS_CTE + f""",
c AS (SELECT *, {CLASSIFY_SELECT} FROM comments)
SELECT batch_date,
       CASE WHEN comment IS NULL THEN 'null comment' WHEN rule IS NULL THEN 'no rule' ELSE rule END AS rule,
       count(*) AS comments, count(*) FILTER (WHERE rule IS NOT NULL AND comment_date IS NOT NULL) AS dated_ok
FROM c GROUP BY ALL"""

COMMENT_VALIDATION_REASONS_SQL = "WITH " + LINES_CTE + "," + COMMENTS_CTE + f""",
j AS (
  SELECT l.batch_date, l.po, l.pos, l.ev, l.date_doc, c.source_file AS comment_file,
         c.source_row AS comment_row, c.comment
  FROM lines l LEFT JOIN comments c
    ON l.batch_date = c.batch_date AND l.po = c.po AND l.pos = c.pos AND l.ev = c.ev
), k AS (SELECT *, {CLASSIFY_SELECT} FROM j),
r AS (
  SELECT *, CASE WHEN coalesce(date_doc >= batch_date - INTERVAL 30 DAY, false) THEN 'grace'
                 WHEN comment IS NULL THEN 'no_comment' WHEN rule IS NULL THEN 'no_rule'
                 WHEN comment_date IS NULL THEN 'bad_date'
                 WHEN comment_date + validity_days <= batch_date THEN 'elapsed' ELSE 'fresh' END AS reason
  FROM k
)
SELECT batch_date, po, pos, ev, comment_file, comment_row, rule, reason,
       reason IN ('grace', 'elapsed') AS comment_valid FROM r"""

COMMENT_DUPLICATE_KEYS_SQL = "WITH " + COMMENTS_CTE + """
SELECT batch_date, po, pos, ev, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       count(DISTINCT comment) AS distinct_texts
FROM comments WHERE po IS NOT NULL AND pos IS NOT NULL AND ev IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

COMMENT_FILE_QUALITY_SQL = "WITH " + ONCE_CTE + f""",
c AS (SELECT *, {CLASSIFY_SELECT} FROM once),
present AS (SELECT DISTINCT batch_date, po, pos, ev FROM po_lines WHERE po IS NOT NULL)
SELECT c.source_file, min(c.batch_date) AS batch_date, bool_or(contains(c.source_file, '.xlsx')) AS read,
       count(*) AS row_count,
       count(*) FILTER (WHERE c.po IS NULL OR c.pos IS NULL OR c.ev IS NULL) AS null_keys,
       count(*) FILTER (WHERE p.po IS NOT NULL) AS matched,
       count(*) FILTER (WHERE c.rule IS NOT NULL) AS ruled,
       max(c.loaded_at) AS last_loaded
FROM c LEFT JOIN present p
  ON c.batch_date = p.batch_date AND c.po = p.po AND c.pos = p.pos AND c.ev = p.ev
GROUP BY c.source_file"""

LATEST_COMMENT_PER_LINE_SQL = "WITH " + ONCE_CTE + """
SELECT po, pos, ev, batch_date, comment, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY po, pos, ev
      ORDER BY batch_date DESC, loaded_at DESC, source_file DESC, source_row DESC) AS rn
  FROM once WHERE contains(source_file, '.xlsx') AND po IS NOT NULL AND pos IS NOT NULL
    AND ev IS NOT NULL AND comment IS NOT NULL)
WHERE rn = 1"""

ORPHAN_COMMENTS_SQL = "WITH " + COMMENTS_CTE + """,
present AS (SELECT DISTINCT batch_date, po, pos, ev FROM po_lines WHERE po IS NOT NULL)
SELECT c.batch_date, c.source_file, c.source_row, c.po, c.pos, c.ev,
       (SELECT max(p.batch_date) FROM present p
        WHERE p.po = c.po AND p.pos = c.pos AND p.ev = c.ev AND p.batch_date < c.batch_date) AS last_seen
FROM comments c
WHERE c.po IS NOT NULL AND c.pos IS NOT NULL AND c.ev IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM present p WHERE p.batch_date = c.batch_date AND p.po = c.po
                  AND p.pos = c.pos AND p.ev = c.ev)"""

LOOKUP_DUPLICATE_KEYS_SQL = """
SELECT 'pep_programs' AS lookup, pep AS key_text, count(*) AS row_count,
       count(DISTINCT {'p': program}) AS distinct_values
FROM pep_programs GROUP BY pep HAVING pep IS NULL OR count(*) > 1
UNION ALL
SELECT 'supplier_owners', CAST(supplier_id AS VARCHAR), count(*),
       count(DISTINCT {'a': area, 'b': buyer})
FROM supplier_owners GROUP BY supplier_id HAVING supplier_id IS NULL OR count(*) > 1"""

UNMAPPED_PEPS_SQL = "WITH " + LINES_CTE + """
SELECT batch_date, pep, count(*) AS lines,
       lower(trim(pep)) IN (SELECT lower(trim(pep)) FROM pep_programs) AS near_match
FROM lines WHERE pep IS NOT NULL AND pep NOT IN (SELECT pep FROM pep_programs)
GROUP BY batch_date, pep"""

UNOWNED_SUPPLIERS_SQL = "WITH " + LINES_CTE + """
SELECT batch_date, supplier_id, min(supplier) AS supplier, count(*) AS lines
FROM lines WHERE supplier_id IS NOT NULL
  AND supplier_id NOT IN (SELECT supplier_id FROM supplier_owners)
GROUP BY batch_date, supplier_id"""

SUPPLIER_NAME_CHANGES_SQL = "WITH " + PO_ONCE_CTE + """,
n AS (
  SELECT supplier_id, supplier, min(batch_date) AS first_batch, max(batch_date) AS last_batch,
         count(*) AS row_count
  FROM po_once WHERE supplier_id IS NOT NULL AND supplier IS NOT NULL GROUP BY ALL
)
SELECT * FROM n WHERE supplier_id IN (SELECT supplier_id FROM n GROUP BY 1 HAVING count(*) > 1)"""

UNMATCHED_NOTIFICATIONS_SQL = "WITH " + NOTIFICATIONS_CTE + """
SELECT batch_date, qn_no, po, pos, qty,
       CASE WHEN pos IS NULL THEN 'null_pos' ELSE 'no_position' END AS reason
FROM notes n
WHERE pos IS NULL OR NOT EXISTS (
  SELECT 1 FROM po_lines l WHERE l.po IS NOT NULL AND l.batch_date = n.batch_date
    AND l.po = n.po AND l.pos = n.pos)"""

UNPARSED_DUE_DATES_SQL = "WITH " + PO_ONCE_CTE + f"""
SELECT date_stat, count(*) AS row_count, min(batch_date) AS first_batch
FROM po_once WHERE date_stat IS NOT NULL AND ({DUE_SQL}) IS NULL GROUP BY date_stat"""

SNAPSHOT_KEY_CONFLICTS_SQL = "WITH " + PO_ONCE_CTE + """
SELECT batch_date, po, pos, ev, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       arg_max(source_file, (loaded_at, source_file, source_row)) AS winning_file,
       count(DISTINCT (pn, prchs_grp, pep, supplier_id, supplier, date_doc, date_del, date_stat, qty,
                       qty_del, ack, net_price, final_delivery, date_grd, center, ack_text, pr)) > 1
         AS differing
FROM po_once GROUP BY batch_date, po, pos, ev HAVING count(*) > 1"""

CORRECTION_IMPACT_SQL = "WITH " + PO_ONCE_CTE + f""",
f AS (SELECT *, {DELIVERED_SQL} AS delivered FROM po_once),
g AS (
  SELECT batch_date, po, pos, ev,
         arg_min((source_file, qty_del, delivered, loaded_at), (loaded_at, source_file, source_row)) AS o,
         arg_max((source_file, qty_del, delivered, loaded_at), (loaded_at, source_file, source_row)) AS w
  FROM f GROUP BY batch_date, po, pos, ev HAVING count(*) > 1
)
SELECT batch_date, po, pos, ev, o[1] AS original_file, w[1] AS winning_file,
       o[2] AS qty_del_before, w[2] AS qty_del_after, o[3] AS delivered_before, w[3] AS delivered_after,
       CAST(floor(epoch(w[4] - o[4]) / 86400) AS INT) AS days_late
FROM g"""

STALE_COMMENTS_SQL = "WITH " + LINES_CTE + "," + COMMENTS_CTE + """,
notes AS (
  SELECT batch_date, po, pos, ev, list_sort(list(DISTINCT comment)) AS notes
  FROM comments WHERE comment IS NOT NULL GROUP BY ALL
),
open_noted AS (
  SELECT l.batch_date, l.po, l.pos, l.ev, n.notes FROM lines l
  JOIN notes n ON l.batch_date = n.batch_date AND l.po = n.po AND l.pos = n.pos AND l.ev = n.ev
  WHERE NOT l.delivered
)
SELECT * FROM (
  SELECT a.batch_date, a.po, a.pos, a.ev,
         CAST((SELECT min(k) FROM range(1, 400) t(k) WHERE NOT EXISTS (
                 SELECT 1 FROM open_noted c
                 WHERE c.po = a.po AND c.pos = a.pos AND c.ev = a.ev AND c.notes = a.notes
                   AND c.batch_date = a.batch_date - CAST(7 * k AS INTEGER))) AS INT) AS streak
  FROM open_noted a)
WHERE streak >= 4"""
