"""Plain SQL statements of the single-operator views and data-quality reports (DuckDB dialect)."""

_LABEL_MONTH = "CAST(strptime('01-' || year_date, '%d-%b-%y') AS DATE)"
_LIVE = "(account_status IS NOT NULL AND lower(account_status) NOT LIKE '%close%')"


def _bucket(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'unknown' WHEN {c} <= 0 THEN 'current' WHEN {c} <= 30 THEN '1-30' "
        f"WHEN {c} <= 60 THEN '31-60' WHEN {c} <= 90 THEN '61-90' ELSE '90+' END"
    )


SNAPSHOT_COMPLETENESS_SQL = """
SELECT p.period, p.snapshot_date, CAST(COUNT(s.snapshot_date) AS BIGINT) AS row_count,
  COUNT(s.snapshot_date) > 0 AS present
FROM (VALUES (0, DATE '2023-10-24'), (1, DATE '2023-09-30'), (2, DATE '2023-08-31')) p(period, snapshot_date)
LEFT JOIN loan_snapshots s ON s.snapshot_date = p.snapshot_date
GROUP BY p.period, p.snapshot_date"""

SNAPSHOT_WINDOW_SQL = """
SELECT * FROM loan_snapshots
WHERE snapshot_date IN (DATE '2023-10-24', DATE '2023-09-30', DATE '2023-08-31')"""

_PERIODS = """
WITH d AS (SELECT DISTINCT snapshot_date FROM loan_snapshots),
p AS (
  SELECT snapshot_date, o AS "offset",
    CAST(date_trunc('month', snapshot_date) - to_months(o) AS DATE) AS period_start
  FROM d, (VALUES (0), (1), (2)) t(o)
),
q AS (
  SELECT *, CASE WHEN "offset" = 0 THEN snapshot_date ELSE last_day(period_start) END AS period_end FROM p
)"""

MONTH_LABELS_SQL = _PERIODS + """
SELECT snapshot_date, CAST("offset" AS INTEGER) AS "offset", strftime(period_start, '%b-%y') AS month_label FROM q"""

PERIOD_BOUNDS_SQL = _PERIODS + """
SELECT snapshot_date, CAST("offset" AS INTEGER) AS "offset", period_start, period_end,
  strftime(period_end, '%d%b%Y') AS end_label
FROM q"""

ROSTER_QUALITY_REPORT_SQL = """
SELECT 'null_urn' AS "check", COUNT(*) FILTER (WHERE urn IS NULL) AS agents FROM field_agents
UNION ALL SELECT 'null_mobile', COUNT(*) FILTER (WHERE mobile_number IS NULL) FROM field_agents
UNION ALL SELECT 'shared_mobile', COALESCE(SUM(n), 0) FROM (
  SELECT COUNT(*) AS n FROM field_agents WHERE mobile_number IS NOT NULL GROUP BY mobile_number HAVING COUNT(*) > 1)
UNION ALL SELECT 'shared_urn', COALESCE(SUM(n), 0) FROM (
  SELECT COUNT(*) AS n FROM field_agents WHERE urn IS NOT NULL GROUP BY urn HAVING COUNT(*) > 1)
UNION ALL SELECT 'null_approved_on', COUNT(*) FILTER (WHERE approved_on IS NULL) FROM field_agents
UNION ALL SELECT 'approved_after_as_of', COUNT(*) FILTER (WHERE CAST(approved_on AS DATE) > DATE '2023-10-24')
  FROM field_agents
UNION ALL SELECT 'below_key_floor', COUNT(*) FILTER (WHERE user_key < 3036) FROM field_agents"""

SHARED_MOBILE_AGENTS_SQL = """
SELECT a.user_key, a.mobile_number, a.urn, g.n AS group_size
FROM field_agents a
JOIN (SELECT mobile_number, COUNT(*) AS n FROM field_agents WHERE mobile_number IS NOT NULL
      GROUP BY mobile_number HAVING COUNT(*) >= 2) g ON g.mobile_number = a.mobile_number"""

TXN_DEDUP_SQL = "SELECT DISTINCT ON (txn_id) * FROM agent_txns"

LATE_TXNS_SQL = f"""
WITH t AS (SELECT *, {_LABEL_MONTH} AS m FROM agent_txns)
SELECT txn_id, user_key, year_date, booked_at,
  CAST(date_diff('day', last_day(m), CAST(booked_at AS DATE)) AS INTEGER) AS days_late
FROM t WHERE CAST(booked_at AS DATE) >= m + INTERVAL 1 MONTH"""

ORPHAN_TXNS_SQL = f"""
WITH t AS (SELECT *, {_LABEL_MONTH} AS m FROM agent_txns)
SELECT user_key, COUNT(*) AS rows, CAST(SUM(itd_amount) AS DECIMAL(28,2)) AS gtv,
  arg_min(year_date, m) AS first_label, arg_max(year_date, m) AS last_label
FROM t WHERE NOT EXISTS (SELECT 1 FROM field_agents a WHERE a.user_key = t.user_key)
GROUP BY user_key"""

SNAPSHOT_STATUS_PROFILE_SQL = f"""
SELECT snapshot_date, account_status, COUNT(*) AS rows, {_LIVE} AS live
FROM loan_snapshots GROUP BY snapshot_date, account_status"""

SNAPSHOT_DUPLICATES_SQL = """
SELECT snapshot_date, account_no, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) = 1 AS identical
FROM (SELECT snapshot_date, account_no, urn, account_status, overdue_days, emi_paid, max_overdue_days,
        principal_outstanding, COUNT(*) AS n
      FROM loan_snapshots GROUP BY ALL)
GROUP BY snapshot_date, account_no HAVING SUM(n) > 1"""

LOAN_CLOSURE_GAPS_SQL = """
SELECT account_no, urn, issue FROM (
  SELECT account_no, urn,
    CASE WHEN account_closed = 1 AND closed_date IS NULL THEN 'closed_without_date'
         WHEN account_closed = 0 AND closed_date IS NOT NULL THEN 'date_without_close'
         WHEN closed_date < disbursed_date THEN 'closed_before_disbursal'
         WHEN account_closed = 0 AND maturity_date < DATE '2023-10-24' THEN 'open_past_maturity' END AS issue
  FROM loan_accounts)
WHERE issue IS NOT NULL"""

EXCLUSION_LIST_OVERLAP_SQL = """
WITH wo AS (SELECT DISTINCT urn FROM writeoff_records WHERE written_back_status = 0 AND urn IS NOT NULL),
otr AS (SELECT DISTINCT urn FROM otr_loans WHERE urn IS NOT NULL),
dls AS (SELECT DISTINCT urn FROM dls_entries WHERE urn IS NOT NULL)
SELECT 'writeoff' AS list, (SELECT COUNT(*) FROM writeoff_records) AS raw_rows, (SELECT COUNT(*) FROM wo) AS customers,
  (SELECT COUNT(*) FROM field_agents a WHERE a.urn IN (SELECT urn FROM wo)) AS agents
UNION ALL
SELECT 'otr', (SELECT COUNT(*) FROM otr_loans), (SELECT COUNT(*) FROM otr),
  (SELECT COUNT(*) FROM field_agents a WHERE a.urn IN (SELECT urn FROM otr))
UNION ALL
SELECT 'dls', (SELECT COUNT(*) FROM dls_entries), (SELECT COUNT(*) FROM dls),
  (SELECT COUNT(*) FROM field_agents a WHERE a.urn IN (SELECT urn FROM dls))"""

WRITEOFF_RECOVERY_SUMMARY_SQL = """
WITH w AS (SELECT DISTINCT ON (writeoff_ref) * FROM writeoff_records)
SELECT fiscal_year, CAST(date_trunc('month', writeoff_date) AS DATE) AS month_start, COUNT(*) AS writeoffs,
  CAST(SUM(writeoff_amount) AS DECIMAL(28,2)) AS amount,
  COUNT(*) FILTER (WHERE written_back_status = 1) AS written_back,
  COUNT(*) FILTER (WHERE written_back_status IS NULL) AS unknown_status,
  CAST(COALESCE(SUM(writeoff_amount) FILTER (WHERE written_back_status = 0), 0) AS DECIMAL(28,2)) AS open_amount
FROM w GROUP BY 1, 2"""

GTV_ROLLING_3M_SQL = f"""
WITH t AS (SELECT user_key, {_LABEL_MONTH} AS m, itd_amount FROM agent_txns),
monthly AS (SELECT user_key, m, SUM(itd_amount) AS gtv FROM t WHERE m <= DATE '2023-10-01' GROUP BY 1, 2),
firsts AS (SELECT user_key, MIN(m) AS f FROM monthly GROUP BY 1),
dense AS (
  SELECT user_key, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), TIMESTAMP '2023-10-01', INTERVAL 1 MONTH))
    AS DATE) AS m FROM firsts
),
filled AS (
  SELECT d.user_key, d.m AS month_start,
    CAST(CASE WHEN mo.m IS NULL THEN 0 ELSE mo.gtv END AS DECIMAL(28,2)) AS gtv
  FROM dense d LEFT JOIN monthly mo ON mo.user_key = d.user_key AND mo.m = d.m
)
SELECT user_key, month_start, gtv,
  AVG(CAST(gtv AS DOUBLE)) OVER (PARTITION BY user_key ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
    AS avg_3m
FROM filled"""

BRANCH_MONTHLY_GTV_SQL = """
WITH pa AS (
  SELECT user_key, year_date, SUM(itd_amount) AS gtv, COUNT(*) AS n, bool_or(itd_amount > 0) AS has_sale
  FROM agent_txns GROUP BY user_key, year_date
)
SELECT a.branch_code, pa.year_date, CAST(SUM(pa.gtv) AS DECIMAL(28,2)) AS gtv, CAST(SUM(pa.n) AS BIGINT) AS rows,
  COUNT(*) FILTER (WHERE pa.has_sale) AS active_agents, CAST(MAX(pa.gtv) AS DECIMAL(28,2)) AS max_agent_gtv
FROM pa JOIN field_agents a ON a.user_key = pa.user_key
GROUP BY a.branch_code, pa.year_date"""

ONBOARDING_COHORT_GTV_SQL = f"""
WITH c AS (
  SELECT user_key, CAST(date_trunc('month', approved_on) AS DATE) AS cohort FROM field_agents
  WHERE approved_on IS NOT NULL
),
t AS (SELECT user_key, {_LABEL_MONTH} AS m, itd_amount FROM agent_txns)
SELECT c.cohort, CAST(date_diff('month', c.cohort, t.m) AS INTEGER) AS months_since,
  COUNT(DISTINCT t.user_key) AS agents, CAST(SUM(t.itd_amount) AS DECIMAL(28,2)) AS gtv
FROM t JOIN c ON c.user_key = t.user_key
GROUP BY 1, 2"""

TOP_BRANCHES_BY_GTV_SQL = """
WITH b AS (
  SELECT a.branch_code, CAST(SUM(t.itd_amount) AS DECIMAL(28,2)) AS gtv
  FROM agent_txns t JOIN field_agents a ON a.user_key = t.user_key
  WHERE t.year_date = 'Oct-23' GROUP BY a.branch_code HAVING SUM(t.itd_amount) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY gtv DESC, branch_code) AS INTEGER) AS rank, branch_code, gtv
FROM b ORDER BY rank LIMIT 10"""

DPD_BUCKET_MIGRATION_SQL = f"""
WITH s AS (SELECT DISTINCT ON (account_no, snapshot_date) account_no, snapshot_date, overdue_days FROM loan_snapshots),
d AS (
  SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS nxt
  FROM (SELECT DISTINCT snapshot_date FROM loan_snapshots)
),
moves AS (
  SELECT s.snapshot_date AS from_date, {_bucket('s.overdue_days')} AS from_bucket,
    CASE WHEN n.account_no IS NULL THEN 'gone' ELSE {_bucket('n.overdue_days')} END AS to_bucket
  FROM s JOIN d ON d.snapshot_date = s.snapshot_date AND d.nxt IS NOT NULL
  LEFT JOIN s n ON n.account_no = s.account_no AND n.snapshot_date = d.nxt
)
SELECT from_date, from_bucket, to_bucket, COUNT(*) AS accounts,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_date, from_bucket) AS share
FROM moves GROUP BY 1, 2, 3"""

PORTFOLIO_AT_RISK_SQL = """
WITH s AS (SELECT DISTINCT ON (snapshot_date, account_no) * FROM loan_snapshots),
j AS (
  SELECT s.*, a.branch_code FROM s JOIN loan_accounts a ON a.account_no = s.account_no
  WHERE NOT COALESCE(lower(s.account_status) LIKE '%close%', FALSE)
)
SELECT snapshot_date, branch_code, COUNT(*) AS accounts,
  CAST(SUM(principal_outstanding) AS DECIMAL(28,2)) AS outstanding,
  CAST(COALESCE(SUM(principal_outstanding) FILTER (WHERE overdue_days > 30), 0) AS DECIMAL(28,2)) AS at_risk,
  CASE WHEN SUM(principal_outstanding) <> 0
    THEN CAST(COALESCE(SUM(principal_outstanding) FILTER (WHERE overdue_days > 30), 0) AS DOUBLE)
         / CAST(SUM(principal_outstanding) AS DOUBLE) END AS par30
FROM j GROUP BY snapshot_date, branch_code"""

AGENT_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE tok AS (
  SELECT DISTINCT user_key, t FROM (
    SELECT user_key, 'm:' || mobile_number AS t FROM field_agents WHERE mobile_number IS NOT NULL
    UNION ALL SELECT user_key, 'u:' || urn FROM field_agents WHERE urn IS NOT NULL)
),
edges AS (SELECT DISTINCT a.user_key AS src, b.user_key AS dst FROM tok a JOIN tok b ON a.t = b.t),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS user_key, MIN(dst) AS cluster_id, COUNT(*) AS cluster_size
FROM reach GROUP BY src HAVING COUNT(*) >= 2"""

GTV_MONTHLY_TOTALS_SQL = """
SELECT user_key, year_date, CAST(SUM(itd_amount) AS DECIMAL(28,2)) AS gtv, COUNT(*) AS rows
FROM agent_txns GROUP BY user_key, year_date"""

LIVE_COUNTS_BY_SNAPSHOT_SQL = f"""
SELECT snapshot_date, urn, COUNT(*) AS live_accounts
FROM loan_snapshots WHERE urn IS NOT NULL AND {_LIVE}
GROUP BY snapshot_date, urn"""

HEAVY_CUSTOMERS_SQL = """
WITH latest AS (SELECT urn FROM loan_snapshots WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM loan_snapshots)),
counts AS (SELECT urn, COUNT(*) AS rows FROM latest GROUP BY urn)
SELECT urn, rows FROM counts WHERE rows >= 0.01 * (SELECT COUNT(*) FROM latest)"""
