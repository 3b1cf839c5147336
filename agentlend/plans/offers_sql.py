"""Plain SQL statements of the offer results (DuckDB dialect).

Offer date 2023-10-31, run at 2023-11-02 10:15:30, product BNPL.
"""

OFFER_PUBLISH_RUN_SQL = """
SELECT urn || '_' || branch_code || '_202311' AS offer_id, urn, branch_code, 'Y' AS pre_approved,
  'BNPL' AS product, '2023-10-01' AS start_date, '2023-10-31' AS end_date, CAST(0 AS INTEGER) AS risk_score,
  '17' AS top_up_roi, max_amount_approved, min_amount_approved, '2023-11-02 10:15:30' AS time_stamp
FROM approved_limits"""

OFFER_LIMIT_BOUNDS_SQL = """
SELECT urn, branch_code, CAST(round_even(max_amount_approved, 0) AS BIGINT) AS max_amount,
  CAST(15000 AS BIGINT) AS min_amount
FROM approved_limits"""

OFFER_DUPLICATE_AUDIT_SQL = """
SELECT offer_id, COUNT(*) AS copies, MIN(time_stamp) AS first_stamp, MAX(time_stamp) AS last_stamp,
  COUNT(DISTINCT time_stamp) AS distinct_stamps,
  COUNT(DISTINCT COALESCE(CAST(max_amount_approved AS VARCHAR), '~') || '|'
                 || COALESCE(CAST(min_amount_approved AS VARCHAR), '~')) = 1 AS same_amounts
FROM published_offers WHERE offer_id IS NOT NULL
GROUP BY offer_id HAVING COUNT(*) > 1"""

OFFER_BATCH_RECONCILIATION_SQL = """
WITH batch AS (
  SELECT urn, branch_code, MAX(max_amount_approved) AS batch_max FROM approved_limits
  WHERE urn IS NOT NULL AND branch_code IS NOT NULL GROUP BY urn, branch_code
),
prev AS (
  SELECT urn, branch_code, MAX(max_amount_approved) AS previous_max FROM published_offers
  WHERE start_date = (SELECT MAX(start_date) FROM published_offers) AND urn IS NOT NULL AND branch_code IS NOT NULL
  GROUP BY urn, branch_code
)
SELECT COALESCE(b.urn, p.urn) AS urn, COALESCE(b.branch_code, p.branch_code) AS branch_code,
  CASE WHEN b.urn IS NOT NULL AND p.urn IS NOT NULL THEN 'repeat' WHEN b.urn IS NOT NULL THEN 'new' ELSE 'dropped' END
    AS status,
  b.batch_max, p.previous_max
FROM batch b FULL OUTER JOIN prev p ON b.urn = p.urn AND b.branch_code = p.branch_code"""

_ROW_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "time_stamp", "urn", "branch_code", "pre_approved", "product", "start_date", "end_date", "risk_score",
        "top_up_roi", "max_amount_approved", "min_amount_approved",
    )
)

LATEST_OFFERS_CTE = f"""
latest AS (
  SELECT *, COUNT(*) OVER (PARTITION BY offer_id) AS copies FROM published_offers WHERE offer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY {_ROW_ORDER}) = 1
)"""

OFFER_HISTORY_LATEST_SQL = f"WITH {LATEST_OFFERS_CTE} SELECT * FROM latest"

OFFER_MONTHLY_SUMMARY_SQL = f"""
WITH {LATEST_OFFERS_CTE}
SELECT start_date, branch_code, COUNT(*) AS offers, SUM(max_amount_approved) AS total_max,
  AVG(max_amount_approved) AS avg_max
FROM latest GROUP BY start_date, branch_code"""

OFFER_UPSERT_SQL = """
WITH batch AS (
  SELECT urn || '_' || branch_code || '_202311' AS offer_id, urn, branch_code, 'Y' AS pre_approved,
    'BNPL' AS product, '2023-10-01' AS start_date, '2023-10-31' AS end_date, CAST(0 AS BIGINT) AS risk_score,
    '17' AS top_up_roi, max_amount_approved, min_amount_approved, '2023-11-02 10:15:30' AS time_stamp
  FROM approved_limits WHERE urn IS NOT NULL AND branch_code IS NOT NULL
),
one AS (
  SELECT * FROM batch
  QUALIFY row_number() OVER (
    PARTITION BY offer_id ORDER BY max_amount_approved DESC NULLS LAST, min_amount_approved DESC NULLS LAST) = 1
)
SELECT * FROM published_offers WHERE offer_id IS NULL OR offer_id NOT IN (SELECT offer_id FROM one)
UNION ALL
SELECT * FROM one"""
