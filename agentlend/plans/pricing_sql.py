"""Plain SQL statements of the top-up pricing results (DuckDB dialect), pricing date 2023-10-31."""

from agentlend.plans.bureau_sql import BUREAU_RULES, BUREAU_JOINED_CTE


def _quote_ctes(source: str) -> str:
    return f"""
q1 AS (
  SELECT *,
    CAST(CASE risk_grade WHEN 'Low Risk' THEN 24.5 WHEN 'Medium Risk' THEN 26.0 WHEN 'High Risk' THEN 27.5
         ELSE 0.0 END AS DOUBLE) AS topup_roi,
    CASE WHEN sanctioned_amount * 0.4 > 20000 THEN 20000.0 ELSE sanctioned_amount * 0.4 END AS base_topup
  FROM {source}
),
q2 AS (
  SELECT *,
    CASE WHEN adj < 10000 THEN 10000.0 ELSE adj END AS topup_amount
  FROM (SELECT *, CASE risk_grade WHEN 'Low Risk' THEN base_topup * 1.15 WHEN 'Medium Risk' THEN base_topup * 1.10
                  ELSE base_topup END AS adj FROM q1)
),
q3 AS (
  SELECT * EXCLUDE (adj),
    topup_amount * 0.0118 AS processing_fee,
    round_even(CASE WHEN topup_roi = 0 THEN -topup_amount / 6
      ELSE -topup_amount * (topup_roi / 1200) / (1 - pow(1 + topup_roi / 1200, -6)) END * 100, 0) / 100 AS emi_6m,
    round_even(CASE WHEN topup_roi = 0 THEN -topup_amount / 12
      ELSE -topup_amount * (topup_roi / 1200) / (1 - pow(1 + topup_roi / 1200, -12)) END * 100, 0) / 100 AS emi_12m,
    CAST(maturity_date - DATE '2023-10-31' AS DOUBLE) / 30 AS remaining_tenure,
    CAST(maturity_date - DATE '2023-10-31' AS DOUBLE) / 30 AS max_tenure
  FROM q2
)"""


TOPUP_QUOTE_SQL = f"""WITH {_quote_ctes('screening_list')}
SELECT urn, mobile_number, risk_grade, sanctioned_amount, topup_roi, base_topup, topup_amount, processing_fee,
  emi_6m, emi_12m, remaining_tenure, max_tenure
FROM q3"""

TOPUP_PRICING_RUN_SQL = f"""WITH {BUREAU_JOINED_CTE},
screened AS (SELECT * FROM joined WHERE {BUREAU_RULES}),{_quote_ctes('screened')}
SELECT * FROM q3"""

TOPUP_EXPOSURE_BY_GRADE_SQL = f"""WITH {BUREAU_JOINED_CTE},
screened AS (SELECT * FROM joined WHERE {BUREAU_RULES}),{_quote_ctes('screened')}
SELECT risk_grade, COUNT(*) AS candidates, COUNT(topup_amount) AS priced, SUM(topup_amount) AS total_amount,
  SUM(processing_fee) AS total_fee, AVG(topup_roi) AS avg_roi
FROM q3 GROUP BY risk_grade"""
