"""Plain SQL statements of the bureau screening results (DuckDB dialect).

Amounts are summed first and truncated toward zero afterwards (``trunc``, as a
plain cast to an integer would round).
"""


def _missing(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan'))"


def _parsed(c: str) -> str:
    return (
        f"CASE WHEN {_missing(c)} THEN NULL "
        f"WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END"
    )


def _readable(c: str) -> str:
    return f"({_missing(c)} OR ({_parsed(c)}) IS NOT NULL)"


_FIELDS = {
    "wof_amt_before_2years": "writeoff_before_2y",
    "wof_amt_inlast_2years": "writeoff_last_2y",
    "overdue_amt_non_clsdloans": "overdue_amt",
    "monthly_emi_amt_non_clsdloans": "instalment_amt",
    "oustanding_amt_non_clsdloans": "outstanding_amt",
}

PARSED_CTE = (
    "parsed AS (SELECT CASE WHEN reference_no = '' THEN NULL ELSE reference_no END AS applicant_id, "
    + ", ".join(f"{_parsed(src)} AS {out}" for src, out in _FIELDS.items())
    + " FROM bureau_records WHERE "
    + " AND ".join(_readable(src) for src in _FIELDS)
    + ")"
)

SUMMARY_CTE = (
    PARSED_CTE
    + """,
summary AS (
  SELECT applicant_id,
    CAST(COALESCE(SUM(writeoff_before_2y), 0) AS DECIMAL(28,2)) AS writeoff_before_2y,
    CAST(COALESCE(SUM(writeoff_last_2y), 0) AS DECIMAL(28,2)) AS writeoff_last_2y,
    CAST(COALESCE(SUM(overdue_amt), 0) AS DECIMAL(28,2)) AS overdue_amt,
    CAST(COALESCE(SUM(instalment_amt), 0) AS DECIMAL(28,2)) AS instalment_amt,
    CAST(COALESCE(SUM(outstanding_amt), 0) AS DECIMAL(28,2)) AS outstanding_amt,
    CAST(COALESCE(SUM(writeoff_before_2y), 0) + COALESCE(SUM(writeoff_last_2y), 0) AS DECIMAL(29,2))
      AS total_writeoff
  FROM parsed WHERE applicant_id IS NOT NULL GROUP BY applicant_id
)"""
)

TRUNCATED_SUMMARY_COLUMNS = """s.applicant_id,
    CAST(trunc(s.writeoff_before_2y) AS BIGINT) AS writeoff_before_2y,
    CAST(trunc(s.writeoff_last_2y) AS BIGINT) AS writeoff_last_2y,
    CAST(trunc(s.overdue_amt) AS BIGINT) AS overdue_amt,
    s.instalment_amt, s.outstanding_amt, s.total_writeoff"""

BUREAU_RULES = "overdue_amt = 0 AND writeoff_last_2y = 0 AND writeoff_before_2y <= 5000"

BUREAU_EXTRACT_INGEST_SQL = f"WITH {PARSED_CTE} SELECT * FROM parsed"

BUREAU_SUMMARY_SQL = f"WITH {SUMMARY_CTE} SELECT * FROM summary"

BUREAU_JOINED_CTE = f"""{SUMMARY_CTE},
joined AS (
  SELECT c.urn, c.mobile_number, c.branch_code, c.risk_grade, c.sanctioned_amount, c.maturity_date,
    {TRUNCATED_SUMMARY_COLUMNS}
  FROM screening_list c JOIN summary s ON c.mobile_number = s.applicant_id
)"""

BUREAU_SCREENING_RUN_SQL = f"WITH {BUREAU_JOINED_CTE} SELECT * FROM joined WHERE {BUREAU_RULES}"

BUREAU_REJECTIONS_SQL = f"""WITH {BUREAU_JOINED_CTE}
SELECT urn, mobile_number, overdue_amt, writeoff_last_2y, writeoff_before_2y,
  overdue_amt <> 0 AS fails_overdue, writeoff_last_2y <> 0 AS fails_recent_writeoff,
  writeoff_before_2y > 5000 AS fails_old_writeoff, ({BUREAU_RULES}) AS passes
FROM joined"""

BUREAU_UNMATCHED_CANDIDATES_SQL = f"""WITH {SUMMARY_CTE}
SELECT c.* FROM screening_list c
WHERE c.mobile_number IS NULL OR NOT EXISTS (SELECT 1 FROM summary s WHERE s.applicant_id = c.mobile_number)"""

HANDOFF_READ_SQL = "SELECT * FROM screening_list"

AGENT_LOAN_EXPOSURE_SQL = f"""WITH {SUMMARY_CTE},
roster AS (
  SELECT user_key, mobile_number, urn FROM field_agents
  WHERE user_key >= 3036 AND CAST(approved_on AS DATE) BETWEEN DATE '2021-04-01' AND DATE '2023-10-24'
),
own AS (
  SELECT urn,
    COUNT(*) FILTER (WHERE account_status IS NOT NULL AND lower(account_status) NOT LIKE '%close%') AS live_accounts,
    SUM(CASE WHEN account_status IS NOT NULL AND lower(account_status) NOT LIKE '%close%'
        THEN principal_outstanding END) AS outstanding,
    MAX(overdue_days) AS worst_dpd
  FROM loan_snapshots WHERE snapshot_date = DATE '2023-10-24' AND urn IS NOT NULL GROUP BY urn
)
SELECT r.user_key, r.urn, CAST(COALESCE(o.live_accounts, 0) AS BIGINT) AS live_accounts,
  CAST(COALESCE(o.outstanding, 0) AS DECIMAL(28,2)) AS outstanding, o.worst_dpd,
  s.outstanding_amt AS bureau_outstanding, s.instalment_amt AS bureau_instalments
FROM roster r LEFT JOIN own o ON o.urn = r.urn LEFT JOIN summary s ON s.applicant_id = r.mobile_number"""

BUREAU_PREFIXED_REFERENCES_SQL = """
WITH refs AS (
  SELECT reference_no, COUNT(*) AS tradelines, substr(reference_no, 2) AS mobile_number
  FROM bureau_records WHERE reference_no LIKE '0%' GROUP BY reference_no
),
mobiles AS (
  SELECT mobile_number, COUNT(*) AS candidate_rows FROM screening_list
  WHERE mobile_number IS NOT NULL GROUP BY mobile_number
)
SELECT r.reference_no, r.mobile_number, r.tradelines, m.candidate_rows
FROM refs r JOIN mobiles m ON m.mobile_number = r.mobile_number
WHERE NOT EXISTS (SELECT 1 FROM mobiles x WHERE x.mobile_number = r.reference_no)"""

BUREAU_TRADELINE_PROFILE_SQL = (
    "WITH t AS (SELECT bureau_member, account_type, "
    + " AND ".join(_readable(src) for src in _FIELDS)
    + " AS ok, reference_no, "
    + ", ".join(f"{_parsed(src)} AS {out}" for src, out in _FIELDS.items())
    + """ FROM bureau_records)
SELECT bureau_member, account_type, COUNT(*) AS tradelines, COUNT(*) FILTER (WHERE NOT ok) AS quarantined,
  COUNT(DISTINCT CASE WHEN ok AND reference_no <> '' THEN reference_no END) AS applicants,
  CAST(COALESCE(SUM(overdue_amt) FILTER (WHERE ok), 0) AS DECIMAL(28,2)) AS overdue_amt,
  CAST(COALESCE(SUM(writeoff_before_2y) FILTER (WHERE ok), 0) + COALESCE(SUM(writeoff_last_2y) FILTER (WHERE ok), 0)
    AS DECIMAL(29,2)) AS writeoff_amt,
  CAST(COALESCE(SUM(outstanding_amt) FILTER (WHERE ok), 0) AS DECIMAL(28,2)) AS outstanding_amt
FROM t GROUP BY bureau_member, account_type"""
)
