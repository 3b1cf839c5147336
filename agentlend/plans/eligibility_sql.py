"""Plain SQL statements of the stage-one results, with the standing parameters.

Each statement states what a job returns in ANSI-style SQL over tables named
as the inputs (DuckDB dialect), as an independent check of the DataFrame
plans.  Dates: as-of 2023-10-24, periods ending 2023-10-24, 2023-09-30 and
2023-08-31, sales labels Oct-23, Sep-23 and Aug-23.
"""

from agentlend.plans.bureau_sql import BUREAU_RULES, SUMMARY_CTE, TRUNCATED_SUMMARY_COLUMNS

ROSTER_CTE = """
roster AS (
  SELECT user_key, branch_name, branch_code, mobile_number, CAST(approved_on AS DATE) AS onboard_date, urn
  FROM field_agents
  WHERE user_key >= 3036
    AND CAST(approved_on AS DATE) BETWEEN DATE '2021-04-01' AND DATE '2023-10-24'
)"""

MONTHLY_GTV_CTE = """
gtv AS (
  SELECT user_key,
    CAST(SUM(CASE WHEN year_date = 'Aug-23' THEN itd_amount ELSE 0 END) AS DECIMAL(28,2)) AS gtv_m2,
    CAST(SUM(CASE WHEN year_date = 'Sep-23' THEN itd_amount ELSE 0 END) AS DECIMAL(28,2)) AS gtv_m1,
    CAST(SUM(CASE WHEN year_date = 'Oct-23' THEN itd_amount ELSE 0 END) AS DECIMAL(28,2)) AS gtv_m0
  FROM agent_txns
  GROUP BY user_key
)"""

LIVE_CTE = """
live AS (
  SELECT urn, COUNT(*) AS live_accounts
  FROM loan_snapshots
  WHERE snapshot_date = DATE '2023-10-24' AND urn IS NOT NULL
    AND account_status IS NOT NULL AND lower(account_status) NOT LIKE '%close%'
  GROUP BY urn
)"""

CLOSED_CTE = """
closed AS (
  SELECT urn, COUNT(*) AS closed_loans
  FROM loan_accounts
  WHERE account_closed = 1 AND urn IS NOT NULL AND closed_date <= DATE '2023-10-24'
  GROUP BY urn
)"""

DPD_CTE = """
dpd AS (
  SELECT urn,
    MAX(CASE WHEN snapshot_date = DATE '2023-10-24' THEN overdue_days END) AS dpd_m0,
    MAX(CASE WHEN snapshot_date = DATE '2023-09-30' THEN overdue_days END) AS dpd_m1,
    MAX(CASE WHEN snapshot_date = DATE '2023-08-31' THEN overdue_days END) AS dpd_m2
  FROM loan_snapshots
  WHERE snapshot_date IN (DATE '2023-10-24', DATE '2023-09-30', DATE '2023-08-31') AND urn IS NOT NULL
  GROUP BY urn
)"""

REPAYMENT_CTE = """
rep AS (
  SELECT urn, MIN(emi_paid) AS emi_paid, MAX(max_overdue_days) AS max_overdue_days
  FROM loan_snapshots
  WHERE snapshot_date = DATE '2023-10-24' AND urn IS NOT NULL
  GROUP BY urn
)"""

FLAG_CTES = """
wo AS (SELECT DISTINCT urn FROM writeoff_records WHERE written_back_status = 0 AND urn IS NOT NULL),
otr AS (SELECT DISTINCT urn FROM otr_loans WHERE urn IS NOT NULL),
dls AS (SELECT DISTINCT urn FROM dls_entries WHERE urn IS NOT NULL)"""

FEATURES_CTE = f"""{ROSTER_CTE},{MONTHLY_GTV_CTE},{LIVE_CTE},{CLOSED_CTE},{DPD_CTE},{REPAYMENT_CTE},{FLAG_CTES},
features AS (
  SELECT r.user_key, r.branch_name, r.branch_code, r.mobile_number, r.onboard_date, r.urn,
    CASE WHEN (DATE '2023-10-24' - r.onboard_date) / 30.44 >= 6 THEN 'Yes' ELSE 'No' END AS vintage_6m,
    CASE WHEN (DATE '2023-10-24' - r.onboard_date) / 30.44 >= 3 THEN '>=3 Month' ELSE '< 3 Months' END
      AS vintage_bucket,
    g.gtv_m2, g.gtv_m1, g.gtv_m0,
    CAST(g.gtv_m2 + g.gtv_m1 + g.gtv_m0 AS DOUBLE) / 3 AS gtv_avg,
    CASE WHEN CAST(g.gtv_m2 + g.gtv_m1 + g.gtv_m0 AS DOUBLE) / 3 >= 25000 THEN 'Yes' ELSE 'No' END AS gtv_ok,
    CAST(COALESCE(l.live_accounts, 0) AS BIGINT) AS live_accounts,
    CASE WHEN COALESCE(l.live_accounts, 0) = 0 THEN 'Inactive' ELSE 'Active' END AS activity_status,
    c.closed_loans, d.dpd_m0, d.dpd_m1, d.dpd_m2, p.emi_paid, p.max_overdue_days,
    CASE WHEN wo.urn IS NULL THEN 'No' ELSE 'Yes' END AS writeoff,
    CASE WHEN otr.urn IS NULL THEN 'No' ELSE 'Yes' END AS otr,
    CASE WHEN dls.urn IS NULL THEN 'No' ELSE 'Yes' END AS dls
  FROM roster r
  LEFT JOIN gtv g ON g.user_key = r.user_key
  LEFT JOIN live l ON l.urn = r.urn
  LEFT JOIN closed c ON c.urn = r.urn
  LEFT JOIN dpd d ON d.urn = r.urn
  LEFT JOIN rep p ON p.urn = r.urn
  LEFT JOIN wo ON wo.urn = r.urn
  LEFT JOIN otr ON otr.urn = r.urn
  LEFT JOIN dls ON dls.urn = r.urn
)"""

RULES_PREDICATE = """
  vintage_bucket = '>=3 Month' AND gtv_ok = 'Yes'
  AND (emi_paid >= 12 OR emi_paid IS NULL)
  AND (dpd_m0 = 0 OR dpd_m0 IS NULL) AND (dpd_m1 = 0 OR dpd_m1 IS NULL) AND (dpd_m2 = 0 OR dpd_m2 IS NULL)
  AND (max_overdue_days <= 30 OR max_overdue_days IS NULL)
  AND writeoff = 'No' AND otr = 'No' AND dls = 'No'"""

RULE_FLAG_COLUMNS = """
    vintage_bucket = '>=3 Month' AS ok_vintage,
    gtv_ok = 'Yes' AS ok_gtv,
    COALESCE(emi_paid >= 12, TRUE) AS ok_emi,
    COALESCE(dpd_m0 = 0, TRUE) AS ok_dpd_m0,
    COALESCE(dpd_m1 = 0, TRUE) AS ok_dpd_m1,
    COALESCE(dpd_m2 = 0, TRUE) AS ok_dpd_m2,
    COALESCE(max_overdue_days <= 30, TRUE) AS ok_overdue,
    writeoff = 'No' AS ok_writeoff,
    otr = 'No' AS ok_otr,
    dls = 'No' AS ok_dls"""

AGENT_ROSTER_SQL = f"WITH {ROSTER_CTE} SELECT * FROM roster"

AGENT_VINTAGE_SQL = f"""WITH {ROSTER_CTE}
SELECT user_key, onboard_date, CAST(DATE '2023-10-24' - onboard_date AS INTEGER) AS vintage_days,
  CASE WHEN (DATE '2023-10-24' - onboard_date) / 30.44 >= 3 THEN '>=3 Month' ELSE '< 3 Months' END AS vintage_bucket,
  CASE WHEN (DATE '2023-10-24' - onboard_date) / 30.44 >= 6 THEN 'Yes' ELSE 'No' END AS vintage_6m
FROM roster"""

MONTHLY_GTV_SQL = f"WITH {MONTHLY_GTV_CTE} SELECT * FROM gtv"

GTV_QUALIFIED_AGENTS_SQL = f"""WITH {ROSTER_CTE},{MONTHLY_GTV_CTE}
SELECT r.user_key, r.branch_code, r.urn, r.onboard_date, g.gtv_m2, g.gtv_m1, g.gtv_m0,
  CAST(g.gtv_m2 + g.gtv_m1 + g.gtv_m0 AS DOUBLE) / 3 AS gtv_avg
FROM roster r JOIN gtv g ON g.user_key = r.user_key
WHERE (DATE '2023-10-24' - r.onboard_date) / 30.44 >= 3
  AND CAST(g.gtv_m2 + g.gtv_m1 + g.gtv_m0 AS DOUBLE) / 3 >= 25000"""

LIVE_ACCOUNT_COUNT_SQL = f"WITH {LIVE_CTE} SELECT * FROM live"
CLOSED_LOAN_COUNT_SQL = f"WITH {CLOSED_CTE} SELECT * FROM closed"
MONTHLY_MAX_DPD_SQL = f"WITH {DPD_CTE} SELECT * FROM dpd"
REPAYMENT_STATS_SQL = f"WITH {REPAYMENT_CTE} SELECT * FROM rep"
WRITEOFF_FLAGS_SQL = f"WITH {FLAG_CTES} SELECT urn, 'Yes' AS writeoff FROM wo"
OTR_FLAGS_SQL = f"WITH {FLAG_CTES} SELECT urn, 'Yes' AS otr FROM otr"
DLS_FLAGS_SQL = f"WITH {FLAG_CTES} SELECT urn, 'Yes' AS dls FROM dls"

AGENT_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"

ELIGIBILITY_RUN_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features WHERE {RULES_PREDICATE}"

ELIGIBILITY_RULE_FLAGS_SQL = f"""WITH {FEATURES_CTE},
flags AS (SELECT user_key, branch_code, {RULE_FLAG_COLUMNS} FROM features)
SELECT *, ok_vintage AND ok_gtv AND ok_emi AND ok_dpd_m0 AND ok_dpd_m1 AND ok_dpd_m2 AND ok_overdue
  AND ok_writeoff AND ok_otr AND ok_dls AS eligible
FROM flags"""

_RULES = ("vintage", "gtv", "emi", "dpd_m0", "dpd_m1", "dpd_m2", "overdue", "writeoff", "otr", "dls")


def _first_failing(i: int) -> str:
    before = " AND ".join([f"ok_{r}" for r in _RULES[:i]] + [f"NOT ok_{_RULES[i]}"])
    return before


REJECTION_REASON_COUNTS_SQL = f"""WITH {FEATURES_CTE},
flags AS (SELECT {RULE_FLAG_COLUMNS} FROM features)
""" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS rule_order, '{r}' AS rule, "
    f"CAST(COUNT(*) FILTER (WHERE NOT ok_{r}) AS BIGINT) AS failing, "
    f"CAST(COUNT(*) FILTER (WHERE {_first_failing(i)}) AS BIGINT) AS first_failing FROM flags"
    for i, r in enumerate(_RULES)
)

# ---------------------------------------------------------------- stage one chained with the bureau screen

SCREENED_AGENTS_SQL = f"""WITH {FEATURES_CTE},{SUMMARY_CTE},
eligible AS (SELECT * FROM features WHERE {RULES_PREDICATE}),
joined AS (SELECT e.*, {TRUNCATED_SUMMARY_COLUMNS} FROM eligible e JOIN summary s ON e.mobile_number = s.applicant_id)
SELECT * FROM joined WHERE {BUREAU_RULES}"""

_FLAGGED_WITH_BUREAU = f"""WITH {FEATURES_CTE},{SUMMARY_CTE},
flags AS (SELECT user_key, branch_code, mobile_number, {RULE_FLAG_COLUMNS} FROM features),
fb AS (
  SELECT f.*, t.applicant_id IS NOT NULL AS has_bureau,
    COALESCE(t.overdue_amt = 0, FALSE) AS b_overdue,
    COALESCE(t.writeoff_last_2y = 0, FALSE) AS b_recent,
    COALESCE(t.writeoff_before_2y <= 5000, FALSE) AS b_old,
    f.ok_vintage AND f.ok_gtv AND f.ok_emi AND f.ok_dpd_m0 AND f.ok_dpd_m1 AND f.ok_dpd_m2 AND f.ok_overdue
      AND f.ok_writeoff AND f.ok_otr AND f.ok_dls AS eligible
  FROM flags f LEFT JOIN (SELECT {TRUNCATED_SUMMARY_COLUMNS} FROM summary s) t ON t.applicant_id = f.mobile_number
)"""

_FUNNEL = [
    ("roster", "TRUE"),
    ("vintage", "ok_vintage"),
    ("sales_average", "ok_gtv"),
    ("instalments_paid", "ok_emi"),
    ("clean_dpd", "ok_dpd_m0 AND ok_dpd_m1 AND ok_dpd_m2"),
    ("worst_overdue", "ok_overdue"),
    ("no_writeoff", "ok_writeoff"),
    ("no_otr", "ok_otr"),
    ("not_on_dls", "ok_dls"),
    ("has_bureau_record", "has_bureau"),
    ("no_overdue_amount", "b_overdue"),
    ("no_recent_writeoff", "b_recent"),
    ("old_writeoff_limit", "b_old"),
]

ELIGIBILITY_FUNNEL_SQL = _FLAGGED_WITH_BUREAU + "\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS step, '{name}' AS name, CAST(COUNT(*) AS BIGINT) AS agents FROM fb WHERE "
    + " AND ".join(f"({c})" for _, c in _FUNNEL[: i + 1])
    for i, (name, _) in enumerate(_FUNNEL)
)

BRANCH_ELIGIBILITY_SUMMARY_SQL = f"""{_FLAGGED_WITH_BUREAU}
SELECT branch_code, COUNT(*) AS roster,
  COUNT(*) FILTER (WHERE eligible) AS eligible,
  COUNT(*) FILTER (WHERE eligible AND b_overdue AND b_recent AND b_old) AS screened,
  CAST(COUNT(*) FILTER (WHERE eligible) AS DOUBLE) / COUNT(*) AS eligible_share
FROM fb GROUP BY branch_code"""

AGENT_SCREENING_OUTCOME_SQL = f"""{_FLAGGED_WITH_BUREAU}
SELECT user_key, branch_code, CASE """ + " ".join(
    f"WHEN NOT ({c}) THEN '{name}'" for name, c in _FUNNEL[1:]
) + """ END AS first_failed_step,
  """ + " AND ".join(f"({c})" for _, c in _FUNNEL[1:]) + """ AS screened
FROM fb"""

# ---------------------------------------------------------------- every month end the snapshots support

_MONTH_END_BEFORE = "CAST(date_trunc('month', {d}) - INTERVAL 1 DAY AS DATE)"

MULTI_DATE_FEATURES_CTE = f"""
snap_dates AS (SELECT DISTINCT snapshot_date AS d FROM loan_snapshots),
p1 AS (SELECT d AS as_of, {_MONTH_END_BEFORE.format(d='d')} AS e1 FROM snap_dates),
periods AS (
  SELECT as_of, as_of AS e0, e1, {_MONTH_END_BEFORE.format(d='e1')} AS e2,
    strftime(as_of, '%b-%y') AS l0, strftime(e1, '%b-%y') AS l1,
    strftime({_MONTH_END_BEFORE.format(d='e1')}, '%b-%y') AS l2
  FROM p1
  WHERE e1 IN (SELECT d FROM snap_dates) AND {_MONTH_END_BEFORE.format(d='e1')} IN (SELECT d FROM snap_dates)
),
mroster AS (
  SELECT p.as_of, a.user_key, a.branch_code, a.mobile_number, a.urn, CAST(a.approved_on AS DATE) AS onboard_date
  FROM field_agents a JOIN periods p
    ON a.user_key >= 3036 AND CAST(a.approved_on AS DATE) BETWEEN DATE '2021-04-01' AND p.as_of
),
mgtv AS (
  SELECT p.as_of, t.user_key,
    SUM(CASE WHEN t.year_date = p.l2 THEN t.itd_amount ELSE 0 END) AS m2,
    SUM(CASE WHEN t.year_date = p.l1 THEN t.itd_amount ELSE 0 END) AS m1,
    SUM(CASE WHEN t.year_date = p.l0 THEN t.itd_amount ELSE 0 END) AS m0
  FROM agent_txns t CROSS JOIN periods p GROUP BY p.as_of, t.user_key
),
mdpd AS (
  SELECT p.as_of, s.urn,
    MAX(CASE WHEN s.snapshot_date = p.e0 THEN s.overdue_days END) AS dpd_m0,
    MAX(CASE WHEN s.snapshot_date = p.e1 THEN s.overdue_days END) AS dpd_m1,
    MAX(CASE WHEN s.snapshot_date = p.e2 THEN s.overdue_days END) AS dpd_m2,
    MIN(CASE WHEN s.snapshot_date = p.e0 THEN s.emi_paid END) AS emi_paid,
    MAX(CASE WHEN s.snapshot_date = p.e0 THEN s.max_overdue_days END) AS max_overdue_days
  FROM loan_snapshots s JOIN periods p ON s.snapshot_date IN (p.e0, p.e1, p.e2)
  WHERE s.urn IS NOT NULL GROUP BY p.as_of, s.urn
),{FLAG_CTES},
mflags AS (
  SELECT r.as_of, r.user_key, r.branch_code, r.urn,
    CAST(g.m2 + g.m1 + g.m0 AS DOUBLE) / 3 AS gtv_avg, d.dpd_m0,
    (r.as_of - r.onboard_date) / 30.44 >= 3 AS ok_vintage,
    COALESCE(CAST(g.m2 + g.m1 + g.m0 AS DOUBLE) / 3 >= 25000, FALSE) AS ok_gtv,
    COALESCE(d.emi_paid >= 12, TRUE) AS ok_emi,
    COALESCE(d.dpd_m0 = 0, TRUE) AS ok_dpd_m0,
    COALESCE(d.dpd_m1 = 0, TRUE) AS ok_dpd_m1,
    COALESCE(d.dpd_m2 = 0, TRUE) AS ok_dpd_m2,
    COALESCE(d.max_overdue_days <= 30, TRUE) AS ok_overdue,
    wo.urn IS NULL AS ok_writeoff, otr.urn IS NULL AS ok_otr, dls.urn IS NULL AS ok_dls
  FROM mroster r
  LEFT JOIN mgtv g ON g.as_of = r.as_of AND g.user_key = r.user_key
  LEFT JOIN mdpd d ON d.as_of = r.as_of AND d.urn = r.urn
  LEFT JOIN wo ON wo.urn = r.urn
  LEFT JOIN otr ON otr.urn = r.urn
  LEFT JOIN dls ON dls.urn = r.urn
),
mfeatures AS (
  SELECT *, """ + " AND ".join(f"ok_{r}" for r in _RULES) + """ AS eligible FROM mflags
)"""

ELIGIBILITY_BACKFILL_SQL = f"""WITH {MULTI_DATE_FEATURES_CTE}
SELECT as_of, user_key, branch_code, urn, gtv_avg, dpd_m0 FROM mfeatures WHERE eligible"""

BRANCH_ELIGIBILITY_TREND_SQL = f"""WITH {MULTI_DATE_FEATURES_CTE}
SELECT as_of, branch_code, COUNT(*) AS roster, COUNT(*) FILTER (WHERE eligible) AS eligible,
  CAST(COUNT(*) FILTER (WHERE eligible) AS DOUBLE) / COUNT(*) AS eligible_share
FROM mfeatures GROUP BY as_of, branch_code"""

_CHANGED = ", ".join(f"CASE WHEN a.ok_{r} <> b.ok_{r} THEN '{r}' END" for r in _RULES)

ELIGIBILITY_CHANGE_SQL = f"""WITH {MULTI_DATE_FEATURES_CTE},
b AS (SELECT * FROM mfeatures WHERE as_of = DATE '2023-09-30'),
a AS (SELECT * FROM mfeatures WHERE as_of = DATE '2023-10-24')
SELECT COALESCE(a.user_key, b.user_key) AS user_key,
  CASE WHEN COALESCE(a.eligible, FALSE) THEN 'gained' ELSE 'lost' END AS change,
  CASE WHEN a.user_key IS NULL OR b.user_key IS NULL THEN CAST([] AS VARCHAR[])
       ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS rules_changed
FROM a FULL OUTER JOIN b ON a.user_key = b.user_key
WHERE COALESCE(a.eligible, FALSE) <> COALESCE(b.eligible, FALSE)"""
