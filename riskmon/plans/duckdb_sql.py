"""DuckDB SQL for queries whose result plain SQL can state.

Each constant computes the same result as the job of the same name in
``riskmon.plans.jobs``, written independently and directly from the
definitions (for example AUC from average ranks rather than from a score
curve). The tables are expected as views named after the input tables. The
test suite runs both and compares them.
"""

from __future__ import annotations

# Current rows and current champion scores, shared by most statements. NaN is
# detected through its text form, which also catches NaN payloads that DuckDB's
# isnan() does not report.
CURRENT_ROWS = r"""
WITH files AS (
  SELECT file_id, arrived_at,
    CASE
      WHEN month_label IS NOT NULL THEN
        CASE WHEN regexp_matches(replace(trim(month_label), '_', '-'), '^[0-9]{4}-(0[1-9]|1[0-2])$')
             THEN replace(trim(month_label), '_', '-') END
      WHEN regexp_matches(regexp_extract(file_name, '([^/]*)$', 1), '^[0-9]{4}_(0[1-9]|1[0-2])(\.[^.]*)?$')
        THEN substr(regexp_extract(file_name, '([^/]*)$', 1), 1, 4) || '-' || substr(regexp_extract(file_name, '([^/]*)$', 1), 6, 2)
    END AS month
  FROM batch_files
),
la AS (
  SELECT app_id, file_id, partner_id, applied_at,
    CASE WHEN lower(CAST(funded_amnt AS VARCHAR)) LIKE '%nan' THEN NULL ELSE funded_amnt END AS funded_amnt,
    CASE WHEN lower(CAST(annual_inc AS VARCHAR)) LIKE '%nan' THEN NULL ELSE annual_inc END AS annual_inc,
    CASE WHEN lower(CAST(dti AS VARCHAR)) LIKE '%nan' THEN NULL ELSE dti END AS dti,
    CASE WHEN lower(CAST(int_rate AS VARCHAR)) LIKE '%nan' THEN NULL ELSE int_rate END AS int_rate,
    emp_length, term, sub_grade_num, home_ownership, purpose, is_default
  FROM loan_applications
),
checks AS (
  SELECT f.file_id, f.month, f.arrived_at,
    f.month IS NOT NULL AND count(l.funded_amnt) > 0 AND count(l.annual_inc) > 0 AND count(l.dti) > 0
      AND count(l.int_rate) > 0 AND count(l.emp_length) > 0 AND count(l.term) > 0
      AND count(l.sub_grade_num) > 0 AND count(l.home_ownership) > 0 AND count(l.purpose) > 0 AS accepted
  FROM files f LEFT JOIN la l ON l.file_id = f.file_id
  GROUP BY f.file_id, f.month, f.arrived_at
),
cur AS (
  SELECT app_id, month, file_id, partner_id, applied_at, funded_amnt, annual_inc, dti, int_rate, emp_length,
         term, sub_grade_num, home_ownership, purpose, is_default
  FROM (
    SELECT l.*, c.month,
      row_number() OVER (PARTITION BY l.app_id ORDER BY c.arrived_at DESC, l.file_id DESC) AS rn
    FROM la l JOIN checks c ON c.file_id = l.file_id
    WHERE c.accepted
  ) WHERE rn = 1
),
champ AS (
  SELECT app_id, CASE WHEN lower(CAST(pd_score AS VARCHAR)) LIKE '%nan' THEN NULL ELSE pd_score END AS pd_score, lgd_hat, ead_ratio
  FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM score_log WHERE model_version = 'pd-champion-2.3'
  ) WHERE rn = 1
),
scored AS (
  SELECT c.*, s.pd_score AS pd,
    CASE WHEN s.pd_score IS NULL THEN NULL ELSE LEAST(GREATEST(s.lgd_hat, 0), 1) END AS lgd,
    CASE WHEN s.pd_score IS NULL THEN NULL ELSE LEAST(GREATEST(s.ead_ratio, 0), 1) * c.funded_amnt END AS ead,
    c.int_rate / 100 * c.funded_amnt * c.term / 12 AS income
  FROM cur c LEFT JOIN champ s ON s.app_id = c.app_id
),
econ AS (
  SELECT *, pd * lgd * ead AS el,
    (1 - pd) * income - pd * lgd * ead AS ep,
    ((1 - pd) * income - pd * lgd * ead) / (funded_amnt + 1e-9) AS ep_ratio
  FROM scored
),
labelled AS (
  SELECT month, pd, is_default FROM econ WHERE pd IS NOT NULL AND is_default IS NOT NULL
)
"""

CURRENT_APPLICATIONS = CURRENT_ROWS + "SELECT * FROM cur"

EXPECTED_LOSS = CURRENT_ROWS + """
SELECT app_id, month, el, el / (funded_amnt + 1e-9) AS el_ratio FROM econ WHERE pd IS NOT NULL
"""

EXPECTED_PROFIT = CURRENT_ROWS + "SELECT app_id, month, ep, ep_ratio FROM econ WHERE pd IS NOT NULL"

APPROVE_LOANS = CURRENT_ROWS + """
SELECT app_id, month, ep_ratio, coalesce(ep_ratio > 0, false) AS approved FROM econ WHERE pd IS NOT NULL
"""

BREAKEVEN_PD = CURRENT_ROWS + """
SELECT app_id, month,
  CASE WHEN income IS NULL THEN NULL
       ELSE LEAST(GREATEST(income / (income + lgd * ead + 1e-9), 0), 1) END AS pd_cutoff
FROM econ WHERE pd IS NOT NULL
"""

INTEREST_INCOME = CURRENT_ROWS + "SELECT app_id, month, income FROM econ"

SCORE_LGD = CURRENT_ROWS + "SELECT app_id, month, CASE WHEN lgd_hat IS NOT NULL THEN LEAST(GREATEST(lgd_hat, 0), 1) END AS lgd FROM cur LEFT JOIN champ USING (app_id)"

SCORE_EAD = CURRENT_ROWS + "SELECT app_id, month, CASE WHEN ead_ratio IS NOT NULL THEN LEAST(GREATEST(ead_ratio, 0), 1) * funded_amnt END AS ead FROM cur LEFT JOIN champ USING (app_id)"

CLASSIFY_DEFAULT = CURRENT_ROWS + """
SELECT app_id, month, pd AS pd_score, CAST(pd >= 0.5 AS INTEGER) AS predicted_default FROM econ
"""

SCORE_FORMULA = CURRENT_ROWS + """
SELECT app_id, month,
  CASE WHEN dti IS NULL THEN NULL ELSE
    LEAST(GREATEST(0.05 + 0.55 * (sub_grade_num - 1) / 34.0 + 0.15 * LEAST(GREATEST(dti / 40, 0), 1), 0.01), 0.99) END AS pd,
  0.40 AS lgd, 0.75 * funded_amnt AS ead
FROM cur
"""

INTERACTION_FEATURES = CURRENT_ROWS + """
SELECT app_id, month, dti * term AS dti_x_term, annual_inc / (emp_length + 1) AS inc_stability FROM cur
"""

RATE_RESIDUAL = CURRENT_ROWS + """
SELECT app_id, month, int_rate - avg(int_rate) OVER (PARTITION BY month, sub_grade_num) AS int_rate_residual FROM cur
"""

COHORT_SUMMARY = CURRENT_ROWS + """
SELECT month, count(*) AS n_applications, avg(is_default) AS default_rate, avg(sub_grade_num) AS mean_grade
FROM cur GROUP BY month
"""

PORTFOLIO_METRICS = CURRENT_ROWS + """
, appr AS (SELECT *, coalesce(ep_ratio > 0, false) AS approved FROM econ)
SELECT month,
  count(*) AS n_applications,
  count(*) FILTER (WHERE approved) AS n_approved,
  count(*) FILTER (WHERE approved) / count(*) AS approval_rate,
  coalesce(sum(funded_amnt) FILTER (WHERE approved), 0) AS total_exposure,
  avg(is_default) FILTER (WHERE approved) AS observed_default_rate,
  coalesce(sum(el) FILTER (WHERE approved), 0) AS total_el,
  coalesce(sum(ep) FILTER (WHERE approved), 0) AS total_ep,
  avg(el / (funded_amnt + 1e-9)) FILTER (WHERE approved) AS mean_el_ratio,
  avg(ep_ratio) FILTER (WHERE approved) AS mean_ep_ratio,
  avg(pd) FILTER (WHERE approved) AS mean_pd,
  avg(lgd) FILTER (WHERE approved) AS mean_lgd,
  avg(ead / (funded_amnt + 1e-9)) FILTER (WHERE approved) AS mean_ead_ratio,
  coalesce(sum(el) FILTER (WHERE approved), 0) / 1e6 AS el_m,
  coalesce(sum(ep) FILTER (WHERE approved), 0) / 1e6 AS ep_m,
  coalesce(sum(ep) FILTER (WHERE approved), 0) > 0 AS is_profitable
FROM appr GROUP BY month
"""

BRIER_SCORE = CURRENT_ROWS + """
SELECT month,
  CASE WHEN sum(is_default) = 0 OR sum(is_default) = count(*) THEN 0.25
       ELSE avg((pd - is_default) * (pd - is_default)) END AS brier
FROM labelled GROUP BY month
"""

CALIBRATION_GAP = CURRENT_ROWS + """
, c AS (SELECT month, LEAST(GREATEST(pd, 1e-7), 1 - 1e-7) AS p, is_default FROM labelled)
SELECT month, avg(p) AS mean_predicted_pd, avg(is_default) AS observed_default_rate,
  abs(avg(p) - avg(is_default)) AS calibration_error
FROM c GROUP BY month
"""

# AUC from the rank-sum (Mann-Whitney) statistic with average ranks for ties.
ROC_AUC = CURRENT_ROWS + """
, d AS (SELECT month, pd, count(*) AS n, sum(is_default) AS pos FROM labelled GROUP BY month, pd),
r AS (
  SELECT month, pd, n, pos,
    sum(n) OVER (PARTITION BY month ORDER BY pd ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS before
  FROM d
),
g AS (SELECT month, sum(pos) AS p, sum(n) - sum(pos) AS q, sum(pos * (before + (n + 1) / 2.0)) AS rank_sum FROM r GROUP BY month)
SELECT month, CASE WHEN p = 0 OR q = 0 THEN 0.5 ELSE (rank_sum - p * (p + 1) / 2.0) / (p * q) END AS auc FROM g
"""

KS_SEPARATION = CURRENT_ROWS + """
, d AS (SELECT month, pd, sum(is_default) AS pos, count(*) - sum(is_default) AS neg FROM labelled GROUP BY month, pd),
c AS (
  SELECT month,
    sum(pos) OVER (PARTITION BY month ORDER BY pd DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY month ORDER BY pd DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    sum(pos) OVER (PARTITION BY month) AS p, sum(neg) OVER (PARTITION BY month) AS q
  FROM d
)
SELECT month, CASE WHEN max(p) = 0 OR max(q) = 0 THEN 0.0 ELSE max(abs(tp / p - fp / q)) END AS ks FROM c GROUP BY month
"""

AVERAGE_PRECISION = CURRENT_ROWS + """
, d AS (SELECT month, pd, sum(is_default) AS pos, count(*) - sum(is_default) AS neg FROM labelled GROUP BY month, pd),
c AS (
  SELECT month, pos,
    sum(pos) OVER (PARTITION BY month ORDER BY pd DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY month ORDER BY pd DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    sum(pos) OVER (PARTITION BY month) AS p, sum(neg) OVER (PARTITION BY month) AS q
  FROM d
)
SELECT month, CASE WHEN max(p) = 0 OR max(q) = 0 THEN 0.0 ELSE sum(pos / p * tp / (tp + fp)) END AS pr_auc
FROM c GROUP BY month
"""

SNAPSHOT_PROFILE = """
WITH b AS (
  SELECT CASE WHEN lower(CAST(funded_amnt AS VARCHAR)) LIKE '%nan' THEN NULL ELSE funded_amnt END AS funded_amnt,
    CASE WHEN lower(CAST(annual_inc AS VARCHAR)) LIKE '%nan' THEN NULL ELSE annual_inc END AS annual_inc,
    CASE WHEN lower(CAST(dti AS VARCHAR)) LIKE '%nan' THEN NULL ELSE dti END AS dti,
    CASE WHEN lower(CAST(int_rate AS VARCHAR)) LIKE '%nan' THEN NULL ELSE int_rate END AS int_rate,
    CAST(emp_length AS DOUBLE) AS emp_length, CAST(term AS DOUBLE) AS term, CAST(sub_grade_num AS DOUBLE) AS sub_grade_num
  FROM baseline_snapshot
),
l AS (UNPIVOT b ON funded_amnt, annual_inc, dti, int_rate, emp_length, term, sub_grade_num INTO NAME feature VALUE value)
SELECT f.feature, count(l.value) AS n, avg(l.value) AS mean, stddev_samp(l.value) AS std, min(l.value) AS min, max(l.value) AS max
FROM (SELECT unnest(['funded_amnt', 'annual_inc', 'dti', 'int_rate', 'emp_length', 'term', 'sub_grade_num']) AS feature) f
LEFT JOIN l ON l.feature = f.feature
GROUP BY f.feature
"""

# Categorical PSI over the baseline's categories, with the share floor and renormalisation.
PSI_CATEGORICAL = CURRENT_ROWS + """
, base AS (
  SELECT 'home_ownership' AS feature, lower(trim(home_ownership)) AS label FROM baseline_snapshot
  UNION ALL SELECT 'purpose', lower(trim(purpose)) FROM baseline_snapshot
),
prod AS (
  SELECT month, 'home_ownership' AS feature, lower(trim(home_ownership)) AS label FROM cur
  UNION ALL SELECT month, 'purpose', lower(trim(purpose)) FROM cur
),
cats AS (SELECT feature, label, count(*) AS n FROM base WHERE label IS NOT NULL GROUP BY feature, label),
btot AS (SELECT feature, sum(n) AS nb, count(*) AS k FROM cats GROUP BY feature),
months AS (SELECT DISTINCT month FROM cur),
pc AS (
  SELECT p.month, p.feature, p.label, count(*) AS n
  FROM prod p JOIN cats c ON c.feature = p.feature AND c.label = p.label GROUP BY ALL
),
ptot AS (SELECT month, feature, sum(n) AS np FROM pc GROUP BY ALL),
unseen AS (
  SELECT p.month, p.feature, count(*) FILTER (WHERE p.label IS NOT NULL AND c.label IS NULL) AS n_unseen
  FROM prod p LEFT JOIN cats c ON c.feature = p.feature AND c.label = p.label GROUP BY ALL
),
grid AS (
  SELECT m.month, c.feature, c.label,
    greatest(c.n / b.nb, 1e-6) AS e,
    greatest(coalesce(pc.n / pt.np, 0), 1e-6) AS a
  FROM months m CROSS JOIN cats c JOIN btot b ON b.feature = c.feature
  LEFT JOIN pc ON pc.month = m.month AND pc.feature = c.feature AND pc.label = c.label
  LEFT JOIN ptot pt ON pt.month = m.month AND pt.feature = c.feature
),
norm AS (
  SELECT month, feature, a / sum(a) OVER (PARTITION BY month, feature) AS a, e / sum(e) OVER (PARTITION BY month, feature) AS e
  FROM grid
)
SELECT n.month, n.feature, sum((n.a - n.e) * ln(n.a / n.e)) AS psi, CAST(max(b.k) AS INTEGER) AS n_categories,
  max(u.n_unseen) AS n_unseen
FROM norm n JOIN btot b ON b.feature = n.feature JOIN unseen u ON u.month = n.month AND u.feature = n.feature
GROUP BY n.month, n.feature
"""


READ_PERIODS = CURRENT_ROWS + """
SELECT l.app_id, l.file_id, f.month, l.funded_amnt, l.annual_inc, l.dti, l.int_rate, l.emp_length, l.term,
  l.sub_grade_num, l.home_ownership, l.purpose, l.is_default
FROM la l JOIN files f ON f.file_id = l.file_id WHERE f.month IS NOT NULL
"""

READ_SNAPSHOT = """
SELECT row_id,
  CASE WHEN lower(CAST(funded_amnt AS VARCHAR)) LIKE '%nan' THEN NULL ELSE funded_amnt END AS funded_amnt,
  CASE WHEN lower(CAST(annual_inc AS VARCHAR)) LIKE '%nan' THEN NULL ELSE annual_inc END AS annual_inc,
  CASE WHEN lower(CAST(dti AS VARCHAR)) LIKE '%nan' THEN NULL ELSE dti END AS dti,
  CASE WHEN lower(CAST(int_rate AS VARCHAR)) LIKE '%nan' THEN NULL ELSE int_rate END AS int_rate,
  emp_length, term, sub_grade_num, home_ownership, purpose
FROM baseline_snapshot
"""

INGEST_BATCH = CURRENT_ROWS + """
, stats AS (
  SELECT f.file_id, f.month, count(l.file_id) AS n_rows, b.declared_rows,
    list_filter([
      CASE WHEN count(l.funded_amnt) = 0 THEN 'funded_amnt' END,
      CASE WHEN count(l.annual_inc) = 0 THEN 'annual_inc' END,
      CASE WHEN count(l.dti) = 0 THEN 'dti' END,
      CASE WHEN count(l.int_rate) = 0 THEN 'int_rate' END,
      CASE WHEN count(l.emp_length) = 0 THEN 'emp_length' END,
      CASE WHEN count(l.term) = 0 THEN 'term' END,
      CASE WHEN count(l.sub_grade_num) = 0 THEN 'sub_grade_num' END,
      CASE WHEN count(l.home_ownership) = 0 THEN 'home_ownership' END,
      CASE WHEN count(l.purpose) = 0 THEN 'purpose' END], lambda x: x IS NOT NULL) AS missing_columns,
    count(l.is_default) > 0 AS has_labels
  FROM files f JOIN batch_files b ON b.file_id = f.file_id LEFT JOIN la l ON l.file_id = f.file_id
  GROUP BY f.file_id, f.month, b.declared_rows
)
SELECT file_id, month, n_rows, declared_rows, CAST(9 - len(missing_columns) AS INTEGER) AS n_columns, missing_columns,
  has_labels, month IS NOT NULL AND len(missing_columns) = 0 AS accepted
FROM stats
"""

INSTALLMENT = CURRENT_ROWS + """
SELECT app_id, month,
  round(CASE WHEN int_rate = 0 THEN funded_amnt / term
             ELSE funded_amnt * (int_rate / 1200) / (1 - pow(1 + int_rate / 1200, -term)) END, 2) AS installment
FROM cur
"""

AFFORDABILITY_FEATURES = CURRENT_ROWS + """
, i AS (
  SELECT *, round(CASE WHEN int_rate = 0 THEN funded_amnt / term
               ELSE funded_amnt * (int_rate / 1200) / (1 - pow(1 + int_rate / 1200, -term)) END, 2) AS installment
  FROM cur
)
SELECT app_id, month, funded_amnt / (annual_inc + 1) AS loan_to_income,
  12 * installment / (annual_inc + 1) AS payment_burden, ln(1 + annual_inc) AS log_annual_inc
FROM i
"""

SCORE_SHIFT = CURRENT_ROWS + """
, base AS (
  SELECT LEAST(GREATEST(c.pd_score, 1e-7), 1 - 1e-7) AS s
  FROM baseline_snapshot b JOIN champ c ON c.app_id = b.row_id WHERE c.pd_score IS NOT NULL
),
prod AS (SELECT month, LEAST(GREATEST(pd, 1e-7), 1 - 1e-7) AS s FROM econ WHERE pd IS NOT NULL),
b AS (SELECT avg(s) AS mb, avg(CASE WHEN s > 0.30 THEN 1.0 ELSE 0.0 END) AS hb FROM base)
SELECT p.month, max(b.mb) AS mean_pd_baseline, avg(p.s) AS mean_pd_production, avg(p.s) - max(b.mb) AS mean_pd_shift,
  max(b.hb) AS high_risk_share_base, avg(CASE WHEN p.s > 0.30 THEN 1.0 ELSE 0.0 END) AS high_risk_share_prod
FROM prod p CROSS JOIN b GROUP BY p.month
"""

PERFORMANCE_COUNTS = CURRENT_ROWS + """
SELECT month, count(*) AS n_samples, sum(is_default) AS n_defaults, sum(is_default) / count(*) AS default_rate,
  CASE WHEN sum(is_default) = 0 OR sum(is_default) = count(*) THEN 0.25
       ELSE avg((pd - is_default) * (pd - is_default)) END AS brier,
  sum(is_default) = 0 OR sum(is_default) = count(*) AS single_class
FROM labelled GROUP BY month
"""

_PERFORMANCE_JOINED = (
    "SELECT c.month, c.n_samples, c.n_defaults, c.default_rate, a.auc, k.ks, c.brier, p.pr_auc, c.single_class FROM ("
    + PERFORMANCE_COUNTS
    + ") c JOIN ("
    + ROC_AUC
    + ") a ON a.month = c.month JOIN ("
    + KS_SEPARATION
    + ") k ON k.month = c.month JOIN ("
    + AVERAGE_PRECISION
    + ") p ON p.month = c.month"
)

_STATUSES = """
  CASE WHEN single_class THEN 'action' WHEN auc >= 0.75 THEN 'good' WHEN auc >= 0.70 THEN 'watch' ELSE 'action' END AS auc_status,
  CASE WHEN single_class THEN 'action' WHEN ks >= 0.40 THEN 'good' WHEN ks >= 0.30 THEN 'watch' ELSE 'action' END AS ks_status,
  CASE WHEN single_class THEN 'action' WHEN brier <= 0.16 THEN 'good' WHEN brier <= 0.22 THEN 'watch' ELSE 'action' END AS brier_status
"""

PERFORMANCE_REPORT = (
    "WITH j AS (" + _PERFORMANCE_JOINED + "), s AS (SELECT *, " + _STATUSES + " FROM j) "
    "SELECT month, n_samples, n_defaults, default_rate, auc, ks, brier, pr_auc, auc_status, ks_status, brier_status, "
    "CASE WHEN 'action' IN (auc_status, ks_status, brier_status) THEN 'action' "
    "WHEN 'watch' IN (auc_status, ks_status, brier_status) THEN 'watch' ELSE 'good' END AS overall FROM s"
)

PERFORMANCE_STATUS = (
    "WITH j AS (" + _PERFORMANCE_JOINED + "), s AS (SELECT *, " + _STATUSES + " FROM j) "
    "SELECT month, auc_status, ks_status, brier_status, "
    "CASE WHEN 'action' IN (auc_status, ks_status, brier_status) THEN 'action' "
    "WHEN 'watch' IN (auc_status, ks_status, brier_status) THEN 'watch' ELSE 'good' END AS overall, "
    "auc < 0.70 OR ks < 0.30 AS needs_retraining FROM s"
)

# PSI on the caller's edges (left-closed bins, open outer bins, both sides).
PSI_FIXED_EDGES = CURRENT_ROWS + """
, ed AS (SELECT DISTINCT feature, edge_no, edge FROM psi_bin_edges),
e AS (SELECT feature, list(edge ORDER BY edge_no) AS edges, count(*) - 1 AS k FROM ed GROUP BY feature),
b AS (
  SELECT
    CASE WHEN lower(CAST(funded_amnt AS VARCHAR)) LIKE '%nan' THEN NULL ELSE funded_amnt END AS funded_amnt,
    CASE WHEN lower(CAST(annual_inc AS VARCHAR)) LIKE '%nan' THEN NULL ELSE annual_inc END AS annual_inc,
    CASE WHEN lower(CAST(dti AS VARCHAR)) LIKE '%nan' THEN NULL ELSE dti END AS dti,
    CASE WHEN lower(CAST(int_rate AS VARCHAR)) LIKE '%nan' THEN NULL ELSE int_rate END AS int_rate
  FROM baseline_snapshot
),
bl AS (UNPIVOT b ON funded_amnt, annual_inc, dti, int_rate INTO NAME feature VALUE x),
pl AS (UNPIVOT (SELECT month, funded_amnt, annual_inc, dti, int_rate FROM cur) ON funded_amnt, annual_inc, dti, int_rate INTO NAME feature VALUE x),
bb AS (
  SELECT bl.feature, 1 + len(list_filter(e.edges[2:e.k], lambda t: bl.x >= t)) AS bin
  FROM bl JOIN e ON e.feature = bl.feature WHERE bl.x IS NOT NULL
),
pb AS (
  SELECT pl.month, pl.feature, 1 + len(list_filter(e.edges[2:e.k], lambda t: pl.x >= t)) AS bin
  FROM pl JOIN e ON e.feature = pl.feature WHERE pl.x IS NOT NULL
),
bc AS (SELECT feature, bin, count(*) AS n FROM bb GROUP BY ALL),
bt AS (SELECT feature, count(*) AS n FROM bb GROUP BY ALL),
pc AS (SELECT month, feature, bin, count(*) AS n FROM pb GROUP BY ALL),
pt AS (SELECT month, feature, count(*) AS n FROM pb GROUP BY ALL),
months AS (SELECT DISTINCT month FROM cur),
grid AS (
  SELECT m.month, e.feature, g.bin, e.k FROM months m CROSS JOIN e CROSS JOIN LATERAL (SELECT unnest(range(1, e.k + 1)) AS bin) g
),
cells AS (
  SELECT g.month, g.feature, g.k,
    greatest(coalesce(bc.n, 0) / nullif(bt.n, 0), 1e-6) AS es,
    greatest(coalesce(pc.n, 0) / nullif(pt.n, 0), 1e-6) AS ac,
    bt.n AS nb, pt.n AS np
  FROM grid g
  LEFT JOIN bc ON bc.feature = g.feature AND bc.bin = g.bin
  LEFT JOIN bt ON bt.feature = g.feature
  LEFT JOIN pc ON pc.month = g.month AND pc.feature = g.feature AND pc.bin = g.bin
  LEFT JOIN pt ON pt.month = g.month AND pt.feature = g.feature
),
norm AS (
  SELECT month, feature, k, nb, np,
    ac / sum(ac) OVER (PARTITION BY month, feature) AS a, es / sum(es) OVER (PARTITION BY month, feature) AS e
  FROM cells
)
SELECT month, feature,
  CASE WHEN max(nb) IS NULL OR max(np) IS NULL THEN 0.0 ELSE sum((a - e) * ln(a / e)) END AS psi,
  CAST(max(k) AS INTEGER) AS n_bins
FROM norm GROUP BY month, feature
"""

# Raw-export cleaning: lower snake case with leading '_' removed.
_SNAKE = "regexp_replace(translate(lower({c}), ' -', '__'), '^_+', '')"

RAW_CLEAN = (
    "WITH raw AS (SELECT id, "
    + ", ".join(
        f"{_SNAKE.format(c=c)} AS {c}"
        for c in ["term", "emp_length", "home_ownership", "purpose", "sub_grade", "issue_d", "loan_status"]
    )
    + " FROM raw_loan_records)\n"
)

CLEAN_CATEGORIES = RAW_CLEAN + "SELECT id, term, emp_length, home_ownership, purpose, sub_grade, issue_d, loan_status FROM raw"

TERM_MONTHS = RAW_CLEAN + "SELECT id, CAST(nullif(regexp_extract(term, '([0-9]+)', 1), '') AS INTEGER) AS term FROM raw"

DEFAULT_LABEL = RAW_CLEAN + """
SELECT id, loan_status, CASE WHEN loan_status = 'charged_off' THEN 1 ELSE 0 END AS is_default
FROM raw WHERE loan_status IN ('fully_paid', 'charged_off')
"""

# Sub-grade letter a..g and digit 1..5 give (letter index) * 5 + digit.
GRADE_ORDINAL = """
SELECT id,
  CAST(CASE WHEN regexp_matches(lower(sub_grade), '^[a-g][1-5]$')
       THEN (ascii(lower(sub_grade)[1]) - 97) * 5 + CAST(sub_grade[2] AS INTEGER) ELSE 0 END AS INTEGER) AS sub_grade_num
FROM raw_loan_records
"""

ISSUE_DATE_PARTS = RAW_CLEAN + """
, p AS (
  SELECT id,
    CASE WHEN regexp_matches(issue_d, '^[a-z]{3}_[0-9]{4}$')
      THEN list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], issue_d[1:3]) END AS m,
    CASE WHEN regexp_matches(issue_d, '^[a-z]{3}_[0-9]{4}$') THEN CAST(issue_d[5:8] AS INTEGER) END AS y
  FROM raw
)
SELECT id,
  CASE WHEN m > 0 THEN make_date(y, m, 1) END AS issue_d,
  CASE WHEN m > 0 THEN y END AS issue_d_year,
  CASE WHEN m > 0 THEN CAST(y AS VARCHAR) || 'Q' || CAST((m - 1) // 3 + 1 AS VARCHAR) END AS issue_d_quarter
FROM p
"""

EMPLOYMENT_YEARS = RAW_CLEAN + """
, p AS (
  SELECT id, CASE WHEN emp_length IN ('<_1_year', '<1_year') THEN 0
                  ELSE CAST(nullif(regexp_extract(emp_length, '([0-9]+)', 1), '') AS INTEGER) END AS v
  FROM raw
),
m AS (SELECT v FROM p WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v ASC LIMIT 1)
SELECT id, CAST(coalesce(v, (SELECT v FROM m)) AS INTEGER) AS emp_length FROM p
"""

WOE_FIT = RAW_CLEAN + """
, t AS (SELECT home_ownership, purpose, CASE WHEN loan_status = 'charged_off' THEN 1 ELSE 0 END AS y
        FROM raw WHERE loan_status IN ('fully_paid', 'charged_off')),
l AS (
  SELECT 'home_ownership' AS feature, home_ownership AS category, y FROM t
  UNION ALL SELECT 'purpose', purpose, y FROM t
),
tot AS (SELECT feature, sum(y) AS ev, count(*) - sum(y) AS ne FROM l GROUP BY feature),
c AS (SELECT feature, category, sum(y) AS n_events, count(*) - sum(y) AS n_non_events FROM l WHERE category IS NOT NULL GROUP BY ALL)
SELECT c.feature, c.category, c.n_events, c.n_non_events,
  ln(((c.n_non_events + 0.5) / (tot.ne + 0.5)) / ((c.n_events + 0.5) / (tot.ev + 0.5) + 1e-6)) AS woe
FROM c JOIN tot ON tot.feature = c.feature
"""

BACKTEST_MEANS = """
SELECT round(avg(approval_rate), 4) AS bt_mean_approval_rate, round(avg(obs_default_rate), 4) AS bt_mean_default_rate,
  round(avg(pred_ep_ratio), 4) AS bt_mean_ep_ratio FROM backtest_years
"""

BACKTEST_COMPARISON = (
    "SELECT pm.month, pm.approval_rate, pm.observed_default_rate, pm.mean_ep_ratio, bt.bt_mean_approval_rate, "
    "bt.bt_mean_default_rate, bt.bt_mean_ep_ratio FROM ("
    + PORTFOLIO_METRICS
    + ") pm CROSS JOIN ("
    + BACKTEST_MEANS
    + ") bt"
)

BY_QUERY = {
    "current_applications": CURRENT_APPLICATIONS,
    "expected_loss": EXPECTED_LOSS,
    "expected_profit": EXPECTED_PROFIT,
    "approve_loans": APPROVE_LOANS,
    "breakeven_pd": BREAKEVEN_PD,
    "interest_income": INTEREST_INCOME,
    "score_lgd": SCORE_LGD,
    "score_ead": SCORE_EAD,
    "classify_default": CLASSIFY_DEFAULT,
    "score_formula": SCORE_FORMULA,
    "interaction_features": INTERACTION_FEATURES,
    "rate_residual": RATE_RESIDUAL,
    "cohort_summary": COHORT_SUMMARY,
    "portfolio_metrics": PORTFOLIO_METRICS,
    "brier_score": BRIER_SCORE,
    "calibration_gap": CALIBRATION_GAP,
    "roc_auc": ROC_AUC,
    "ks_separation": KS_SEPARATION,
    "average_precision": AVERAGE_PRECISION,
    "snapshot_profile": SNAPSHOT_PROFILE,
    "psi_categorical": PSI_CATEGORICAL,
    "read_periods": READ_PERIODS,
    "read_snapshot": READ_SNAPSHOT,
    "ingest_batch": INGEST_BATCH,
    "installment": INSTALLMENT,
    "affordability_features": AFFORDABILITY_FEATURES,
    "score_shift": SCORE_SHIFT,
    "backtest_comparison": BACKTEST_COMPARISON,
    "performance_report": PERFORMANCE_REPORT,
    "performance_status": PERFORMANCE_STATUS,
    "psi_fixed_edges": PSI_FIXED_EDGES,
    "clean_categories": CLEAN_CATEGORIES,
    "term_months": TERM_MONTHS,
    "default_label": DEFAULT_LABEL,
    "grade_ordinal": GRADE_ORDINAL,
    "issue_date_parts": ISSUE_DATE_PARTS,
    "woe_fit": WOE_FIT,
    "employment_years": EMPLOYMENT_YEARS,
}
