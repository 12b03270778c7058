"""Plain SQL statements of what the deterministic jobs return, for checking them.

Each statement is written in the simplest form, independent of how the
Spark job computes its result, and runs on DuckDB with the input tables
registered as views under their own names.  The tests compare every job with
its statement on small and odd inputs.
"""

from __future__ import annotations

from bootlane.functions.distributions import py_norm_ppf, py_t_ppf

_Z975 = repr(py_norm_ppf(0.975))
_T975_9 = repr(py_t_ppf(0.975, 9))

_CURRENT = """
current AS (
  SELECT obs_id, dataset_id, cat_name, colony, mass, measured_at, loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY obs_id
          ORDER BY loaded_at DESC, dataset_id DESC NULLS LAST, cat_name DESC NULLS LAST, colony DESC NULLS LAST,
                   mass DESC NULLS LAST, measured_at DESC NULLS LAST) AS rn
        FROM cat_masses)
  WHERE rn = 1
),
usable AS (SELECT * FROM current WHERE mass IS NOT NULL AND NOT isnan(mass))
"""

CURRENT_WEIGHINGS_SQL = f"WITH {_CURRENT} SELECT * FROM current"

UNUSABLE_WEIGHINGS_SQL = f"""WITH {_CURRENT}
SELECT *, CASE WHEN mass IS NULL THEN 'null' ELSE 'nan' END AS reason
FROM current WHERE mass IS NULL OR isnan(mass)"""

LATE_ARRIVALS_SQL = f"""WITH {_CURRENT}
SELECT dataset_id, CAST(measured_at AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(measured_at) > 86400000000) AS late,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(measured_at) > 86400000000) / count(*) AS late_share,
  max(epoch_us(loaded_at) - epoch_us(measured_at)) / 3600000000.0 AS max_delay_hours
FROM current GROUP BY 1, 2"""

EXPORTED_WEIGHINGS_SQL = f"""WITH {_CURRENT}
SELECT u.dataset_id, u.obs_id AS id, u.mass FROM usable u JOIN cat_datasets c USING (dataset_id)"""

CATALOG_DRIFT_SQL = f"""WITH {_CURRENT},
stats AS (SELECT dataset_id, count(*) AS n, avg(mass) AS m, stddev_samp(mass) AS s FROM usable GROUP BY 1)
SELECT c.dataset_id, coalesce(s.n, 0) AS n, s.m AS mean, CASE WHEN s.n >= 2 THEN s.s END AS sd,
  c.true_mean, c.true_sd,
  CASE WHEN coalesce(s.n, 0) > 0 AND c.true_sd <> 0 THEN (s.m - c.true_mean) / (c.true_sd / sqrt(s.n)) END AS z
FROM cat_datasets c LEFT JOIN stats s USING (dataset_id)"""

SERIES_PROFILE_SQL = f"""WITH {_CURRENT},
marked AS (SELECT *, CASE WHEN mass IS NOT NULL AND NOT isnan(mass) THEN mass END AS good FROM current)
SELECT dataset_id, count(*) AS rows, count(*) FILTER (WHERE good IS NULL) AS missing, min(good) AS min,
  quantile_cont(good, 0.25) AS q1, quantile_cont(good, 0.5) AS median, quantile_cont(good, 0.75) AS q3,
  avg(good) AS mean, max(good) AS max, count(DISTINCT colony) AS colonies
FROM marked GROUP BY 1"""

Z_INTERVAL_SQL = f"""WITH {_CURRENT},
stats AS (SELECT dataset_id, count(*) AS n, avg(mass) AS m FROM usable GROUP BY 1)
SELECT s.dataset_id, s.n, s.m AS estimate,
  s.m - {_Z975} * c.true_sd / sqrt(s.n) AS lo, s.m + {_Z975} * c.true_sd / sqrt(s.n) AS hi
FROM stats s JOIN cat_datasets c USING (dataset_id)"""

RULE_OF_THUMB_INTERVAL_SQL = f"""WITH {_CURRENT}
SELECT dataset_id, colony, count(*) AS n, avg(mass) AS estimate,
  avg(mass) - 1.96 * stddev_samp(mass) / sqrt(count(*)) AS lo,
  avg(mass) + 1.96 * stddev_samp(mass) / sqrt(count(*)) AS hi
FROM usable GROUP BY 1, 2"""

DENSE_INDEX_SQL = f"""WITH {_CURRENT}
SELECT obs_id, dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY obs_id) - 1 AS idx FROM usable"""

_SAMPLES = f"""{_CURRENT},
ranked AS (
  SELECT dataset_id, mass, (row_number() OVER (PARTITION BY dataset_id ORDER BY obs_id) - 1) // 10 AS sample,
    count(*) OVER (PARTITION BY dataset_id) AS n_series, avg(mass) OVER (PARTITION BY dataset_id) AS truth
  FROM usable
),
samples AS (
  SELECT r.dataset_id, r.sample, avg(r.mass) AS m, stddev_samp(r.mass) AS s, any_value(r.truth) AS truth,
    any_value(c.true_sd) AS sigma
  FROM ranked r JOIN cat_datasets c USING (dataset_id)
  WHERE r.sample < r.n_series // 10
  GROUP BY 1, 2
),
halves AS (
  SELECT dataset_id, sample, 'z' AS method, m, {_Z975} * sigma / sqrt(10) AS half, truth FROM samples
  UNION ALL SELECT dataset_id, sample, 't', m, {_T975_9} * s / sqrt(10), truth FROM samples
  UNION ALL SELECT dataset_id, sample, '1.96', m, 1.96 * s / sqrt(10), truth FROM samples
),
audit AS (
  SELECT dataset_id, sample, method, 'lo' AS endpoint, m - half AS value, truth FROM halves
  UNION ALL SELECT dataset_id, sample, method, 'hi', m + half, truth FROM halves
)"""

COVERAGE_AUDIT_SQL = f"WITH {_SAMPLES} SELECT * FROM audit"

COVERAGE_MISS_RATE_SQL = f"""WITH {_SAMPLES}
SELECT dataset_id, method, endpoint, count(*) AS samples,
  1.0 - avg(CASE WHEN (endpoint = 'lo' AND value < truth) OR (endpoint = 'hi' AND truth < value)
                 THEN 1.0 ELSE 0.0 END) AS miss
FROM audit GROUP BY 1, 2, 3"""

_LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tool, dataset_id, replicates, kind, type, trial
                                 ORDER BY finished_at DESC, run_id DESC) AS rn
    FROM trial_runs)
  WHERE rn = 1
)"""

LATEST_RUNS_SQL = f"""WITH {_LATEST}
SELECT run_id, tool, dataset_id, replicates, kind, type, trial, measure_avg, measure_lo, measure_hi, elapsed,
  user_s, system_s, finished_at FROM latest"""

ENDPOINTS_LONG_SQL = """
SELECT run_id, 'lo' AS endpoint, tool, dataset_id, kind, type, trial, measure_lo AS value FROM trial_runs
UNION ALL
SELECT run_id, 'hi', tool, dataset_id, kind, type, trial, measure_hi FROM trial_runs"""

FAILED_RUNS_SQL = """
SELECT tool, type, count(*) AS runs, count(*) FILTER (WHERE measure_avg IS NULL) AS failed,
  count(*) FILTER (WHERE measure_lo IS NULL) AS no_endpoints, count(*) FILTER (WHERE elapsed IS NULL) AS untimed,
  count(*) FILTER (WHERE measure_avg IS NULL) / count(*) AS failed_share
FROM trial_runs GROUP BY 1, 2"""

METHOD_COMPARISON_SQL = f"""WITH {_LATEST},
picked AS (
  SELECT run_id, dataset_id, tool, kind,
    CASE type WHEN 'percent' THEN 'percentile' WHEN 'student' THEN 'studentized' WHEN '1pt96' THEN '1.96'
              ELSE type END AS method,
    measure_lo, measure_hi
  FROM latest
  WHERE replicates = 1000 AND type <> 'bca' AND measure_lo IS NOT NULL AND measure_hi IS NOT NULL
),
long AS (
  SELECT dataset_id, tool, kind, method, 'lo' AS endpoint, measure_lo AS value FROM picked
  UNION ALL SELECT dataset_id, tool, kind, method, 'hi', measure_hi FROM picked
),
means AS (
  SELECT dataset_id, tool, kind, method, endpoint, count(*) AS runs, avg(value) AS mean_value
  FROM long GROUP BY 1, 2, 3, 4, 5
)
SELECT m.*,
  (SELECT max(r.mean_value) FROM means r WHERE r.tool = 'r' AND r.method = 'z'
     AND r.dataset_id = m.dataset_id AND r.endpoint = m.endpoint) AS z_ref,
  (SELECT max(r.mean_value) FROM means r WHERE r.tool = 'r' AND r.method = 't'
     AND r.dataset_id = m.dataset_id AND r.endpoint = m.endpoint) AS t_ref
FROM means m"""

WIDEST_INTERVALS_SQL = f"""WITH {_LATEST},
ranked AS (
  SELECT *, measure_hi - measure_lo AS width,
    row_number() OVER (ORDER BY measure_hi - measure_lo DESC, run_id ASC) AS rk
  FROM latest
  WHERE tool IN ('postgres', 'bigquery') AND measure_lo IS NOT NULL AND measure_hi IS NOT NULL
)
SELECT CAST(rk AS INTEGER) AS rank, run_id, tool, dataset_id, replicates, kind, type, trial,
  measure_avg AS avg, measure_lo AS lo, measure_hi AS hi, width
FROM ranked WHERE rk <= 20"""

MISSING_RUNS_SQL = """
WITH grid AS (
  SELECT t.tool, c.dataset_id, r.replicates, k.kind, y.type, tr.trial, c.num_cats_order
  FROM cat_datasets c,
    (VALUES ('postgres'), ('bigquery')) t(tool),
    (VALUES (1000), (2000)) r(replicates),
    (VALUES ('pure'), ('poisson')) k(kind),
    (VALUES ('percent'), ('student')) y(type),
    range(1, 11) tr(trial)
)
SELECT tool, dataset_id, replicates, kind, type, CAST(trial AS INTEGER) AS trial
FROM grid g
WHERE ((tool = 'bigquery' AND (kind = 'poisson' OR replicates < 2000) AND (num_cats_order < 8 OR replicates < 1000))
    OR (tool = 'postgres' AND (num_cats_order < 6
        OR (num_cats_order = 6 AND trial <= 5 AND replicates = 1000))))
  AND NOT EXISTS (
    SELECT 1 FROM trial_runs x
    WHERE x.measure_avg IS NOT NULL AND x.tool = g.tool AND x.dataset_id = g.dataset_id
      AND x.replicates = g.replicates AND x.kind = g.kind AND x.type = g.type AND x.trial = g.trial)"""

_UPLOAD_LINES = r"""
copies AS (
  SELECT DISTINCT u.file, u.line_no, u.line, u.received_at FROM mass_uploads u
  WHERE u.received_at = (SELECT min(v.received_at) FROM mass_uploads v WHERE v.file = u.file)
),
headers AS (
  SELECT file,
    lower(replace(regexp_replace(line, '^' || chr(65279), ''), ' ', '')) = 'id,mass' AS hdr_ok
  FROM copies WHERE line_no = 1
),
parts AS (
  SELECT c.*, coalesce(h.hdr_ok, false) AS hdr_ok, regexp_replace(c.line, '\r$', '') AS body
  FROM copies c LEFT JOIN headers h USING (file)
),
fields AS (
  SELECT *, string_split(body, ',') AS f FROM parts
),
classified AS (
  SELECT *,
    CASE
      WHEN NOT hdr_ok THEN 'bad_header'
      WHEN line_no = 1 THEN NULL
      WHEN body = '' THEN 'empty_line'
      WHEN len(f) <> 2 THEN 'field_count'
      WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad_id'
      WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN 'bad_mass'
    END AS reason
  FROM fields
)"""

UPLOAD_QUARANTINE_SQL = f"""WITH {_UPLOAD_LINES}
SELECT file, line_no, line, reason FROM classified WHERE reason IS NOT NULL"""

UPLOAD_STRICT_SQL = f"""WITH {_UPLOAD_LINES}
SELECT k.file, k.line_no, c.dataset_id, CAST(k.f[1] AS BIGINT) AS id, CAST(k.f[2] AS DOUBLE) AS mass
FROM classified k JOIN cat_datasets c ON c.table_name = regexp_extract(k.file, '^incoming/([^/]+)/', 1)
WHERE k.line_no > 1 AND k.reason IS NULL"""

UPLOAD_LENIENT_SQL = f"""WITH {_UPLOAD_LINES},
trimmed AS (
  SELECT file, line_no, regexp_replace(f[1], '^[ "]+|[ "]+$', '', 'g') AS id_txt,
    regexp_replace(f[2], '^[ "]+|[ "]+$', '', 'g') AS mass_txt
  FROM fields WHERE line_no > 1 AND len(f) = 2
)
SELECT t.file, t.line_no, c.dataset_id, CAST(t.id_txt AS BIGINT) AS id,
  CASE WHEN regexp_full_match(t.mass_txt, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(t.mass_txt AS DOUBLE) END AS mass
FROM trimmed t JOIN cat_datasets c ON c.table_name = regexp_extract(t.file, '^incoming/([^/]+)/', 1)
WHERE regexp_full_match(t.id_txt, '[+-]?[0-9]+') AND TRY_CAST(t.id_txt AS BIGINT) IS NOT NULL"""

UPLOAD_FILE_SUMMARY_SQL = f"""WITH {_UPLOAD_LINES},
arrivals AS (
  SELECT file, CAST(count(DISTINCT received_at) AS INTEGER) AS copies, min(received_at) AS first_received,
    max(received_at) AS last_received
  FROM mass_uploads GROUP BY 1
),
counts AS (
  SELECT file, count(*) - 1 AS data_lines,
    count(*) FILTER (WHERE line_no > 1 AND reason IS NULL) AS good_lines,
    count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines,
    avg(CASE WHEN line_no > 1 AND reason IS NULL THEN TRY_CAST(f[2] AS DOUBLE) END) AS mean_mass
  FROM classified GROUP BY 1
)
SELECT a.*, c.data_lines, c.good_lines, c.rejected_lines, c.mean_mass FROM arrivals a LEFT JOIN counts c USING (file)"""

# The deterministic columns of the colony-difference job: sizes and the point estimate
# (the endpoints come from random replicates and are checked by brute force instead).
COLONY_MEAN_SHIFT_SQL = f"""WITH {_CURRENT}
SELECT u.dataset_id, u.colony, count(*) AS n, any_value(s.parent_n) AS parent_n,
  avg(u.mass) - any_value(s.pm) AS estimate
FROM usable u JOIN (SELECT dataset_id, count(*) AS parent_n, avg(mass) AS pm FROM usable GROUP BY 1) s
  USING (dataset_id)
GROUP BY 1, 2"""

# Inferred types: a column has the widest type of its values.
INFERRED_TYPES_SQL = r"""WITH first_copy AS (
  SELECT DISTINCT u.file, u.line_no, u.line
  FROM mass_uploads u JOIN (SELECT file, min(received_at) AS received_at FROM mass_uploads GROUP BY 1) f USING (file, received_at)
),
split_lines AS (
  SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM first_copy
),
bare AS (
  SELECT file, line_no, len(f) = 2 AS two,
    regexp_replace(trim(f[1], ' '), '^"(.*)"$', '\1', 's') AS id, regexp_replace(trim(f[2], ' '), '^"(.*)"$', '\1', 's') AS mass
  FROM split_lines
),
levels AS (
  SELECT *, CASE WHEN id IN ('', 'NA') THEN NULL WHEN regexp_full_match(id, '[+-]?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL THEN 1
      WHEN regexp_full_match(id, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN 2 ELSE 3 END AS id_level,
    CASE WHEN mass IN ('', 'NA') THEN NULL WHEN regexp_full_match(mass, '[+-]?[0-9]+') AND TRY_CAST(mass AS BIGINT) IS NOT NULL THEN 1
      WHEN regexp_full_match(mass, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN 2 ELSE 3 END AS mass_level
  FROM bare
)
SELECT file, count(*) FILTER (WHERE line_no > 1 AND two) AS rows, count(*) FILTER (WHERE line_no > 1 AND NOT two) AS skipped,
  ['bigint', 'double', 'string'][max(id_level) FILTER (WHERE line_no > 1 AND two)] AS id_type,
  ['bigint', 'double', 'string'][max(mass_level) FILTER (WHERE line_no > 1 AND two)] AS mass_type,
  count(*) FILTER (WHERE line_no > 1 AND two AND mass_level IS NULL) AS missing_mass,
  CASE WHEN max(mass_level) FILTER (WHERE line_no > 1 AND two) < 3
    THEN avg(TRY_CAST(mass AS DOUBLE)) FILTER (WHERE line_no > 1 AND two AND mass_level IS NOT NULL) END AS mean_mass
FROM levels GROUP BY 1"""
