"""Reference SQL (DuckDB dialect) stating what the admission jobs return.

Each constant is one self-contained query over the raw tables registered as
views under their own names (admissions, cohort_selections). The test suite
runs them in DuckDB and compares the results with the Spark jobs, so every
definition here is written directly from the rules, not from the Spark code:
quantiles use quantile_cont, histogram bins count values between their
edges, the kernel density sums over every value.
"""

from wardlens.schema import RAW_COLUMNS

# Month/day/year prefix of a date text.
_MDY = r"^\s*(\d{1,2}/\d{1,2}/\d{4})"


def _date(c):
    return f"CAST(try_strptime(NULLIF(regexp_extract({c}, '{_MDY}', 1), ''), '%m/%d/%Y') AS DATE)"


def _capitalize(expr):
    # DuckDB upper-cases a sharp s to a capital sharp s; simple case mapping keeps it.
    word = "CASE WHEN w[1] = 'ß' THEN 'ß' ELSE upper(w[1]) END || w[2:]"
    return f"array_to_string(list_transform(string_split(lower({expr}), ' '), lambda w: {word}), ' ')"


def _name(collapse=True):
    spaced = "regexp_replace(name, '_+', ' ', 'g')" if collapse else "replace(name, '_', ' ')"
    return f"CASE WHEN name IS NULL THEN NULL ELSE {_capitalize(spaced)} END"


def _round(expr, scale=2):
    # Round half away from zero on the shortest decimal form of the double.
    return (
        f"CASE WHEN {expr} IS NULL OR isnan({expr}) THEN {expr} "
        f"ELSE CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {scale}) AS DOUBLE) END"
    )


def _clamp(expr):
    return f"CASE WHEN {expr} < 0 THEN 0.0 ELSE {expr} END"


_VISIT_KEY = (
    "name, gender, blood_type, medical_condition, date_of_admission, doctor, hospital, "
    "insurance_provider, billing_amount, room_number, admission_type, discharge_date, test_results"
)
DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM admissions"
DEDUP_VISITS_SQL = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY "
    + _VISIT_KEY
    + " ORDER BY age NULLS FIRST, readmission NULLS FIRST, survived NULLS FIRST, treatment NULLS FIRST) AS _rn"
    " FROM admissions) WHERE _rn = 1"
)


def _clean(source, names="collapse", clamp=True, cutoff=None):
    name = {"collapse": _name(True), "each": _name(False), None: "name"}[names]
    bill = _round("billing_amount")
    if clamp:
        bill = _clamp(bill)
    where = f"WHERE {_date('date_of_admission')} >= DATE '{cutoff}'" if cutoff else ""
    return (
        f"SELECT {name} AS name, age, gender, blood_type, medical_condition, "
        f"{_date('date_of_admission')} AS date_of_admission, doctor, hospital, insurance_provider, "
        f"{bill} AS billing_amount, room_number, admission_type, {_date('discharge_date')} AS discharge_date, "
        "test_results, readmission, survived, treatment, "
        f"CAST(datediff('day', {_date('date_of_admission')}, {_date('discharge_date')}) AS INTEGER) AS length_of_stay "
        f"FROM ({source}) {where}"
    )


CLEAN_STANDARD_SQL = _clean(DEDUP_ROWS_SQL)
CLEAN_SIGNED_SQL = _clean(DEDUP_ROWS_SQL, clamp=False)
CLEAN_RECENT_SQL = _clean(DEDUP_ROWS_SQL, names="each", clamp=False, cutoff="2022-01-01")
CLEAN_VISITS_SQL = _clean(DEDUP_VISITS_SQL)
CLEAN_DISPLAY_SQL = _clean(DEDUP_VISITS_SQL, names=None)
ADMITTED_SINCE_SQL = f"SELECT * FROM ({CLEAN_SIGNED_SQL}) WHERE date_of_admission >= DATE '2022-01-01'"


def _over(clean_sql, body):
    return f"WITH c AS ({clean_sql}) {body}"


def _flag(col, value):
    return f"CASE WHEN {col} = '{value}' THEN 1 ELSE 0 END"


def _rate(col, value):
    return f"avg({_flag(col, value)})"


def _group(clean_sql, key, expr, alias, drop_null=False):
    where = f"WHERE {key} IS NOT NULL" if drop_null else ""
    return _over(clean_sql, f"SELECT {key}, {expr} AS {alias} FROM c {where} GROUP BY {key}")


_STD = CLEAN_STANDARD_SQL

NAME_NORMALIZE_SQL = f"SELECT name, {_name(True)} AS name_clean FROM admissions"
NAME_NORMALIZE_EACH_SQL = f"SELECT name, {_name(False)} AS name_clean FROM admissions"
PARSE_DATES_SQL = (
    f"SELECT date_of_admission, discharge_date, {_date('date_of_admission')} AS admitted_on, "
    f"{_date('discharge_date')} AS discharged_on FROM admissions"
)
LENGTH_OF_STAY_SQL = (
    f"SELECT {_date('date_of_admission')} AS admitted_on, {_date('discharge_date')} AS discharged_on, "
    f"CAST(datediff('day', {_date('date_of_admission')}, {_date('discharge_date')}) AS INTEGER) AS length_of_stay "
    "FROM admissions"
)
ROUND_BILLING_SQL = f"SELECT billing_amount, {_round('billing_amount')} AS billing_rounded FROM admissions"
CLAMP_BILLING_SQL = f"SELECT billing_amount, {_clamp('billing_amount')} AS billing_clamped FROM admissions"
OUTCOME_FLAGS_SQL = (
    f"SELECT readmission, survived, test_results, {_flag('readmission', 'Yes')} AS readmitted, "
    f"{_flag('survived', 'No')} AS died, {_flag('survived', 'Yes')} AS survived_flag, "
    f"{_flag('test_results', 'Normal')} AS normal_result FROM admissions"
)
ADMISSION_TIMESTAMP_SQL = (
    f"SELECT date_of_admission, CAST({_date('date_of_admission')} AS TIMESTAMP) AS admitted_at FROM admissions"
)

CONDITION_OUTCOMES_SQL = _over(
    _STD,
    "SELECT medical_condition, count(*) AS admissions, "
    f"{_round('avg(length_of_stay)')} AS mean_stay, "
    f"{_round(_rate('readmission', 'Yes'))} AS readmission_rate, "
    f"{_round(_rate('survived', 'No'))} AS mortality_rate FROM c GROUP BY medical_condition",
)

STAY_BY_AGE_GENDER_SQL = _over(
    _STD,
    f"SELECT age, gender, {_round('avg(length_of_stay)')} AS avg_length_of_stay FROM c GROUP BY age, gender",
)
READMISSION_BY_HOSPITAL_SQL = _group(_STD, "hospital", _round(_rate("readmission", "Yes")), "readmission_rate")
STAY_BY_CONDITION_DAYS_SQL = _group(_STD, "medical_condition", _round("avg(length_of_stay)", 0), "avg_length_of_stay")
STAY_BY_CONDITION_SQL = _group(CLEAN_RECENT_SQL, "medical_condition", _round("avg(length_of_stay)"), "avg_length_of_stay")
READMISSION_BY_CONDITION_SQL = _group(_STD, "medical_condition", _round(_rate("readmission", "Yes")), "readmission_rate")
MORTALITY_BY_CONDITION_SQL = _group(_STD, "medical_condition", _round(_rate("survived", "No")), "mortality_rate")
SURVIVAL_BY_CONDITION_SQL = _group(CLEAN_RECENT_SQL, "medical_condition", _round(_rate("survived", "Yes")), "survival_rate")
COUNT_BY_BLOOD_TYPE_SQL = _group(_STD, "blood_type", "count(*)", "count")
BILLING_BY_INSURER_SQL = _group(_STD, "insurance_provider", _round("avg(billing_amount)"), "avg_billing_amount")
STAY_BY_CONDITION_EXACT_SQL = _group(_STD, "medical_condition", "avg(length_of_stay)", "avg_length_of_stay", True)
STAY_BY_GENDER_SQL = _group(_STD, "gender", "avg(length_of_stay)", "avg_length_of_stay", True)
BILLING_BY_INSURER_EXACT_SQL = _group(
    _STD, "insurance_provider", "avg(billing_amount) FILTER (WHERE NOT isnan(billing_amount))", "avg_billing_amount", True
)
TREATMENT_SUCCESS_SQL = _group(_STD, "medical_condition", _rate("test_results", "Normal"), "success_rate", True)
SURVIVAL_COUNT_SQL = _group(_STD, "medical_condition", f"CAST(sum({_flag('survived', 'Yes')}) AS BIGINT)", "survivors", True)
READMISSION_BY_CONDITION_EXACT_SQL = _group(_STD, "medical_condition", _rate("readmission", "Yes"), "readmission_rate", True)
MORTALITY_BY_CONDITION_EXACT_SQL = _group(_STD, "medical_condition", _rate("survived", "No"), "mortality_rate", True)

STAY_TREND_SQL = _over(
    _STD,
    "SELECT date_of_admission, medical_condition, avg(length_of_stay) AS mean_stay FROM c "
    "WHERE date_of_admission IS NOT NULL AND medical_condition IS NOT NULL GROUP BY 1, 2",
)
STAY_TREND_STEPS_SQL = (
    f"WITH t AS ({STAY_TREND_SQL}) SELECT *, "
    "lead(date_of_admission) OVER (PARTITION BY medical_condition ORDER BY date_of_admission) AS valid_to FROM t"
)
COUNT_BY_CONDITION_SQL = _over(
    _STD,
    "SELECT medical_condition, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, "
    "medical_condition) AS INTEGER) AS position FROM c WHERE medical_condition IS NOT NULL GROUP BY 1",
)

_REPORT_COLS = (
    "count(*) AS admissions, avg(length_of_stay) AS mean_stay, "
    f"{_rate('readmission', 'Yes')} AS readmission_rate, {_rate('survived', 'No')} AS mortality_rate, "
    f"{_rate('survived', 'Yes')} AS survival_rate, {_rate('test_results', 'Normal')} AS success_rate, "
    f"CAST(sum({_flag('survived', 'Yes')}) AS BIGINT) AS survivors"
)
OVERVIEW_REPORT_SQL = _over(_STD, f"SELECT medical_condition, {_REPORT_COLS} FROM c GROUP BY 1")
OVERVIEW_REPORT_SIGNED_SQL = _over(CLEAN_SIGNED_SQL, f"SELECT medical_condition, {_REPORT_COLS} FROM c GROUP BY 1")
RECENT_REPORT_SQL = _over(CLEAN_RECENT_SQL, f"SELECT medical_condition, {_REPORT_COLS} FROM c GROUP BY 1")

HOSPITAL_SCORECARD_SQL = _over(
    _STD,
    "SELECT hospital, count(*) AS admissions, avg(length_of_stay) AS mean_stay, "
    f"{_rate('readmission', 'Yes')} AS readmission_rate, {_rate('survived', 'No')} AS mortality_rate, "
    f"{_rate('test_results', 'Normal')} AS success_rate, "
    "avg(billing_amount) FILTER (WHERE NOT isnan(billing_amount)) AS mean_billing FROM c GROUP BY 1",
)
CONDITION_SCORECARD_SQL = _over(
    _STD,
    "SELECT medical_condition, count(*) AS admissions, "
    "round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS share_pct, "
    "avg(length_of_stay) AS mean_stay, quantile_cont(length_of_stay, 0.5) AS median_stay, "
    f"{_rate('test_results', 'Normal')} AS success_rate, {_rate('readmission', 'Yes')} AS readmission_rate, "
    f"{_rate('survived', 'No')} AS mortality_rate, CAST(sum({_flag('survived', 'Yes')}) AS BIGINT) AS survivors "
    "FROM c WHERE medical_condition IS NOT NULL GROUP BY 1",
)
CONDITION_SHARE_SQL = _over(
    _STD,
    "SELECT medical_condition, count(*) AS n, round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct "
    "FROM c WHERE medical_condition IS NOT NULL GROUP BY 1",
)

SUMMARY_STATS_SQL = _over(
    _STD,
    "SELECT count(*) AS count, "
    + ", ".join(f"{_round(f'avg({m})')} AS mean_{m}" for m in ("age", "length_of_stay", "billing_amount"))
    + ", "
    + ", ".join(f"{_round(f'stddev_samp({m})')} AS stddev_{m}" for m in ("age", "length_of_stay", "billing_amount"))
    + " FROM c",
)

MISSING_VALUES_SQL = _over(
    _STD,
    "SELECT column_name, n_missing FROM (SELECT "
    + ", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(billing_amount)' if c == 'billing_amount' else ''}) AS {c}"
        for c in (
            "name", "age", "gender", "blood_type", "medical_condition", "date_of_admission", "doctor", "hospital",
            "insurance_provider", "billing_amount", "room_number", "admission_type", "discharge_date",
            "test_results", "readmission", "survived", "treatment", "length_of_stay",
        )
    )
    + " FROM c) UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))",
)


def _long(cols):
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM c" for c in cols)


_HIST_COLS = ("age", "billing_amount", "length_of_stay")
_VALUES = f"v AS (SELECT * FROM ({_long(_HIST_COLS)}) WHERE x IS NOT NULL AND NOT isnan(x))"

DESCRIBE_NUMERIC_SQL = _over(
    _STD,
    f", v AS (SELECT * FROM ({_long(('age', 'billing_amount', 'room_number', 'length_of_stay'))}) "
    "WHERE x IS NOT NULL AND NOT isnan(x)), "
    "names AS (SELECT * FROM (VALUES ('age'), ('billing_amount'), ('room_number'), ('length_of_stay')) t(column_name)) "
    "SELECT names.column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
    "quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max "
    "FROM names LEFT JOIN v USING (column_name) GROUP BY 1",
)

HISTOGRAM_SQL = _over(
    _STD,
    f", {_VALUES}, "
    "r AS (SELECT column_name, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo, "
    "CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY 1), "
    "g AS (SELECT column_name, CAST(b.bin AS INTEGER) AS bin, lo + b.bin * ((hi - lo) / 30) AS blo, "
    "CASE WHEN b.bin = 29 THEN hi ELSE lo + (b.bin + 1) * ((hi - lo) / 30) END AS bhi FROM r, range(30) b(bin)) "
    "SELECT g.column_name, g.bin, g.blo AS lo, g.bhi AS hi, count(v.x) AS n FROM g LEFT JOIN v "
    "ON v.column_name = g.column_name AND v.x >= g.blo AND (v.x < g.bhi OR (g.bin = 29 AND v.x <= g.bhi)) "
    "GROUP BY 1, 2, 3, 4",
)

DENSITY_CURVE_SQL = _over(
    _STD,
    f", {_VALUES}, "
    "p AS (SELECT column_name, count(*) AS n, stddev_samp(x) AS s, min(x) AS mn, max(x) AS mx FROM v "
    "GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(x) > 0), "
    "g AS (SELECT column_name, CAST(t.i AS INTEGER) AS i, mn + t.i * (mx - mn) / 199 AS gx, n, "
    "s * pow(n, -0.2) AS h, mn, mx FROM p, range(200) t(i)) "
    "SELECT g.column_name, g.i, g.gx AS x, "
    "sum(exp(-0.5 * pow((g.gx - v.x) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density, "
    "sum(exp(-0.5 * pow((g.gx - v.x) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) * g.n * (g.mx - g.mn) / 30 AS scaled "
    "FROM g JOIN v USING (column_name) GROUP BY g.column_name, g.i, g.gx, g.n, g.h, g.mn, g.mx",
)


def _box(source_sql, keys):
    k = ", ".join(keys)
    on = " AND ".join(f"s.{c} = q.{c}" for c in keys)
    notnull = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    return (
        f"WITH c AS ({source_sql}), s AS (SELECT {k}, CAST(length_of_stay AS DOUBLE) AS v FROM c "
        f"WHERE {notnull} AND length_of_stay IS NOT NULL), "
        f"q AS (SELECT {k}, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, "
        f"quantile_cont(v, 0.75) AS q3 FROM s GROUP BY {k}) "
        f"SELECT {', '.join('q.' + c for c in keys)}, q.n, q.q1, q.median, q.q3, "
        "least(q.q1, min(s.v) FILTER (WHERE s.v >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_lo, "
        "greatest(q.q3, max(s.v) FILTER (WHERE s.v <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_hi, "
        "count(*) FILTER (WHERE s.v < q.q1 - 1.5 * (q.q3 - q.q1) OR s.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers "
        f"FROM q JOIN s ON {on} GROUP BY {', '.join('q.' + c for c in keys)}, q.n, q.q1, q.median, q.q3"
    )


STAY_BOX_STATS_SQL = _box(_STD, ["medical_condition"])
STAY_OUTLIERS_SQL = (
    f"WITH c AS ({_STD}), b AS ({_box(_STD, ['medical_condition'])}) "
    "SELECT c.medical_condition, c.name, c.date_of_admission, c.hospital, c.length_of_stay FROM c "
    "JOIN b ON c.medical_condition = b.medical_condition WHERE c.length_of_stay IS NOT NULL AND "
    "(c.length_of_stay < b.q1 - 1.5 * (b.q3 - b.q1) OR c.length_of_stay > b.q3 + 1.5 * (b.q3 - b.q1))"
)


def _keeps(col):
    return (
        f"(s.{col} IS NULL OR (r.{col} IS NOT NULL AND list_contains(s.{col}, r.{col})) "
        f"OR (r.{col} IS NULL AND list_contains(list_transform(s.{col}, lambda x: x IS NULL), true)))"
    )


def _cohort(clean_sql, dashboard, facets):
    cond = " AND ".join(_keeps(c) for c in facets)
    return (
        f"SELECT s.selection_id, r.* FROM ({clean_sql}) r JOIN cohort_selections s "
        f"ON s.dashboard = '{dashboard}' AND {cond}"
    )


COHORT_HOSPITAL_TREATMENT_SQL = _cohort(CLEAN_DISPLAY_SQL, "hospital_treatment", ["hospital", "treatment"])
COHORT_OUTCOMES_SQL = _cohort(CLEAN_VISITS_SQL, "outcomes", ["medical_condition", "readmission", "survived"])
COHORT_STAY_BOX_STATS_SQL = _box(COHORT_OUTCOMES_SQL, ["selection_id", "medical_condition"])

HOSPITAL_COHORT_REPORT_SQL = (
    f"WITH k AS ({COHORT_HOSPITAL_TREATMENT_SQL}) SELECT selection_id, medical_condition, count(*) AS admissions, "
    f"avg(length_of_stay) AS mean_stay, {_rate('test_results', 'Normal')} AS success_rate, "
    f"CAST(sum({_flag('survived', 'Yes')}) AS BIGINT) AS survivors FROM k WHERE medical_condition IS NOT NULL "
    "GROUP BY 1, 2"
)
OUTCOME_COHORT_REPORT_SQL = (
    f"WITH k AS ({COHORT_OUTCOMES_SQL}) SELECT selection_id, medical_condition, count(*) AS admissions, "
    f"avg(length_of_stay) AS mean_stay, {_rate('test_results', 'Normal')} AS success_rate, "
    f"{_rate('readmission', 'Yes')} AS readmission_rate, {_rate('survived', 'No')} AS mortality_rate, "
    f"CAST(sum({_flag('survived', 'Yes')}) AS BIGINT) AS survivors FROM k WHERE medical_condition IS NOT NULL "
    "GROUP BY 1, 2"
)

FACET_VALUES_SQL = _over(
    CLEAN_VISITS_SQL,
    " UNION ".join(f"SELECT '{c}' AS facet, CAST({c} AS VARCHAR) AS value FROM c"
                   for c in ("hospital", "treatment", "medical_condition", "readmission", "survived")),
)
PREVIEW_SQL = _over(
    CLEAN_VISITS_SQL,
    "SELECT * FROM c ORDER BY date_of_admission DESC NULLS LAST, name NULLS FIRST, age NULLS FIRST, "
    "gender NULLS FIRST, blood_type NULLS FIRST, medical_condition NULLS FIRST, doctor NULLS FIRST, "
    "hospital NULLS FIRST, insurance_provider NULLS FIRST, billing_amount NULLS FIRST, room_number NULLS FIRST, "
    "admission_type NULLS FIRST, discharge_date NULLS FIRST, test_results NULLS FIRST, readmission NULLS FIRST, "
    "survived NULLS FIRST, treatment NULLS FIRST, length_of_stay NULLS FIRST LIMIT 20",
)

DUPLICATE_AUDIT_SQL = (
    "SELECT hospital, count(*) AS raw_rows, "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM admissions d WHERE d.hospital IS NOT DISTINCT FROM a.hospital)) "
    "AS distinct_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {_VISIT_KEY} FROM admissions d "
    "WHERE d.hospital IS NOT DISTINCT FROM a.hospital)) AS visits FROM admissions a GROUP BY hospital"
)
DATE_QUALITY_AUDIT_SQL = (
    f"WITH d AS ({DEDUP_ROWS_SQL}) SELECT hospital, count(*) AS rows, "
    "count(*) FILTER (WHERE date_of_admission IS NULL) AS admission_missing, "
    f"count(*) FILTER (WHERE date_of_admission IS NOT NULL AND {_date('date_of_admission')} IS NULL) "
    "AS admission_unparsed, count(*) FILTER (WHERE discharge_date IS NULL) AS discharge_missing, "
    f"count(*) FILTER (WHERE discharge_date IS NOT NULL AND {_date('discharge_date')} IS NULL) AS discharge_unparsed, "
    f"count(*) FILTER (WHERE {_date('discharge_date')} < {_date('date_of_admission')}) AS negative_stays "
    "FROM d GROUP BY hospital"
)

STAY_REGRESSION_BY_CONDITION_SQL = _over(
    _STD,
    "SELECT medical_condition, count(*) AS n, "
    "CASE WHEN var_pop(age) = 0 THEN NULL ELSE regr_slope(length_of_stay, age) END AS slope, "
    "CASE WHEN var_pop(age) = 0 THEN NULL ELSE regr_intercept(length_of_stay, age) END AS intercept, "
    "CASE WHEN var_pop(age) = 0 OR var_pop(length_of_stay) = 0 THEN NULL "
    "ELSE pow(corr(length_of_stay, age), 2) END AS r2 "
    "FROM c WHERE medical_condition IS NOT NULL AND age IS NOT NULL AND length_of_stay IS NOT NULL GROUP BY 1",
)

FEED_INGEST_DEDUP_SQL = "SELECT DISTINCT * FROM admission_feed"
FEED_VISIT_UPSERT_SQL = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY source_system, visit_ref "
    "ORDER BY arrival_ts DESC, message_id DESC) AS _rn FROM admission_feed) WHERE _rn = 1"
)
FEED_CONDITION_METRICS_SQL = (
    f"WITH v AS ({FEED_VISIT_UPSERT_SQL}) SELECT medical_condition, count(*) AS visits, "
    "count(*) FILTER (WHERE event_type IN ('discharged', 'corrected')) AS discharged, "
    "count(*) FILTER (WHERE survived = 'No') AS deaths, count(*) FILTER (WHERE readmission = 'Yes') AS readmissions "
    "FROM v GROUP BY 1"
)
FEED_DAILY_ARRIVALS_SQL = (
    "SELECT CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS arrival_date, source_system, event_type, "
    f"count(*) AS messages FROM ({FEED_INGEST_DEDUP_SQL}) GROUP BY 1, 2, 3"
)
_EVENT_DATE = (
    f"CASE WHEN event_type = 'admitted' THEN {_date('date_of_admission')} ELSE {_date('discharge_date')} END"
)
FEED_LATE_MESSAGES_SQL = (
    f"SELECT * FROM (SELECT message_id, source_system, visit_ref, event_type, {_EVENT_DATE} AS event_date, "
    "arrival_ts, CAST(datediff('day', " + _EVENT_DATE + ", CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) "
    f"AS days_late FROM ({FEED_INGEST_DEDUP_SQL})) WHERE days_late > 30"
)
FEED_ADMISSIONS_BY_HOSPITAL_DAY_SQL = (
    f"SELECT hospital, {_date('date_of_admission')} AS admitted_on, count(*) AS visits "
    f"FROM ({FEED_VISIT_UPSERT_SQL}) WHERE {_date('date_of_admission')} IS NOT NULL GROUP BY 1, 2"
)

# Reference SQL per job name.

READMISSION_BY_PATIENT_HISTORY_SQL = f"""
WITH v AS ({CLEAN_VISITS_SQL}), n AS (SELECT *, row_number() OVER () AS row FROM v),
last AS (
  SELECT s.row, max(e.discharge_date) AS d FROM n s JOIN n e
    ON s.name = e.name AND s.gender = e.gender AND s.blood_type = e.blood_type AND e.date_of_admission < s.date_of_admission
   AND e.discharge_date >= e.date_of_admission AND e.discharge_date <= s.date_of_admission
  GROUP BY s.row)
SELECT name, gender, blood_type, date_of_admission, discharge_date, hospital, medical_condition, readmission,
       CAST(date_of_admission - d AS INTEGER) AS days_since_discharge,
       CASE WHEN name IS NOT NULL AND gender IS NOT NULL AND blood_type IS NOT NULL AND date_of_admission IS NOT NULL
            THEN coalesce(date_of_admission - d <= 30, false) END AS readmitted
FROM n LEFT JOIN last USING (row)
"""

HOSPITAL_PATIENT_FLOW_SQL = f"""
WITH v AS ({CLEAN_VISITS_SQL}), s AS (
  SELECT DISTINCT name, gender, blood_type, date_of_admission AS a, discharge_date AS d, hospital FROM v
  WHERE name IS NOT NULL AND gender IS NOT NULL AND blood_type IS NOT NULL AND date_of_admission IS NOT NULL AND hospital IS NOT NULL),
m AS (
  SELECT *, lead(a) OVER w AS next_a, lead(hospital) OVER w AS to_hospital FROM s
  WINDOW w AS (PARTITION BY name, gender, blood_type ORDER BY a, d NULLS LAST, hospital))
SELECT hospital AS from_hospital, to_hospital, count(*) AS moves, count(DISTINCT (name, gender, blood_type)) AS patients,
       avg(next_a - d) AS mean_gap
FROM m WHERE next_a - d BETWEEN 0 AND 30 GROUP BY ALL
"""

DISCHARGE_CURVE_BY_CONDITION_SQL = f"""
WITH v AS (
  SELECT medical_condition, {_date("date_of_admission")} AS a, {_date("discharge_date")} AS d, discharge_date IS NULL AS open
  FROM ({DEDUP_VISITS_SQL}) WHERE medical_condition IS NOT NULL),
s AS (
  SELECT medical_condition, open, coalesce(d, (SELECT max(greatest(a, d)) FROM v WHERE a IS NOT NULL)) - a AS days
  FROM v WHERE a IS NOT NULL AND (open OR d >= a)),
e AS (SELECT medical_condition, days, count(*) AS discharged FROM s WHERE NOT open GROUP BY ALL),
r AS (
  SELECT e.medical_condition, e.days, count(*) AS at_risk, any_value(discharged) AS discharged
  FROM e JOIN s ON e.medical_condition = s.medical_condition AND s.days >= e.days GROUP BY ALL)
SELECT medical_condition, CAST(days AS INTEGER) AS days, at_risk, discharged,
       (SELECT product(1 - q.discharged / q.at_risk) FROM r q WHERE q.medical_condition = r.medical_condition AND q.days <= r.days) AS still_in
FROM r
"""

HOSPITAL_ADJUSTED_MORTALITY_SQL = f"""
WITH v AS (
  SELECT hospital, medical_condition, gender, floor(age / 10) AS band, coalesce(survived = 'No', false) AS died FROM ({CLEAN_VISITS_SQL})
  WHERE medical_condition IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL),
x AS (SELECT *, avg(died::INT) OVER (PARTITION BY medical_condition, gender, band) AS rate FROM v)
SELECT hospital, count(*) AS admissions, count(*) FILTER (died) AS deaths, sum(rate) AS expected_deaths,
       count(*) FILTER (died) / nullif(sum(rate), 0) AS ratio
FROM x GROUP BY hospital
"""

TREATMENT_COMPARISON_SQL = f"""
WITH v AS (
  SELECT medical_condition, hospital, gender, floor(age / 10) AS band, treatment, coalesce(test_results = 'Normal', false)::INT AS ok,
         coalesce(survived = 'Yes', false)::INT AS lived
  FROM ({CLEAN_VISITS_SQL})
  WHERE medical_condition IS NOT NULL AND hospital IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL AND treatment IS NOT NULL),
c AS (SELECT medical_condition, hospital, gender, band, treatment, count(*) AS n, sum(ok) AS ok, sum(lived) AS lived FROM v GROUP BY ALL)
SELECT a.medical_condition, a.treatment AS treatment_a, b.treatment AS treatment_b,
       CAST(sum(a.n) AS BIGINT) AS visits_a, CAST(sum(b.n) AS BIGINT) AS visits_b,
       sum(a.ok * (b.n - b.ok) / (a.n + b.n)) / nullif(sum(b.ok * (a.n - a.ok) / (a.n + b.n)), 0) AS success_ratio,
       sum(a.lived * (b.n - b.lived) / (a.n + b.n)) / nullif(sum(b.lived * (a.n - a.lived) / (a.n + b.n)), 0) AS survival_ratio
FROM c a JOIN c b ON a.medical_condition = b.medical_condition AND a.hospital = b.hospital AND a.gender = b.gender
 AND a.band = b.band AND a.treatment < b.treatment
GROUP BY ALL
"""

FEED_VISIT_HISTORY_SQL = f"""
WITH m AS (SELECT DISTINCT ON (message_id) * FROM admission_feed),
o AS (
  SELECT *, lag(message_id) OVER w IS NULL OR (event_type, {", ".join(RAW_COLUMNS)}) IS DISTINCT FROM
            lag((event_type, {", ".join(RAW_COLUMNS)})) OVER w AS opens
  FROM m WINDOW w AS (PARTITION BY source_system, visit_ref ORDER BY arrival_ts, message_id))
SELECT source_system, visit_ref, CAST(row_number() OVER w AS INTEGER) AS version, arrival_ts AS valid_from,
       lead(arrival_ts) OVER w AS valid_to, message_id, event_type, {", ".join(RAW_COLUMNS)}
FROM o WHERE opens WINDOW w AS (PARTITION BY source_system, visit_ref ORDER BY arrival_ts, message_id)
"""

FEED_OVERDUE_DISCHARGES_SQL = f"""
WITH v AS (
  SELECT source_system, visit_ref, arg_max(struct_pack(h := hospital, a := date_of_admission, t := arrival_ts), (arrival_ts, message_id)) AS m
  FROM admission_feed GROUP BY ALL HAVING bool_and(event_type = 'admitted')),
o AS (
  SELECT source_system, visit_ref, m.h AS hospital, coalesce({_date("m.a")}, CAST(m.t AS DATE)) AS open_since FROM v)
SELECT *, CAST((SELECT CAST(max(arrival_ts) AS DATE) FROM admission_feed) - open_since AS INTEGER) AS days_open FROM o
WHERE days_open > 90
"""

REFERENCE_SQL = {
    "clean_standard": CLEAN_STANDARD_SQL,
    "clean_signed": CLEAN_SIGNED_SQL,
    "clean_recent": CLEAN_RECENT_SQL,
    "clean_visits": CLEAN_VISITS_SQL,
    "admitted_since": ADMITTED_SINCE_SQL,
    "dedup_rows": DEDUP_ROWS_SQL,
    "dedup_visits": DEDUP_VISITS_SQL,
    "name_normalize": NAME_NORMALIZE_SQL,
    "name_normalize_each": NAME_NORMALIZE_EACH_SQL,
    "parse_dates": PARSE_DATES_SQL,
    "length_of_stay": LENGTH_OF_STAY_SQL,
    "round_billing": ROUND_BILLING_SQL,
    "clamp_billing": CLAMP_BILLING_SQL,
    "outcome_flags": OUTCOME_FLAGS_SQL,
    "admission_timestamp": ADMISSION_TIMESTAMP_SQL,
    "condition_outcomes": CONDITION_OUTCOMES_SQL,
    "stay_by_age_gender": STAY_BY_AGE_GENDER_SQL,
    "readmission_by_hospital": READMISSION_BY_HOSPITAL_SQL,
    "stay_by_condition_days": STAY_BY_CONDITION_DAYS_SQL,
    "stay_by_condition": STAY_BY_CONDITION_SQL,
    "readmission_by_condition": READMISSION_BY_CONDITION_SQL,
    "mortality_by_condition": MORTALITY_BY_CONDITION_SQL,
    "survival_by_condition": SURVIVAL_BY_CONDITION_SQL,
    "count_by_blood_type": COUNT_BY_BLOOD_TYPE_SQL,
    "billing_by_insurer": BILLING_BY_INSURER_SQL,
    "stay_by_condition_exact": STAY_BY_CONDITION_EXACT_SQL,
    "stay_by_gender": STAY_BY_GENDER_SQL,
    "billing_by_insurer_exact": BILLING_BY_INSURER_EXACT_SQL,
    "treatment_success": TREATMENT_SUCCESS_SQL,
    "survival_count": SURVIVAL_COUNT_SQL,
    "readmission_by_condition_exact": READMISSION_BY_CONDITION_EXACT_SQL,
    "mortality_by_condition_exact": MORTALITY_BY_CONDITION_EXACT_SQL,
    "stay_trend": STAY_TREND_SQL,
    "stay_trend_steps": STAY_TREND_STEPS_SQL,
    "count_by_condition": COUNT_BY_CONDITION_SQL,
    "overview_report": OVERVIEW_REPORT_SQL,
    "overview_report_signed": OVERVIEW_REPORT_SIGNED_SQL,
    "recent_report": RECENT_REPORT_SQL,
    "hospital_scorecard": HOSPITAL_SCORECARD_SQL,
    "condition_scorecard": CONDITION_SCORECARD_SQL,
    "condition_share": CONDITION_SHARE_SQL,
    "summary_stats": SUMMARY_STATS_SQL,
    "missing_values": MISSING_VALUES_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "histogram": HISTOGRAM_SQL,
    "density_curve": DENSITY_CURVE_SQL,
    "stay_box_stats": STAY_BOX_STATS_SQL,
    "stay_outliers": STAY_OUTLIERS_SQL,
    "cohort_hospital_treatment": COHORT_HOSPITAL_TREATMENT_SQL,
    "cohort_outcomes": COHORT_OUTCOMES_SQL,
    "cohort_stay_box_stats": COHORT_STAY_BOX_STATS_SQL,
    "hospital_cohort_report": HOSPITAL_COHORT_REPORT_SQL,
    "outcome_cohort_report": OUTCOME_COHORT_REPORT_SQL,
    "facet_values": FACET_VALUES_SQL,
    "preview": PREVIEW_SQL,
    "duplicate_audit": DUPLICATE_AUDIT_SQL,
    "date_quality_audit": DATE_QUALITY_AUDIT_SQL,
    "stay_regression_by_condition": STAY_REGRESSION_BY_CONDITION_SQL,
    "feed_ingest_dedup": FEED_INGEST_DEDUP_SQL,
    "feed_visit_upsert": FEED_VISIT_UPSERT_SQL,
    "feed_condition_metrics": FEED_CONDITION_METRICS_SQL,
    "feed_daily_arrivals": FEED_DAILY_ARRIVALS_SQL,
    "feed_late_messages": FEED_LATE_MESSAGES_SQL,
    "feed_admissions_by_hospital_day": FEED_ADMISSIONS_BY_HOSPITAL_DAY_SQL,
    "readmission_by_patient_history": READMISSION_BY_PATIENT_HISTORY_SQL,
    "hospital_patient_flow": HOSPITAL_PATIENT_FLOW_SQL,
    "discharge_curve_by_condition": DISCHARGE_CURVE_BY_CONDITION_SQL,
    "hospital_adjusted_mortality": HOSPITAL_ADJUSTED_MORTALITY_SQL,
    "treatment_comparison": TREATMENT_COMPARISON_SQL,
    "feed_visit_history": FEED_VISIT_HISTORY_SQL,
    "feed_overdue_discharges": FEED_OVERDUE_DISCHARGES_SQL,
}
