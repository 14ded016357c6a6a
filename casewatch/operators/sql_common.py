"""Reference SQL shared by the per-module reference queries.

The reference queries state what each operator returns in plain SQL for
DuckDB, over views named ``case_reports``, ``lab_results``, ``contacts`` and
``jurisdictions``. They are an independent statement of the same rules,
written the way an analyst would, and the tests compare the Spark jobs with
them. Rounding goes through ``DECIMAL`` so that halves round away from zero
on the decimal value, as Spark's ``round`` does.
"""

from __future__ import annotations


def sql_date(c: str) -> str:
    """Strict yyyy-MM-dd text to DATE; NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )


def sql_bad_date(c: str) -> str:
    """Non-null text that is not a valid date."""
    return f"({c} IS NOT NULL AND {sql_date(c)} IS NULL)"


def sql_round(expr: str, digits: int = 1) -> str:
    return f"CAST(round(CAST(({expr}) AS DECIMAL(38, 12)), {digits}) AS DOUBLE)"


def sql_pct(a: str, b: str, digits: int = 1, scale: int = 100) -> str:
    return sql_round(f"{scale} * ({a}) / NULLIF(({b}), 0)", digits)


def sql_code(c: str, valid: tuple[str, ...], replacement: str) -> str:
    codes = ", ".join(f"'{v}'" for v in valid)
    return f"(CASE WHEN {c} IS NULL OR {c} IN ({codes}) THEN {c} ELSE '{replacement}' END)"


def sql_age_group(age: str = "age_years") -> str:
    t = f"trunc({age})"
    return (
        f"(CASE WHEN {age} IS NULL THEN NULL WHEN {t} <= 4 THEN '0-4' WHEN {t} <= 17 THEN '5-17' "
        f"WHEN {t} <= 49 THEN '18-49' WHEN {t} <= 64 THEN '50-64' ELSE '65+' END)"
    )


def sql_flags() -> str:
    return (
        "concat_ws('|', "
        "CASE WHEN icu_admission = 'Y' AND hospitalized IS DISTINCT FROM 'Y' THEN 'ICU_WITHOUT_HOSP' END, "
        "CASE WHEN died = 'Y' AND hospitalized = 'N' THEN 'DIED_NOT_HOSP' END, "
        "CASE WHEN days_to_close < 0 THEN 'NEGATIVE_DAYS_TO_CLOSE' END, "
        "CASE WHEN age_years > 120 THEN 'IMPLAUSIBLE_AGE' END)"
    )


RAW_CASE_COLUMNS = (
    "case_id, disease_code, disease_name, report_date, onset_date, report_source, jurisdiction_id, "
    "age_years, age_group, sex, race_ethnicity, hospitalized, icu_admission, died, case_status, "
    "investigation_status, close_date, days_to_close, imported_flag, outbreak_associated, data_source, "
    "completeness_score, received_at, record_seq"
)

FIRST_CASE_REPORTS_CTE = f"""
first_case_reports AS (
  SELECT {RAW_CASE_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY record_seq) AS rn FROM case_reports
  ) WHERE rn = 1
)"""

YNU = ("Y", "N", "U")

CLEAN_CASES_CTE = FIRST_CASE_REPORTS_CTE + f""",
typed_cases AS (
  SELECT case_id, disease_code, disease_name,
    {sql_date('report_date')} AS report_date,
    {sql_date('onset_date')} AS onset_date,
    report_source, jurisdiction_id, age_years,
    COALESCE(age_group, {sql_age_group()}) AS age_group,
    {sql_code('sex', ('M', 'F', 'U'), 'U')} AS sex,
    race_ethnicity,
    {sql_code('hospitalized', YNU, 'U')} AS hospitalized,
    {sql_code('icu_admission', YNU, 'U')} AS icu_admission,
    {sql_code('died', YNU, 'U')} AS died,
    case_status, investigation_status,
    {sql_date('close_date')} AS close_date,
    days_to_close, imported_flag, outbreak_associated, data_source, completeness_score, received_at, record_seq,
    CAST(CASE WHEN {sql_bad_date('report_date')} OR {sql_bad_date('onset_date')} OR {sql_bad_date('close_date')}
         THEN 1 ELSE 0 END AS INTEGER) AS _date_parse_errors
  FROM first_case_reports
),
clean_cases AS (
  SELECT *,
    CAST(isoyear(report_date) AS INTEGER) AS epi_year,
    CAST(weekofyear(report_date) AS INTEGER) AS epi_week_num,
    CAST(isoyear(report_date) AS VARCHAR) || '-W' || lpad(CAST(weekofyear(report_date) AS VARCHAR), 2, '0')
      AS epi_week_label,
    {sql_flags()} AS _dq_flags
  FROM typed_cases
)"""

CLEAN_LABS_CTE = f"""
clean_lab_results AS (
  SELECT lab_id, case_id, specimen_type,
    {sql_date('collection_date')} AS collection_date,
    {sql_date('result_date')} AS result_date,
    test_type,
    {sql_code('result', ('Positive', 'Negative', 'Indeterminate', 'Pending'), 'Indeterminate')} AS result,
    pathogen_detected, lab_name, days_to_result, received_at, record_seq,
    CAST(CASE WHEN {sql_bad_date('collection_date')} OR {sql_bad_date('result_date')} THEN 1 ELSE 0 END AS INTEGER)
      AS _date_parse_errors
  FROM (SELECT *, row_number() OVER (PARTITION BY lab_id ORDER BY record_seq) AS rn FROM lab_results) WHERE rn = 1
)"""

CLEAN_CONTACTS_CTE = f"""
clean_contacts AS (
  SELECT contact_id, case_id,
    {sql_date('contact_date')} AS contact_date,
    exposure_setting, contact_status,
    {sql_code('became_case', ('Y', 'N', 'Unknown'), 'Unknown')} AS became_case,
    days_monitored, received_at, record_seq,
    CAST(CASE WHEN {sql_bad_date('contact_date')} THEN 1 ELSE 0 END AS INTEGER) AS _date_parse_errors
  FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY record_seq) AS rn FROM contacts) WHERE rn = 1
)"""


def with_clean(*ctes: str) -> str:
    """``WITH`` clause of the given CTE texts."""
    return "WITH " + ",".join(ctes)


WITH_CASES = with_clean(CLEAN_CASES_CTE)
