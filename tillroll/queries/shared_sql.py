"""Shared DuckDB SQL fragments: expressions and lists of common table expressions (CTEs)."""

SPACE = r"[\t-\r\x{85}\pZ]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def title_case_sql(expr: str) -> str:
    tokens = rf"regexp_extract_all(lower({expr}), '\pL+|\PL+')"
    return f"array_to_string([upper(run[1]) || run[2:] FOR run IN {tokens}], '')"


def is_number_sql(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"(regexp_full_match({trim_sql(expr)}, '{pattern}') AND isfinite(try_cast({trim_sql(expr)} AS DOUBLE)))"


def nan_to_null_sql(expr: str) -> str:
    return f"if(isnan({expr}), NULL, {expr})"


def rounded_mean_sql(expr: str) -> str:
    total = f"sum(({expr}::DECIMAL(24, 2) * 100)::HUGEINT)"
    count = f"nullif(count({expr}), 0)"
    return f"((sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})))::DECIMAL(24, 0) * 0.01)"


def ranked(partition_by: str, measure: str, tiebreaker: str) -> str:
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"row_number() OVER ({partition_clause} ORDER BY {measure} DESC NULLS LAST, {tiebreaker} NULLS LAST)"


PARTITION_DATE = r"""CASE WHEN regexp_full_match(dt, '\d{4}-\d\d?-\d\d?') AND dt NOT LIKE '0000%'
                      THEN try_cast(dt AS DATE) END"""

SALES = f"""
sales AS (
    SELECT *, strftime(dt, '%Y-%m') AS month,
           CASE WHEN holiday_flag >= 0.9 AND NOT isnan(holiday_flag) THEN 'Holiday' ELSE 'Non-Holiday' END AS day_type,
           CASE WHEN precpt > 5 AND NOT isnan(precpt) THEN 'Rainy' ELSE 'Dry' END AS weather,
           CASE WHEN avg_temperature < 15 THEN 'Cold' WHEN avg_temperature <= 30 THEN 'Moderate'
                ELSE 'Hot' END AS temp_range,
           CASE WHEN discount = 0 THEN 'No Discount' WHEN discount < 0.5 THEN 'Low Discount'
                ELSE 'High Discount' END AS discount_level
    FROM (SELECT * REPLACE ({PARTITION_DATE} AS dt) FROM sales_history)
    WHERE dt IS NOT NULL)"""


def periods(source: str = "sales", anchor: str = "min(dt)") -> str:
    """Build the ``bounds`` and ``in_periods`` CTEs, which emit each ``source`` row once per period type (week, month)."""
    return f"""
bounds AS (SELECT {anchor} AS anchor, max(dt) AS last_day FROM {source}),
in_periods AS (
    SELECT *, 'weekly' AS report_type, dt - (((dt - anchor) % 7 + 7) % 7)::INT AS period_start,
           least(period_start + 6, last_day)::VARCHAR AS report_date
    FROM (SELECT *, (SELECT anchor FROM bounds) AS anchor, (SELECT last_day FROM bounds) AS last_day FROM {source})
    UNION ALL BY NAME
    SELECT *, 'monthly' AS report_type, date_trunc('month', dt)::DATE AS period_start,
           strftime(dt, '%Y-%m') AS report_date
    FROM {source})"""


def parsed_times_cte(source: str, column: str) -> str:
    """Build the ``timed`` CTE, which adds a ``parsed_at`` timestamp to ``source`` by parsing ``column``."""
    months = "january|february|march|april|may|june|july|august|september|october|november|december"
    return rf"""
timed AS (
    SELECT * EXCLUDE (spelled, candidate), CASE WHEN year(candidate) > 0 THEN candidate END AS parsed_at
    FROM (
        SELECT *, {trim_sql(column)} AS spelled, CASE
            WHEN regexp_full_match(spelled, '\d{{4}}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                THEN try_strptime(replace(spelled, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
            WHEN regexp_full_match(spelled, '\d{{4}}/\d\d?/\d\d?') THEN try_strptime(spelled, '%Y/%m/%d')
            WHEN regexp_full_match(spelled, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime(spelled, ['%m/%d/%Y', '%d/%m/%Y'])
            WHEN regexp_full_match(spelled, '\d{{8}}') THEN try_strptime(spelled, '%Y%m%d')
            WHEN regexp_full_match(lower(spelled), '({months}) \d\d?, \d{{4}}') THEN try_strptime(spelled, '%B %d, %Y')
            WHEN regexp_full_match(spelled, '\d\d? [A-Za-z]{{3}} \d{{4}}') THEN try_strptime(spelled, '%d %b %Y')
        END AS candidate
        FROM {source}))"""


def divide_half_even_sql(numerator: str, denominator: str) -> str:
    """Build an expression that divides two integers and rounds to the nearest integer, with ties to even."""
    quotient = f"abs({numerator}) // ({denominator})"
    remainder = f"abs({numerator}) % ({denominator})"
    return f"sign({numerator}) * ({quotient} + (2 * ({remainder}) + ({quotient}) % 2 > {denominator})::INT)"


def _quantile_x4_sql(sorted_values: str, quartile: int) -> str:
    position = f"({quartile} * (len({sorted_values}) - 1))"
    lower = f"{sorted_values}[{position} // 4 + 1]"
    upper = f"{sorted_values}[({position} + 3) // 4 + 1]"
    return f"(4 - {position} % 4) * {lower} + {position} % 4 * {upper}"


# CTEs over cells(upload, row_no, column_name, cell) that replace IQR outliers with the median and impute missing
# values with the mean. Numbers are represented as integers scaled by 1,000,000.
REPAIRED_CELLS = f"""
numbers AS (
    SELECT *, CASE WHEN {is_number_sql("cell")}
                   THEN (try_cast({trim_sql("cell")} AS DECIMAL(28, 6)) * 1000000)::HUGEINT END AS units
    FROM cells),
fences AS (
    SELECT upload, column_name, value_count,
           {_quantile_x4_sql("sorted", 1)} AS q1_x4, {_quantile_x4_sql("sorted", 3)} AS q3_x4,
           5 * q1_x4 - 3 * q3_x4 AS lower_x8, 5 * q3_x4 - 3 * q1_x4 AS upper_x8
    FROM (SELECT upload, column_name, count(units) AS value_count,
                 list(units ORDER BY units) FILTER (units IS NOT NULL) AS sorted
          FROM numbers GROUP BY ALL)),
sided AS (
    SELECT numbers.*, CASE WHEN 8 * units < lower_x8 THEN 'low' WHEN 8 * units > upper_x8 THEN 'high' END AS side
    FROM numbers JOIN fences USING (upload, column_name)),
medians AS (
    SELECT upload, column_name, {_quantile_x4_sql("sorted", 2)} AS median_x4
    FROM (SELECT upload, column_name, list(units ORDER BY units) FILTER (units IS NOT NULL AND side IS NULL) AS sorted
          FROM sided GROUP BY ALL)),
replaced AS (
    SELECT *, sum(units_x4) OVER whole_column AS total_x4, count(units_x4) OVER whole_column AS known
    FROM (SELECT *, CASE WHEN side IS NULL THEN 4 * units ELSE median_x4 END AS units_x4
          FROM sided JOIN medians USING (upload, column_name))
    WINDOW whole_column AS (PARTITION BY upload, column_name)),
repaired_cells AS (
    SELECT *, coalesce({divide_half_even_sql("units_x4", "40000")},
                       {divide_half_even_sql("total_x4", "40000 * known")})::DECIMAL(24, 0) * 0.01 AS repaired
    FROM replaced)"""
