"""DuckDB SQL for the report queries."""

from tillroll.queries.cleaning_sql import cleaned_rows_ctes
from tillroll.queries.shared_sql import SALES, rounded_mean_sql, periods, ranked

_REPORT_KEYS = "report_type, report_date"


def _average_by_sql(group_by: str) -> str:
    return f"SELECT {_REPORT_KEYS}, {group_by}, {rounded_mean_sql('sale_amount')} AS avg_sales FROM in_periods GROUP BY ALL"


def _top_ten_sql(
    key: str, measure: str, aggregate: str, condition: str = "true"
) -> str:
    return f"""SELECT {_REPORT_KEYS}, {ranked(_REPORT_KEYS, measure, key)}::INT AS rank, {key}, {measure}
    FROM (SELECT {_REPORT_KEYS}, {key}, {aggregate} AS {measure} FROM in_periods WHERE {condition} GROUP BY ALL)
    QUALIFY rank <= 10"""


_STORE_DAY_COUNT = "count(DISTINCT store_id || '/' || dt)"

# One CTE for each of the seven report sections computed from in_periods, plus a sections CTE that unions them.
RESULTS = f"""
top_sellers AS ({_top_ten_sql("product_id", "total_sales", "sum(sale_amount)")}),
sales_by_city AS ({_top_ten_sql("city_id", "total_sales", "sum(sale_amount)")}),
co_purchase_days AS ({_top_ten_sql("product_id", "product_days", _STORE_DAY_COUNT, "sale_amount > 0")}),
holiday_sales AS ({_average_by_sql("day_type")}),
weather_impact AS ({_average_by_sql("weather, temp_range")}),
discount_impact AS ({_average_by_sql("discount_level")}),
weekly_trend AS (
    SELECT {_REPORT_KEYS}, date_trunc('week', dt)::DATE AS week, sum(sale_amount) AS total_sales,
           count(DISTINCT dt)::INT AS days_covered
    FROM in_periods GROUP BY ALL),
sections AS (
    SELECT {_REPORT_KEYS}, 'top_sellers' AS section, product_id::VARCHAR AS label, rank, total_sales AS value
    FROM top_sellers
    UNION ALL SELECT {_REPORT_KEYS}, 'sales_by_city', city_id::VARCHAR, rank, total_sales FROM sales_by_city
    UNION ALL SELECT {_REPORT_KEYS}, 'co_purchase_days', product_id::VARCHAR, rank, product_days FROM co_purchase_days
    UNION ALL SELECT {_REPORT_KEYS}, 'holiday_sales', day_type, NULL, avg_sales FROM holiday_sales
    UNION ALL SELECT {_REPORT_KEYS}, 'weather_impact', weather || '/' || temp_range, NULL, avg_sales FROM weather_impact
    UNION ALL SELECT {_REPORT_KEYS}, 'discount_impact', discount_level, NULL, avg_sales FROM discount_impact
    UNION ALL SELECT {_REPORT_KEYS}, 'weekly_trend', week::VARCHAR, NULL, total_sales FROM weekly_trend)"""

REPORTS = f"{SALES}, {periods()}, {RESULTS}"


def _table(
    position: int, section: str, title: str, columns: tuple[str, ...], order_by: str
) -> str:
    cells = ", ".join(f"coalesce({column}::VARCHAR, '')" for column in columns)
    return f"""
    SELECT {_REPORT_KEYS}, {position} AS place, '{section}' AS section, '{title}' AS title,
           concat_ws(chr(10), '| {" | ".join(columns)} |', body) AS markdown
    FROM (SELECT DISTINCT {_REPORT_KEYS} FROM top_sellers) LEFT JOIN (
        SELECT {_REPORT_KEYS}, string_agg('| ' || concat_ws(' | ', {cells}) || ' |', chr(10) ORDER BY {order_by}) AS body
        FROM {section} GROUP BY ALL) USING ({_REPORT_KEYS})"""


_TABLES = " UNION ALL ".join(
    [
        _table(
            1,
            "top_sellers",
            "Top-Selling Products",
            ("product_id", "total_sales"),
            "rank",
        ),
        _table(
            2,
            "holiday_sales",
            "Holiday Sales Impact",
            ("day_type", "avg_sales"),
            "day_type",
        ),
        _table(
            3,
            "weather_impact",
            "Weather Influence",
            ("weather", "temp_range", "avg_sales"),
            "weather, temp_range",
        ),
        _table(4, "weekly_trend", "Weekly Trends", ("week", "total_sales"), "week"),
        _table(
            5,
            "discount_impact",
            "Discount Impact",
            ("discount_level", "avg_sales"),
            "discount_level",
        ),
        _table(
            6, "sales_by_city", "City-wise Sales", ("city_id", "total_sales"), "rank"
        ),
        _table(
            7,
            "co_purchase_days",
            "Co-purchase Simulation",
            ("product_id", "product_days"),
            "rank",
        ),
    ]
)

SALES_DATE_BOUNDS = f"""WITH {SALES}
SELECT min(dt) AS first_day, max(dt) AS last_day, count(DISTINCT dt) AS day_count, count(*) AS valid_rows,
       (SELECT count(*) FROM sales_history) - count(*) AS invalid_rows
FROM sales"""

REPORT_PERIODS = f"""WITH {REPORTS},
starts AS (
    SELECT 'weekly' AS report_type, last_day,
           unnest(generate_series(anchor, last_day, INTERVAL 7 DAY))::DATE AS period_start
    FROM bounds
    UNION ALL
    SELECT 'monthly', last_day, unnest(generate_series(date_trunc('month', anchor), last_day, INTERVAL 1 MONTH))::DATE
    FROM bounds),
calendar AS (
    SELECT *, least(last_day, if(report_type = 'weekly', period_start + 6, last_day(period_start))) AS period_end
    FROM starts)
SELECT report_type, if(report_type = 'weekly', period_end::VARCHAR, strftime(period_start, '%Y-%m')) AS report_date,
       period_start, period_end, count(dt) AS row_count, count(DISTINCT dt)::INT AS day_count,
       count(dt) > 0 AS has_report
FROM calendar LEFT JOIN sales ON dt BETWEEN period_start AND period_end GROUP BY ALL"""

TOP_SELLERS = f"WITH {REPORTS} SELECT * REPLACE (total_sales::DOUBLE AS total_sales) FROM top_sellers"

SALES_BY_CITY = f"WITH {REPORTS} SELECT * REPLACE (total_sales::DOUBLE AS total_sales) FROM sales_by_city"

CO_PURCHASE_DAYS = f"WITH {REPORTS} SELECT * FROM co_purchase_days"

HOLIDAY_SALES = f"WITH {REPORTS} SELECT * REPLACE (avg_sales::DOUBLE AS avg_sales) FROM holiday_sales"

WEATHER_IMPACT = f"WITH {REPORTS} SELECT * REPLACE (avg_sales::DOUBLE AS avg_sales) FROM weather_impact"

DISCOUNT_IMPACT = f"WITH {REPORTS} SELECT * REPLACE (avg_sales::DOUBLE AS avg_sales) FROM discount_impact"

WEEKLY_TREND = f"WITH {REPORTS} SELECT {_REPORT_KEYS}, week, total_sales::DOUBLE AS total_sales FROM weekly_trend"

WEEK_OVER_WEEK = f"""WITH {REPORTS},
paired AS (
    SELECT *, nullif(lag(total_sales) OVER weeks, 0) AS previous, lag(days_covered) OVER weeks AS previous_days
    FROM weekly_trend WINDOW weeks AS (PARTITION BY {_REPORT_KEYS} ORDER BY week))
SELECT {_REPORT_KEYS}, week, total_sales::DOUBLE AS total_sales, days_covered,
       100 * (total_sales - previous) / previous AS change_pct,
       100 * (total_sales / days_covered - previous / previous_days) / (previous / previous_days) AS daily_change_pct
FROM (SELECT * REPLACE (total_sales::DOUBLE AS total_sales, previous::DOUBLE AS previous) FROM paired)"""

CONSISTENT_PRODUCTS = f"""WITH {REPORTS}
SELECT s.report_type, s.report_date, s.rank AS sales_rank, s.product_id, d.rank AS days_rank,
       total_sales::DOUBLE AS total_sales, product_days
FROM top_sellers AS s JOIN co_purchase_days AS d
  ON s.report_type = d.report_type AND s.report_date = d.report_date
 AND s.product_id IS NOT DISTINCT FROM d.product_id"""

DATE_RANGE_PRODUCT_SALES = f"""WITH {SALES}
SELECT {ranked("", "sum(sale_amount)", "product_id")} AS rank, product_id, count(*) AS row_count,
       sum(sale_amount)::DOUBLE AS total_sales, {_STORE_DAY_COUNT} FILTER (sale_amount > 0) AS product_days
FROM sales WHERE dt BETWEEN DATE '2024-01-04' AND DATE '2024-03-18' GROUP BY product_id"""

REPORT_MARKDOWN_TABLES = (
    f"WITH {REPORTS} SELECT {_REPORT_KEYS}, section, markdown FROM ({_TABLES})"
)

PROMPT_DATA_BLOCKS = f"""WITH {REPORTS}
SELECT {_REPORT_KEYS}, string_agg(title || ':' || chr(10) || markdown, chr(10) || chr(10) ORDER BY place) AS data_block
FROM ({_TABLES}) GROUP BY ALL"""

EXPORT_TOP_SELLERS = f"""WITH {REPORTS}
SELECT {_REPORT_KEYS}, 'actual-sales/' || report_type || '/actual_' || report_date || '.csv' AS object_key,
       count(*)::INT AS product_count,
       'product_id,total_sales' || chr(10) || string_agg(concat(product_id, ',', total_sales), chr(10) ORDER BY rank)
       AS content
FROM top_sellers GROUP BY {_REPORT_KEYS}"""


def _stored_top_ten_sql(condition: str) -> str:
    return f"""
    SELECT report_type, period_start, {ranked("report_type, period_start", "total", "product_id")}::INT AS rank,
           product_id, total::DOUBLE AS total_sales
    FROM (SELECT report_type, period_start, product_id, sum(sale_amount) AS total
          FROM in_periods WHERE {condition} GROUP BY ALL)
    QUALIFY rank <= 10"""


REFRESH_LATE_REPORTS = f"""WITH {SALES}, {periods(anchor="DATE '2023-02-08'")},
earlier AS ({_stored_top_ten_sql("loaded_at < TIMESTAMP '2024-05-01'")}),
later AS ({_stored_top_ten_sql("true")}),
touched AS (
    SELECT report_type, period_start, max(loaded_at) >= TIMESTAMP '2024-05-01' AS is_refreshed
    FROM in_periods GROUP BY ALL)
SELECT later.*, is_refreshed, earlier.rank AS previous_rank, earlier.total_sales AS previous_total
FROM later JOIN touched USING (report_type, period_start)
LEFT JOIN earlier ON earlier.report_type = later.report_type AND earlier.period_start = later.period_start
                 AND earlier.product_id IS NOT DISTINCT FROM later.product_id"""

UPLOADS_TO_DIGEST = f"""WITH {SALES}, {cleaned_rows_ctes(keep_ids=True)},
combined AS (
    SELECT dt, product_id, sale_amount, false AS is_new FROM sales
    UNION ALL SELECT dt, product_id, sale_amount, true FROM survivors),
{periods("combined")}
SELECT {_REPORT_KEYS}, {ranked(_REPORT_KEYS, "total", "product_id")}::INT AS rank, product_id, total::DOUBLE AS total_sales,
       row_count, new_rows
FROM (SELECT {_REPORT_KEYS}, product_id, sum(sale_amount) AS total, count(*) AS row_count,
             count(*) FILTER (is_new) AS new_rows
      FROM in_periods GROUP BY ALL)
QUALIFY rank <= 10"""
