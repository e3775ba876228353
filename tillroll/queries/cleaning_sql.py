"""DuckDB SQL equivalents of the cleaning queries."""

from tillroll.queries.shared_sql import (
    REPAIRED_CELLS,
    is_number_sql,
    parsed_times_cte,
    title_case_sql,
    trim_sql,
)

_IDS = ("product_id", "store_id", "city_id")
_MEASURES = (
    "quantity",
    "sale_amount",
    "discount",
    "holiday_flag",
    "precpt",
    "avg_temperature",
)


def clean_text_sql(column: str) -> str:
    return f"lower(coalesce(nullif({trim_sql(column)}, 'nan'), 'unknown'))"


def _pivot_value_sql(expr: str, column: str) -> str:
    return f"max({expr}) FILTER (column_name = '{column}')"


_CLEANING_CTES = f"""{parsed_times_cte("upload_rows", "dt")},
filled AS (
    SELECT *, last_value(parsed_at IGNORE NULLS) OVER above AS sold_at,
           max(row_no) FILTER (parsed_at IS NOT NULL) OVER above AS from_row_no
    FROM timed WINDOW above AS (PARTITION BY source_file ORDER BY row_no)),
cells AS (
    SELECT source_file AS upload, row_no, column_name, cell
    FROM upload_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(_IDS + _MEASURES)}))),
{REPAIRED_CELLS}"""


def cleaned_rows_ctes(keep_ids: bool) -> str:
    """Build the CTEs that repair and deduplicate upload rows.

    ``marked`` holds every repaired row with the row number of its first occurrence in the upload.
    ``survivors`` holds the deduplicated rows that have a date.
    """
    column_exprs = dict.fromkeys(_IDS + _MEASURES, "repaired")
    if keep_ids:
        column_exprs |= dict.fromkeys(
            _IDS,
            "CASE WHEN units % 1000000 = 0 THEN try_cast(units // 1000000 AS BIGINT) END",
        )
        column_exprs["holiday_flag"] = "units / 1e6"
    return f"""{_CLEANING_CTES},
wide AS (
    SELECT upload AS source_file, row_no,
           {", ".join(f"{_pivot_value_sql(expr, column)} AS {column}" for column, expr in column_exprs.items())}
    FROM repaired_cells GROUP BY ALL),
marked AS (
    SELECT *, min(row_no) OVER (PARTITION BY source_file, sold_at, city, channel, hourly, {", ".join(column_exprs)})
           AS kept_row_no
    FROM (SELECT wide.*, sold_at, {title_case_sql(clean_text_sql("city"))} AS city, {clean_text_sql("channel")} AS channel,
                 [{clean_text_sql("hours_sale")}, {clean_text_sql("hours_stock_status")}] AS hourly
          FROM wide JOIN filled USING (source_file, row_no))),
survivors AS (
    SELECT source_file, row_no, sold_at, sold_at::DATE AS dt, {", ".join(_IDS)}, city, channel, {", ".join(_MEASURES)}
    FROM marked WHERE sold_at IS NOT NULL AND row_no = kept_row_no)"""


def _cast_doubles_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{column}::DOUBLE AS {column}" for column in columns)


CLEAN_UPLOADS = f"WITH {cleaned_rows_ctes(keep_ids=False)} SELECT * REPLACE ({_cast_doubles_sql(_IDS + _MEASURES)}) FROM survivors"

CLEAN_UPLOADS_KEEP_IDS = f"""WITH {cleaned_rows_ctes(keep_ids=True)}
SELECT * REPLACE ({_cast_doubles_sql(_MEASURES)}) FROM survivors"""

PARSE_UPLOAD_DATES = (
    f"WITH {_CLEANING_CTES} SELECT source_file, row_no, parsed_at FROM timed"
)

FORWARD_FILL_DATES = f"""WITH {_CLEANING_CTES}
SELECT source_file, row_no, sold_at, from_row_no, coalesce(from_row_no < row_no, false) AS was_filled FROM filled"""

COERCE_MEASURES = f"""
SELECT source_file, row_no, amount AS sale_amount, pieces AS quantity,
       sale_amount IS NOT NULL AND amount IS NULL AS amount_is_junk,
       quantity IS NOT NULL AND pieces IS NULL AS quantity_is_junk
FROM (SELECT *, CASE WHEN {is_number_sql("sale_amount")} THEN {trim_sql("sale_amount")}::DOUBLE END AS amount,
                CASE WHEN {is_number_sql("quantity")} THEN {trim_sql("quantity")}::DOUBLE END AS pieces
      FROM upload_rows)"""

CLEAN_TEXT_COLUMNS = f"""
SELECT source_file, row_no, {title_case_sql(clean_text_sql("city"))} AS city, {clean_text_sql("channel")} AS channel
FROM upload_rows"""

OUTLIER_FENCES = f"""WITH {_CLEANING_CTES}
SELECT upload AS source_file, column_name, value_count, q1_x4 / 4e6 AS q1, q3_x4 / 4e6 AS q3,
       lower_x8 / 8e6 AS lower_fence, upper_x8 / 8e6 AS upper_fence
FROM fences"""

FLAG_OUTLIERS = f"""WITH {_CLEANING_CTES}
SELECT upload AS source_file, row_no, column_name, units / 1e6 AS value, side, median_x4 / 4e6 AS replacement
FROM replaced WHERE side IS NOT NULL"""

REPAIR_MEASURES = f"""WITH {_CLEANING_CTES},
actions AS (
    SELECT *, CASE WHEN side IS NOT NULL THEN 'replaced' WHEN units IS NOT NULL THEN 'kept'
                   WHEN known > 0 THEN 'imputed' ELSE 'missing' END AS action
    FROM repaired_cells)
SELECT upload AS source_file, row_no,
       {_pivot_value_sql("repaired::DOUBLE", "sale_amount")} AS sale_amount,
       {_pivot_value_sql("repaired::DOUBLE", "quantity")} AS quantity,
       {_pivot_value_sql("repaired::DOUBLE", "discount")} AS discount,
       {_pivot_value_sql("repaired::DOUBLE", "precpt")} AS precpt,
       {_pivot_value_sql("repaired::DOUBLE", "avg_temperature")} AS avg_temperature,
       {_pivot_value_sql("action", "sale_amount")} AS amount_action
FROM actions GROUP BY ALL"""

DROPPED_UPLOAD_ROWS = f"""WITH {cleaned_rows_ctes(keep_ids=False)}
SELECT source_file, row_no, 'undated' AS reason, NULL::BIGINT AS kept_row_no FROM marked WHERE sold_at IS NULL
UNION ALL
SELECT source_file, row_no, 'duplicate', kept_row_no FROM marked WHERE sold_at IS NOT NULL AND kept_row_no < row_no"""

UPLOAD_QUALITY_REPORT = f"""WITH {_CLEANING_CTES},
amounts AS (SELECT upload AS source_file, row_no, units, side FROM sided WHERE column_name = 'sale_amount'),
different AS (
    SELECT source_file, count(*) AS different_rows FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM upload_rows)
    GROUP BY ALL)
SELECT source_file, count(*) AS row_count, count(*) - count(parsed_at) AS bad_dates,
       count(*) - count(sold_at) AS undated_rows, min(parsed_at)::DATE AS first_day, max(parsed_at)::DATE AS last_day,
       count(*) - count(sale_amount) AS null_amounts, count(sale_amount) - count(units) AS junk_amounts,
       count(side) AS outlier_amounts, count(*) - max(different_rows) AS repeated_rows
FROM filled JOIN amounts USING (source_file, row_no) JOIN different USING (source_file)
GROUP BY source_file"""

CLEANING_IMPACT = f"""WITH {cleaned_rows_ctes(keep_ids=False)},
raw AS (
    SELECT upload AS source_file, row_no, {_pivot_value_sql("units", "sale_amount")} AS raw_amount,
           {_pivot_value_sql("units", "product_id")} AS raw_product, {_pivot_value_sql("units", "holiday_flag")} AS raw_flag
    FROM numbers GROUP BY ALL)
SELECT strftime(filled.sold_at, '%Y-%m') AS month, count(*) AS raw_rows,
       coalesce(sum(raw_amount), 0) / 1e6 AS raw_sales, count(survivors.sold_at) AS clean_rows,
       coalesce(sum(survivors.sale_amount), 0)::DOUBLE AS clean_sales,
       count(*) FILTER (survivors.product_id * 1000000 <> raw_product) AS changed_product_ids,
       count(survivors.product_id) FILTER (raw_product IS NULL) AS filled_product_ids,
       count(*) FILTER (raw_flag >= 900000 AND survivors.holiday_flag < 0.9) AS erased_holidays
FROM filled JOIN raw USING (source_file, row_no) LEFT JOIN survivors USING (source_file, row_no)
WHERE filled.sold_at IS NOT NULL GROUP BY ALL"""
