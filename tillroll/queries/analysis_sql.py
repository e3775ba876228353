"""DuckDB SQL equivalents of the analysis queries that have deterministic results."""

from tillroll.queries.shared_sql import (
    SALES,
    rounded_mean_sql,
    periods,
    ranked,
    nan_to_null_sql,
)

TOP_SELLER_STREAKS = f"""WITH {SALES}, {periods()},
leaders AS (
    SELECT period_start, product_id, sum(sale_amount) AS total, {ranked("period_start", "total", "product_id")} AS rank
    FROM in_periods WHERE report_type = 'weekly' GROUP BY period_start, product_id QUALIFY rank <= 10),
starts AS (
    SELECT *, CASE WHEN lag(period_start) OVER (PARTITION BY product_id ORDER BY period_start)
                        IS DISTINCT FROM period_start - 7 THEN period_start END AS started
    FROM leaders)
SELECT product_id, first_period, max(period_start) AS last_period, count(*)::INT AS period_count,
       min(rank)::INT AS best_rank, sum(total)::DOUBLE AS total_sales
FROM (SELECT *, max(started) OVER (PARTITION BY product_id ORDER BY period_start) AS first_period FROM starts)
GROUP BY ALL"""

TOP_SELLERS_BY_STORE = f"""WITH {SALES},
in_stores AS (
    SELECT month, store_id, {ranked("month, store_id", "sum(sale_amount)", "product_id")}::INT AS rank, product_id,
           sum(sale_amount)::DOUBLE AS total_sales
    FROM sales WHERE store_id IS NOT NULL GROUP BY month, store_id, product_id QUALIFY rank <= 10),
in_chain AS (
    SELECT month, product_id, {ranked("month", "sum(sale_amount)", "product_id")} AS chain_rank
    FROM sales GROUP BY month, product_id)
SELECT s.*, chain_rank
FROM in_stores AS s JOIN in_chain AS c ON s.month = c.month AND s.product_id IS NOT DISTINCT FROM c.product_id"""

CITY_SALES_SHARE = f"""WITH {SALES},
cities AS (
    SELECT month, 12 * year(dt) + month(dt) AS month_no, city_id, sum(sale_amount) AS total,
           count(DISTINCT store_id) AS store_count
    FROM sales GROUP BY ALL)
SELECT c.month, c.city_id, c.total::DOUBLE AS total_sales, c.store_count,
       c.total::DOUBLE / nullif(sum(c.total) OVER (PARTITION BY c.month), 0) AS share,
       100 * (c.total - p.total)::DOUBLE / nullif(p.total, 0) AS growth_pct
FROM cities AS c LEFT JOIN cities AS p ON p.month_no = c.month_no - 1 AND p.city_id IS NOT DISTINCT FROM c.city_id"""

STORE_REPORTING_GAPS = f"""WITH {SALES},
expected AS (
    SELECT store_id, unnest(generate_series(min(dt), (SELECT max(dt) FROM sales), INTERVAL 1 DAY))::DATE AS dt
    FROM sales WHERE store_id IS NOT NULL GROUP BY store_id),
missed AS (
    SELECT *, dt - (row_number() OVER (PARTITION BY store_id ORDER BY dt))::INT AS run,
           dt NOT IN (SELECT dt FROM sales) AS is_silent
    FROM expected ANTI JOIN sales USING (store_id, dt))
SELECT store_id, min(dt) AS gap_start, max(dt) AS gap_end, count(*)::INT AS gap_days,
       max(dt) = (SELECT max(dt) FROM sales) AS is_open, (count(*) FILTER (is_silent))::INT AS chain_silent_days
FROM missed GROUP BY store_id, run"""

PRODUCT_UPLIFT = f"""WITH {SALES},
factors AS (
    SELECT product_id, sale_amount, unnest(['holiday', 'rain', 'high_discount']) AS factor,
           unnest([{nan_to_null_sql("holiday_flag")} >= 0.9, {nan_to_null_sql("precpt")} > 5,
                   {nan_to_null_sql("discount")} >= 0.5]) AS holds
    FROM sales WHERE product_id IS NOT NULL AND sale_amount IS NOT NULL)
SELECT product_id, factor, count(*) FILTER (holds) AS rows_with, count(*) FILTER (NOT holds) AS rows_without,
       (sum(sale_amount) FILTER (holds))::DOUBLE / rows_with AS avg_with,
       (sum(sale_amount) FILTER (NOT holds))::DOUBLE / rows_without AS avg_without,
       avg_with / nullif(avg_without, 0) AS uplift
FROM factors GROUP BY product_id, factor"""

SALES_BY_CONDITIONS = f"""WITH {SALES}
SELECT month, coalesce(day_type, 'All') AS day_type, coalesce(weather, 'All') AS weather,
       coalesce(temp_range, 'All') AS temp_range, coalesce(discount_level, 'All') AS discount_level,
       count(*) AS row_count, sum(sale_amount)::DOUBLE AS total_sales,
       {rounded_mean_sql("sale_amount")}::DOUBLE AS avg_sales
FROM sales GROUP BY month, CUBE (sales.day_type, sales.weather, sales.temp_range, sales.discount_level)"""

APPROX_TOP_SELLERS = f"""WITH {SALES},
gross AS (
    SELECT month, product_id, sum(sale_amount) AS own, sum(own) OVER (PARTITION BY month) AS whole
    FROM sales WHERE sale_amount > 0 AND product_id IS NOT NULL GROUP BY month, product_id)
SELECT month, product_id, own::DOUBLE AS estimated_sales, whole::DOUBLE AS month_sales FROM gross
WHERE own * 100 >= whole"""

EXACT_PRODUCT_REACH = f"""WITH {SALES}
SELECT coalesce(month, 'all') AS period, product_id, count(*) AS row_count,
       count(DISTINCT (store_id, dt)) AS product_days, count(DISTINCT store_id) AS store_count
FROM sales WHERE sale_amount > 0 AND product_id IS NOT NULL AND store_id IS NOT NULL
GROUP BY product_id, ROLLUP (month)"""

_PAIRS = f"""{SALES},
lines AS (
    SELECT DISTINCT store_id, dt, product_id
    FROM sales WHERE sale_amount > 0 AND product_id IS NOT NULL AND store_id IS NOT NULL),
baskets AS (SELECT count(DISTINCT (store_id, dt)) AS total FROM lines),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS days FROM lines),
pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, a.days AS product_days, b.days AS partner_days,
           count(*) AS shared_days
    FROM counted AS a JOIN counted AS b USING (store_id, dt) WHERE a.product_id <> b.product_id GROUP BY ALL)"""

CO_PURCHASE_PAIRS = f"""WITH {_PAIRS}
SELECT product_id, {ranked("product_id", "shared_days", "partner_id")}::INT AS rank, partner_id, shared_days,
       shared_days / product_days AS confidence, confidence / (partner_days / (SELECT total FROM baskets)) AS lift
FROM pairs QUALIFY rank <= 10"""

PRODUCT_BUNDLES = f"""WITH RECURSIVE {_PAIRS},
links AS (SELECT * FROM pairs WHERE shared_days >= 3 AND 5 * shared_days >= product_days + partner_days - shared_days),
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM links GROUP BY product_id HAVING product_id < min(partner_id)
    UNION SELECT partner_id, origin FROM reached JOIN links USING (product_id) WHERE partner_id > origin)
SELECT product_id, bundle_id, count(*) OVER (PARTITION BY bundle_id) AS bundle_size, link_count
FROM (SELECT product_id, min(origin) AS bundle_id FROM reached GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS link_count FROM links GROUP BY ALL) USING (product_id)"""

FREQUENT_PRODUCT_SETS = f"""WITH RECURSIVE {_PAIRS},
needed AS (SELECT greatest(5, (total + 199) // 200) AS basket_count FROM baskets),
common AS (SELECT * FROM counted WHERE days >= (SELECT basket_count FROM needed)),
held(store_id, dt, products) AS (
    SELECT store_id, dt, [product_id] FROM common
    UNION ALL
    SELECT store_id, dt, list_append(products, product_id)
    FROM held JOIN common USING (store_id, dt) WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (SELECT basket_count FROM needed))
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, count(*) AS basket_count,
       count(*) / (SELECT total FROM baskets) AS support
FROM held WHERE len(products) > 1 GROUP BY products"""
