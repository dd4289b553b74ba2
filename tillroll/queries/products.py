"""Product catalogue, pricing, ranking and market basket queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, products
from tillroll.queries.common import (
    LINE_COLUMNS_SQL,
    WITH_CLEAN,
    WITH_MEDIAN_PRICES,
    read_clean,
    read_raw,
    read_sales,
)


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stock code with its most frequent description, sales period and totals."""
    return products.product_catalogue(read_clean(spark, data_dir))


PRODUCT_CATALOGUE_SQL = f"""{WITH_CLEAN}
SELECT stock_code, first(description ORDER BY uses DESC, last_use DESC, description) AS description,
    count(DISTINCT description) AS description_count, min(invoice_date) AS first_sold,
    max(invoice_date) AS last_sold, sum(quantity)::BIGINT AS total_quantity,
    sum(revenue) AS total_revenue
FROM (
    SELECT *, count(*) OVER product AS uses, max(invoice_date) OVER product AS last_use
    FROM clean WINDOW product AS (PARTITION BY stock_code, description)
) WHERE stock_code IS NOT NULL GROUP BY stock_code
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price validity intervals from its sales."""
    return products.price_history(read_clean(spark, data_dir))


PRICE_HISTORY_SQL = f"""{WITH_CLEAN},
day_prices AS (
    SELECT stock_code, invoice_date::DATE AS sale_date, unit_price
    FROM clean WHERE stock_code IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY 1 = row_number() OVER (
        PARTITION BY stock_code, sale_date ORDER BY count(*) DESC, unit_price
    )
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY sale_date)
        - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY sale_date) AS run
    FROM day_prices
)
SELECT stock_code, min(sale_date) AS valid_from,
    lead(min(sale_date)) OVER (PARTITION BY stock_code ORDER BY min(sale_date)) AS valid_to,
    unit_price, count(*) AS selling_days
FROM runs GROUP BY stock_code, unit_price, run
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely price typos: lines priced at least 5x or at most 1/5 of the product's median."""
    return products.price_outliers(read_raw(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""{WITH_MEDIAN_PRICES}
SELECT {LINE_COLUMNS_SQL}, median_price FROM clean JOIN medians USING (stock_code)
WHERE unit_price >= 5 * median_price OR 5 * unit_price <= median_price
"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand using log-log regression."""
    return products.price_elasticity(read_clean(spark, data_dir))


PRICE_ELASTICITY_SQL = f"""{WITH_CLEAN}
SELECT stock_code, count(*) AS line_count, regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
    regr_intercept(ln(quantity), ln(unit_price)) AS intercept,
    regr_r2(ln(quantity), ln(unit_price)) AS r_squared
FROM clean WHERE stock_code IS NOT NULL GROUP BY stock_code
HAVING count(*) >= 30 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1
"""


def top_products_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per country and month."""
    return products.top_products_by_country_month(read_clean(spark, data_dir))


TOP_PRODUCTS_BY_COUNTRY_MONTH_SQL = f"""{WITH_CLEAN}
SELECT country, year, month,
    row_number() OVER (
        PARTITION BY country, year, month ORDER BY sum(revenue) DESC, stock_code, description
    )::INT AS position,
    stock_code, description, sum(quantity)::BIGINT AS total_quantity, sum(revenue) AS total_revenue
FROM clean GROUP BY country, year, month, stock_code, description QUALIFY position <= 10
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: first 80% (A), next 15% (B) and the rest (C)."""
    return products.abc_classes(read_clean(spark, data_dir))


PRODUCT_ABC_CLASSES_SQL = f"""{WITH_CLEAN},
ranked AS (
    SELECT *, row_number() OVER best AS position, sum(total_revenue) OVER best AS cumulative_revenue
    FROM (SELECT stock_code, description, sum(revenue) AS total_revenue FROM clean GROUP BY ALL)
    WINDOW best AS (ORDER BY total_revenue DESC, stock_code, description)
)
SELECT *, CASE
    WHEN (cumulative_revenue - total_revenue) * 100 < 80 * sum(total_revenue) OVER () THEN 'A'
    WHEN (cumulative_revenue - total_revenue) * 100 < 95 * sum(total_revenue) OVER () THEN 'B'
    ELSE 'C' END AS abc_class
FROM ranked
"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes linked by shared descriptions and compute each group's total revenue."""
    return products.group_codes_by_shared_name(read_clean(spark, data_dir))


PRODUCT_IDENTITY_GROUPS_SQL = f"""{WITH_CLEAN},
codes AS (
    SELECT stock_code, sum(revenue) AS revenue FROM clean WHERE stock_code IS NOT NULL GROUP BY ALL
),
named AS (
    SELECT DISTINCT stock_code, description FROM clean
    WHERE stock_code IS NOT NULL AND trim(description, ' ') <> ''
),
reach (stock_code, other) AS (
    SELECT stock_code, stock_code FROM codes
    UNION
    SELECT reach.stock_code, b.stock_code
    FROM reach JOIN named a ON a.stock_code = other JOIN named b ON a.description = b.description
)
SELECT stock_code, group_code, count(*) OVER (PARTITION BY group_code) AS group_size,
    sum(revenue) OVER (PARTITION BY group_code) AS group_revenue
FROM codes JOIN (SELECT stock_code, min(other) AS group_code FROM reach GROUP BY ALL)
USING (stock_code)
"""

_WITH_PAIRS = f"""{WITH_CLEAN},
items AS (
    SELECT DISTINCT invoice_no, stock_code FROM clean
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
),
all_baskets AS (SELECT count(DISTINCT invoice_no) FROM items),
pairs AS (
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS pair_baskets
    FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY ALL HAVING count(*) >= 10
)"""


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least ten orders, with confidence and lift."""
    return baskets.product_pairs(read_sales(spark, data_dir))


PRODUCT_PAIRS_SQL = f"""{_WITH_PAIRS},
codes AS (SELECT stock_code, count(*) AS baskets FROM items GROUP BY ALL)
SELECT pairs.*, a.baskets AS baskets_a, b.baskets AS baskets_b,
    pair_baskets / a.baskets AS confidence_ab, pair_baskets / b.baskets AS confidence_ba,
    pair_baskets * (FROM all_baskets) / (a.baskets * b.baskets) AS lift
FROM pairs JOIN codes a ON a.stock_code = code_a JOIN codes b ON b.stock_code = code_b
"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets that appear in at least ten orders and have at least 0.2% support."""
    return baskets.frequent_itemsets(read_sales(spark, data_dir))


FREQUENT_ITEMSETS_SQL = f"""{_WITH_PAIRS},
occurrences (codes, invoice_no) AS (
    SELECT [stock_code], invoice_no FROM items
    UNION ALL
    SELECT list_append(codes, stock_code), invoice_no
    FROM occurrences JOIN items USING (invoice_no) WHERE stock_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, stock_code)
        >= greatest(10, 0.002 * (FROM all_baskets))
)
SELECT codes AS items, len(codes)::INT AS item_count, count(*) AS baskets,
    count(*) / (FROM all_baskets) AS support
FROM occurrences WHERE len(codes) > 1 GROUP BY codes
"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules with at least 50% confidence, for checkout recommendations."""
    return baskets.association_rules(read_sales(spark, data_dir))


ASSOCIATION_RULES_SQL = f"""{_WITH_PAIRS},
itemsets AS ({FREQUENT_ITEMSETS_SQL}),
rules AS (
    SELECT list_filter(items, lambda code: code <> stock_code) AS given,
        stock_code, baskets, support
    FROM (SELECT *, unnest(items) AS stock_code FROM itemsets)
),
counted (codes, holders) AS (
    SELECT items, baskets FROM itemsets
    UNION ALL SELECT [stock_code], count(*) FROM items GROUP BY ALL
)
SELECT rules.*, baskets / premise.holders AS confidence,
    confidence / (outcome.holders / (FROM all_baskets)) AS lift
FROM rules JOIN counted premise ON premise.codes = given
JOIN counted outcome ON outcome.codes = [stock_code]
WHERE 2 * baskets >= premise.holders
"""


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank on the co-purchase graph."""
    return baskets.product_centrality(read_sales(spark, data_dir))


PRODUCT_CENTRALITY_SQL = f"""{_WITH_PAIRS},
links AS (
    SELECT code_a, code_b, pair_baskets / sum(pair_baskets) OVER (PARTITION BY code_a) AS share
    FROM (FROM pairs UNION ALL SELECT code_b, code_a, pair_baskets FROM pairs)
),
even_share AS (SELECT 1 / nullif(count(DISTINCT code_a), 0) FROM links),
scores (stock_code, neighbours, score, step) AS (
    SELECT code_a, count(*), (FROM even_share), 0 FROM links GROUP BY code_a
    UNION ALL
    SELECT code_b, count(*), 0.15 * (FROM even_share) + 0.85 * sum(score * share), step + 1
    FROM scores JOIN links ON code_a = stock_code WHERE step < 20 GROUP BY code_b, step
)
SELECT stock_code, neighbours, score FROM scores WHERE step = 20
"""
