"""Reference SQL (DuckDB dialect) for the sale-table jobs, used as independent checks.

Each constant states in plain SQL what one job returns, over tables
registered as views under their stored names.  Column lists are those of
the stored sale table.
"""

from __future__ import annotations

# string (categorical) columns of the sale table, in table order
SALE_STRING_COLUMNS = (
    "MSZoning", "Street", "Alley", "LotShape", "Neighborhood", "BldgType", "HouseStyle", "ExterQual",
    "BsmtQual", "KitchenQual", "Electrical", "GarageType", "PoolQC", "Fence", "MiscFeature", "SaleType",
    "SaleCondition",
)
# numeric columns of the sale table, in table order (Id first)
SALE_NUMERIC_COLUMNS = (
    "Id", "MSSubClass", "LotFrontage", "LotArea", "OverallQual", "OverallCond", "YearBuilt", "YearRemodAdd",
    "MasVnrArea", "TotalBsmtSF", "FirstFlrSF", "SecondFlrSF", "GrLivArea", "FullBath", "BedroomAbvGr",
    "GarageYrBlt", "GarageCars", "GarageArea", "PoolArea", "MiscVal", "MoSold", "YrSold", "SalePrice",
)
SALE_DOUBLE_COLUMNS = ("LotFrontage", "MasVnrArea")
SALE_TEMPORAL_COLUMNS = ("YearBuilt", "YearRemodAdd", "GarageYrBlt", "YrSold")

# one row per sale, NaN as null
CLEAN_SALES = (
    "(SELECT DISTINCT * REPLACE ("
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in SALE_DOUBLE_COLUMNS)
    + ") FROM house_sales)"
)

LOAD_SALES_CLEAN_SQL = f"SELECT * FROM {CLEAN_SALES}"

MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} IS NULL) AS n_missing FROM {CLEAN_SALES} HAVING n_missing > 0"
    for c in SALE_NUMERIC_COLUMNS + SALE_STRING_COLUMNS
)

COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_levels FROM {CLEAN_SALES}"
    for c in SALE_NUMERIC_COLUMNS + SALE_STRING_COLUMNS
)

ZERO_FREE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} = 0) AS n_zero, count(*) FILTER (WHERE {c} = 0) > 0 AS has_zero FROM {CLEAN_SALES}"
    for c in SALE_NUMERIC_COLUMNS[1:]
)

TARGET_MEDIAN_BY_CATEGORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c} AS value, count(*) AS n, median(SalePrice)::DOUBLE AS median_target "
    f"FROM {CLEAN_SALES} WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in SALE_STRING_COLUMNS
)

TARGET_MEDIAN_BY_YEAR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c}::BIGINT AS value, count(*) AS n, median(SalePrice)::DOUBLE AS median_target "
    f"FROM {CLEAN_SALES} WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in SALE_TEMPORAL_COLUMNS
)

CATEGORY_TARGET_MEAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c} AS value, count(*) AS n, avg(SalePrice)::DOUBLE AS mean_target "
    f"FROM {CLEAN_SALES} WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in SALE_STRING_COLUMNS
)

CATEGORY_SHARE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c} AS value, count(SalePrice) AS n, "
    f"count(SalePrice) / (SELECT count(*) FROM {CLEAN_SALES})::DOUBLE AS share "
    f"FROM {CLEAN_SALES} WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in SALE_STRING_COLUMNS
)

RANK_CATEGORIES_BY_TARGET_SQL = (
    "SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY round(mean_target, 10), value) - 1)::INTEGER AS rank "
    f"FROM ({CATEGORY_TARGET_MEAN_SQL})"
)

MONTHLY_SALE_MEDIANS_SQL = (
    "SELECT YrSold AS yr_sold, MoSold AS mo_sold, count(*) AS n, median(SalePrice)::DOUBLE AS median_price, "
    f"avg(SalePrice)::DOUBLE AS mean_price FROM {CLEAN_SALES} GROUP BY YrSold, MoSold"
)

MEDIAN_PRICE_BY_NEIGHBORHOOD_YEAR_SQL = (
    "SELECT Neighborhood AS neighborhood, YrSold AS yr_sold, count(*) AS n, median(SalePrice)::DOUBLE AS median_price "
    f"FROM {CLEAN_SALES} GROUP BY Neighborhood, YrSold"
)

SALES_ARRIVAL_DELAY_SQL = (
    "SELECT yr_sold, mo_sold, count(*) AS n_sales, median(delay)::DOUBLE AS median_delay_days, max(delay) AS max_delay_days, "
    "max(recorded_at) AS last_arrival FROM ("
    "SELECT YrSold AS yr_sold, MoSold AS mo_sold, recorded_at, "
    "floor((epoch(recorded_at) - epoch(make_timestamptz(YrSold, MoSold, 1, 0, 0, 0, 'UTC'))) / 86400)::BIGINT AS delay "
    f"FROM {CLEAN_SALES}) GROUP BY yr_sold, mo_sold"
)

AGE_VS_PRICE_SQL = "\nUNION ALL\n".join(
    f"SELECT Id, '{c}' AS feature, (YrSold - {c})::INTEGER AS age, SalePrice FROM {CLEAN_SALES} WHERE {c} IS NOT NULL"
    for c in ("YearBuilt", "YearRemodAdd", "GarageYrBlt")
)

YEARS_TO_AGE_SQL = (
    "SELECT Id, YrSold, YrSold - YearBuilt AS YearBuilt, YrSold - YearRemodAdd AS YearRemodAdd, "
    f"YrSold - GarageYrBlt AS GarageYrBlt FROM {CLEAN_SALES}"
)

LOG_TRANSFORM_SKEWED_SQL = "SELECT Id, " + ", ".join(
    f"CASE WHEN {c} > 0 THEN ln({c}) END AS {c}" for c in ("LotFrontage", "LotArea", "FirstFlrSF", "GrLivArea", "SalePrice")
) + f" FROM {CLEAN_SALES}"

WEIGHTED_SPLIT_SQL = (
    "SELECT Id, CASE WHEN CAST('0x' || substr(md5(CAST(Id AS VARCHAR) || ':11'), 1, 8) AS BIGINT) % 10000 < 8000 "
    "THEN 'train' ELSE 'test' END AS side FROM (SELECT DISTINCT Id FROM house_sales)"
)

REGRESSION_METRICS_SQL = (
    "SELECT count(*) AS n, avg((p - y) * (p - y)) AS mse, sqrt(avg((p - y) * (p - y))) AS rmse, "
    "CASE WHEN var_pop(y) > 0 THEN 1 - avg((p - y) * (p - y)) / var_pop(y) END AS r2, avg(abs(p - y)) AS mae, "
    "avg((p - ybar) * (p - ybar)) AS explained_variance FROM ("
    "SELECT 100.0 * GrLivArea AS p, SalePrice::DOUBLE AS y, avg(SalePrice::DOUBLE) OVER () AS ybar "
    f"FROM {CLEAN_SALES})"
)

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS n_cols"
    for t in ("house_sales", "pending_sales", "listing_remarks", "feature_lines", "flower_lines", "class_labels")
)

PREVIEW_SALES_SQL = "SELECT DISTINCT ON (Id) * FROM house_sales ORDER BY Id LIMIT 5"

MISSING_PERCENT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, '{role}' AS role, count(*) FILTER (WHERE {c} IS NULL) AS n_missing, "
    f"round_even(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 4)::DOUBLE AS pct FROM {CLEAN_SALES} "
    f"HAVING n_missing >= 2"
    for cols, role in ((SALE_NUMERIC_COLUMNS, "numeric"), (SALE_STRING_COLUMNS, "categorical"))
    for c in cols
)

NUMERIC_SKEWNESS_SQL = (
    "SELECT feature, skew, CASE WHEN skew IS NULL THEN NULL WHEN abs(skew) > 1 THEN 'high' "
    "WHEN abs(skew) >= 0.5 THEN 'moderate' ELSE 'symmetric' END AS band FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, CASE WHEN count({c}) < 3 THEN NULL WHEN min({c}) = max({c}) THEN 0.0 "
        f"ELSE round_even(skewness({c}::DOUBLE), 2) END AS skew FROM {CLEAN_SALES}"
        for c in SALE_NUMERIC_COLUMNS
    )
    + ")"
)

TARGET_MEDIAN_BY_MISSINGNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c} IS NULL AS is_missing, count(*) AS n, median(SalePrice)::DOUBLE AS median_target "
    f"FROM {CLEAN_SALES} WHERE (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM {CLEAN_SALES}) >= 2 GROUP BY {c} IS NULL"
    for c in SALE_NUMERIC_COLUMNS + SALE_STRING_COLUMNS
)

MISSINGNESS_BY_SALE_YEAR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, YrSold AS yr_sold, count(*) AS n_sales, count(*) FILTER (WHERE {c} IS NULL) AS n_missing, "
    f"round_even(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 4)::DOUBLE AS pct FROM {CLEAN_SALES} "
    f"WHERE (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM {CLEAN_SALES}) > 0 GROUP BY YrSold"
    for c in SALE_NUMERIC_COLUMNS + SALE_STRING_COLUMNS
)
