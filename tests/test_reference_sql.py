"""Each job against the reference SQL stating what it returns, on the small tables."""

import math
import os

import duckdb
import pytest

from estatelab.plans import feed, preparation, profile, remarks, sales_sql, text_sql
from estatelab.plans import distributions, lines

CASES = [
    (profile.load_sales_clean, sales_sql.LOAD_SALES_CLEAN_SQL),
    (profile.table_shape, sales_sql.TABLE_SHAPE_SQL),
    (profile.preview_sales, sales_sql.PREVIEW_SALES_SQL),
    (profile.missing_counts, sales_sql.MISSING_COUNTS_SQL),
    (profile.missing_percent, sales_sql.MISSING_PERCENT_SQL),
    (profile.numeric_skewness, sales_sql.NUMERIC_SKEWNESS_SQL),
    (profile.target_median_by_missingness, sales_sql.TARGET_MEDIAN_BY_MISSINGNESS_SQL),
    (feed.missingness_by_sale_year, sales_sql.MISSINGNESS_BY_SALE_YEAR_SQL),
    (profile.column_cardinality, sales_sql.COLUMN_CARDINALITY_SQL),
    (profile.zero_free_columns, sales_sql.ZERO_FREE_COLUMNS_SQL),
    (profile.target_median_by_category, sales_sql.TARGET_MEDIAN_BY_CATEGORY_SQL),
    (profile.target_median_by_year, sales_sql.TARGET_MEDIAN_BY_YEAR_SQL),
    (profile.category_target_mean, sales_sql.CATEGORY_TARGET_MEAN_SQL),
    (profile.category_share, sales_sql.CATEGORY_SHARE_SQL),
    (profile.rank_categories_by_target, sales_sql.RANK_CATEGORIES_BY_TARGET_SQL),
    (feed.monthly_sale_medians, sales_sql.MONTHLY_SALE_MEDIANS_SQL),
    (feed.median_price_by_neighborhood_year, sales_sql.MEDIAN_PRICE_BY_NEIGHBORHOOD_YEAR_SQL),
    (feed.sales_arrival_delay, sales_sql.SALES_ARRIVAL_DELAY_SQL),
    (distributions.age_vs_price, sales_sql.AGE_VS_PRICE_SQL),
    (preparation.years_to_age, sales_sql.YEARS_TO_AGE_SQL),
    (preparation.log_transform_skewed, sales_sql.LOG_TRANSFORM_SKEWED_SQL),
    (preparation.weighted_split, sales_sql.WEIGHTED_SPLIT_SQL),
    (preparation.regression_metrics, sales_sql.REGRESSION_METRICS_SQL),
    (remarks.tokenize_remarks, text_sql.TOKENIZE_REMARKS_SQL),
    (remarks.remark_word_count, text_sql.REMARK_WORD_COUNT_SQL),
    (remarks.top_remark_words, text_sql.TOP_REMARK_WORDS_SQL),
    (lines.drop_header_lines, text_sql.DROP_HEADER_LINES_SQL),
]
TABLES = ("house_sales", "pending_sales", "listing_remarks", "feature_lines", "flower_lines", "class_labels")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.9g}")
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    folder, con = tables
    expected = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, folder).collect()), key=repr)
    assert got == expected
