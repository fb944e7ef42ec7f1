"""Jobs against independent DuckDB statements of their results."""

import os

import pytest

from helpers import DATA_ROOT, duck, same_bag, same_rows
from riskloom.plans import districts, embeddings, exports, feed, listings, profiles, regression

CASES = [
    (listings.split_fraud_summary, listings.SPLIT_FRAUD_SUMMARY_SQL, ["listings"], 2),
    (listings.enriched_listings, listings.ENRICHED_LISTINGS_SQL, ["listings"], 1),
    (listings.user_payout_rollup, listings.USER_PAYOUT_ROLLUP_SQL, ["listings"], 1),
    (listings.top_domain_buckets, listings.TOP_DOMAIN_BUCKETS_SQL, ["listings"], 1),
    (listings.lifecycle_lags, listings.LIFECYCLE_LAGS_SQL, ["listings"], 1),
    (listings.aggregate_by_spec, listings.AGGREGATE_BY_SPEC_SQL, ["listings"], 1),
    (listings.classification_metrics, listings.CLASSIFICATION_METRICS_SQL, ["listings"], 1),
    (districts.district_ratio_features, districts.DISTRICT_RATIO_FEATURES_SQL, ["districts"], 1),
    (districts.income_fixed_bins, districts.INCOME_FIXED_BINS_SQL, ["districts"], 1),
    (profiles.currency_value_counts, profiles.CURRENCY_VALUE_COUNTS_SQL, ["listings"], 2),
    (profiles.category_shares_by_label, profiles.CATEGORY_SHARES_BY_LABEL_SQL, ["listings"], 3),
    (profiles.histograms_by_label, profiles.HISTOGRAMS_BY_LABEL_SQL, ["listings"], 2),
    (profiles.describe_columns, profiles.DESCRIBE_COLUMNS_SQL, ["districts", "listings"], 2),
    (districts.impute_district_median, districts.IMPUTE_DISTRICT_MEDIAN_SQL, ["districts"], 1),
    (districts.encode_dummies, districts.ENCODE_DUMMIES_SQL, ["districts"], 1),
    (districts.split_representativeness, districts.SPLIT_REPRESENTATIVENESS_SQL, ["districts"], 1),
    (districts.scale_district_features, districts.SCALE_DISTRICT_FEATURES_SQL, ["districts"], 1),
    (profiles.feature_correlations, profiles.FEATURE_CORRELATIONS_SQL, ["districts"], 2),
]


@pytest.mark.parametrize("job,sql,tables,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, tables, keys, folder):
    data_dir = os.path.join(DATA_ROOT, folder)
    df = job(spark, data_dir)
    cols = df.columns
    got = [tuple(r) for r in df.collect()]
    con = duck(data_dir, tables)
    want_df = con.execute(sql).fetch_df()
    want = [tuple(None if (isinstance(v, float) and v != v and c != "value") else v for v, c in zip(r, cols))
            for r in want_df[cols].itertuples(index=False)]
    want = [tuple(_py(v) for v in r) for r in want]
    assert same_rows(got, want, keys) == []


def _py(v):
    import numpy as np
    import pandas as pd

    if v is None or (isinstance(v, float) and v != v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return v.item()
    return v


def test_fraud_label_variants_row_for_row(spark, small_dir):
    got = sorted(tuple(r) for r in listings.fraud_label_variants(spark, small_dir).collect())
    want = duck(small_dir, ["listings"]).execute(listings.FRAUD_LABEL_VARIANTS_SQL).fetchall()
    assert got == sorted(tuple(r) for r in want)


BAGS = [
    (listings.payout_rows, listings.PAYOUT_ROWS_SQL, ["listings"]),
    (listings.ticket_rows, listings.TICKET_ROWS_SQL, ["listings"]),
    (listings.concat_tier_lists, listings.CONCAT_TIER_LISTS_SQL, ["listings"]),
    (listings.listing_presence_flags, listings.LISTING_PRESENCE_FLAGS_SQL, ["listings"]),
    (listings.value_indicator_flags, listings.VALUE_INDICATOR_FLAGS_SQL, ["listings"]),
    (listings.account_age_at_reference, listings.ACCOUNT_AGE_AT_REFERENCE_SQL, ["listings"]),
    (listings.listing_list_stats, listings.LISTING_LIST_STATS_SQL, ["listings"]),
    (listings.frequent_value_flags, listings.FREQUENT_VALUE_FLAGS_SQL, ["listings"]),
    (listings.listing_timestamps, listings.LISTING_TIMESTAMPS_SQL, ["listings"]),
    (districts.income_percentile_bins, districts.INCOME_PERCENTILE_BINS_SQL, ["districts"]),
    (districts.split_sha256, districts.SPLIT_SHA256_SQL, ["districts"]),
    (profiles.venue_density_grid, profiles.VENUE_DENSITY_GRID_SQL, ["listings"]),
    (districts.impute_district_mode, districts.IMPUTE_DISTRICT_MODE_SQL, ["districts", "listings"]),
    (districts.incomplete_district_rows, districts.INCOMPLETE_DISTRICT_ROWS_SQL, ["districts"]),
    (listings.fill_by_type, listings.FILL_BY_TYPE_SQL, ["listings"]),
    (listings.encode_ordinal, listings.ENCODE_ORDINAL_SQL, ["listings"]),
    (listings.flag_present_codes, listings.FLAG_PRESENT_CODES_SQL, ["listings"]),
    (listings.domain_listing_lists, listings.DOMAIN_LISTING_LISTS_SQL, ["listings"]),
    (feed.head_records, feed.HEAD_RECORDS_SQL, ["feed_records"]),
    (districts.interpolate_series, districts.INTERPOLATE_SERIES_SQL, ["series_knots", "series_probes"]),
    (profiles.value_histograms_by_target, profiles.VALUE_HISTOGRAMS_BY_TARGET_SQL, ["listings"]),
    (embeddings.embedding_neighbors, embeddings.EMBEDDING_NEIGHBORS_SQL, ["embeddings"]),
    (embeddings.nearest_centroid, embeddings.NEAREST_CENTROID_SQL, ["embeddings"]),
    (embeddings.knn_classifier, embeddings.KNN_CLASSIFIER_SQL, ["embeddings"]),
    (regression.knn_regression, regression.KNN_REGRESSION_SQL, ["districts"]),
    (feed.feed_status, feed.FEED_STATUS_SQL, ["feed_records"]),
    (listings.features_lifecycle, listings.FEATURES_LIFECYCLE_SQL, ["listings"]),
    (listings.listing_risk_by_domain, listings.LISTING_RISK_BY_DOMAIN_SQL, ["listings"]),
    (listings.load_split_listings, listings.LOAD_SPLIT_LISTINGS_SQL, ["listings"]),
    (listings.features_exploration, listings.FEATURES_EXPLORATION_SQL, ["listings"]),
    (exports.vocabulary_roundtrip, exports.VOCABULARY_ROUNDTRIP_SQL, ["vocab_lists"]),
    (feed.feed_cursor_reader, feed.FEED_CURSOR_READER_SQL, ["feed_records"]),
]


@pytest.mark.parametrize("job,sql,tables", BAGS, ids=[c[0].__name__ for c in BAGS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_rows_match_sql(spark, job, sql, tables, folder):
    """The job's rows, on the columns the SQL states, equal the SQL's rows as a multiset."""
    data_dir = os.path.join(DATA_ROOT, folder)
    cur = duck(data_dir, tables).execute(sql)
    cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    got = job(spark, data_dir).select(*cols).collect()
    assert len(got) == len(want)
    assert same_bag(got, want) == []
