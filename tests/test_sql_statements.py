"""Each job against its plain-SQL statement, run on DuckDB over the same
tables: same columns, same rows (order ignored, doubles to 6 places)."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_rows, spark_rows
from marquee.plans import catalogue as K, credits as C, features as FT, integrity as N, profiling as P, titles as T

CASES = [
    (T.repair_release_year, T.REPAIR_RELEASE_YEAR_SQL),
    (T.clean_titles_strict, T.CLEAN_TITLES_STRICT_SQL),
    (T.clean_titles_imputed, T.CLEAN_TITLES_IMPUTED_SQL),
    (T.impute_mean_columns, T.IMPUTE_MEAN_COLUMNS_SQL),
    (T.impute_exact_median, T.IMPUTE_EXACT_MEDIAN_SQL),
    (T.impute_from_training, T.IMPUTE_FROM_TRAINING_SQL),
    (T.runtime_deviation, T.RUNTIME_DEVIATION_SQL),
    (T.outlier_filter, T.OUTLIER_FILTER_SQL),
    (T.distinct_title_rows, T.DISTINCT_TITLE_ROWS_SQL),
    (T.union_title_sources, T.UNION_TITLE_SOURCES_SQL),
    (T.original_title_flag, T.ORIGINAL_TITLE_FLAG_SQL),
    (T.ingest_titles, T.INGEST_TITLES_SQL),
    (C.credit_counts, C.CREDIT_COUNTS_SQL),
    (C.credit_lists, C.CREDIT_LISTS_SQL),
    (C.first_credits, C.FIRST_CREDITS_SQL),
    (C.member_label_means, C.MEMBER_LABEL_MEANS_SQL),
    (C.credit_target_scores, C.CREDIT_TARGET_SCORES_SQL),
    (C.credit_scores_with_fallback, C.CREDIT_SCORES_WITH_FALLBACK_SQL),
    (C.director_track_record, C.DIRECTOR_TRACK_RECORD_SQL),
    (C.credited_titles_semi, C.CREDITED_TITLES_SEMI_SQL),
    (C.attach_member_score, C.ATTACH_MEMBER_SCORE_SQL),
    (C.title_credit_inner, C.TITLE_CREDIT_INNER_SQL),
    (C.title_director_rows, C.TITLE_DIRECTOR_ROWS_SQL),
    (C.credit_edge_counts_outer, C.CREDIT_EDGE_COUNTS_OUTER_SQL),
    (C.ingest_credits, C.INGEST_CREDITS_SQL),
    (K.normalize_title_key, K.NORMALIZE_TITLE_KEY_SQL),
    (K.strip_title_punctuation, K.STRIP_TITLE_PUNCTUATION_SQL),
    (K.parse_catalogue_numbers, K.PARSE_CATALOGUE_NUMBERS_SQL),
    (K.count_cast_members, K.COUNT_CAST_MEMBERS_SQL),
    (K.genre_flags_job, K.GENRE_FLAGS_SQL),
    (K.certificate_flags_job, K.CERTIFICATE_FLAGS_SQL),
    (K.prepare_catalogue, K.PREPARE_CATALOGUE_SQL),
    (K.catalogue_key_winners, K.CATALOGUE_KEY_WINNERS_SQL),
    (K.link_catalogue, K.LINK_CATALOGUE_SQL),
    (K.ingest_catalogue, K.INGEST_CATALOGUE_SQL),
    (K.link_key_coverage, K.LINK_KEY_COVERAGE_SQL),
    (P.label_rate_by_year, P.LABEL_RATE_BY_YEAR_SQL),
    (P.missing_value_counts, P.MISSING_VALUE_COUNTS_SQL),
    (P.table_profile, P.TABLE_PROFILE_SQL),
    (P.column_stats, P.COLUMN_STATS_SQL),
    (P.year_histogram, P.YEAR_HISTOGRAM_SQL),
    (P.votes_histogram_by_group, P.VOTES_HISTOGRAM_BY_GROUP_SQL),
    (P.feature_auc, P.FEATURE_AUC_SQL),
    (P.restore_scoring_order, P.RESTORE_SCORING_ORDER_SQL),
    (P.preview_hidden_titles, P.PREVIEW_HIDDEN_TITLES_SQL),
    (P.string_index, P.STRING_INDEX_SQL),
    (P.index_to_label, P.INDEX_TO_LABEL_SQL),
    (FT.feature_table, FT.FEATURE_TABLE_SQL),
    (FT.count_feature_table, FT.COUNT_FEATURE_TABLE_SQL),
    (FT.categorical_slots, FT.CATEGORICAL_SLOTS_SQL),
    (FT.assemble_features, FT.ASSEMBLE_FEATURES_SQL),
    (C.person_track_record_stability, C.PERSON_TRACK_RECORD_STABILITY_SQL),
    (C.out_of_fold_credit_scores, C.OUT_OF_FOLD_CREDIT_SCORES_SQL),
    (P.training_scoring_drift, P.TRAINING_SCORING_DRIFT_SQL),
    (K.runtime_key_tolerance, K.RUNTIME_KEY_TOLERANCE_SQL),
    (K.link_accuracy_by_id, K.LINK_ACCURACY_BY_ID_SQL),
    (N.source_integrity_findings, N.SOURCE_INTEGRITY_FINDINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    df = job(spark, base)
    cols, expected = duck_rows(base, sql)
    assert df.columns == cols
    assert spark_rows(df) == expected
