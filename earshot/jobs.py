"""Registry of built-in jobs by name. Each takes (spark, data_dir) and returns a DataFrame.

Jobs that write tables also take `output`, the location where the tables persist between runs.
It defaults to a new scratch location that lasts for the lifetime of the process. Jobs that look
up metadata also take a `service`, which defaults to replaying the source's response log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import audiences, authors, podcasts, ratings, terms, timelines
from earshot.enrichment import history, lookup, monitoring
from earshot.models import (
    adjusted_ratings,
    genres,
    rating_factors,
    recommendations,
    segments,
    sentiment,
    topics,
)
from earshot.network import centrality, communities, identity, similarity
from earshot.plans import daily_refresh, full_refresh, lookup_trace, republish
from earshot.quality import audits, gaps, profiles
from earshot.staging import delimited_load, documents, extract
from earshot.streaming import deliveries, live_ratings, lookups, sittings, staged_files
from earshot.warehouse import dimension, export, fact, increments, marts

Job = Callable[[SparkSession, str], DataFrame]

_JOBS = (
    full_refresh.warehouse_full_refresh,
    full_refresh.warehouse_resume_after_stop,
    daily_refresh.warehouse_daily_refresh,
    republish.republish_staging_files,
    lookup_trace.trace_lookups_to_dimension,
    delimited_load.load_staged_reviews,
    delimited_load.load_staged_podcasts,
    delimited_load.load_staged_categories,
    delimited_load.staging_file_manifest,
    delimited_load.staged_line_rejects,
    documents.load_staged_documents,
    documents.compact_metadata_files,
    extract.extract_reviews,
    extract.extract_podcasts,
    extract.extract_categories,
    extract.extract_lookup_ids,
    history.metadata_history,
    history.reviews_with_metadata_as_of,
    lookup.fetch_podcast_metadata,
    lookup.fetch_metadata_trial,
    lookup.fetch_missing_metadata,
    monitoring.lookup_run_summary,
    monitoring.approx_lookup_latency,
    monitoring.lookup_retry_yield,
    monitoring.lookup_id_mismatches,
    dimension.build_podcast_dimension,
    dimension.genres_text_split,
    dimension.dimension_rejects,
    dimension.strict_dimension_load,
    export.export_enriched_reviews,
    fact.build_review_fact,
    increments.fact_incremental_append,
    increments.compact_review_fact,
    increments.merge_review_edits,
    increments.dimension_upsert,
    increments.podcast_snapshot_diff,
    marts.dashboard_marts_refresh,
    marts.monthly_mart_incremental_refresh,
    audits.duplicate_key_report,
    audits.orphan_reviews,
    audits.review_row_reconciliation,
    audits.repeated_review_audit,
    profiles.document_field_profile,
    profiles.not_null_report,
    profiles.text_cleaning_impact,
    profiles.delivery_delay_profile,
    gaps.missing_metadata_causes,
    audiences.approx_reviewers_by_period,
    audiences.approx_most_reviewed_podcasts,
    audiences.approx_category_audience_overlap,
    authors.reviewer_profiles,
    authors.reviewer_cohort_retention,
    podcasts.podcast_scorecard,
    podcasts.top_podcasts_per_genre,
    podcasts.artist_portfolio,
    podcasts.category_genre_crosswalk,
    podcasts.latest_reviews_per_podcast,
    ratings.avg_rating_by_advisory,
    ratings.enrichment_coverage,
    ratings.rating_cube,
    ratings.rating_by_category,
    ratings.rating_by_tracks_and_release,
    ratings.genre_monthly_trend,
    terms.praise_and_complaint_terms,
    timelines.podcast_rolling_rating,
    timelines.review_bursts,
    centrality.podcast_audience_rank,
    communities.audience_communities,
    identity.podcast_identity_groups,
    similarity.similar_podcasts_by_audience,
    adjusted_ratings.reviewer_adjusted_ratings,
    genres.predict_missing_genre,
    rating_factors.rating_drivers_regression,
    recommendations.recommend_podcasts,
    segments.segment_podcasts,
    sentiment.predict_review_sentiment,
    topics.review_topics,
    deliveries.stream_reviews_to_fact,
    deliveries.stream_distinct_reviews,
    deliveries.stream_lookup_queue,
    live_ratings.stream_daily_advisory_rating,
    live_ratings.stream_current_podcast_rating,
    lookups.stream_latest_metadata,
    lookups.stream_lookup_health,
    sittings.stream_reviewer_sessions,
    staged_files.stream_staged_review_files,
)
JOBS: dict[str, Job] = {job.__name__: job for job in _JOBS}
