"""Every batch job by name: each takes (spark, lake_folder) and returns a DataFrame."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import analytics, approx, films, listing, market, models, network, profile, refresh, storage, text, upkeep
from cinelake.streaming import ingest

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # film model
    "details_clean": films.details_clean,
    "film_dimension": films.film_dimension,
    "genre_bridge": films.genre_bridge,
    "primary_studio": films.primary_studio,
    "lead_actor": films.lead_actor,
    "first_director": films.first_director,
    "award_counts": films.award_counts,
    "awards_typed": films.awards_typed,
    "provider_dimension": films.provider_dimension,
    "stage_row_audit": films.stage_row_audit,
    "details_profile": films.details_profile,
    # prices, subscriptions and award links
    "provider_price_history": market.provider_price_history,
    "crawl_price_per_film": market.crawl_price_per_film,
    "subscription_order": market.subscription_order,
    "award_film_links": market.award_film_links,
    "award_title_suggestions": market.award_title_suggestions,
    "table_keys": profile.table_keys,
    # listing
    "listing_typed": listing.listing_typed,
    "listing_work_list": listing.listing_work_list,
    "request_urls": listing.request_urls,
    "listing_crawl_load": listing.listing_crawl_load,
    "page_quarantine": listing.page_quarantine,
    "listing_reconcile": listing.listing_reconcile,
    "crawl_resume_plan": listing.crawl_resume_plan,
    "listing_snapshot_diff": listing.listing_snapshot_diff,
    "crawl_coverage": listing.crawl_coverage,
    "listing_title_drift": listing.listing_title_drift,
    "stored_listing_reconcile": listing.stored_listing_reconcile,
    # refresh
    "fetch_outcomes": refresh.fetch_outcomes,
    "details_land_parse": refresh.details_land_parse,
    "credits_land_parse": refresh.credits_land_parse,
    "details_upsert": refresh.details_upsert,
    "credits_upsert": refresh.credits_upsert,
    "film_dimension_refresh": refresh.film_dimension_refresh,
    "film_dimension_upkeep": upkeep.film_dimension_upkeep,
    "late_arrivals": refresh.late_arrivals,
    "fetch_latency_quantiles": refresh.fetch_latency_quantiles,
    "removed_films": refresh.removed_films,
    "popularity_changes": refresh.popularity_changes,
    "fetch_backlog": refresh.fetch_backlog,
    # reports
    "genres_per_film": analytics.genres_per_film,
    "provider_top_films": analytics.provider_top_films,
    "provider_genre_counts": analytics.provider_genre_counts,
    "cheapest_provider_per_film": analytics.cheapest_provider_per_film,
    "provider_catalog_value": analytics.provider_catalog_value,
    "provider_catalog_overlap": analytics.provider_catalog_overlap,
    "film_provider_bridge": analytics.film_provider_bridge,
    "director_filmography": analytics.director_filmography,
    "actor_lead_counts": analytics.actor_lead_counts,
    "studio_rankings": analytics.studio_rankings,
    "genre_year_trends": analytics.genre_year_trends,
    "director_also_actor": analytics.director_also_actor,
    "title_collisions": analytics.title_collisions,
    "duplicate_details_report": analytics.duplicate_details_report,
    "top_cast_persons": analytics.top_cast_persons,
    "award_title_mismatches": analytics.award_title_mismatches,
    # sketches, graph, text, models
    "approx_distinct_films_per_provider": approx.approx_distinct_films_per_provider,
    "approx_provider_overlap": approx.approx_provider_overlap,
    "approx_budget_quantiles_per_genre": approx.approx_budget_quantiles_per_genre,
    "costar_components": network.costar_components,
    "degrees_from_person": network.degrees_from_person,
    "near_duplicate_overviews": text.near_duplicate_overviews,
    "vote_average_regression": models.vote_average_regression,
    "primary_genre_from_overview": models.primary_genre_from_overview,
    "award_win_model": models.award_win_model,
    # storage
    "listing_csv_roundtrip": storage.listing_csv_roundtrip,
    "landed_text_roundtrip": storage.landed_text_roundtrip,
    "providers_json_export": storage.providers_json_export,
    "listing_by_provider_folders": storage.listing_by_provider_folders,
    "table_overwrite_checked": storage.table_overwrite_checked,
    "listing_compaction": storage.listing_compaction,
    "catalog_registration": storage.catalog_registration,
    "film_dimension_json_docs": storage.film_dimension_json_docs,
    "credits_array_roundtrip": storage.credits_array_roundtrip,
}

#: Streaming jobs take (spark, folder of landed responses, folder for their state): each run takes in what landed since the last.
STREAMS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "listing_ingest": lambda spark, landed, state: ingest.listing_ingest(spark, landed, *_state_folders(state)),
    "fetch_status_hourly": lambda spark, landed, state: ingest.fetch_status_hourly(spark, landed, *_state_folders(state)),
    "details_stream_upsert": lambda spark, landed, state: ingest.details_stream_upsert(
        spark, spark.table("d_filmes"), landed, *_state_folders(state)),
}


def _state_folders(state: str) -> tuple[str, str]:
    return posixpath.join(state, "out"), posixpath.join(state, "checkpoint")
