"""Job entry points. Each takes a SparkSession and a data folder and returns a DataFrame.

Jobs that write data also take ``output``, the destination folder. It defaults to a new folder
under ``spark.checkpoint.dir``.
"""

from tagtide.plans.batch import full_batch_run
from tagtide.plans.categories import (
    category_summary,
    choose_category_count,
    cluster_popular_tags,
    popular_unit_vectors,
    vocabulary_kmeans,
    weekly_category_trend,
)
from tagtide.plans.collect import (
    collect_articles,
    collect_stars,
    collect_stories,
    load_hourly_archive,
    merge_story_feeds,
    publish_snapshots,
)
from tagtide.plans.dashboard import (
    export_dashboard_report,
    read_dashboard_report,
    recommendation_lookup,
)
from tagtide.plans.history import (
    article_version_history,
    refresh_star_days,
    upsert_articles,
    upsert_stories,
)
from tagtide.plans.leaderboards import (
    approx_story_score_quantiles,
    source_leaderboards,
    story_reposts,
    story_site_leaderboard,
    top_repos,
    top_stories,
    top_tags,
)
from tagtide.plans.live import (
    broker_topic_delivery,
    stream_distinct_stories,
    stream_established_tags,
    stream_hourly_story_stats,
    stream_land_story_messages,
    stream_new_to_top,
    stream_publish_new_stories,
    stream_repo_stars,
    stream_star_waves,
    stream_stories_end_to_end,
    stream_story_upsert,
    stream_tag_mentions,
    stream_tag_trend,
)
from tagtide.plans.quality import (
    archive_hour_coverage,
    article_tag_edits,
    crawl_page_coverage,
    ingest_audit,
    item_schema_profile,
    late_message_audit,
    message_coverage_audit,
    tag_spelling_variants,
    validate_snapshots,
)
from tagtide.plans.related import (
    all_tag_neighbors,
    approx_tag_neighbors,
    recommend_tags,
    recommendation_hit_rate,
    related_articles,
    similar_tags,
    suggest_article_tags,
)
from tagtide.plans.repos import (
    approx_daily_star_reach,
    approx_heavy_repos,
    co_starred_repos,
    daily_top_repos,
    repo_activity_profile,
    repo_star_bursts,
    story_repo_star_lift,
)
from tagtide.plans.tag_graph import (
    cooccurrence_recommendations,
    frequent_tag_stacks,
    stop_tag_candidates,
    study_path_distances,
    tag_communities,
    tag_cooccurrence,
    tag_families,
    tag_pagerank,
)
from tagtide.plans.training import (
    analyze_tags,
    embedding_neighbor_drift,
    evaluate_embeddings_holdout,
    refresh_tag_model,
    train_tag_embeddings,
)
from tagtide.plans.trends import (
    articles_shared_as_stories,
    cross_source_tag_trend,
    forecast_tag_trend,
    rising_tag_pairs,
    rising_tags,
    tag_corpus,
    tag_counts_raw_and_clean,
    tag_engagement,
    tag_stories_from_titles,
    tag_trend,
    top_articles_per_tag,
    weekly_tag_trend,
)

__all__ = [
    "all_tag_neighbors",
    "analyze_tags",
    "approx_daily_star_reach",
    "approx_heavy_repos",
    "approx_story_score_quantiles",
    "approx_tag_neighbors",
    "archive_hour_coverage",
    "article_tag_edits",
    "article_version_history",
    "articles_shared_as_stories",
    "broker_topic_delivery",
    "category_summary",
    "choose_category_count",
    "cluster_popular_tags",
    "co_starred_repos",
    "collect_articles",
    "collect_stars",
    "collect_stories",
    "cooccurrence_recommendations",
    "crawl_page_coverage",
    "cross_source_tag_trend",
    "daily_top_repos",
    "embedding_neighbor_drift",
    "evaluate_embeddings_holdout",
    "export_dashboard_report",
    "forecast_tag_trend",
    "frequent_tag_stacks",
    "full_batch_run",
    "ingest_audit",
    "item_schema_profile",
    "late_message_audit",
    "load_hourly_archive",
    "merge_story_feeds",
    "message_coverage_audit",
    "popular_unit_vectors",
    "publish_snapshots",
    "read_dashboard_report",
    "recommend_tags",
    "recommendation_hit_rate",
    "recommendation_lookup",
    "refresh_star_days",
    "refresh_tag_model",
    "related_articles",
    "repo_activity_profile",
    "repo_star_bursts",
    "rising_tag_pairs",
    "rising_tags",
    "similar_tags",
    "source_leaderboards",
    "stop_tag_candidates",
    "story_repo_star_lift",
    "story_reposts",
    "story_site_leaderboard",
    "stream_distinct_stories",
    "stream_established_tags",
    "stream_hourly_story_stats",
    "stream_land_story_messages",
    "stream_new_to_top",
    "stream_publish_new_stories",
    "stream_repo_stars",
    "stream_star_waves",
    "stream_stories_end_to_end",
    "stream_story_upsert",
    "stream_tag_mentions",
    "stream_tag_trend",
    "study_path_distances",
    "suggest_article_tags",
    "tag_communities",
    "tag_cooccurrence",
    "tag_corpus",
    "tag_counts_raw_and_clean",
    "tag_engagement",
    "tag_families",
    "tag_pagerank",
    "tag_spelling_variants",
    "tag_stories_from_titles",
    "tag_trend",
    "top_articles_per_tag",
    "top_repos",
    "top_stories",
    "top_tags",
    "train_tag_embeddings",
    "upsert_articles",
    "upsert_stories",
    "validate_snapshots",
    "vocabulary_kmeans",
    "weekly_category_trend",
    "weekly_tag_trend",
]
