"""Name -> job function for every report and load job, used by the command line runner."""

from __future__ import annotations

from cohortkit.plans import articles, loyalty, ratings, streams, subscriptions

REPORTS = {
    "priciest_dishes": loyalty.priciest_dishes,
    "customer_spend": loyalty.customer_spend,
    "visit_days": loyalty.visit_days,
    "first_purchases": loyalty.first_purchases,
    "most_purchased": loyalty.most_purchased,
    "favourite_dishes": loyalty.favourite_dishes,
    "first_after_joining": loyalty.first_after_joining,
    "last_before_joining": loyalty.last_before_joining,
    "spend_before_joining": loyalty.spend_before_joining,
    "basket_before_joining": loyalty.basket_before_joining,
    "loyalty_points": loyalty.loyalty_points,
    "promo_points": loyalty.promo_points,
    "points_balance": loyalty.points_balance,
    "purchase_ledger": loyalty.purchase_ledger,
    "ranked_ledger": loyalty.ranked_ledger,
    "first_purchase": loyalty.first_purchase,
    "customer_360": loyalty.customer_360,
    "approx_spend_percentiles": loyalty.approx_spend_percentiles,
    "purchase_log_checks": loyalty.purchase_log_checks,
    "plan_catalog": subscriptions.plan_catalog,
    "customer_journeys": subscriptions.customer_journeys,
    "plan_popularity": subscriptions.plan_popularity,
    "customer_count": subscriptions.customer_count,
    "starts_by_month_number": subscriptions.starts_by_month_number,
    "starts_by_month": subscriptions.starts_by_month,
    "plan_events_since": subscriptions.plan_events_since,
    "plan_events_after": subscriptions.plan_events_after,
    "churn_summary": subscriptions.churn_summary,
    "never_paid_churn": subscriptions.never_paid_churn,
    "plan_reach": subscriptions.plan_reach,
    "event_mix_through": subscriptions.event_mix_through,
    "plan_starts_in_year": subscriptions.plan_starts_in_year,
    "mean_days_to_plan": subscriptions.mean_days_to_plan,
    "days_to_plan_histogram": subscriptions.days_to_plan_histogram,
    "downgrade_pairs": subscriptions.downgrade_pairs,
    "churn_rate": subscriptions.churn_rate,
    "immediate_churn": subscriptions.immediate_churn,
    "next_plan_mix": subscriptions.next_plan_mix,
    "plan_snapshot": subscriptions.plan_snapshot,
    "upgraded_customers": subscriptions.upgraded_customers,
    "days_to_plan_bands": subscriptions.days_to_plan_bands,
    "downgraded_customers": subscriptions.downgraded_customers,
    "journey_paths": subscriptions.journey_paths,
    "plan_transition_matrix": subscriptions.plan_transition_matrix,
    "monthly_active_subscribers": subscriptions.monthly_active_subscribers,
    "cohort_retention": subscriptions.cohort_retention,
    "approx_customers_per_plan": subscriptions.approx_customers_per_plan,
    "subscription_log_checks": subscriptions.subscription_log_checks,
    "best_sellers": ratings.best_sellers,
    "unreviewed_count": ratings.unreviewed_count,
    "top_critic_years": ratings.top_critic_years,
    "supported_critic_years": ratings.supported_critic_years,
    "supported_user_years": ratings.supported_user_years,
    "dropped_years": ratings.dropped_years,
    "consensus_years": ratings.consensus_years,
    "consensus_year_sales": ratings.consensus_year_sales,
    "game_constraint_violations": ratings.game_constraint_violations,
    "profile_game_sales": ratings.profile_game_sales,
    "article_archive": articles.article_archive,
    "article_feed_draft": articles.article_feed_draft,
    "article_feed": articles.article_feed,
    "article_feed_strict": articles.article_feed_strict,
    "distinct_news_rows": articles.distinct_news_rows,
    "stage_articles": articles.stage_articles,
    "normalize_article_descriptions": articles.normalize_article_descriptions,
    "stream_purchase_ledger": streams.stream_purchase_ledger,
    "stream_daily_revenue": streams.stream_daily_revenue,
    "stream_loyalty_points": streams.stream_loyalty_points,
    "stream_subscription_status": streams.stream_subscription_status,
    "load_diner_tables": loyalty.load_diner_tables,
    "member_registry": loyalty.member_registry,
    "load_subscription_log": subscriptions.load_subscription_log,
    "load_game_catalog": ratings.load_game_catalog,
    "materialize_year_leaderboards": ratings.materialize_year_leaderboards,
    "monthly_revenue": subscriptions.monthly_revenue,
    "payment_schedule": subscriptions.payment_schedule,
    "plan_revenue_by_month": subscriptions.plan_revenue_by_month,
    "archive_search_index": articles.archive_search_index,
    "churn_forecast": subscriptions.churn_forecast,
    "access_periods": subscriptions.access_periods,
    "cohort_revenue": subscriptions.cohort_revenue,
    "clean_purchase_log": loyalty.clean_purchase_log,
    "dishes_bought_together": loyalty.dishes_bought_together,
    "loyalty_effect": loyalty.loyalty_effect,
    "revenue_breakdown": loyalty.revenue_breakdown,
    "rolling_active_customers": loyalty.rolling_active_customers,
    "customers_per_period": loyalty.customers_per_period,
    "yearly_market_report": ratings.yearly_market_report,
    "link_review_titles": ratings.link_review_titles,
    "stream_plan_transitions": streams.stream_plan_transitions,
    "stream_diner_visits": streams.stream_diner_visits,
}


def describe(name: str) -> str:
    """First line of the job's docstring, or of the operator of the same name it runs."""
    import importlib

    job = REPORTS[name]
    doc = job.__doc__
    if not doc:
        try:
            module = importlib.import_module(job.__module__.replace(".plans.", ".operators."))
        except ImportError:
            module = None
        op = getattr(module, name, None)
        doc = getattr(op, "__doc__", None)
    return (doc or "").strip().splitlines()[0] if doc else ""
