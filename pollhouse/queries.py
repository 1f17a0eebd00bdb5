"""Registry of built-in queries. Each takes a session and a data folder and returns a DataFrame.

Queries that write output also accept `out_dir`. It defaults to a scratch folder that is deleted
when the application exits.
"""

from pollhouse.analytics import (
    activity,
    comparisons,
    elections,
    estimates,
    landscape,
    majorities,
    standings,
    trends,
)
from pollhouse.models import (
    clusters,
    forecast,
    house_adjustment,
    methods,
    odds,
    smoothing,
    voter_flows,
)
from pollhouse.plans import (
    archive,
    csv_intake,
    daily,
    gate,
    history,
    landing,
    load,
    merge,
    report,
    retention,
    transform,
)
from pollhouse.quality import audits, cleaning, deliveries, duplicates, profile
from pollhouse.streaming import boards, ingest, segments

QUERIES = {
    query.__name__: query
    for query in (
        landing.land_api_snapshots,
        load.load_trusted_zone,
        load.load_survey_results,
        load.load_dimensions,
        load.quarantine_faulty_entries,
        gate.strict_load_gate,
        csv_intake.read_surveys_csv,
        transform.transform_trusted_zone,
        report.publish_report_table,
        report.publish_report_database,
        daily.daily_refresh,
        daily.resume_stopped_refresh,
        daily.refresh_lake_for_analysts,
        merge.upsert_survey_results,
        merge.upsert_dimensions,
        merge.refresh_changed_segments,
        merge.reconcile_landing_with_trusted,
        history.catch_up_daily_runs,
        history.survey_revision_log,
        history.dimension_history,
        history.results_with_names_as_landed,
        history.flatten_every_delivery,
        archive.compact_landing_zone,
        retention.expire_landing_files,
        profile.preview_trusted_tables,
        profile.profile_trusted_tables,
        audits.audit_references,
        audits.audit_survey_plausibility,
        duplicates.find_republished_surveys,
        cleaning.publish_cleaned_surveys,
        duplicates.match_tasker_names,
        deliveries.landing_field_census,
        deliveries.delivery_delay,
        deliveries.unresolved_faults,
        trends.monthly_party_trend,
        trends.change_since_previous_survey,
        trends.weighted_party_support,
        trends.rolling_poll_average,
        trends.gap_filled_weekly_series,
        trends.year_over_year_change,
        trends.party_momentum,
        standings.latest_survey_per_institute,
        standings.current_standings,
        standings.survey_lead_and_margin,
        standings.leadership_spells,
        comparisons.institute_house_effects,
        comparisons.tasker_effects,
        comparisons.institute_sampling_noise,
        comparisons.method_comparison_matrix,
        comparisons.regional_gap_to_national,
        comparisons.outlier_results,
        landscape.party_correlations,
        landscape.monthly_volatility,
        activity.drill_down_totals,
        activity.polling_activity_cube,
        activity.surveys_in_field_per_day,
        activity.overdue_polling_series,
        activity.top_taskers_per_institute,
        activity.commissioning_networks,
        majorities.seat_projection,
        majorities.coalition_majorities,
        elections.election_poll_accuracy,
        elections.track_record_poll_average,
        elections.swing_since_last_election,
        estimates.approx_distinct_coverage,
        estimates.approx_result_quantiles,
        estimates.approx_frequent_pairs,
        estimates.sample_surveys_by_parliament,
        estimates.bootstrap_support_interval,
        house_adjustment.house_adjusted_trend,
        smoothing.smoothed_support,
        forecast.forecast_survey_results,
        methods.classify_survey_method,
        clusters.cluster_party_landscapes,
        voter_flows.voter_flow_estimates,
        odds.election_outcome_odds,
        ingest.stream_land_and_flatten,
        ingest.stream_upsert_surveys,
        ingest.stream_fetch_completeness,
        segments.stream_curate_segments,
        boards.stream_weekly_trend,
        boards.stream_latest_results,
        boards.stream_polling_waves,
    )
}
