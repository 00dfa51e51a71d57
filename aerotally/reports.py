"""Registry of the reports that run on a dataset directory, keyed by name."""

from aerotally.models.effects import carrier_airport_effects
from aerotally.models.forecast import forecast_airport_delay
from aerotally.models.late_arrival import predict_late_arrival
from aerotally.models.route_clusters import cluster_routes
from aerotally.plans.airports.punctuality import (
    airport_disruption_spells,
    airport_profile,
    delay_subtotals,
)
from aerotally.plans.airports.traffic import (
    airport_popularity_fit,
    airport_traffic_growth,
    approx_distinct_services,
)
from aerotally.plans.ingest.cleaning import clean_flights
from aerotally.plans.ingest.exporting import export_flight_lines
from aerotally.plans.ingest.loading import load_flights_table
from aerotally.plans.ingest.sampling import sampled_carrier_delay, trial_flight_subset
from aerotally.plans.itineraries.connections import (
    cancelled_flight_waits,
    missed_connections,
)
from aerotally.plans.itineraries.legs import best_daily_legs
from aerotally.plans.itineraries.requests import answer_trip_requests
from aerotally.plans.itineraries.stopovers import (
    approx_two_leg_reach,
    best_stopover,
    itinerary_counts_by_stay,
)
from aerotally.plans.itineraries.tours import multi_leg_tours
from aerotally.plans.itineraries.two_leg import raw_to_itineraries, two_leg_itineraries
from aerotally.plans.itineraries.upkeep import refresh_itineraries
from aerotally.plans.network.reachability import earliest_arrival_from_hub, fewest_legs
from aerotally.plans.network.structure import (
    airport_pagerank,
    carrier_network_components,
)
from aerotally.plans.quality.deliveries import (
    message_feed_audit,
    raw_file_quality,
    report_lag_profile,
)
from aerotally.plans.quality.validation import repeated_flights, validate_flights
from aerotally.plans.rankings.audits import rank_store_audit, rank_text_losses
from aerotally.plans.rankings.backtest import backtest_rankings
from aerotally.plans.rankings.by_airport import (
    best_times_by_airport,
    carriers_by_airport,
    carriers_by_airport_keep_nulls,
    destinations_by_airport,
    missing_policy_comparison,
)
from aerotally.plans.rankings.dumps import (
    load_carrier_ranks,
    load_destination_ranks,
    rank_dump_history,
    upsert_rank_dumps,
)
from aerotally.plans.rankings.leaderboards import (
    airport_traffic,
    carrier_rank,
    monthly_carrier_rank,
)
from aerotally.plans.rankings.publishing import raw_to_rank_tables
from aerotally.plans.routes.carriers import (
    carrier_head_to_head,
    carriers_by_route,
    chronically_late_flights,
)
from aerotally.plans.routes.delays import (
    approx_route_delay_percentiles,
    route_delay_store_audit,
    route_mean_delay,
    route_rolling_delay,
)
from aerotally.plans.routes.monthly_totals import merge_route_totals
from aerotally.plans.routes.timetable import rebuild_timetable
from aerotally.streaming.airport_activity import (
    stream_approx_delay_percentiles,
    stream_closed_hour_delays,
    stream_daily_airport_delay,
    stream_hourly_airport_traffic,
)
from aerotally.streaming.all_reports import stream_all_reports
from aerotally.streaming.archive import (
    stream_decode_messages,
    stream_dedup_carrier_delay,
    stream_latest_flights,
)
from aerotally.streaming.arriving_files import stream_raw_to_route_delay
from aerotally.streaming.bursts import stream_delay_bursts
from aerotally.streaming.database_feed import stream_broker_to_store
from aerotally.streaming.itineraries import stream_two_leg_itineraries
from aerotally.streaming.leaderboard_history import (
    stream_leaderboard_snapshots,
    stream_sliding_carrier_rank,
)
from aerotally.streaming.leaderboards import (
    stream_airport_traffic,
    stream_airport_traffic_union,
    stream_backfill_carrier_rank,
    stream_carrier_rank,
)
from aerotally.streaming.scoring import (
    stream_delay_alerts,
    stream_online_delay_model,
    stream_predict_arrival_delay,
)
from aerotally.streaming.serving import (
    stream_carriers_by_airport,
    stream_destinations_by_airport,
    stream_route_mean_delay,
)

_REPORTS = (
    airport_disruption_spells,
    airport_pagerank,
    airport_popularity_fit,
    airport_profile,
    airport_traffic,
    airport_traffic_growth,
    answer_trip_requests,
    approx_distinct_services,
    approx_route_delay_percentiles,
    approx_two_leg_reach,
    backtest_rankings,
    best_daily_legs,
    best_stopover,
    best_times_by_airport,
    cancelled_flight_waits,
    carrier_airport_effects,
    carrier_head_to_head,
    carrier_network_components,
    carrier_rank,
    carriers_by_airport,
    carriers_by_airport_keep_nulls,
    carriers_by_route,
    chronically_late_flights,
    clean_flights,
    cluster_routes,
    delay_subtotals,
    destinations_by_airport,
    earliest_arrival_from_hub,
    export_flight_lines,
    fewest_legs,
    forecast_airport_delay,
    itinerary_counts_by_stay,
    load_carrier_ranks,
    load_destination_ranks,
    load_flights_table,
    merge_route_totals,
    message_feed_audit,
    missed_connections,
    missing_policy_comparison,
    monthly_carrier_rank,
    multi_leg_tours,
    predict_late_arrival,
    rank_dump_history,
    rank_store_audit,
    rank_text_losses,
    raw_file_quality,
    raw_to_itineraries,
    raw_to_rank_tables,
    rebuild_timetable,
    refresh_itineraries,
    repeated_flights,
    report_lag_profile,
    route_delay_store_audit,
    route_mean_delay,
    route_rolling_delay,
    sampled_carrier_delay,
    stream_airport_traffic,
    stream_airport_traffic_union,
    stream_all_reports,
    stream_approx_delay_percentiles,
    stream_backfill_carrier_rank,
    stream_broker_to_store,
    stream_carrier_rank,
    stream_carriers_by_airport,
    stream_closed_hour_delays,
    stream_daily_airport_delay,
    stream_decode_messages,
    stream_dedup_carrier_delay,
    stream_delay_alerts,
    stream_delay_bursts,
    stream_destinations_by_airport,
    stream_hourly_airport_traffic,
    stream_latest_flights,
    stream_leaderboard_snapshots,
    stream_online_delay_model,
    stream_predict_arrival_delay,
    stream_raw_to_route_delay,
    stream_route_mean_delay,
    stream_sliding_carrier_rank,
    stream_two_leg_itineraries,
    trial_flight_subset,
    two_leg_itineraries,
    upsert_rank_dumps,
    validate_flights,
)

REPORTS = {report.__name__: report for report in _REPORTS}
