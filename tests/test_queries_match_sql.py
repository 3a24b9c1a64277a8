"""Tests that every query with an exact expected result matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flowloom.queries import (
    anomalies,
    anomalies_sql,
    inspection,
    inspection_sql,
    metering,
    metering_sql,
    records,
    records_sql,
    sightings,
    sightings_sql,
    traffic,
    traffic_sql,
)
from flowloom.sources.storage import scratch_scope
from tests.support import NO_BROADCAST_CONF, assert_same_rows, collect_rows, run_sql

SQL_BY_QUERY = {
    records.validate_flow_lines: records_sql.REJECTED_LINES,
    records.parse_ip_addresses: records_sql.ADDRESS_SUMMARY,
    records.load_prefix_ranges: records_sql.NESTED_RANGES,
    records.enrich_asn: records_sql.ASN_TAGS,
    records.enrich_country: records_sql.COUNTRY_TAGS,
    records.export_flow_json: records_sql.DEFAULT_PROFILE_LINES,
    records.export_cache_flow_json: records_sql.CACHE_PROFILE_LINES,
    records.route_cache_outputs: records_sql.HOURLY_ROUTE_COUNTS,
    records.retain_flows: records_sql.RETAINED_DATES,
    records.remove_replayed_flows: records_sql.DEDUPLICATED_FLOWS,
    records.stitch_long_flows: records_sql.STITCHED_SESSIONS,
    records.sensor_health: records_sql.FEED_HEALTH,
    records.upsert_device_inventory: records_sql.DEVICE_INVENTORY,
    metering.sessionize_packets: metering_sql.PACKET_NUMBERS,
    metering.meter_flows: metering_sql.FLOW_COUNTERS,
    metering.flow_flags_and_directions: metering_sql.FLOW_FLAGS,
    metering.assemble_flow_payloads: metering_sql.FLOW_PAYLOADS,
    metering.inspect_packet_flows: metering_sql.INSPECTED_FLOWS,
    inspection.payload_entropy: inspection_sql.ENTROPIES,
    inspection.label_flows: inspection_sql.LABELS,
    inspection.match_signatures: inspection_sql.SIGNATURE_HITS,
    inspection.extract_fields: inspection_sql.EXTRACTED_VALUES,
    inspection.http_fields: inspection_sql.HTTP_RECORDS,
    inspection.http_optional_fields: inspection_sql.OPTIONAL_HTTP_VALUES,
    inspection.ftp_fields: inspection_sql.FTP_RECORDS,
    inspection.imap_fields: inspection_sql.IMAP_RECORDS,
    inspection.rtsp_fields: inspection_sql.RTSP_RECORDS,
    inspection.sip_fields: inspection_sql.SIP_RECORDS,
    inspection.nntp_messages: inspection_sql.NNTP_RECORDS,
    inspection.pop_mailbox_messages: inspection_sql.POP3_RECORDS,
    inspection.smtp_sessions: inspection_sql.SMTP_SESSIONS,
    inspection.irc_messages: inspection_sql.IRC_LINES,
    inspection.tftp_requests: inspection_sql.TFTP_REQUESTS,
    inspection.cleartext_logins: inspection_sql.CREDENTIAL_EXPOSURE,
    inspection.services_off_port: inspection_sql.OFF_PORT_SERVICES,
    sightings.dedup_dns: sightings_sql.DNS_RUNS,
    sightings.dedup_tls: sightings_sql.HOURLY_CERTIFICATES,
    sightings.upsert_passive_dns: sightings_sql.PASSIVE_DNS,
    sightings.name_flow_destinations: sightings_sql.DESTINATION_NAMES,
    sightings.resolve_cname_chains: sightings_sql.CNAME_CHAINS,
    sightings.audit_certificates: sightings_sql.SUSPECT_CERTIFICATES,
    sightings.detect_dns_tunnels: sightings_sql.ZONE_PROFILES,
    anomalies.measure_feature_drift: anomalies_sql.FEATURE_DRIFT,
    anomalies.flow_features: anomalies_sql.FEATURE_VECTORS,
    anomalies.feature_statistics: anomalies_sql.FEATURE_PROFILES,
    anomalies.score_flows: anomalies_sql.SCORES,
    anomalies.top_anomalies: anomalies_sql.HIGHEST_SCORES,
    anomalies.evaluate_anomaly_scores: anomalies_sql.AGREEMENT_WITH_VERDICTS,
    anomalies.anomaly_incidents: anomalies_sql.INCIDENTS,
    traffic.search_flows: traffic_sql.REMOTE_LOGINS,
    traffic.traffic_series: traffic_sql.TRAFFIC_PER_BUCKET,
    traffic.bandwidth_series: traffic_sql.LINK_LOAD,
    traffic.top_talkers: traffic_sql.TOP_TALKERS,
    traffic.traffic_breakdown: traffic_sql.TRAFFIC_ROLLUP,
    traffic.top_destinations: traffic_sql.TOP_DESTINATIONS,
    traffic.detect_beacons: traffic_sql.BEACONS,
    traffic.detect_volume_spikes: traffic_sql.VOLUME_SPIKES,
    traffic.new_conversations: traffic_sql.NEW_CHANNELS,
    traffic.control_network_zones: traffic_sql.CONTROL_ZONES,
    traffic.trace_lateral_movement: traffic_sql.REACHABLE_HOSTS,
}

BROADCASTING_QUERIES = [
    records.enrich_asn,
    records.stitch_long_flows,
    metering.meter_flows,
    sightings.dedup_dns,
    sightings.resolve_cname_chains,
    anomalies.score_flows,
    traffic.new_conversations,
    traffic.trace_lateral_movement,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql_on_all_datasets(spark, folders, query):
    def run_query(folder):
        with scratch_scope():
            return collect_rows(query(spark, folder))

    # Query planning dominates the runtime on small inputs, so run the datasets concurrently.
    with ThreadPoolExecutor() as pool:
        futures = {
            dataset: pool.submit(run_query, folder)
            for dataset, folder in folders.items()
        }
        for dataset, folder in folders.items():
            expected = run_sql(SQL_BY_QUERY[query], folder)
            assert expected or dataset == "empty"
            assert_same_rows(futures[dataset].result(), expected)


@pytest.mark.parametrize("query", BROADCASTING_QUERIES)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, folders, configure, query
):
    configure(NO_BROADCAST_CONF)
    assert_same_rows(
        query(spark, folders["odd"]), run_sql(SQL_BY_QUERY[query], folders["odd"])
    )
