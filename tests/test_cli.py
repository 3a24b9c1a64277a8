"""End-to-end tests for the CLI commands, from packets to a searchable table."""

from flowloom.cli import main, discover_queries
from tests.brute_force.packets import meter
from tests.messages import pcap_file, ethernet_frame, flow_line
from tests.support import (
    data_dir,
    read_table,
    list_visible_files,
    with_heartbeats,
    write_lines,
    write_table,
)


def test_pipeline_from_packets_to_search(spark, tmp_path, capsys):
    def run_cli(command, *extra_args):
        main(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
            + list(extra_args)
        )
        return capsys.readouterr().out

    packets = read_table(data_dir("sf0.001"), "packets")
    write_table(tmp_path / "packets/1.parquet", "packets", with_heartbeats(packets))
    run_cli("meter @packets @metered --checkpoint @state/meter --once")
    run_cli("export @metered @spool --checkpoint @state/export --once")
    run_cli(
        "watch @spool/*/flow*.json @flows --checkpoint @state/ingest --archive @archive --once"
    )
    assert f"{len(list(meter(packets)))}|" in run_cli(
        "sql @flows", "SELECT count(*) FROM flow"
    )
    assert list_visible_files(tmp_path / "spool") == []

    run_cli("train @flows --name nightly --save @models")
    write_lines(tmp_path / "late/flow.json", flow_line())
    sensor_id = spark.read.parquet(f"{tmp_path}/models").first().sid
    run_cli(
        f"ingest @late/flow.json @flows --models @models --sensor-id {sensor_id} --archive @archive"
    )
    assert "nightly" in run_cli("search @flows 2024-03-10 2024-03-11 --where score>0")

    (tmp_path / "one.pcap").write_bytes(
        pcap_file([ethernet_frame("10.0.0.1", "10.0.0.2")])
    )
    assert "lab" in run_cli("captures @flows @work @one.pcap --sensor-id lab --idle 60")
    write_lines(tmp_path / "list.txt", "# the same capture again", "one.pcap")
    assert "lab" in run_cli(
        "captures @flows @work --list @list.txt --sensor-id lab --idle 60"
    )
    assert "|1|" in run_cli(
        "sql @flows", "SELECT count(*) AS n FROM flow WHERE sid = 'lab'"
    ).replace(" ", "")
    assert "expired 2 dates" in run_cli("retain @flows @archive --as-of 2024-03-19")


def test_discovers_and_runs_named_queries(spark, capsys):
    assert (
        "top_talkers" in discover_queries()
        and "stored_inspector" not in discover_queries()
    )
    main(["query", "heavy_hitter_services", data_dir("sf0.001"), "--rows", "2"])
    assert "approx_flows" in capsys.readouterr().out
