"""End-to-end tests that run the CLI commands in sequence against a single installation."""

from pathlib import Path

import pytest

from orderloom.catalog import get_queries_by_name, parse_parameters
from orderloom.cli import STREAMS, main
from orderloom.marts.items import ITEMS_MART
from orderloom.marts.orders import ORDERS_MART
from orderloom.models.demand import forecast_store_orders
from orderloom.sources.store import Snapshot
from orderloom.streaming.alerts import PRICE_ALERTS
from tests.support import day, land_file, collect_sorted_rows


def test_cli_commands_end_to_end(spark, site, tmp_path, empty_dir, capsys):
    root = str(tmp_path)
    assert main(["adopt", root, empty_dir]) is None
    land_file(
        site.landing,
        "1.parquet",
        "2025-03-04",
        [{}, {"order_id": 2, "item_price": 1, "user_id": None}],
    )

    assert main(["load", root, "--strict"]) == "stopped at 1.parquet"
    assert main(["load", root]) is None
    assert main(["audit", root]) is None
    main(["orders-mart", root, "--incremental"])
    main(["items-mart", root, "--dates", "2025-03-01", "2025-03-31"])
    assert collect_sorted_rows(
        Snapshot(spark, site.orders_mart).read(ORDERS_MART), "turnover"
    ) == [(100,)]
    assert collect_sorted_rows(
        Snapshot(spark, site.items_mart).read(ITEMS_MART), "item_title"
    ) == [("Хлеб",)]

    main(["stream", root, "price-alerts"])
    assert collect_sorted_rows(
        Snapshot(spark, f"{root}/streams/price-alerts").read(PRICE_ALERTS), "feed_price"
    ) == [(1,)]

    for query_name, column, expected in [
        ("discover_new_files", "status", "processed"),
        ("file_row_counts", "row_count", 2),
    ]:
        main(["query", root, query_name, "--output", f"{root}/{query_name}"])
        assert collect_sorted_rows(
            spark.read.parquet(f"{root}/{query_name}"), "file_name", column
        ) == [("1.parquet", expected)]

    statement = (
        "SELECT reasons, turnover FROM quarantine JOIN orders_mart USING (store_id)"
    )
    main(["sql", root, statement, "--output", f"{root}/answer"])
    assert collect_sorted_rows(spark.read.parquet(f"{root}/answer")) == [
        ("user_id:null", 100)
    ]

    statement = "SELECT item_category, line_count FROM line_overview JOIN order_overview USING (order_id, payment_type)"
    main(["sql", root, statement, "--output", f"{root}/overview"])
    assert collect_sorted_rows(spark.read.parquet(f"{root}/overview")) == [
        ("bakery", 1)
    ]

    assert main(["verify", root]) is None
    main(["wide-file", root, f"{root}/wide"])
    main(["reload", root])
    main(["orders-mart", root])
    main(["status", root])
    assert "0 files waiting" in capsys.readouterr().out
    main(["superseded", root, "--keep", "1"])
    [superseded_dir] = capsys.readouterr().out.splitlines()
    assert superseded_dir.startswith(site.orders_mart)

    main(["part-size", root, "100"])
    main(["retract", root, "1.parquet", "--output", f"{root}/retracted"])
    assert (
        collect_sorted_rows(spark.read.parquet(f"{root}/retracted"), "change_type")
        == [("delete",)] * 7
    )


@pytest.mark.parametrize(
    ("command", "expected"),
    [("query", "basket_pairs: Pairs of items"), ("stream", min(STREAMS))],
)
def test_help_lists_available_queries_and_streams(capsys, command, expected):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert expected in capsys.readouterr().out


def test_parameters_are_parsed_to_declared_types():
    parsed = parse_parameters(
        forecast_store_orders, ["cutoff=2025-03-01", "horizon_days=7"]
    )
    assert parsed == {"cutoff": day("2025-03-01"), "horizon_days": 7}
    with pytest.raises(ValueError, match="it takes cutoff, horizon_days"):
        parse_parameters(forecast_store_orders, ["days=7"])


def test_docs_list_every_query_and_stream():
    docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name in (*get_queries_by_name(), *STREAMS)
        if f"| `{name}` |" not in docs
    ] == []
