"""Tables written by route."""

from tempora.plans import routing
from tempora.session import workspace
from tempora.sources.sinks import read_route, write_routes
from tests.oracle import assert_same_rows
from tests.tables import clicks, write_tables


def test_each_route_has_its_own_table(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 1), ("a", None)], "stream string, n int")
    base = workspace(spark, "routes")
    for _ in range(2):  # a second run replaces the tables
        write_routes(rows, base, ["a", "b", "c"])
    got = {route: sorted(str(r.n) for r in read_route(spark, base, route).collect()) for route in "abc"}
    assert got == {"a": ["1", "1", "None"], "b": ["2"], "c": []}


def test_clicks_by_route(spark):
    folder = write_tables(spark, {"web_events": clicks() + [(20, "qorvex-probe", "./cart", None, 20)]})
    assert assert_same_rows(routing.route_side_streams(spark, folder), routing.ROUTE_SIDE_STREAMS_SQL, folder) == 17
