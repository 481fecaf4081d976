"""Tests for the JDBC tick table, using an embedded Derby database."""

import uuid
from datetime import datetime

import pytest

from tests.builders import at, make_edge_case_ticks, make_tick, to_frame
from tests.compare import collect_sorted
from tickloom.feed.decode import validate_and_prune_frames
from tickloom.schemas import TICK_COLUMNS
from tickloom.sources import jdbc
from tickloom.sources.tick_table import filter_new_ticks

EDGE_CASE_KEYS = ["A", "a", "A ", "", "O'Neil\\", "😀" * 10]


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory):
    return jdbc.embedded_derby_url(spark, str(tmp_path_factory.mktemp("derby")))


@pytest.fixture
def table(spark, url):
    return jdbc.JdbcTickTable(
        spark, url, f"ticks_{uuid.uuid4().hex}", connections=2
    ).reset()


def test_values_round_trip_with_partitioned_read(spark, table, monkeypatch):
    monkeypatch.setattr(jdbc, "_ROWS_PER_READ", 7)
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123456)
    extremes = [
        make_tick("X", 2**63 - 1, time=dst_gap_time),
        make_tick("X", -(2**62), price=0.1 + 0.2),
    ]
    ticks_df = to_frame(spark, make_edge_case_ticks(100) + extremes)
    table.append(ticks_df, write_size=5)
    assert collect_sorted(table.read()) == collect_sorted(ticks_df, *TICK_COLUMNS)


def test_edge_case_product_ids_remain_distinct(spark, table):
    table.append(to_frame(spark, [make_tick(product, 1) for product in EDGE_CASE_KEYS]))
    assert table.read().count() == len(EDGE_CASE_KEYS)
    for product in EDGE_CASE_KEYS:
        assert collect_sorted(table.read(["product_id"], product)) == [(product,)]


def test_append_completes_partial_write_without_duplicates(spark, table):
    ticks = [make_tick("A", trade_id) for trade_id in range(6)]
    table.append(to_frame(spark, ticks[:2]))
    table.append(to_frame(spark, ticks))
    assert collect_sorted(table.read(["trade_id"])) == [
        (trade_id,) for trade_id in range(6)
    ]


@pytest.mark.parametrize("products", ["AAAA", "ABCD"])
def test_sparse_batch_is_deduplicated_using_merged_key_ranges(
    spark, table, monkeypatch, products
):
    monkeypatch.setattr(jdbc, "_MAX_KEY_RANGES", 2)
    ticks = [make_tick(product, i << 40) for i, product in enumerate(products)]
    table.append(to_frame(spark, [*ticks[1:], make_tick("A", 1 << 50)]))
    batch_df = to_frame(spark, ticks)
    assert table.around(batch_df).count() == 3
    assert collect_sorted(
        filter_new_ticks(batch_df, table.around(batch_df)), "trade_id"
    ) == [(0,)]


def test_temp_table_uses_session_config_and_is_dropped(spark, url, configure):
    configure(jdbc.URL_SETTING, url)
    configure(jdbc.CONNECTIONS_SETTING, 3)
    temp_tables = []

    def job(table):
        temp_tables.append(table.reset())
        table.append(
            to_frame(
                spark,
                [make_tick("A", 1, 0), make_tick("A", 2, 86_400), make_tick("B", 3, 0)],
            )
        )
        return table.select(["A"], [at(0).date()])

    assert collect_sorted(jdbc.run_on_temp_table(spark, job), "trade_id") == [(1,)]
    assert [(table.connections, table.exists()) for table in temp_tables] == [
        (3, False)
    ]


def test_read_casts_32_bit_columns_to_tick_schema(spark, url):
    ticks_df = to_frame(spark, [make_tick("A", 1, 0, 0.5, side="buy")])
    properties = {
        "createTableColumnTypes": "product_id VARCHAR(10), price FLOAT, trade_id INT"
    }
    ticks_df.write.jdbc(url, "narrow_ticks", properties=properties)
    actual_df = jdbc.JdbcTickTable(spark, url, "narrow_ticks").read()
    assert (actual_df.dtypes, collect_sorted(actual_df)) == (
        ticks_df.dtypes,
        collect_sorted(ticks_df),
    )


def test_read_prunes_columns(table, capsys):
    table.read(["time", "price"]).explain("formatted")
    assert (
        "ReadSchema: struct<price:double,time:timestamp_ntz>" in capsys.readouterr().out
    )


def test_reset_clears_rows_and_open_preserves_them(spark, table):
    table.append(to_frame(spark, [make_tick("A", 1)]))
    assert table.open().read().count() == 1
    assert table.reset().read().isEmpty()


def test_credentials_are_read_from_env_and_repr_omits_password(spark, monkeypatch):
    # Dummy credentials, never used to open a connection.
    monkeypatch.setenv(jdbc.USER_ENV_VAR, "made-up-user")
    monkeypatch.setenv(jdbc.PASSWORD_ENV_VAR, "made-up-password")
    table = jdbc.connect_tick_table(spark, "jdbc:mysql://db.invalid/market")
    assert (table.user, table.password) == ("made-up-user", "made-up-password")
    assert "made-up-password" not in repr(table)


def test_dialects_declare_primary_key_and_escape_literals():
    mysql = jdbc.DIALECTS["mysql"]
    postgresql = jdbc.DIALECTS["postgresql"]
    assert mysql.create_table("t").endswith("PRIMARY KEY (`product_id`, `trade_id`))")
    assert postgresql.create_table("t").endswith(
        'PRIMARY KEY ("product_id", "trade_id"))'
    )
    assert mysql.literal("a'\\") == "'a''\\\\'"
    assert postgresql.literal("a'\\") == "'a''\\'"
